"""Build a training data mix from the ``documents`` table in an input directory.

Each stage takes a Spark session, the output of the previous stage, and the input directory, which
contains the ``labels`` and ``benchmark`` tables. Columns pass through unchanged, regardless of
name, unless a stage documents otherwise. Null and empty texts are preserved, long texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from touchline.llm.decontamination import Decontaminator
from touchline.llm.frames import read_table, store
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.pii import replace_personal_data
from touchline.llm.queries import MIXER, benchmark_items, surrogate_key, toxicity_labels
from touchline.llm.toxicity import ToxicityFilter
from touchline.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold for their language.

    Rows that share an ID are kept or dropped together.
    """
    return ToxicityFilter().keep_clean(docs, toxicity_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate group.

    Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows that share an ID are kept or dropped together.
    """
    return Decontaminator().keep_clean(docs, benchmark_items(spark, sf_dir))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values in every row and recompute ``n_chars``."""
    pseudonymized_df = replace_personal_data(docs, surrogate_key(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, numbering each row's copies in the ``epoch`` column."""
    return MIXER.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", pseudonymize),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            docs = retain(store(stage(spark, docs, sf_dir)))
    return docs
