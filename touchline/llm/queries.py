"""Jobs that run each corpus operator on the tables in a directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from touchline.llm.decontamination import Decontaminator
from touchline.llm.frames import read_table
from touchline.llm.jaccard import similarity_groups
from touchline.llm.language_model import LanguageModel
from touchline.llm.mixing import Mixer
from touchline.llm.pii import replace_personal_data
from touchline.llm.repeats import remove_repeats
from touchline.llm.subwords import read_vocabulary
from touchline.llm.toxicity import ToxicityFilter
from touchline.llm.unigram import unigram_scores
from touchline.llm.urls import ALLOW, BLOCK, apply_url_rules
from touchline.llm.vantage import VantageIndex
from touchline.operators.joins import lookup_join

MIXER = Mixer(weights=(5, 2, 1), budget=1.5, max_repeats=2)

# Spark redacts config keys containing "secret" from its logs.
SURROGATE_KEY_SETTING = "spark.touchline.surrogates.secret"
# This key is public, so it is only suitable for demos.
_DEMO_SECRET_KEY = "touchline"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SECRET_KEY).encode()


def toxicity_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out to evaluate the classifier."""
    return (
        read_table(spark, input_root, "labels")
        .filter(~_is_held_out(5))
        .select("doc_id", "toxic")
    )


def benchmark_items(spark: SparkSession, input_root: str) -> DataFrame:
    return read_table(spark, input_root, "benchmark").select("item_id", "text")


def toxicity_scores(spark: SparkSession, input_root: str) -> DataFrame:
    """Score each document and classify it at both 0.5 and its per-language threshold."""
    docs = read_table(spark, input_root, "documents")
    scored_df = ToxicityFilter().judge(docs, toxicity_labels(spark, input_root))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _is_held_out(5).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def benchmark_contamination(spark: SparkSession, input_root: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table(spark, input_root, "documents")
    return Decontaminator().flags(docs, benchmark_items(spark, input_root))


def pseudonymized_texts(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, and the replacement count."""
    docs = read_table(spark, input_root, "documents").select("doc_id", "text")
    replaced_df = replace_personal_data(
        docs, surrogate_key(spark), spans_column="spans"
    )
    return replaced_df.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced")
    )


def source_mix(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5x the corpus size."""
    return MIXER.plan(read_table(spark, input_root, "documents"))


def nearest_embeddings(
    spark: SparkSession, input_root: str, relax: float = 1.5
) -> DataFrame:
    """Find the 5 nearest neighbors, excluding itself, of each embedding with ``vec_id % 50 = 0``."""
    embeddings = read_table(spark, input_root, "embeddings")
    return VantageIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), 5, relax
    )


def repeated_passages(spark: SparkSession, input_root: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte substrings seen in earlier documents."""
    return remove_repeats(
        read_table(spark, input_root, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, input_root: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Unmatched pages are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, input_root, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, input_root: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return similarity_groups(read_table(spark, input_root, "documents"))


def language_model_scores(
    spark: SparkSession, input_root: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Score each document with the unigram and attention models, holding out 10% from training.

    Each row is scored on its own text, even if its id is duplicated. Rows with a null id are scored
    but excluded from training, and their ``held_out`` is null.
    """
    docs = read_table(spark, input_root, "documents")
    held_out = _is_held_out(10)
    baseline_df = unigram_scores(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    model_df = LanguageModel(read_vocabulary(vocabulary_path)).scores(docs, ~held_out)
    join_key = struct("doc_id", "row_hash").alias("row")
    scores_df = model_df.groupBy(join_key).agg(
        *(F.max(c).alias(c) for c in ("score", "n_subwords"))
    )
    return lookup_join(
        baseline_df.withColumn("row", join_key), scores_df, ["row"]
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0
