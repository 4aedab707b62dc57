"""Score whole documents for toxicity and filter them with thresholds calibrated per language."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from touchline.llm.convnet import ConvNet
from touchline.llm.frames import (
    collect_bounded_sample,
    identity,
    select_id_and_text,
    store,
    without,
)
from touchline.operators.joins import lookup_join

_THRESHOLD_STEPS = 100
# Number of errors that a threshold of 0 or 1 must avoid to be preferred over 0.5.
_THRESHOLD_REGULARIZATION = 2


@dataclass(frozen=True)
class ToxicityFilter:
    """Toxicity classifier trained on ``labels``: rows of an id and a label (1 toxic, 0 clean).

    The model is trained on at most ``max_fit_rows`` labelled documents and ``max_fit_bytes`` of
    text. A ``calibration_share`` of the labels is held out from training and used in full to
    calibrate the thresholds.

    Null and empty texts are scored as texts with no words, and long texts are not truncated. A
    null language forms its own group. Label rows containing a null are ignored, and an id with
    conflicting labels is treated as toxic. Without labels nothing is rejected, and empty input
    gives an empty result.
    """

    max_fit_rows: int = 10_000
    max_fit_bytes: int = 16 * 2**20
    calibration_share: float = 0.15
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per input row: the id, ``score``, ``threshold`` and ``rejected``.

        The score depends only on the text. Rows at or above their language's threshold are
        rejected.
        """
        language = struct(col(self.language_column).cast("string").alias("name"))
        text_df = select_id_and_text(
            docs, self.id_column, self.text_column, language=language
        )
        labels_df = self._known(labels)
        model = self._fit(text_df, labels_df.filter("NOT calibrates"))

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(model.scores(texts))

        scored_df = store(
            text_df.select(
                "id",
                "language",
                arrow_udf(score_texts, "double")("text").alias("score"),
            )
        )
        calibration_df = lookup_join(
            scored_df, labels_df.filter("calibrates"), ["id"], "inner"
        )
        threshold = coalesce("threshold", lit(0.5))
        return lookup_join(
            scored_df, store(calibrate_thresholds(calibration_df)), ["language"]
        ).select(
            col("id").alias(self.id_column),
            "score",
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("rejected"),
        )

    def keep_clean(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Filter out rejected rows. Rows that share an id are kept or dropped together."""
        key = identity(self.id_column, self.text_column)
        scored_df = self.judge(docs.withColumn(self.id_column, key), labels)
        return without(docs, key, scored_df.filter("rejected").select(self.id_column))

    def _known(self, labels: DataFrame) -> DataFrame:
        hash_fraction = pmod(xxhash64("id", lit("calibration")), lit(1000)) / 1000
        return store(
            labels.toDF("id", "label")
            .dropna()
            .groupBy(col("id").cast("long").alias("id"))
            .agg(F.max(col("label").cast("int") == 1).alias("toxic"))
            .withColumn("calibrates", hash_fraction < self.calibration_share)
        )

    def _fit(self, text_df: DataFrame, labels_df: DataFrame) -> ConvNet:
        matched_df = labels_df.join(
            text_df.select("id").distinct(), "id", "left_semi"
        ).select("id", "toxic")
        sampled_labels_df = store(
            matched_df.orderBy(xxhash64("id"), "id").limit(self.max_fit_rows)
        )
        train_df = store(
            text_df.join(broadcast(sampled_labels_df), "id").select("text", "toxic")
        )
        sample = collect_bounded_sample(train_df, self.max_fit_rows, self.max_fit_bytes)
        return ConvNet().fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy()
        )


def calibrate_thresholds(examples: DataFrame) -> DataFrame:
    """Return the ``threshold`` that minimizes errors for each ``language``, in steps of 0.01.

    Thresholds are regularized towards 0.5, so that a language with few examples (rows of ``score``
    and ``toxic``) does not overfit to a single one.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    # Raising the threshold past a bin removes its false positives and adds false negatives.
    histogram_df = examples.groupBy("language", score_bin.alias("step")).agg(
        F.sum(expr("IF(toxic, 1, -1)")).alias("change")
    )
    candidates_df = histogram_df.select(
        "language",
        explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))).alias("candidate"),
        "step",
        "change",
    )
    errors = F.sum(expr("IF(step < candidate, change, 0)"))
    penalty = (
        F.abs(col("candidate") * 2 / _THRESHOLD_STEPS - 1) * _THRESHOLD_REGULARIZATION
    )
    costs_df = candidates_df.groupBy("language", "candidate").agg(
        (errors + penalty).alias("cost")
    )
    best_threshold = F.min(struct("cost", "candidate"))["candidate"] / _THRESHOLD_STEPS
    return costs_df.groupBy("language").agg(best_threshold.alias("threshold"))
