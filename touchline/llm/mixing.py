"""Resample the sources of a corpus to target weights, using only DataFrame functions.

Each document gets a deterministic, hash-based sample key (``ticket``). A source is repeated for as
many full epochs as its target allows, and the remainder is filled with the documents that have the
lowest sample keys. The cutoff is computed from histograms, so documents are never sorted and large
sources stay distributed. Sample keys do not depend on the budget, so a smaller mix is always a
subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.frames import store, store_with_metrics
from touchline.llm.texts import WORD_PATTERN
from touchline.operators.joins import lookup_join

_SAMPLE_KEY_BITS = 60


@dataclass(frozen=True)
class Mixer:
    """Allocates ``budget`` times the corpus word count across its sources.

    No source or document is sampled more than ``max_repeats`` times. If a source cannot meet its
    share, the shortfall is redistributed to the others by weight. Each source ends up within half a
    document of its target.

    ``weights`` is either a DataFrame of source and weight, or a sequence assigned cyclically to the
    sources in code point order. Sources without a positive weight are excluded.

    Null is a valid source and sorts last. A null or blank text has size 0, and long texts are never
    split. Rows with the same id share a sample key and count as one document; rows with a null id
    derive their key from the text. Empty input returns an empty result.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each input row.

        The columns are the id, ``size`` in words, ``source_size``, the source's ``target``,
        ``taken`` (words sampled, including repeats), ``copies`` and ``source``.
        """
        sizes = self._sizes(docs)
        return lookup_join(sizes, self._rules(sizes), ["key"]).select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (_copies() * col("size")).alias("taken"),
            _copies().alias("copies"),
            "key.source",
        )

    def mix(self, docs: DataFrame, epoch_column: str = "epoch") -> DataFrame:
        """Return each row once per time it is sampled, numbered from 1 in ``epoch_column``.

        An existing column with that name is overwritten.
        """
        rows = docs.select(*self._key_and_ticket(), struct("*").alias("row"))
        sampled = lookup_join(rows, self._rules(self._sizes(docs)), ["key"]).filter(
            _copies() > 0
        )
        repeated = sampled.select(
            "row", explode(sequence(lit(1), _copies())).alias("epoch")
        )
        row_with_epoch = col("row").withField(epoch_column, col("epoch"))
        return repeated.select(row_with_epoch.alias("row")).select("row.*")

    def _key_and_ticket(self) -> tuple[Column, Column]:
        doc_id = col(self.id_column)
        fallback_text = when(doc_id.isNull(), col(self.text_column))
        doc_hash = xxhash64(lit(self.seed), doc_id, fallback_text)
        sample_key = shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS)
        return _null_safe_key(col(self.source_column)), sample_key.alias("ticket")

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(col(self.text_column), lit(WORD_PATTERN))
        size = coalesce(word_count, lit(0)).cast("long").alias("size")
        return store(
            docs.select(col(self.id_column).alias("id"), size, *self._key_and_ticket())
        )

    def _rules(self, sizes: DataFrame) -> DataFrame:
        """Return each source's full ``epochs`` and the sample key ``threshold`` for one more copy."""
        sources = self._weighted(
            sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast(
            "int"
        )
        targets = allocate_budget(sources, self.budget, self.max_repeats).withColumn(
            "epochs", epochs
        )
        remainder = col("target") - col("epochs") * col("source_size")
        return compute_sampling_thresholds(
            sizes, targets.withColumn("budget", remainder)
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, DataFrame):
            source_weights = self.weights.toDF("source", "weight")
            weights_by_key = source_weights.groupBy(_null_safe_key(col("source"))).agg(
                F.max("weight").alias("weight")
            )
            sources = sources.join(weights_by_key, "key", "left")
            weight = col("weight")
        else:
            sources = _with_source_index(sources)
            weight_index = col("place") % len(self.weights)
            weight = lit([float(value) for value in self.weights])[weight_index]
        return sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))


def allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` to rows of ``source_size`` and ``weight``, using weighted water-filling.

    Every iteration but the last saturates at least one more source.
    """
    sources, metrics = store_with_metrics(sources, size=F.sum("source_size"))
    total_budget = budget * (metrics["size"] or 0)
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_saturated = capacity <= weight * level
        saturated_size, unsaturated_weight = sources.agg(
            F.sum(when(is_saturated, capacity)), F.sum(when(~is_saturated, weight))
        ).first()
        next_level = (
            (total_budget - (saturated_size or 0)) / unsaturated_weight
            if unsaturated_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(capacity, weight * level))
        level = next_level


def compute_sampling_thresholds(
    sizes: DataFrame, budgets: DataFrame, bits: int = 10
) -> DataFrame:
    """Add a ``threshold`` to each budget so that the sample keys below it best match the budget.

    Sizes are summed by ``key`` and the leading ``bits`` bits of the sample key. The bucket in which
    a budget runs out is then refined by the next bits, until it contains a single sample key. That
    key is included if at least half of its size fits.

    Args:
        sizes: Materialized rows of ``key``, a 60-bit sample key ``ticket`` and ``size``.
        budgets: Distinct rows of ``key`` and ``budget``. A key may have several budgets, whose
            thresholds are then nested. Additional columns are preserved.
    """
    budget_columns = budgets.columns
    state = store(
        budgets.withColumns({"bucket": lit(0).cast("long"), "unspent": col("budget")})
    )
    bucket_window = Window.partitionBy("key", "budget").orderBy("finer")
    shift = _SAMPLE_KEY_BITS
    while True:
        coarse_bucket = shiftright("ticket", shift)
        shift = max(0, shift - bits)
        bucketed = sizes.filter("size > 0").withColumn("bucket", coarse_bucket)
        histogram = (
            lookup_join(
                bucketed, state.select("key", "bucket"), ["key", "bucket"], "left_semi"
            )
            .groupBy("key", "bucket", shiftright("ticket", shift).alias("finer"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("ticket") < F.max("ticket")).alias("mixed"),
            )
        )
        remaining_budget = col("unspent") - (
            F.sum("words").over(bucket_window) - col("words")
        )
        state, metrics = store_with_metrics(
            state.select(*budget_columns, "bucket", "unspent")
            .join(histogram, ["key", "bucket"], "left")
            .withColumns(
                {
                    "unspent": remaining_budget,
                    "is_last": lead("finer").over(bucket_window).isNull(),
                }
            )
            .filter("finer IS NULL OR unspent >= 0 AND (unspent < words OR is_last)")
            .select(
                *budget_columns,
                col("finer").alias("bucket"),
                "unspent",
                "words",
                "mixed"
            ),
            mixed=count_if("mixed"),
        )
        if not metrics["mixed"]:
            cutoff_bucket = col("bucket") + expr("IF(2 * unspent >= words, 1, 0)")
            threshold = coalesce(
                when(col("budget") > 0, shiftleft(cutoff_bucket, shift)), lit(0)
            )
            return state.select(*budget_columns, threshold.alias("threshold"))


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based sort index as ``place``, numbering range partitions in parallel."""
    order = asc_nulls_last("key.source")
    partitioned = store(
        sources.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("first"))
    )
    source_index = (
        col("first") + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    return partitioned.join(partition_offsets, "range").select(
        *sources.columns, source_index.alias("place")
    )


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("source")).alias("key")


def _copies() -> Column:
    return col("epochs") + (col("ticket") < col("threshold")).cast("int")
