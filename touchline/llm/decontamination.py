"""Detect benchmark items in documents using only built-in DataFrame functions.

Candidates are generated by prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity
Joins in Data Cleaning", 2006). A passage similar to an item must contain a minimum fraction of the
item's shingle weight. It therefore contains at least one of the item's anchors: its rarest
shingles, chosen so that the remaining ones weigh less than that fraction.

Every document shingle is looked up in the anchor index. If enough of the item's shingles occur near
a hit, each passage covering the hit is verified against the full item. The result is the same as
comparing every item with every document at every offset. Finding hits does not shuffle the corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    identity,
    select_id_and_text,
    store,
    store_with_metrics,
    without,
)
from touchline.operators.joins import lookup_join
from touchline.operators.sets import union_all


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against benchmark ``items``, a DataFrame of (id, text) rows.

    Words are the matches of ``word_pattern`` in the lowercased text. An item matches when a passage
    of the same length, clipped to the document's bounds, has a weighted Jaccard similarity to it of
    at least ``min_similarity``, which must be positive. Similarity is computed over shingles of
    ``shingle_words`` words, each weighted by its length times its number of occurrences.

    About ``max_index_rows`` item shingles are broadcast at a time. A larger index is split into
    shards, each requiring one pass over the corpus.

    Null or empty documents and items never match, and long texts are not truncated. Rows with the
    same id are treated as a single document or item. Either input may be empty.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    word_pattern: str = r"[\p{L}\p{M}\p{N}]+"
    max_index_rows: int = 2_000_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the id, ``item_id``, best ``similarity`` and its first 0-based ``start_word``."""
        texts = select_id_and_text(docs, self.id_column, self.text_column)
        items, metrics = store_with_metrics(
            items.toDF("item_id", "text")
            .select("item_id", self._words())
            .filter(size("words") > 0)
            .distinct()
            .withColumns({"length": size("words"), "item": xxhash64("words")}),
            widths=collect_set(self._width()),
        )
        hits = self._hits(texts, items, sorted(metrics["widths"]) or [1]).distinct()
        # Find the start offsets of the passages that cover each hit but not the previous one.
        previous_hit = lag("at").over(Window.partitionBy("id", "item").orderBy("at"))
        first_offset = greatest(
            col("at") - col("length") + self._width(), previous_hit + 1
        )
        offset_ranges = collect_list(struct("item", "first", "at", "length")).alias(
            "places"
        )
        spans = hits.withColumn("first", first_offset)
        candidates = store(spans.groupBy(col("id").alias("suspect")).agg(offset_ranges))
        # Semi-join on the ids first to skip non-candidate texts. The ids stay small enough to
        # broadcast long after the offset ranges are too large.
        candidate_ids = store(candidates.select("suspect"))
        join_condition = expr("id <=> suspect")
        start = greatest("offset", lit(0))
        words = F.slice("words", start + 1, col("offset") + col("length") - start)
        passages = (
            texts.join(candidate_ids, join_condition, "left_semi")
            .join(candidates, join_condition)
            .select("id", "places", self._words())
            .select("id", "words", inline("places"))
            .withColumn("offset", explode(sequence("first", "at")))
            .select("id", "item", start.alias("start"), words.alias("words"))
        )
        item_shingles = store(
            self._shingled(items).selectExpr("item", "item_id", "shingles AS wanted")
        )
        intersection_weight, union_weight = (
            _total_weight(set_op("shingles", "wanted"))
            for set_op in (array_intersect, array_union)
        )
        best_match = F.min(
            struct((-intersection_weight / union_weight).alias("negated"), "start")
        ).alias("best")
        return (
            lookup_join(self._shingled(passages), item_shingles, ["item"], "inner")
            .groupBy(col("id").alias(self.id_column), "item_id")
            .agg(best_match)
            .withColumns(
                {"similarity": -col("best.negated"), "start_word": col("best.start")}
            )
            .drop("best")
            .filter(col("similarity") >= self.min_similarity)
        )

    def flags(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the id, ``contaminated``, ``n_items`` and best ``similarity`` for each row."""
        match_stats = store(
            self.matches(docs, items)
            .groupBy(col(self.id_column).alias("suspect"))
            .agg(count("*").alias("n_items"), F.max("similarity").alias("similarity"))
        )
        ids = docs.select(self.id_column)
        return ids.join(
            match_stats, ids[self.id_column].eqNullSafe(match_stats["suspect"]), "left"
        ).select(
            self.id_column,
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
        )

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows that match no item. Rows with a null id are evaluated individually."""
        key = identity(self.id_column, self.text_column)
        matches = self.matches(docs.withColumn(self.id_column, key), items)
        return without(docs, key, matches.select(self.id_column))

    def _words(self) -> Column:
        text = lower(coalesce("text", lit("")))
        return regexp_extract_all(text, lit(self.word_pattern), 0).alias("words")

    def _width(self) -> Column:
        """Return an item's shingle width in words. A shorter item forms a single shingle."""
        return least("length", lit(self.shingle_words))

    def _hits(self, texts: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
        """Return each word offset ``at`` where a document has an anchor of a candidate ``item``."""
        index, metrics = store_with_metrics(self._index(items, widths), n=count("*"))
        num_shards = max(1, math.ceil(metrics["n"] / self.max_index_rows))
        doc_shingles = _with_shingle_keys(texts.select("id", self._words()), widths)
        radius = col("length") - col("width")
        window_start = greatest(col("at") - radius, lit(0))
        nearby_keys = F.slice(
            "keys", window_start + 1, col("at") + radius + 1 - window_start
        )
        hits = []
        for shard in range(num_shards):
            index_shard = index.filter(pmod("item", lit(num_shards)) == shard)
            anchors = index_shard.filter("anchor").select("width", "key", "item")
            keys_by_item = index_shard.groupBy("item", "length").agg(
                collect_list("key").alias("item_keys"),
                count_if("needed").alias("fewest"),
            )
            hits.append(
                doc_shingles.join(broadcast(anchors), ["width", "key"])
                .join(broadcast(keys_by_item), "item")
                .filter(
                    size(array_intersect(nearby_keys, "item_keys")) >= col("fewest")
                )
                .select("id", "item", "at", "length")
            )
        return union_all(hits)

    def _index(self, items: DataFrame, widths: list[int]) -> DataFrame:
        """Return the ``key`` of each distinct item shingle and whether it is an ``anchor``.

        ``needed`` marks the highest-weight shingles until their cumulative weight reaches the
        similarity threshold. Their count is a lower bound on the shingles a match must share.
        """
        shingle_text = array_join(F.slice("words", col("at") + 1, "width"), " ")
        shingles = (
            _with_shingle_keys(
                items.select("item", "length", "words").distinct(), widths
            )
            .filter((col("width") == self._width()) & expr("at + width <= length"))
            .groupBy("item", "length", "width", "key")
            .agg(F.sum(length(shingle_text)).alias("weight"))
        )
        item_window = Window.partitionBy("item")
        frequency_window = item_window.orderBy(desc("count"), "weight", "key")
        weight_window = item_window.orderBy(desc("weight"), "key")
        total, cumsum_by_frequency, cumsum_by_weight = (
            F.sum("weight").over(w)
            for w in (item_window, frequency_window, weight_window)
        )
        return shingles.join(shingles.groupBy("key").count(), "key").withColumns(
            {
                "anchor": cumsum_by_frequency / total >= self.min_similarity,
                "needed": (cumsum_by_weight - col("weight")) / total
                < self.min_similarity,
            }
        )

    def _shingled(self, df: DataFrame) -> DataFrame:
        """Replace ``words`` with ``shingles``, numbering duplicates so that they form a set."""
        width = self.shingle_words
        ngrams = expr(
            f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)),"
            f" first -> array_join(slice(words, first, {width}), ' '))"
        )

        def append_occurrence_index(ngram: Column, i: Column) -> Column:
            occurrence = when(
                get("runs", i - 1) == ngram, i + 1 - array_position("runs", ngram)
            )
            return concat_ws("#", ngram, occurrence.otherwise(0))

        shingles = transform("runs", append_occurrence_index)
        ngrams_df = df.withColumn("runs", sort_array(ngrams))
        return ngrams_df.withColumn("shingles", shingles).drop("words", "runs")


def _total_weight(shingles: Column) -> Column:
    def add_weight(acc: Column, shingle: Column) -> Column:
        return acc + length(shingle) - length(substring_index(shingle, "#", -1)) - 1

    return aggregate(shingles, lit(0.0), add_weight)


def _with_shingle_keys(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per shingle ``width`` and word offset ``at``, with the hash ``key``.

    Each row also carries ``keys``, all of the text's shingle hashes for that width.
    """

    def hash_shingles(width: int) -> Column:
        hash_args = ", ".join(f"get(words, n + {offset})" for offset in range(width))
        hashes = expr(f"transform(words, (word, n) -> xxhash64({hash_args}))")
        return struct(lit(width).alias("width"), hashes.alias("keys"))

    hashed_df = df.select("*", inline(array(*map(hash_shingles, widths))))
    return hashed_df.select("*", posexplode("keys").alias("at", "key"))
