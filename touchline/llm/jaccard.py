"""Exact Jaccard self-join on word shingles, returning similar pairs or connected components.

1. Documents with identical shingle sets are deduplicated to one representative.
2. PartEnum signatures are counted across the corpus. Two similar sets both land in the bucket of
   their rarest shared signature, so each set is only assigned to buckets that could be that one.
3. Members of oversized buckets are re-bucketed by their rarest shingles. This separates documents
   that share only boilerplate while keeping all similar documents together.
4. Members are compared with a pivot of their bucket, which connects a cluster of near-duplicates
   in linear work. Only pairs that are still in different components are then compared directly.

No step drops a pair that could change a component. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import list_sums, mix, sizes_to_offsets
from touchline.llm.blocks import BLOCK_BYTES, Block, Blocks
from touchline.llm.components import label_components
from touchline.llm.frames import select_id_and_text, store, store_with_metrics
from touchline.llm.signatures import Similarity
from touchline.llm.texts import split_batches
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.operators.sets import union_all
from touchline.scratch import scratch_scope

# Rough estimates for prose, used only to choose the number of shards for counting.
_BYTES_PER_SHINGLE = 6
_BYTES_PER_SIGNATURE = 4
# Up to this many unresolved pairs per member, direct comparison beats another pivot round.
_PAIRS_PER_MEMBER = 8

_MEMBER_SCHEMA = "bucket long, id long, size long, room long, oddness double"
_PAIR_COLUMNS = ("id", "size", "room", "component")


def similarity_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 16,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each id with ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A to Z
    lowercased. A shorter document has a single shingle of all its words. Two documents match if the
    Jaccard similarity of their sets is at least ``threshold`` (inclusive). Texts are not truncated.

    A null or blank text has no shingles and matches nothing. Rows with the same id are treated as
    one document, using the text with the highest hash. Rows with a null id match nothing and
    collapse to one row with a null component. Empty input returns an empty result.

    Args:
        crowd: Maximum size of a signature bucket before its members are re-bucketed.
        block_bytes: Bytes of text for which a task computes signatures at once. Neither setting
            affects the result.
    """
    similarity = Similarity.of(threshold, shingle_words)
    with scratch_scope(docs.sparkSession) as retain:
        rows = select_id_and_text(docs, id_column, text_column)
        classes, members, texts = _find_candidates(rows, similarity, crowd, block_bytes)
        classes, labels = retain(classes), retain(
            _find_connected_components(members, texts, similarity)
        )
    return lookup_join(
        classes, labels.withColumnRenamed("id", "class"), ["class"]
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component", "class").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 16,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's equivalence class.

    Each pair is a ``class_id`` and a smaller ``other_class_id``. A ``class_id`` is the smallest id
    with that shingle set. Large clusters of near-duplicates produce very many pairs; if you only
    need the clusters, use ``similarity_groups``, which also documents the edge cases.
    """
    similarity = Similarity.of(threshold, shingle_words)
    with scratch_scope(docs.sparkSession) as retain:
        rows = select_id_and_text(docs, id_column, text_column)
        classes, members, texts = _find_candidates(rows, similarity, crowd, block_bytes)
        empty_labels = classes.selectExpr("id", "id AS component").limit(0)
        members, _ = _filter_unresolved_members(members, empty_labels, similarity)
        edges = retain(
            store(
                _links(_build_unresolved_pairs(members, similarity), texts, similarity)
            )
        )
        membership = retain(classes).select("id", "class")
    return edges.toDF("class_id", "other_class_id"), membership.toDF(
        id_column, "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Deduplicate to one row per ``similarity_groups`` component, keeping the smallest id.

    All columns are preserved. Rows with a null id belong to no component and are always kept.
    """
    groups = similarity_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = (
        groups.toDF("id", "size", "component").filter("id != component").select("id")
    )
    rows = docs.select(
        col(id_column).alias("id"),
        _text_hash(col(text_column)).alias("version"),
        struct("*").alias("row"),
    )
    version_rank = row_number().over(Window.partitionBy("id").orderBy(desc("version")))
    representatives = rows.filter("id IS NOT NULL").join(
        store(duplicate_ids), "id", "left_anti"
    )
    deduplicated = representatives.withColumn("place", version_rank).filter("place = 1")
    return deduplicated.select("row.*").union(docs.filter(isnull(id_column)))


def _text_hash(text: Column) -> Column:
    return xxhash64(text.cast("string"))


def _find_candidates(
    rows: DataFrame, similarity: Similarity, crowd: int, block_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the classes of identical shingle sets, the bucket members, and the members' texts."""
    rows = rows.withColumn("version", _text_hash(col("text")))
    classes = store(_group_identical_sets(rows, similarity))
    class_versions = classes.filter("id = class AND size > 0").selectExpr(
        "id AS class", "version AS chosen"
    )
    # "chosen" is the max version, so ">=" acts as "=" but keeps the join partitioned by id alone.
    representatives = rows.join(
        class_versions, expr("id = class AND version >= chosen"), "left_semi"
    )
    blocks = Blocks.of(
        representatives.select("id", "text").dropDuplicates(["id"]), block_bytes
    )
    candidates = store(_find_candidate_docs(blocks, similarity, crowd))
    overflow_blocks = Blocks.of(
        candidates.filter("crowded").select("id", "text"), block_bytes
    )
    members = store(
        _build_signature_buckets(candidates).union(
            _build_shingle_buckets(overflow_blocks, similarity)
        )
    )
    return classes, members, candidates.select("id", "text")


def _group_identical_sets(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each id with its shingle set ``size`` and ``class``, the smallest id with that set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = similarity.sets(batch["text"])
            digest = [
                list_sums(hashes, sizes).view(np.int64)
                for hashes in (shingles, mix(shingles))
            ]
            columns = [batch["id"], batch["version"], sizes, *digest]
            yield pa.record_batch(columns, ["id", "version", "size", "low", "high"])

    digests = store(
        rows.mapInArrow(
            compute_digests, "id long, version long, size long, low long, high long"
        )
        .groupBy("id")
        .agg(
            *(
                max_by(name, "version").alias(name)
                for name in ("version", "size", "low", "high")
            )
        )
    )
    digest_columns = ["low", "high"]
    min_ids = (
        digests.filter("size > 0")
        .groupBy(*digest_columns)
        .agg(F.min("id").alias("first"))
    )
    class_id = when(isnotnull("id"), coalesce("first", "id"))
    return lookup_join(digests, min_ids, digest_columns).select(
        "id", "version", "size", class_id.alias("class")
    )


def _find_candidate_docs(
    blocks: Blocks, similarity: Similarity, crowd: int
) -> DataFrame:
    """Return the documents that may have a match, with the signatures to bucket them by."""

    def compute_signatures(block: Block) -> np.ndarray:
        return similarity.signatures(similarity.sets(block.rows["text"])).keys

    def select_candidates(block: Block) -> pa.Table:
        sets = similarity.sets(block.rows["text"])
        signatures = similarity.signatures(sets)
        counts = block.counts(signatures.keys)
        key_indices, row_indices, _ = signatures.rarest_shared(counts)
        is_small_bucket = counts[key_indices] <= crowd
        shared_counts = np.bincount(row_indices, minlength=len(sets.sizes))
        small_bucket_counts = np.bincount(
            row_indices[is_small_bucket], minlength=len(sets.sizes)
        )
        keys = signatures.keys[key_indices[is_small_bucket]].view(np.int64)
        return pa.table(
            {
                "id": block.rows["id"],
                "text": block.rows["text"],
                "size": sets.sizes,
                "signatures": pa.ListArray.from_arrays(
                    sizes_to_offsets(small_bucket_counts), keys
                ),
                "crowded": shared_counts > small_bucket_counts,
            }
        ).filter(shared_counts > 0)

    counted_blocks = blocks.count(
        compute_signatures, blocks.text_bytes / _BYTES_PER_SIGNATURE
    )
    schema = "id long, text string, size long, signatures array<long>, crowded boolean"
    return counted_blocks.map(select_candidates, schema)


def _build_signature_buckets(candidates: DataFrame) -> DataFrame:
    """Return the members of buckets within the size limit, deduplicating identical buckets."""
    return (
        candidates.select(explode("signatures").alias("signature"), "id")
        .repartition("signature")
        .groupBy("signature")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .filter(size("ids") > 1)
        .select("ids")
        .distinct()
        .select(xxhash64("ids").alias("bucket"), explode("ids").alias("id"))
        .join(candidates.select("id", "size"), "id")
        .select(
            "bucket", "id", "size", col("size").alias("room"), lit(1.0).alias("oddness")
        )
    )


def _build_shingle_buckets(blocks: Blocks, similarity: Similarity) -> DataFrame:
    """Assign each set to the buckets of its rarest shingles (prefix filtering).

    ``room`` is an upper bound on its overlap with any set whose rarest shared shingle is this one.
    ``oddness`` is its mean inverse shingle frequency, lowest for the original of many near-copies.
    """

    def assign_buckets(block: Block) -> pa.Table:
        sets = similarity.sets(block.rows["text"])
        counts = block.counts(sets.members)
        key_indices, row_indices, ranks = similarity.shingle_keys(sets).rarest_shared(
            counts
        )
        return pa.table(
            {
                "bucket": sets.members[key_indices].view(np.int64),
                "id": block.rows["id"].take(row_indices),
                "size": sets.sizes[row_indices],
                "room": sets.sizes[row_indices] - ranks,
                "oddness": (list_sums(1 / counts, sets.sizes) / sets.sizes)[
                    row_indices
                ],
            }
        )

    def extract_shingles(block: Block) -> np.ndarray:
        return similarity.sets(block.rows["text"]).members

    return blocks.count(extract_shingles, blocks.text_bytes / _BYTES_PER_SHINGLE).map(
        assign_buckets, _MEMBER_SCHEMA
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``id`` and ``component`` for every member with at least one match."""
    edges_by_round, edge_counts = [], []

    def update_labels(pairs: DataFrame) -> DataFrame:
        edges, edge_metrics = store_with_metrics(
            _links(pairs, texts, similarity), links=count("*")
        )
        edges_by_round.append(edges)
        edge_counts.append(edge_metrics["links"])
        return store(label_components(union_all(edges_by_round), sum(edge_counts)))

    members = members.withColumn("component", col("id"))
    previous_pair_count = float("inf")
    while True:
        labels = update_labels(_build_pivot_pairs(members, similarity))
        members, remaining = _filter_unresolved_members(members, labels, similarity)
        if not remaining["pairs"]:
            return labels
        if (
            remaining["pairs"] <= _PAIRS_PER_MEMBER * remaining["members"]
            or remaining["pairs"] > previous_pair_count / 2
        ):
            return update_labels(_build_unresolved_pairs(members, similarity))
        previous_pair_count = remaining["pairs"]


def _meets_overlap_threshold(
    similarity: Similarity, room: Column, total_size: Column
) -> Column:
    """Check if ``room`` shared shingles meet the threshold for two sets totaling ``total_size``."""
    min_overlap_ratio = similarity.threshold / (1 + similarity.threshold)
    return (
        room * min_overlap_ratio.denominator >= total_size * min_overlap_ratio.numerator
    )


def _is_candidate_pair(similarity: Similarity) -> Column:
    max_overlap = least("room", "other_room")
    total_size = col("size") + col("other_size")
    return _meets_overlap_threshold(similarity, max_overlap, total_size) & (
        col("component") != col("other_component")
    )


def _other_side_columns() -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in _PAIR_COLUMNS]


def _build_pivot_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each document with up to two pivots, the lowest-``oddness`` members of its buckets."""
    pivot = struct(col("oddness").alias("other_oddness"), *_other_side_columns())
    pivots = (
        members.groupBy("bucket")
        .agg(F.min(pivot).alias("pivot"))
        .select("bucket", "pivot.*")
    )
    sort_key = struct("other_oddness", "other_id")
    return (
        lookup_join(
            members, pivots, ["bucket"], "inner", _is_candidate_pair(similarity)
        )
        .groupBy("id")
        .agg(
            array(F.min(sort_key)["other_id"], F.max(sort_key)["other_id"]).alias(
                "pivots"
            )
        )
        .select("id", explode(array_distinct("pivots")).alias("other_id"))
    )


def _filter_unresolved_members(
    members: DataFrame, labels: DataFrame, similarity: Similarity
) -> tuple[DataFrame, dict[str, int]]:
    """Filter to buckets that could still merge two components, and count their remaining pairs.

    ``outside`` flags members that are not in their bucket's largest component. ``leads`` flags
    members whose overlap bound allows a match with a set of the same size, which must hold for the
    smaller set of any matching pair.
    """
    labelled = store(
        members.drop("component")
        .join(labels, "id", "left")
        .select(
            "bucket",
            "id",
            "size",
            "room",
            "oddness",
            coalesce("component", "id").alias("component"),
            _meets_overlap_threshold(similarity, col("room"), col("size") * 2).alias(
                "leads"
            ),
        )
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .agg(count("*").alias("members"), count_if("leads").alias("leaders"))
        .groupBy("bucket")
        .agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.sum("members").alias("members"),
            F.sum("leaders").alias("leaders"),
            count("*").alias("groups"),
        )
        .filter("groups > 1 AND leaders > 0")
    )
    is_outside_largest = col("component") != col("largest")
    return store_with_metrics(
        lookup_join(labelled, unresolved_buckets, ["bucket"], "inner").withColumn(
            "outside", is_outside_largest
        ),
        members=count("*"),
        pairs=F.sum(expr("IF(outside, IF(leads, members, leaders), 0D)")),
    )


def _build_unresolved_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Build candidate pairs for the members outside their bucket's largest component.

    Those flagged ``leads`` are paired with the whole bucket, the rest only with flagged members.
    """
    left_side = members.filter("outside").select("bucket", "leads", *_PAIR_COLUMNS)
    right_side = members.select(
        "bucket",
        explode(expr("IF(leads, array(true, false), array(true))")).alias("leads"),
        *_other_side_columns(),
    )
    pairs = fan_out_join([left_side, right_side], ["bucket", "leads"]).filter(
        _is_candidate_pair(similarity)
    )
    id_columns = ("id", "other_id")
    return pairs.select(
        greatest(*id_columns).alias("id"), least(*id_columns).alias("other_id")
    ).distinct()


def _links(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the candidate pairs whose texts meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            is_similar = similarity.holds(batch["text"], batch["other_text"])
            yield batch.select(["id", "other_id"]).filter(is_similar)

    with_left_text = lookup_join(pairs, texts, ["id"], "inner")
    with_both_texts = lookup_join(
        with_left_text, texts.toDF("other_id", "other_text"), ["other_id"], "inner"
    )
    return with_both_texts.mapInArrow(verify_pairs, "id long, other_id long")
