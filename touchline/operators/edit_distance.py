"""Find all pairs of strings within edit distance 2 without a cross join.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the
others also appear in the longer string: the prefix at its start, the suffix at its end, and the
middle shifted by at most one position (based on Li et al., "Pass-Join", 2011). Strings are joined
on these *signatures*, and only the resulting candidate pairs are compared.

A hot signature, shared by many strings, would make the join quadratic. Its strings go through
another pass instead, with finer segments and their common prefix and suffix stripped. Once segments
are single characters a shared signature implies a match, so the loop ends without missing any pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, length, levenshtein, xxhash64

from touchline.operators.joins import fan_out_join, lookup_join
from touchline.operators.layout import repartition_small_input
from touchline.operators.sets import union_all
from touchline.scratch import materialize, materialize_all, materialize_and_measure

MAX_EDITS = 2

_LARGE_BLOCK_BYTES_PER_TASK = 10_000

# Possible (length difference, shift of the substring between the edits) combinations for a pair.
_ALIGNMENTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_pairs(
    texts_df: DataFrame, block: Sequence[str], column: str, crowd: int = 64
) -> DataFrame:
    """Return each pair of distinct strings in the same block within edit distance 2, once.

    The output has the blocking columns, ``text_a``, ``text_b`` and ``edits``. Edit distance is
    measured in code points.

    Args:
        texts_df: Stored or materialized rows, unique on the blocking columns and the text.
        crowd: Maximum number of strings per signature before switching to finer segments. It grows
            each pass in step with the signatures per string, so refining remains the cheaper option.
    """
    remaining_df = texts_df.select(
        *block, col(column).alias("whole"), col(column).alias("text")
    )
    num_segments, candidate_dfs = MAX_EDITS + 1, []
    while True:
        probes_df = _build_signatures(remaining_df, block, num_segments)
        index_df = probes_df.filter("own")
        hot_signatures_df, metrics = materialize_and_measure(
            index_df.filter(length("text") > num_segments)
            .groupBy("signature")
            .count()
            .filter(col("count") > crowd),
            signatures=count("*"),
        )
        filtered_index_df = index_df.join(hot_signatures_df, "signature", "left_anti")
        candidate_dfs.append(
            _find_candidate_pairs(
                filtered_index_df, probes_df, block, split=bool(candidate_dfs)
            )
        )
        if not metrics["signatures"]:
            break
        hot_probes_df = probes_df.join(hot_signatures_df, "signature", "left_semi")
        remaining_df = materialize(
            hot_probes_df.select(*block, "whole", "text").distinct()
        )
        remaining_df = repartition_small_input(
            materialize(_strip_common_affixes(remaining_df, block)),
            _LARGE_BLOCK_BYTES_PER_TASK,
        )
        num_segments, crowd = 2 * num_segments, 4 * crowd

    distance = levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        union_all(candidate_dfs)
        .distinct()
        .withColumn("edits", distance)
        .filter("edits > 0")
    )


def _strip_common_affixes(texts_df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Strip each block's common prefix and suffix, which does not affect edit distances."""

    def common_prefix_length(text_expr: str) -> Column:
        min_text = f"min({text_expr})"
        max_text = f"max({text_expr})"
        lengths = f"sequence(0, char_length({min_text}))"
        return expr(
            f"array_max(filter({lengths}, n -> startswith({max_text}, left({min_text}, n))))"
        )

    prefix_length = common_prefix_length("text")
    suffix_length = least(
        common_prefix_length("reverse(text)"), F.min(length("text")) - prefix_length
    )
    affixes_df = texts_df.groupBy(*block).agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped_text = expr("substr(text, head + 1, char_length(text) - head - tail)")
    return lookup_join(texts_df, affixes_df, block, "inner").select(
        *block, "whole", stripped_text.alias("text")
    )


def _build_signatures(
    texts_df: DataFrame, block: Sequence[str], num_segments: int
) -> DataFrame:
    """For each string, generate the signatures a match of equal or shorter length could have.

    Rows flagged ``own`` are the signatures used when the string is itself the shorter of a pair.
    """
    alignments = ", ".join(f"struct{alignment}" for alignment in _ALIGNMENTS)
    edited_segments_df = (
        texts_df.selectExpr("*", f"inline(array({alignments})) AS (more, shift)")
        .selectExpr("*", "char_length(text) - more AS size")
        .filter("size >= 0")
        .selectExpr("*", f"greatest(2, least(size, {num_segments})) AS parts")
        .selectExpr("*", "explode(sequence(0, parts - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, parts - 1)) AS j")
        # Adjacent segments have no substring between them, so one shift per length is enough.
        .filter("j > i + 1 OR shift = least(more, 1)")
    )
    boundaries = ("i", "i + 1", "j", "j + 1")
    i_start, i_end, j_start, j_end = (
        f"(({boundary}) * size DIV parts)" for boundary in boundaries
    )
    unedited_exprs = (
        f"substr(text, 1, {i_start})",
        f"substr(text, 1 + {i_end} + shift, {j_start} - {i_end})",
        f"substr(text, 1 + {j_end} + more)",
    )
    remainder_expr = (
        f"substr(text, 1 + {i_start}, {i_end} - {i_start} + shift) ||"
        f" substr(text, 1 + {j_start} + shift, {j_end} - {j_start} + more - shift)"
    )
    return edited_segments_df.select(
        *block,
        "whole",
        "text",
        xxhash64(*block, "size", "i", "j", *map(expr, unedited_exprs)).alias(
            "signature"
        ),
        expr(remainder_expr).alias("rest"),
        expr("more = 0 AND shift = 0").alias("own"),
    )


def _find_candidate_pairs(
    index_df: DataFrame, probes_df: DataFrame, block: Sequence[str], split: bool
) -> DataFrame:
    """Join strings on signature, keeping pairs whose remaining segments are within ``MAX_EDITS``.

    With ``split``, the pairs of a skewed signature are distributed across multiple tasks.
    """
    join_keys = ["signature", *block]
    shorter_df = index_df.selectExpr(
        *join_keys, "whole AS shorter", "rest AS shorter_rest"
    )
    longer_df = probes_df.select(*join_keys, "whole", "rest")
    if split:
        pairs_df = fan_out_join(materialize_all(shorter_df, longer_df), join_keys)
    else:
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        pairs_df = shorter_df.hint("merge").join(longer_df, join_keys)
    return (
        pairs_df.filter("shorter < whole OR char_length(shorter) < char_length(whole)")
        .filter(levenshtein("shorter_rest", "rest", MAX_EDITS) >= 0)
        .selectExpr(
            *block,
            "least(shorter, whole) AS text_a",
            "greatest(shorter, whole) AS text_b",
        )
    )
