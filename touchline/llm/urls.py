"""Match URLs against an arbitrarily large list of allow and block rules.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These
are joined to the rules on the first four bytes of their SHA-256 digests, a key set small enough to
broadcast even for a very long list. The few candidates are then verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    from_json,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from touchline.llm.frames import store, store_with_metrics
from touchline.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per input row: the id, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``.

    A rule matches its host and all subdomains if the URL path starts with the rule's path. The
    longest rule takes precedence; ties prefer block rules, then the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Regardless of its length, a URL
    expands to at most one expression per rule shape (host label count and path length). Empty
    ``pages`` gives an empty result.

    Args:
        rules: Rows of ``host``, ``path`` and ``verdict``. A null path is treated as empty and
            matches every path. Duplicate rules count once, and rules without a host or a verdict
            are ignored.
    """
    rules_df, shapes = _prepare_rules(rules)
    url = coalesce(col(url_column).cast("string"), lit(""))
    parsed_df = pages.select(
        col(id_column).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    prefixes_df = store(rules_df.select("prefix").distinct())
    candidates_df = lookup_join(
        _expand_url_expressions(parsed_df, shapes), prefixes_df, ["prefix"], "left_semi"
    )
    best_matches_df = (
        lookup_join(
            candidates_df,
            rules_df.select("prefix", "digest", "claim"),
            ["prefix", "digest"],
            "inner",
        )
        .groupBy("host", "path")
        .agg(F.max("claim").alias("claim"))
    )
    return lookup_join(parsed_df, best_matches_df, ["host", "path"]).select(
        col("id").alias(id_column),
        "host",
        "path",
        "claim.rule",
        coalesce("claim.verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, list[list[int]]]:
    """Materialize the hashed rules and list their distinct [host labels, path length] shapes."""
    cleaned_df = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule).alias("length"),
        (col("verdict") == BLOCK).alias("blocks"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    shape = array(size(split("host", r"\.")), length("path"))
    hashed_df = _with_digest(cleaned_df, col("host"), col("path"))
    rules_df, metrics = store_with_metrics(
        hashed_df.select(
            "prefix", "digest", precedence.alias("claim"), shape.alias("shape")
        ),
        shapes=collect_set(concat_ws(" ", "shape")),
        unknown=F.max(
            when(~col("claim.verdict").isin(ALLOW, BLOCK), col("claim.verdict"))
        ),
    )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"a verdict must be {ALLOW} or {BLOCK}, not {metrics['unknown']!r}"
        )
    return rules_df, sorted(
        [int(number) for number in shape.split()] for shape in metrics["shapes"]
    )


def _expand_url_expressions(parsed_df: DataFrame, shapes: list[list[int]]) -> DataFrame:
    shapes_array = from_json(lit(str(shapes)), "array<array<int>>")
    exploded_df = parsed_df.select("host", "path", explode(shapes_array).alias("shape"))
    host_suffix = expr("substring_index(host, '.', -shape[0])")
    path_prefix = expr("left(path, shape[1])")
    return _with_digest(
        exploded_df.filter("length(path) >= shape[1]"), host_suffix, path_prefix
    ).drop("shape")


def _with_digest(df: DataFrame, host: Column, path: Column) -> DataFrame:
    # "#" is a safe delimiter because it never appears in a host or path.
    digest = unhex(sha2(concat(host, lit("#"), path), 256))
    prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    return df.withColumn("digest", digest).withColumn("prefix", prefix)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
