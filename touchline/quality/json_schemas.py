"""Schema inference and schema drift detection for the provider's JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    create_map,
    inline,
    lit,
    try_element_at,
)

from touchline.functions import json_shapes
from touchline.sources.landing import read_lines
from touchline.sources.schemas import FEEDS

# Spark type for each bitmask of JSON types. Any other mask is mixed and falls back to string.
_TYPE_NAMES = {
    0: "string",
    json_shapes.STRING: "string",
    json_shapes.STRUCT: "struct",
    json_shapes.ARRAY: "array",
    json_shapes.BOOLEAN: "boolean",
    json_shapes.BIGINT: "bigint",
    json_shapes.DOUBLE: "double",
    json_shapes.BIGINT | json_shapes.DOUBLE: "double",
}


def feed_schema_inference(spark: SparkSession, input_root: str) -> DataFrame:
    """Infer each feed's type at every JSON path from all lines, and count the lines with the path.

    Unlike Spark's schema inference, this flags mixed-type paths and still infers their children.
    """
    type_name_map = create_map(
        *(lit(item) for pair in _TYPE_NAMES.items() for item in pair)
    )
    inferred_type = try_element_at(type_name_map, bit_or("kinds"))
    return (
        read_lines(spark, input_root)
        .select("feed", inline(json_shapes.path_kinds("body")))
        .groupBy("feed", "path")
        .agg(
            coalesce(inferred_type, lit("string")).alias("data_type"),
            inferred_type.isNull().alias("mixed"),
            count("*").alias("line_count"),
        )
    )


def feed_schema_drift(spark: SparkSession, input_root: str) -> DataFrame:
    """Report per load which JSON fields are ``added``, ``retyped`` or ``missing``."""
    declared_schemas = {feed.name: feed.payload for feed in FEEDS}
    drift_findings = json_shapes.departures("body", "feed", declared_schemas)
    return (
        read_lines(spark, input_root)
        .filter(col("feed").isin(*declared_schemas))
        .select("feed", "load_ts", "line_id", inline(drift_findings))
        .groupBy("feed", "load_ts", "path", "finding")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
