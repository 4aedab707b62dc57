"""Pseudonymize PII with keyed surrogates that are consistent across the corpus.

A surrogate is a deterministic function of the key, the entity and an attempt number, so tasks agree
on it without a lookup table. Spark checks all surrogates for collisions with each other and with
real entities. Only the few entities that need a retry are then joined back to their documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from touchline.llm.entities import (
    PII_PREFILTER_PATTERN,
    Mention,
    find_mentions,
    format_like,
)
from touchline.llm.frames import store, store_with_metrics
from touchline.llm.surrogates import is_permuted, surrogate
from touchline.llm.texts import split_batches
from touchline.operators.joins import lookup_join
from touchline.operators.sets import union_all

_ENTITY_KEYS = ["kind", "value"]
_SURROGATE_KEYS = ["kind", "surrogate"]
_MENTION_SCHEMA = pa.schema(
    {"doc": pa.int64(), "kind": pa.string(), "value": pa.string()}
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    spans_column: str | None = None,
) -> DataFrame:
    """Replace PII in the text column with surrogates, preserving all rows and columns.

    Replaces email, IPv4 and IPv6 addresses; valid card numbers and IBANs; phone and social security
    numbers; and names that follow a title or begin with a listed given name. An entity gets the
    same surrogate in every document, however it is formatted. Distinct entities of the same kind
    get distinct surrogates and, except for listed given names, no surrogate equals a real entity in
    the corpus. On a collision, the entity with the smaller value keeps the surrogate. If a format's
    value space is exhausted, the surrogate extends beyond that format.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. Duplicate rows
    are preserved, and empty input returns an empty result.

    Args:
        key: Secret key. Anyone who has it can test guesses of the original values.
        spans_column: Column to add or overwrite with the ``kind``, ``start`` and exclusive
            ``end`` of each surrogate, as code point offsets into the new text.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = col(text_column).cast("string")
    rows = docs.select(
        text.alias("text"), xxhash64(text).alias("doc"), struct("*").alias("row")
    )
    mentions = store(
        rows.drop("row").mapInArrow(_list_entities, from_arrow_schema(_MENTION_SCHEMA))
    )
    retried_mentions = lookup_join(
        mentions,
        resolve_collisions(mentions.select(*_ENTITY_KEYS), key),
        _ENTITY_KEYS,
        "inner",
    )
    retries_by_doc = store(
        retried_mentions.groupBy("doc").agg(
            collect_set(struct(*_ENTITY_KEYS, "attempt")).alias("retries")
        )
    )

    def rewrite_texts(texts: pa.Array, retries: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row_index, text, text_mentions in _iter_texts_with_mentions(texts):
            attempts = {
                (r["kind"], r["value"]): r["attempt"]
                for r in retries[row_index].as_py() or ()
            }
            results[row_index] = _replace_mentions(text, text_mentions, key, attempts)
        return pa.array(results, _REWRITE_RESULT_TYPE)

    original_text = col("row")[text_column].cast("string")
    rewritten = arrow_udf(rewrite_texts, from_arrow_type(_REWRITE_RESULT_TYPE))(
        original_text, "retries"
    )
    row = col("row").withField(text_column, coalesce("new.text", original_text))
    if spans_column:
        row = row.withField(spans_column, col("new.spans"))
    joined = lookup_join(rows.drop("text"), retries_by_doc, ["doc"]).withColumn(
        "new", rewritten
    )
    return joined.select(row.alias("row")).select("row.*")


def resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind``, ``value`` and final ``attempt`` of entities whose first surrogate is taken."""

    @arrow_udf("string")
    def generate_surrogates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        inputs = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, *entity) for entity in inputs], pa.string())

    pending = store(entities.distinct().withColumn("attempt", lit(0)))
    reserved = pending.selectExpr("kind", "value AS surrogate")
    retries = []
    while True:
        candidates = store(
            pending.withColumn(
                "surrogate", generate_surrogates(*_ENTITY_KEYS, "attempt")
            )
        )
        # The empty string sorts first, so reserved values take precedence over new candidates.
        reserved_matches = reserved.join(
            candidates, _SURROGATE_KEYS, "left_semi"
        ).withColumn("value", lit(""))
        by_surrogate = reserved_matches.unionByName(candidates.drop("attempt")).groupBy(
            *_SURROGATE_KEYS
        )
        surrogate_stats = by_surrogate.agg(
            F.min("value").alias("winner"), count("*").alias("claims")
        )
        rejected = candidates.join(
            surrogate_stats.where("claims > 1"), _SURROGATE_KEYS
        ).where("value != winner")
        pending, metrics = store_with_metrics(
            rejected.selectExpr(*_ENTITY_KEYS, "attempt + 1 AS attempt"),
            entities=count("*"),
        )
        retries.append(pending)
        if not metrics["entities"]:
            return store(
                union_all(retries)
                .groupBy(*_ENTITY_KEYS)
                .agg(F.max("attempt").alias("attempt"))
            )
        reserved = reserved.union(candidates.select(*_SURROGATE_KEYS))


def _iter_texts_with_mentions(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Mention]]]:
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row_index].as_py()
        if mentions := find_mentions(text):
            yield row_index, text, mentions


def _list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2**23):
        doc_entities = {
            (batch["doc"][row_index].as_py(), kind, value)
            for row_index, _, mentions in _iter_texts_with_mentions(batch["text"])
            for _, _, kind, value in mentions
            if not is_permuted(kind, value)
        }
        yield pa.RecordBatch.from_struct_array(
            pa.array(sorted(doc_entities), pa.struct(_MENTION_SCHEMA))
        )


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, attempts: dict[tuple[str, str], int]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate_value = surrogate(key, kind, value, attempts.get((kind, value), 0))
        replacement = format_like(kind, surrogate_value, like=text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + offset, start + offset + len(replacement)))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
