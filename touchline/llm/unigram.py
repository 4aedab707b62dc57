"""Score documents with a unigram language model, as a baseline for stronger models."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from touchline.llm.arrays import list_sums, factorize
from touchline.llm.blocks import KEYS_PER_SHARD, Block, Blocks, totals_by_key
from touchline.llm.frames import select_id_and_text, store_with_metrics, with_row_hash
from touchline.llm.shards import RequestType
from touchline.llm.texts import TextBuffer
from touchline.scratch import scratch_scope

_REQUEST_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
_WORD_COUNT_REQUEST = RequestType(
    "words", _REQUEST_DTYPE, np.dtype("i8"), totals_by_key, "count", np.add
)
_BYTES_PER_REQUEST = 12
_SUMS_SCHEMA = "id long, row_hash long, train boolean, words long, known long, shares double, logs double"


def unigram_scores(
    docs: DataFrame,
    train: Column,
    smoothing: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Fit a unigram model on the rows where ``train`` is true, and score every input row.

    Tokens are the ASCII-lowercased words followed by one end-of-text token. A token seen c times
    among N training tokens, V of them distinct, has probability
    (c + smoothing) / (N + smoothing * (V + 1)).
    Returns the id, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N), the log10
    ``score``, and a ``row_hash`` that distinguishes different texts with the same id.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Ids may
    be null or duplicated, and every row is counted. Empty input gives an empty result.
    """

    def aggregate_block(block: Block) -> pa.Table:
        vocab = _Vocabulary.of(block)
        train_counts = block.answers(_WORD_COUNT_REQUEST.name, vocab.routes)
        # Each word's 1 / count shares sum to 1 over the training rows, giving the vocabulary size.
        word_stats = (
            np.sign(train_counts),
            1 / np.maximum(train_counts, 1),
            np.log10(train_counts + smoothing),
        )
        row_sums = [
            list_sums(values[vocab.entries], vocab.counts) for values in word_stats
        ]
        columns = [
            *block.rows.select(["id", "row_hash", "train"]).columns,
            vocab.counts,
            *row_sums,
        ]
        return pa.table(
            columns, ["id", "row_hash", "train", "words", "known", "shares", "logs"]
        )

    text_df = select_id_and_text(
        docs, id_column, text_column, train=coalesce(train, lit(False))
    )
    with scratch_scope(docs.sparkSession) as keep:
        blocks = Blocks.of(with_row_hash(text_df), block_bytes)
        num_shards = blocks.text_bytes / _BYTES_PER_REQUEST / KEYS_PER_SHARD
        sums_df, metrics = store_with_metrics(
            blocks.consult(_WORD_COUNT_REQUEST, _build_count_requests, num_shards).map(
                aggregate_block, _SUMS_SCHEMA
            ),
            ends=count_if("train"),
            tokens=F.sum(expr("IF(train, words + 1, 0)")),
            distinct=F.sum(expr("IF(train, shares, 0)")),
        )
        keep(sums_df)
    train_tokens = metrics["tokens"] or 0
    has_end_token = int(metrics["ends"] > 0)
    log_normalizer = math.log10(
        train_tokens + smoothing * (round(metrics["distinct"] or 0) + has_end_token + 1)
    )
    n_tokens = col("words") + 1
    return sums_df.select(
        col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (col("known") + has_end_token).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("logs")
            + math.log10(metrics["ends"] + smoothing)
            - n_tokens * log_normalizer
        ).alias("score"),
        "row_hash",
    )


class _Vocabulary(NamedTuple):
    """A block's distinct words, identified by two independent hashes, and their occurrences."""

    routes: np.ndarray
    keys: np.ndarray
    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Vocabulary":
        text_buffer = TextBuffer(pc.ascii_lower(block.rows["text"]))
        starts, ends, counts = text_buffer.words()
        keys, unique_idx, inverse_idx = factorize(text_buffer.hashes(starts, ends))
        routing_hashes = text_buffer.hashes(
            starts[unique_idx], ends[unique_idx], seed=1
        )
        return cls(routing_hashes, keys, inverse_idx, counts)


def _build_count_requests(block: Block) -> tuple[np.ndarray, np.ndarray]:
    vocab = _Vocabulary.of(block)
    train_mask = np.repeat(
        block.rows["train"].to_numpy(zero_copy_only=False), vocab.counts
    )
    requests = np.empty(len(vocab.keys), _REQUEST_DTYPE)
    requests["key"] = vocab.keys
    requests["count"] = np.bincount(
        vocab.entries[train_mask], minlength=len(vocab.keys)
    )
    return vocab.routes, requests
