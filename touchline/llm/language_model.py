"""Score documents with a self-attention model trained on the corpus itself.

The corpus is tokenized once. Subword counts over all training documents determine the model's
symbols and initial weights. Training uses iterative parameter mixing: in each round, tasks train
model replicas on disjoint windows and Spark averages their weights (McDonald, Hall and Mann,
"Distributed Training Strategies", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from touchline.llm.adam import FusedAdam, split_into_views
from touchline.llm.arrays import list_sums, mix, pack_lists, concat_ranges, xxhash64
from touchline.llm.attention import Attention
from touchline.llm.frames import (
    select_id_and_text,
    coalesce_small_splits,
    store,
    store_with_fast_compression,
    with_row_hash,
)
from touchline.llm.subwords import SubwordEncoder
from touchline.llm.texts import split_batches

_SPARSE_VECTOR_SCHEMA = "place long, value long"
_SMOOTHING = 0.1
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
# Weights are summed as integer multiples of this step, so their average is order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24
# Bound task memory by limiting the subword bytes windowed at once and the replicas per task.
_WINDOW_CHUNK_BYTES = 2**23
_TASK_COPIES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Model size and training configuration.

    The ``symbols`` most frequent subwords get their own embeddings. The rest share one embedding
    and split its probability in proportion to their counts. Each window predicts ``stride``
    subwords from a context of up to twice that length.

    Every window of every training row is used in one gradient step, which costs several times as
    much as scoring it. Each replica trains on about ``task_windows`` windows in each of the
    ``rounds``.
    """

    vocabulary: list[bytes]
    symbols: int = 1024
    dimensions: int = 16
    stride: int = 16
    task_windows: int = 2**15
    rounds: int = 3

    def scores(
        self,
        docs: DataFrame,
        train: Column,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Train on the rows where ``train`` is true, then score every input row.

        Returns the id, ``n_subwords`` and ``score``, the log10 probability of the lowercased words
        plus the end-of-text token, which counts as a subword. A null or empty text consists of that
        token alone, and long texts are not truncated. Ids may be null or duplicated; ``row_hash``
        distinguishes different texts with the same id. With no training rows, subword probabilities
        are roughly uniform. Empty input returns an empty result.
        """
        rows = select_id_and_text(docs, id_column, text_column, train=train)
        encoded = store_with_fast_compression(
            _encode(coalesce_small_splits(with_row_hash(rows)), self.vocabulary)
        )
        counts = _count_subwords(
            coalesce_small_splits(encoded.filter("train")), len(self.vocabulary)
        )
        alphabet = _Alphabet.of(counts, self.symbols)
        model = Attention.untrained(alphabet.frequencies, self.dimensions, self.stride)

        num_windows = max(1, counts.sum() // self.stride + counts[-1])
        train_texts = coalesce_small_splits(_with_row_seed(encoded.filter("train")))
        num_replicas = math.ceil(num_windows / self.rounds / self.task_windows)
        for round_index in range(self.rounds):
            round_windows = _build_training_windows(
                train_texts, alphabet, model, round_index, self.rounds, num_replicas
            )
            progress = (round_index / self.rounds, (round_index + 1) / self.rounds)
            model = _train_round(round_windows, model, num_replicas, progress)
        return _score(encoded, alphabet, model).withColumnRenamed("id", id_column)


class _Alphabet(NamedTuple):
    """Mapping from subwords to model symbols.

    ``symbols`` and ``log_shares`` are indexed by subword, with end-of-text last, and hold its symbol
    and its log probability within that symbol. ``frequencies`` holds each symbol's smoothed count.
    """

    symbols: np.ndarray
    log_shares: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, size: int) -> "_Alphabet":
        smoothed = counts + _SMOOTHING
        sort_keys = np.append(-smoothed[:-1], -np.inf)
        groups = np.minimum(np.argsort(np.argsort(sort_keys, kind="stable")), size - 1)
        totals = np.bincount(groups, smoothed)
        order = np.argsort(-totals, kind="stable")
        symbols = np.argsort(order)[groups].astype(np.int32)
        return cls(symbols, np.log(smoothed / totals[groups]), totals[order])

    @property
    def end(self) -> int:
        return self.symbols[-1]

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_subwords(batch["subwords"], len(self.symbols) - 1)


def _encode(rows: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Replace ``text`` with ``subwords``, the ids packed in the smallest integer type that fits."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, 2**23):
            encoder = encoder or SubwordEncoder(vocabulary)
            ids, counts = encoder.encode(batch["text"])
            packed = pack_lists(ids, counts).cast(pa.binary())
            yield batch.drop_columns("text").append_column("subwords", packed)

    return rows.mapInArrow(
        encode_batches, "id long, train boolean, row_hash long, subwords binary"
    )


def _unpack_subwords(
    column: pa.Array, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(
        _concat_binary_values(column), np.min_scalar_type(vocabulary_size)
    )
    return ids, pc.binary_length(column).to_numpy().astype(np.int64) // ids.itemsize


def _concat_binary_values(column: pa.Array) -> pa.Buffer:
    """Concatenate the values of a binary column into one buffer."""
    single_list = pa.LargeListArray.from_arrays([0, len(column)], column)
    return pc.binary_join(single_list, pa.scalar(b"", column.type))[0].as_buffer()


def _split_subword_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return split_batches(batches, column="subwords")


def _count_subwords(encoded: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Return the count of each subword, with the number of texts as the last element."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size + 1, np.int64)
        for batch in _split_subword_batches(batches):
            counts += np.bincount(
                _unpack_subwords(batch["subwords"], vocabulary_size)[0],
                None,
                len(counts),
            )
            counts[-1] += len(batch)
        yield _to_sparse_batch(counts)

    return _sum_vectors(
        encoded.select("subwords").mapInArrow(count_partition, _SPARSE_VECTOR_SCHEMA),
        vocabulary_size + 1,
    )


def _with_row_seed(encoded: DataFrame) -> DataFrame:
    """Add a unique ``seed`` per row so that windows of duplicate rows are assigned independently.

    The texts are only shuffled and materialized again if there are duplicate rows to number.
    """
    columns = F.xxhash64("row_hash", "repeat").alias("seed"), "subwords"
    if not encoded.groupBy("row_hash").count().filter("count > 1").count():
        return encoded.withColumn("repeat", lit(1).cast("long")).select(*columns)
    row_counts = encoded.groupBy("row_hash", "subwords").count()
    numbered = row_counts.withColumn("repeat", explode(sequence(lit(1), "count")))
    return store(numbered.select(*columns))


def _build_training_windows(
    texts: DataFrame,
    alphabet: _Alphabet,
    model: Attention,
    round_index: int,
    rounds: int,
    copies: int,
) -> DataFrame:
    """Return one round's training windows, keyed by replica (``copy``).

    Each window belongs to exactly one round. A row packs a replica's windows from a few megabytes
    of text into ``lessons``, because Spark's per-row overhead far exceeds the cost of a window's
    few dozen bytes.
    """
    window_dtype = _training_window_dtype(model)
    symbols = alphabet.symbols.astype(window_dtype["symbols"].base)

    def extract_windows(batch: pa.RecordBatch) -> np.ndarray:
        ids, counts = alphabet.read(batch)
        sliding_windows, starts, target_counts, window_counts = model.tiling(
            symbols.take(ids), counts, alphabet.end
        )
        window_hashes = mix(concat_ranges(batch["seed"].to_numpy(), window_counts))
        selected = np.flatnonzero(window_hashes % rounds == round_index)
        windows = np.empty(len(selected), window_dtype)
        windows["ticket"], windows["used"] = (
            mix(window_hashes[selected]).view(np.int64),
            target_counts[selected],
        )
        windows["symbols"] = sliding_windows[starts[selected]]
        return windows

    def assign_to_replicas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _WINDOW_CHUNK_BYTES, "subwords"):
            windows = np.frombuffer(
                b"".join(map(extract_windows, _split_subword_batches([batch]))),
                window_dtype,
            )
            replica_ids = xxhash64(windows["ticket"]) % copies
            order = np.argsort(
                replica_ids.astype(np.min_scalar_type(copies)), kind="stable"
            )
            unique_replica_ids, sizes = np.unique(replica_ids, return_counts=True)
            packed = pack_lists(windows.take(order), sizes)
            yield pa.record_batch(
                [unique_replica_ids, packed.cast(pa.binary())], ["copy", "lessons"]
            )

    return texts.mapInArrow(assign_to_replicas, "copy long, lessons binary")


def _training_window_dtype(model: Attention) -> np.dtype:
    """Return a window's dtype: shuffle key (``ticket``), target count (``used``) and symbols."""
    symbol_dtype = np.min_scalar_type(len(model.weights["embedding"]))
    count_dtype = np.min_scalar_type(model.stride)
    return np.dtype(
        [
            ("ticket", "i8"),
            ("used", count_dtype),
            ("symbols", symbol_dtype, 2 * model.stride + 1),
        ]
    )


def _train_round(
    lessons: DataFrame, model: Attention, copies: int, progress: tuple[float, float]
) -> Attention:
    """Train model replicas on disjoint windows and average their weights.

    The learning rate decays linearly with ``progress``. When replicas outnumber cores, each task
    trains several sequentially and emits only the sum of their weights.
    """

    def train_replica(packed: pa.ChunkedArray) -> np.ndarray:
        examples = np.frombuffer(
            _concat_binary_values(packed.combine_chunks()),
            _training_window_dtype(model),
        )
        examples = examples.take(np.argsort(examples["ticket"]))
        windows = examples["symbols"]
        target_counts = examples["used"].astype(np.int64)
        replica = _with_weights(model, _flatten_weights(model))
        optimizer = FusedAdam(replica.weights)
        batch_starts = range(0, len(windows), _BATCH_WINDOWS)
        learning_rates = _LEARNING_RATE * (
            1 - np.linspace(*progress, len(batch_starts), endpoint=False)
        )
        for start, batch, learning_rate in zip(
            batch_starts, replica.batches(windows, _BATCH_WINDOWS), learning_rates
        ):
            optimizer.step(
                replica.gradient(batch, target_counts[start : start + _BATCH_WINDOWS]),
                float(learning_rate),
            )
        return np.append(
            np.rint(_flatten_weights(replica) / _WEIGHT_QUANTIZATION_STEP).astype(
                np.int64
            ),
            1,
        )

    def train_task_replicas(rows: pa.Table) -> pa.Table:
        replica_ids = rows["copy"].to_numpy()
        replica_weights = (
            train_replica(rows["lessons"].filter(replica_ids == replica_id))
            for replica_id in np.unique(replica_ids)
        )
        return pa.table(_to_sparse_batch(sum(replica_weights)))

    num_cores = lessons.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(copies, num_cores * math.ceil(copies / (num_cores * _TASK_COPIES)))
    with_task_id = lessons.withColumn("task", (col("copy") % num_tasks).cast("int"))
    by_task = with_task_id.repartitionById(num_tasks, "task").groupBy("task")
    sums = _sum_vectors(
        by_task.applyInArrow(train_task_replicas, _SPARSE_VECTOR_SCHEMA),
        len(_flatten_weights(model)) + 1,
    )
    return (
        _with_weights(model, sums[:-1] / sums[-1] * _WEIGHT_QUANTIZATION_STEP)
        if sums[-1]
        else model
    )


def _score(encoded: DataFrame, alphabet: _Alphabet, model: Attention) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_subword_batches(batches):
            ids, counts = alphabet.read(batch)
            log_probs = model.log_probabilities(
                alphabet.symbols.take(ids), counts, alphabet.end
            )
            log_probs += list_sums(alphabet.log_shares.take(ids), counts)
            columns = [
                batch["id"],
                counts + 1,
                log_probs / math.log(10),
                batch["row_hash"],
            ]
            yield pa.record_batch(columns, ["id", "n_subwords", "score", "row_hash"])

    schema = "id long, n_subwords long, score double, row_hash long"
    return encoded.select("id", "row_hash", "subwords").mapInArrow(
        score_batches, schema
    )


def _flatten_weights(model: Attention) -> np.ndarray:
    return np.concatenate([values.ravel() for values in model.weights.values()])


def _with_weights(model: Attention, flat_weights: np.ndarray) -> Attention:
    return Attention(
        split_into_views(flat_weights.astype(np.float32), model.weights), model.stride
    )


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch([indices, vector[indices]], ["place", "value"])


def _sum_vectors(entries: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' sparse vectors on the cluster and collect the result as a dense vector."""
    sums = store(entries.groupBy("place").agg(F.sum("value").alias("value"))).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
