"""Pack batches of texts into one byte array for vectorized tokenization and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import GOLDEN_RATIO_64, list_sums, mix, concat_ranges

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOAD_BYTES = 8
_LOAD_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LOAD_BYTES + 1)], np.uint64
)
_SPANS_PER_CHUNK = 2**15


class Spans(NamedTuple):
    """Ordered byte ranges in a batch, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBuffer:
    """Concatenated UTF-8 texts, each followed by a line feed. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            filled, empty, line_feed
        ).buffers()
        self.offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1
        self._padded = np.pad(
            np.frombuffer(data, np.uint8, self.offsets[-1]), (0, _LOAD_BYTES)
        )
        self.data = self._padded[:-_LOAD_BYTES]

    def loads(self, dtype: str) -> np.ndarray:
        """Return a strided view of the integer starting at each byte offset."""
        return np.ndarray(len(self.data), dtype, self._padded, strides=(1,))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.offsets)))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. It must exclude line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self.spans(edges[0::2].copy(), edges[1::2].copy())

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each range."""
        hashes = np.empty(len(starts), np.uint64)
        for chunk_start in range(0, len(starts), _SPANS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _SPANS_PER_CHUNK)
            hashes[chunk] = self._hashes(
                starts[chunk], ends[chunk] - starts[chunk], seed << 32
            )
        return hashes

    def _hashes(self, starts: np.ndarray, sizes: np.ndarray, salt: int) -> np.ndarray:
        uint64_view = self.loads("<u8")

        def hash_segments(
            offsets: np.ndarray, remaining: np.ndarray, indices: np.ndarray
        ) -> np.ndarray:
            content = (
                uint64_view[offsets] & _LOAD_MASKS[np.minimum(remaining, _LOAD_BYTES)]
            )
            return mix(content ^ mix(indices + salt))

        sums = (
            hash_segments(starts, sizes, np.zeros(1, np.int64))
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(sizes > _LOAD_BYTES)
        extra_segments = (sizes[long_spans] - 1) // _LOAD_BYTES
        span_idx = np.repeat(long_spans, extra_segments)
        segment_idx = concat_ranges(1, extra_segments)
        byte_offsets = segment_idx * _LOAD_BYTES
        segment_hashes = hash_segments(
            starts[span_idx] + byte_offsets, sizes[span_idx] - byte_offsets, segment_idx
        )
        sums[long_spans] += list_sums(segment_hashes, extra_segments)
        return mix(sums)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield evenly sized row slices, each exceeding ``limit`` by at most its last row."""
    ends = np.cumsum(sizes + 1, dtype=np.int64)
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // limit) + 1)[1:-1]
        boundaries = sorted(
            {0, len(ends), *(np.searchsorted(ends, target_offsets) + 1).tolist()}
        )
        yield from map(slice, boundaries, boundaries[1:])


def text_chunk_slices(texts: pa.Array, limit: int = 2**19) -> Iterator[slice]:
    """Slice a text column into chunks of about ``limit`` bytes without splitting any text."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 2**19, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a column to bound a task's working memory."""
    for batch in batches:
        for chunk in text_chunk_slices(batch[column], limit):
            yield batch[chunk]
