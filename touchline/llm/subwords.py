"""Encode texts as token ids using a pretrained byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from touchline.llm.arrays import factorize, sizes_to_offsets, pack_lists, concat_ranges
from touchline.llm.texts import TextBuffer

# BPE merging is quadratic in piece length, so very long words are split into bounded pieces.
_MAX_PIECE_LENGTH = 64
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \n\p{L}\p{N}]+"
_BOUNDED_PRETOKENIZE_REGEX = regex.compile(
    _PRETOKENIZE_PATTERN.replace("+", f"{{1,{_MAX_PIECE_LENGTH}}}")
)
# Cache capacity in subword tokens. An encoder caches the first words it sees and never evicts.
_REMEMBERED = 2**22
# Number of leading hash bits that select a word's cache slot. Words without a slot are re-encoded.
_SLOT_BITS = 22


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Return the tokens of a ``.tiktoken`` rank file, ordered by id. Executors do not need the file.

    Defaults to ``byte_bpe_50k.tiktoken`` in the ``TOKENIZER_DIR`` directory.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = sorted(
        map(bytes.split, file.read_bytes().splitlines()), key=lambda e: int(e[1])
    )
    return [base64.b64decode(token) for token, _ in entries]


class SubwordEncoder:
    """Encodes each word with one leading space and ASCII lowercasing. Other whitespace is dropped."""

    def __init__(self, vocabulary: list[bytes]):
        ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self._bpe = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._opens_word = np.array([token.startswith(b" ") for token in vocabulary])
        self._id_type = np.min_scalar_type(len(vocabulary))
        self._words = np.empty(0, np.uint64)
        self._spellings = pa.array([], pa.large_binary())
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text.

        BPE runs once per distinct word and is skipped for words cached by an earlier call.
        """
        texts = TextBuffer(pc.ascii_lower(column))
        starts, ends, counts = texts.words()
        hashes = texts.hashes(starts, ends)
        word_idx, misses = self._recall(hashes)
        new_hashes, unique_idx, inverse = factorize(hashes[misses])
        word_idx[misses] = inverse + len(self._words)
        new_encodings = self._merge(
            texts.data, starts[misses][unique_idx], ends[misses][unique_idx]
        )
        encodings = pa.concat_arrays([self._spellings, new_encodings])
        self._remember(new_hashes, encodings)

        encoded_words = encodings.take(word_idx)
        text_offsets = self._offsets(encoded_words, sizes_to_offsets(counts))
        return np.frombuffer(
            encoded_words.buffers()[2], self._id_type, text_offsets[-1]
        ), np.diff(text_offsets)

    def _recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray | slice]:
        """Return the cache index of each cached word, and the positions of the cache misses."""
        if not len(self._words):
            return np.empty(len(hashes), self._slots.dtype), slice(None)
        cache_idx = self._slots.take(_hash_slots(hashes))
        return cache_idx, np.flatnonzero(self._words.take(cache_idx) != hashes)

    def _remember(self, new_hashes: np.ndarray, encodings: pa.Array) -> None:
        old_size = len(self._words)
        new_size = np.searchsorted(self._offsets(encodings), _REMEMBERED, "right") - 1
        new_hashes = new_hashes[: new_size - old_size]
        slots = _hash_slots(new_hashes)
        insert_idx = np.flatnonzero(self._slots.take(slots) == 0)[::-1]
        self._slots[slots[insert_idx]] = old_size + insert_idx
        self._words, self._spellings = (
            np.concatenate((self._words, new_hashes)),
            encodings[:new_size],
        )

    def _merge(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Run BPE and return the packed token ids of each word.

        The length-bounded regex is slow, so it is applied only to long words. Its splits are marked
        with newlines, which the pre-tokenizer never includes in a piece.
        """
        sizes = ends - starts + 1
        word_bytes = data[concat_ranges(starts - 1, sizes)]
        offsets = sizes_to_offsets(sizes)
        word_bytes[offsets[:-1]] = ord(" ")
        long_word_idx = np.flatnonzero(sizes > _MAX_PIECE_LENGTH + 1)
        segments = np.split(
            word_bytes,
            offsets[np.column_stack((long_word_idx, long_word_idx + 1)).ravel()],
        )
        parts = [segment.tobytes().decode(errors="replace") for segment in segments]
        parts[1::2] = [
            "\n".join(_BOUNDED_PRETOKENIZE_REGEX.findall(word)) for word in parts[1::2]
        ]
        encoded = self._bpe.encode_ordinary("".join(parts))
        ids = np.fromiter(encoded, self._id_type, len(encoded))
        return pack_lists(
            ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))
        )

    def _offsets(
        self, encodings: pa.Array, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the number of token ids before each of the given word indices."""
        offsets = np.frombuffer(encodings.buffers()[1], np.int64, len(encodings) + 1)
        return offsets[indices] // self._id_type.itemsize


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
