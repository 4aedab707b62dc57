"""Tokenization and features for a conditional random field (CRF) that tags secrets in files."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import list_sums, sizes_to_offsets, concat_ranges
from touchline.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf
from touchline.llm.texts import TextBuffer

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _NON_ASCII, _JOINER, _MARK = (
    2**bit for bit in range(7)
)
_WORD_MASK = _LOWER | _UPPER | _DIGIT | _NON_ASCII


def _byte_class(character: str) -> int:
    if not character.isascii():
        return _NON_ASCII
    if character.isalpha():
        return (_LOWER if character.islower() else _UPPER) | _BEYOND_HEX * (
            character.lower() > "f"
        )
    if character.isdigit():
        return _DIGIT
    return 0 if character.isspace() else _JOINER if character in "+/_.-" else _MARK


_BYTE_CLASSES = np.array([_byte_class(chr(byte)) for byte in range(256)], np.uint8)
_LENGTH_BINS = np.searchsorted([1, 3, 7, 11, 15, 19, 31], np.arange(33)).astype(
    np.int32
)
_FREQUENCY_BIN_EDGES = (0.001, 0.01, 0.05, 0.2)
_NUM_BINS = 8
_NUM_SHAPES = 2 * _MARK * _NUM_BINS
_WORD_HASH_BUCKETS = 2**14
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1)
_SNIPPET_TOKENS = 24


class _Tokens:
    """A tokenized batch of files. A token is an alphanumeric run or one other non-space character.

    A *chunk* is a run of contiguous tokens containing only letters, digits and ``+/_.-``.
    """

    def __init__(self, column: pa.Array, file_types: np.ndarray):
        self.texts = TextBuffer(column)
        self.file_types = file_types
        classes = _BYTE_CLASSES.take(self.texts.data)
        is_word = classes & _WORD_MASK > 0
        continues_word = np.concatenate(([False], is_word[1:] & is_word[:-1], [False]))
        self.starts, self.ends, self.counts = self.texts.spans(
            np.flatnonzero((classes > 0) & ~continues_word[:-1]),
            np.flatnonzero((classes > 0) & ~continues_word[1:]) + 1,
        )
        self.hashes = TextBuffer(pc.ascii_lower(column)).hashes(self.starts, self.ends)
        self.classes = np.bitwise_or.reduceat(classes, self.starts)
        # Random keys often switch from lowercase to uppercase or digits, whereas words rarely do.
        cases = classes & (_LOWER | _UPPER | _DIGIT)
        self.turns = np.flatnonzero((cases[1:] > cases[:-1]) & (cases[:-1] > 0))
        self.places = concat_ranges(0, self.counts)

    def features(
        self, slot_hashes: np.ndarray, slot_words: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return feature ids indexed by template and token, and the size of the feature space."""
        slots = (self.hashes & (_WORD_HASH_BUCKETS - 1)).view(np.int64)
        word_ids = slot_words[slots] * (slot_hashes[slots] == self.hashes)
        vocab_size = int(slot_words.max()) + 1
        templates = [*self._shapes(), *self._file_traits()]
        remaining = np.repeat(self.counts, self.counts) - self.places
        for offset in _CONTEXT_OFFSETS:
            in_file = self.places >= -offset if offset < 0 else remaining > offset
            templates.append((np.roll(word_ids, -offset) * in_file, vocab_size))
        template_offsets = sizes_to_offsets([size for _, size in templates])
        features = np.array([values for values, _ in templates], np.int64)
        features += template_offsets[:-1, None]
        return features, template_offsets[-1]

    def _shapes(self) -> list[tuple[np.ndarray, int]]:
        is_adjacent = self.starts == np.roll(self.ends, 1)
        is_punctuation = self.classes == _MARK
        is_chunk_start = ~is_adjacent | is_punctuation | np.roll(is_punctuation, 1)
        chunk_starts = np.flatnonzero(is_chunk_start)
        token_counts = np.diff(chunk_starts, append=len(is_chunk_start))
        byte_lengths = (
            self.ends[chunk_starts + token_counts - 1] - self.starts[chunk_starts]
        )
        chunk_shapes = _token_shape(
            np.bitwise_or.reduceat(self.classes, chunk_starts), byte_lengths
        )
        transition_chunks = (
            np.searchsorted(self.starts[chunk_starts], self.turns, "right") - 1
        )
        num_transitions = np.minimum(
            np.bincount(transition_chunks, minlength=len(chunk_starts)), _NUM_BINS - 1
        )
        boundary_flags = (
            is_chunk_start
            + 2 * np.roll(is_chunk_start, -1)
            + 4 * is_adjacent
            + 8 * np.roll(is_adjacent, -1)
        )
        return [
            (_token_shape(self.classes, self.ends - self.starts), _NUM_SHAPES),
            (np.repeat(chunk_shapes, token_counts), _NUM_SHAPES),
            (
                np.repeat(
                    num_transitions * _NUM_BINS + chunk_shapes % _NUM_BINS, token_counts
                ),
                _NUM_BINS**2,
            ),
            (boundary_flags + 16 * (self.classes // _JOINER), 16 * 3),
        ]

    def _file_traits(self) -> list[tuple[np.ndarray, int]]:
        """Return each file's type and its digit and punctuation token ratios, which identify code."""
        file_features = [(self.file_types % 256, 256)]
        for bit in (_DIGIT, _MARK):
            num_matches = list_sums(
                (self.classes & bit > 0).astype(np.int32), self.counts
            )
            file_features.append(
                (
                    np.searchsorted(
                        _FREQUENCY_BIN_EDGES, num_matches / np.maximum(self.counts, 1)
                    ),
                    _NUM_BINS,
                )
            )
        return [
            (np.repeat(values, self.counts), size) for values, size in file_features
        ]


def _token_shape(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return classes.astype(np.int32) * _NUM_BINS + _LENGTH_BINS.take(
        lengths, mode="clip"
    )


class Example(NamedTuple):
    """A training file, with its file type id and the code point ranges of its secrets."""

    text: str
    file_type: int
    secrets: Sequence[tuple[int, int]]


class SecretTagger(NamedTuple):
    """A trained CRF and a hash table of the frequent words in its training data."""

    crf: Crf
    slot_hashes: np.ndarray
    slot_words: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SecretTagger":
        """Train on examples, which must contain at least one secret in total.

        Training uses a snippet around every secret, the same number sampled around long or numeric
        tokens, and twice that number sampled uniformly.
        """
        texts, file_types, _ = zip(*examples)
        tokens = _Tokens(pa.array(texts, pa.string()), np.array(file_types))
        tags = np.full(len(tokens.starts), OUTSIDE)
        for text_start, (text, _, secrets) in zip(tokens.texts.starts, examples):
            for span in sorted(secrets, reverse=True):
                byte_bounds = [
                    text_start + len(text[:char_offset].encode())
                    for char_offset in span
                ]
                start, end = np.searchsorted(tokens.starts, byte_bounds)
                tags[start:end] = INSIDE
                tags[start : min(start + 1, end)] = BEGIN

        word_hashes, counts = np.unique(tokens.hashes, return_counts=True)
        frequent_hashes = word_hashes[np.argsort(counts, kind="stable")][
            np.sort(counts) >= 5
        ]
        slot_hashes = np.zeros(_WORD_HASH_BUCKETS, np.uint64)
        slot_hashes[frequent_hashes & (_WORD_HASH_BUCKETS - 1)] = frequent_hashes
        slot_words = (np.cumsum(slot_hashes > 0) * (slot_hashes > 0)).astype(np.int32)

        rng = np.random.default_rng(0)
        secret_starts = np.flatnonzero(tags == BEGIN)
        is_candidate = (tokens.classes & _DIGIT > 0) | (
            tokens.ends - tokens.starts > 15
        )
        is_candidate[secret_starts] = True
        anchors = [
            secret_starts,
            rng.choice(np.flatnonzero(is_candidate), len(secret_starts)),
        ]
        anchors.append(rng.integers(len(tags), size=2 * len(secret_starts)))
        window_offsets = np.arange(_SNIPPET_TOKENS) - _SNIPPET_TOKENS // 3
        snippets = (np.concatenate(anchors)[:, None] + window_offsets) % len(tags)
        snippets = snippets[tags[snippets[:, 0]] != INSIDE]
        features, num_features = tokens.features(slot_hashes, slot_words)
        return cls(
            Crf.fit(features[:, snippets], tags[snippets], num_features),
            slot_hashes,
            slot_words,
        )

    def spans(
        self, column: pa.Array, file_types: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each secret, as end-exclusive code point offsets."""
        tokens = _Tokens(column, file_types)
        features, _ = tokens.features(self.slot_hashes, self.slot_words)
        tags = self.crf.decode(self.crf.scores(features), tokens.places == 0)
        tagged_idx = np.flatnonzero(tags != OUTSIDE)
        if not len(tagged_idx):
            return []
        prev_is_tagged = (tokens.places[tagged_idx] > 0) & (
            tags[tagged_idx - 1] != OUTSIDE
        )
        is_span_start = (tags[tagged_idx] == BEGIN) | ~prev_is_tagged
        starts, ends = (
            tokens.starts[tagged_idx[is_span_start]],
            tokens.ends[tagged_idx[np.roll(is_span_start, -1)]],
        )
        rows = tokens.texts.rows_at(starts)
        continuation_bytes = np.flatnonzero(tokens.texts.data >> 6 == 0b10)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (tokens.texts.starts[rows], starts, ends)
        )
        return list(
            zip(
                rows.tolist(),
                (starts - text_starts).tolist(),
                (ends - text_starts).tolist(),
            )
        )
