"""A convolutional text classifier over hashed word embeddings.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters
of several widths are convolved over the word embeddings, max-pooled and fed to a logistic layer.

Max pooling propagates the gradient to only one window per filter, so with random initialization
the few discriminative words in a long text are rarely found. The embeddings are therefore
initialized from each word's association with the label, and then all weights are trained jointly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.adam import Adam, Weights
from touchline.llm.arrays import (
    distinct,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mark_run_starts,
)
from touchline.llm.texts import TextBuffer, text_chunk_slices

# Each word has two views: the full word and a prefix, which inflected forms share. Each view sums
# several embedding rows, so a single hash collision cannot mimic a discriminative word.
_VIEWS, _STEM_BYTES = 2, 5
_ROWS_PER_VIEW, _ROW_BITS = 3, 20

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Repeats within a text count towards a word's log odds, but are capped so no one text dominates.
_MAX_OCCURRENCES = 4
_BATCH_TEXTS, _MIN_STEPS = 32, 300
_RATE, _TABLE_RATE = 0.02, 0.05


class _Words(NamedTuple):
    """Word hashes of concatenated texts, indexed by view and word, and each text's word count."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "_Words":
        hashes = [np.zeros((_VIEWS, 0), np.uint64)]
        counts = [np.zeros(0, np.int64)]
        for chunk in text_chunk_slices(column):
            texts = TextBuffer(pc.utf8_lower(column[chunk]))
            starts, ends, word_counts = texts.runs(_IS_WORD_BYTE.take(texts.data))
            stem_ends = np.minimum(ends, starts + _STEM_BYTES)
            hashes.append(
                [texts.hashes(starts, ends), texts.hashes(starts, stem_ends, seed=1)]
            )
            counts.append(word_counts)
        return cls(np.concatenate(hashes, axis=1), np.concatenate(counts))


class ConvNet:
    """Binary classifier that predicts P(label = 1) for every text, even a null or empty one."""

    def __init__(
        self,
        widths: tuple[int, ...] = (1, 2, 3),
        filters: int = 8,
        embedding_dim: int = 8,
    ):
        self.widths, self.filters = widths, filters
        self.table = np.zeros((2**_ROW_BITS, embedding_dim), np.float32)
        rng = np.random.default_rng(0)
        weights = {
            f"width_{width}": rng.normal(0, 0.1, (width, filters, embedding_dim))
            for width in widths
        }
        for kernel in weights.values():
            kernel[0, :, 0] += 0.3
        pooled_dim = filters * len(widths)
        weights |= {
            "shift": np.zeros(pooled_dim),
            "output": np.full(pooled_dim, 0.1),
            "bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def __getstate__(self) -> dict:
        nonzero_indices = np.flatnonzero(self.table.any(axis=1))
        return {**vars(self), "table": (nonzero_indices, self.table[nonzero_indices])}

    def __setstate__(self, state: dict) -> None:
        nonzero_indices, rows = state["table"]
        vars(self).update(
            state, table=np.zeros((2**_ROW_BITS, rows.shape[1]), rows.dtype)
        )
        self.table[nonzero_indices] = rows

    def scores(self, column: pa.Array) -> np.ndarray:
        logits = np.empty(len(column))
        for chunk in text_chunk_slices(column, 2**17):
            embeddings, bounds, _ = self._embed(_Words.of(column[chunk]))
            pooled = np.maximum.reduceat(
                self._convolve(embeddings), bounds[:-1], axis=1
            )
            logits[chunk], _ = self._classify(pooled.T)
        return _sigmoid(logits)

    def fit(self, column: pa.Array, labels: np.ndarray, epochs: int = 2) -> "ConvNet":
        """Train on texts with boolean labels. With no examples, every score is just below 0.5."""
        prior = (int(labels.sum()) + 0.49) / (len(labels) + 1)
        self.weights["bias"][:] = np.log(prior / (1 - prior))
        if not len(labels):
            return self
        words = _Words.of(column)
        loo_corrections = [
            self._seed(view, words, labels, prior) for view in range(_VIEWS)
        ]
        offsets = sizes_to_offsets(words.counts)
        optimizer = Adam(self.weights)
        rng = np.random.default_rng(1)
        steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH_TEXTS)
        for step in range(steps):
            batch = rng.integers(len(labels), size=_BATCH_TEXTS)
            token_indices = concat_ranges(offsets[batch], words.counts[batch])
            embeddings, bounds, positions = self._embed(
                _Words(words.hashes[:, token_indices], words.counts[batch])
            )
            for view, correction in enumerate(loo_corrections):
                embeddings[positions, view] -= correction[token_indices]
            gradients, grad_embeddings = self._gradients(
                embeddings, bounds, labels[batch]
            )
            optimizer.step(gradients, _RATE * (1 - step / steps))
            active_tokens = np.flatnonzero(grad_embeddings[positions, 0])
            for rows in _hash_table_indices(
                words.hashes[:, token_indices[active_tokens]]
            ):
                np.subtract.at(
                    self.table,
                    rows,
                    _TABLE_RATE * grad_embeddings[positions[active_tokens]],
                )
        return self

    def _seed(
        self, view: int, words: _Words, labels: np.ndarray, prior: float
    ) -> np.ndarray:
        """Initialize one embedding dimension with word log odds; return leave-one-out corrections.

        A token's correction is the part of its log odds contributed by its own text. Training
        subtracts it to avoid target leakage, so training texts look like unseen ones to the filters.
        """
        vocab, word_ids = distinct(words.hashes[view])[::2]
        # Near-duplicates repeat the same bigrams, so count a word once per distinct preceding word.
        bigrams = np.sort(
            (word_ids << 32 | np.roll(word_ids, 1))[np.repeat(labels, words.counts)]
        )
        context_counts = np.bincount(
            bigrams[mark_run_starts(bigrams)] >> 32, minlength=len(vocab)
        )
        word_ids *= len(labels)
        word_ids += parent_indices(words.counts)
        # From here on there is one entry per (word, text) pair, and ``token_to_pair`` maps each
        # token to its entry.
        word_ids, token_to_pair = distinct(word_ids)[::2]
        word_ids, is_positive = word_ids // len(labels), labels[word_ids % len(labels)]
        occurrences = np.minimum(np.bincount(token_to_pair), _MAX_OCCURRENCES).astype(
            np.float32
        )
        counts_by_label = occurrences * is_positive, occurrences * ~is_positive
        positive, negative = (
            np.bincount(word_ids, counts, len(vocab)) for counts in counts_by_label
        )
        positive = np.minimum(positive, context_counts)

        log_odds = _wilson_log_odds(positive, negative, prior)
        is_predictive = log_odds > 0
        for rows in _hash_table_indices(vocab[None, is_predictive]):
            np.add.at(
                self.table[:, view], rows, log_odds[is_predictive] / _ROWS_PER_VIEW
            )
        loo_counts = (
            np.maximum(total.astype(np.float32)[word_ids] - counts, 0)
            for total, counts in zip((positive, negative), counts_by_label)
        )
        return (log_odds[word_ids] - _wilson_log_odds(*loo_counts, prior))[
            token_to_pair
        ]

    def _embed(self, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return embeddings zero-padded around each text, the text bounds and word positions."""
        padding = max(self.widths)
        bounds = sizes_to_offsets(words.counts + padding)
        positions = concat_ranges(bounds[:-1] + padding, words.counts)
        embeddings = np.zeros(
            (bounds[-1] + padding, self.table.shape[1]), self.table.dtype
        )
        embeddings[positions] = sum(
            self.table.take(rows, axis=0) for rows in _hash_table_indices(words.hashes)
        )
        return embeddings, bounds, positions

    def _convolve(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each filter's output for the window starting at each position."""
        num_windows = len(embeddings) - max(self.widths)
        feature_maps = np.zeros(
            (len(self.widths), self.filters, num_windows), embeddings.dtype
        )
        for width, feature_map in zip(self.widths, feature_maps):
            for offset, kernel in enumerate(self.weights[f"width_{width}"]):
                feature_map += kernel @ embeddings[offset : offset + num_windows].T
        return feature_maps.reshape(-1, num_windows)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["shift"], 0)
        return hidden @ self.weights["output"] + self.weights["bias"], hidden

    def _gradients(
        self, embeddings: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights and embeddings."""
        feature_maps = self._convolve(embeddings)
        max_positions = np.array(
            [
                a + feature_maps[:, a:b].argmax(axis=1)
                for a, b in zip(bounds, bounds[1:])
            ]
        )
        logits, hidden = self._classify(
            feature_maps[np.arange(len(feature_maps)), max_positions]
        )
        grad_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(
            embeddings.dtype
        )
        grad_pooled = grad_logits[:, None] * self.weights["output"] * (hidden > 0)
        gradients = {
            "bias": grad_logits.sum(),
            "output": grad_logits @ hidden,
            "shift": grad_pooled.sum(axis=0),
        }
        grad_embeddings = np.zeros_like(embeddings)
        for i, width in enumerate(self.widths):
            name = f"width_{width}"
            filter_slice = slice(i * self.filters, (i + 1) * self.filters)
            positions = max_positions[:, None, filter_slice] + np.arange(width)[:, None]
            grad_windows = grad_pooled[:, None, filter_slice, None]
            gradients[name] = (grad_windows * embeddings[positions]).sum(axis=0)
            np.add.at(grad_embeddings, positions, grad_windows * self.weights[name])
        return gradients, grad_embeddings


def _hash_table_indices(hashes: np.ndarray) -> list[np.ndarray]:
    shifts = range(0, _ROWS_PER_VIEW * _ROW_BITS, _ROW_BITS)
    return [
        (view.view(np.int64) >> shift) & (2**_ROW_BITS - 1)
        for view in hashes
        for shift in shifts
    ]


def _wilson_log_odds(
    positive: np.ndarray, negative: np.ndarray, prior: float
) -> np.ndarray:
    """Return the log odds ratio of the Wilson lower bound (z = 3) to the prior, floored at 0."""
    total = positive + negative
    margin = 3 * np.sqrt(positive * negative / np.maximum(total, 1) + 9 / 4)
    lower_bound = np.maximum((positive + 9 / 2 - margin) / (total + 9), prior)
    return (
        np.log(lower_bound / prior) - np.log((1 - lower_bound) / (1 - prior))
    ).astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
