"""A small causal self-attention model with backpropagation, implemented in NumPy.

The model is one Transformer block (Vaswani et al., "Attention Is All You Need", 2017) with a single
head and a learned relative position bias. With one head, the key projection can be merged into the
query projection.

Symbol IDs are assigned by descending frequency. The output layer is a class-based hierarchical
softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): a symbol's class is the
integer square root of its ID, and the model predicts the class and then the symbol within it. This
gives an exact distribution for a few dozen dot products per token.

Arrays have one column per prediction, because NumPy is much faster on a few long rows than on many
short ones. A row of ones folds the bias addition into the matrix multiplication. The biases are
stored in the first column of the ``class`` and ``symbol`` weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.adam import Weights
from touchline.llm.arrays import list_sums, sizes_to_offsets, concat_ranges

# Roughly the number of windows that fit in the CPU cache. A power of two would cause cache
# conflicts between rows.
_WINDOWS_TO_PREDICT = 113
# Number of windows sorted by class together, and maximum predictions of one class per matmul.
_WINDOWS_TO_SORT = 16 * _WINDOWS_TO_PREDICT
_PREDICTIONS_AT_ONCE = 2000
# Number of gradient steps whose indices are precomputed together.
_STEPS_PER_CHUNK = 16
# Logits are clipped to this bound so that the softmax does not need to subtract the maximum.
_SCORE_BOUND = 40.0
# exp2 is faster than exp, so one factor of each logit is scaled by this to convert it to base 2.
_BITS_PER_NAT = 1 / math.log(2)


class Batch(NamedTuple):
    """Inputs and precomputed indices for one gradient step, derived from the symbols alone.

    ``class_cells`` and ``symbol_cells`` are the flat indices of each target class and symbol in the
    exponentiated logits. ``seats`` maps each prediction to its slot in ``_SymbolSoftmax``, and
    ``seated`` is the inverse mapping. ``widths`` is the number of slots per class in each bucket.
    """

    inputs: np.ndarray
    class_cells: np.ndarray
    symbol_cells: np.ndarray
    seats: np.ndarray
    seated: np.ndarray
    widths: list[int]
    symbol_odds: int


@dataclass
class Attention:
    """Predicts the next symbol at each position in the second half of a ``2 * stride`` window."""

    weights: Weights
    stride: int

    def __post_init__(self) -> None:
        embedding = self.weights["embedding"]
        self.layout = _ModelLayout(*embedding.shape, self.stride, embedding.dtype)

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, embedding_dim: int, stride: int
    ) -> "Attention":
        """Initialize a model to predict ``frequencies``, which must be positive and descending."""
        rng = np.random.default_rng(0)
        class_freqs = np.bincount(
            _symbol_classes(np.arange(len(frequencies))), frequencies
        )

        def init_matrix(
            rows: int, columns: int = embedding_dim, scale: float = 0.1
        ) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns))

        def init_softmax(priors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                (np.log(priors), init_matrix(len(priors), scale=0.01))
            )

        weights = {
            "embedding": init_matrix(len(frequencies), scale=0.3),
            "distance": -np.log1p(np.abs(np.arange(2 * stride) - 1.0)),
            "query": init_matrix(embedding_dim),
            "value": init_matrix(embedding_dim),
            "expand": init_matrix(embedding_dim, 2 * embedding_dim),
            "contract": init_matrix(2 * embedding_dim),
            "class": init_softmax(class_freqs / class_freqs.sum()),
            "symbol": init_softmax(
                frequencies / class_freqs[_symbol_classes(np.arange(len(frequencies)))]
            ),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            stride,
        )

    def windows(
        self, symbols: np.ndarray, lengths: np.ndarray, end: int
    ) -> tuple[np.ndarray, ...]:
        """Split texts into half-overlapping windows so that each symbol is predicted exactly once.

        ``end`` is both the end-of-text and the padding symbol. Returns the windows, the number of
        valid (non-padding) predictions per window, and the number of windows per text.
        """
        view, starts, num_valid, num_windows = self.tiling(symbols, lengths, end)
        return view[starts], num_valid, num_windows

    def tiling(
        self, symbols: np.ndarray, lengths: np.ndarray, end: int
    ) -> tuple[np.ndarray, ...]:
        """Like ``windows``, but return a sliding window view and row indices to avoid a copy."""
        num_windows = lengths // self.stride + 1
        offsets = sizes_to_offsets((num_windows + 1) * self.stride + 1)
        padded = np.full(offsets[-1] + 2 * self.stride + 1, end, symbols.dtype)
        text_starts = offsets[:-1] + self.stride + 1
        boundaries = np.column_stack((text_starts, text_starts + lengths)).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(padded))
        padded[np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)] = symbols
        window_offsets = concat_ranges(0, num_windows) * self.stride
        starts = np.repeat(offsets[:-1], num_windows) + window_offsets
        num_valid = np.minimum(
            np.repeat(lengths + 1, num_windows) - window_offsets, self.stride
        )
        return (
            sliding_window_view(padded, 2 * self.stride + 1),
            starts,
            num_valid,
            num_windows,
        )

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each target symbol, indexed by window and position.

        Predictions are grouped by target class, so each is scored only against that class's
        symbols.
        """
        targets = windows[:, self.stride + 1 :].ravel()
        classes = _symbol_classes(targets)
        hidden = self._hidden_rows(windows)
        w_class = self.weights["class"] * _BITS_PER_NAT
        w_symbol = self.weights["symbol"] * _BITS_PER_NAT
        groups = np.split(
            classes.argsort(kind="stable"), np.bincount(classes).cumsum()[:-1]
        )
        probs = np.empty(len(targets))
        for class_id, indices in enumerate(groups):
            projection = np.concatenate(
                (w_class, w_symbol[class_id**2 : (class_id + 1) ** 2])
            )
            for start in range(0, len(indices), _PREDICTIONS_AT_ONCE):
                chunk = indices[start : start + _PREDICTIONS_AT_ONCE]
                exp_logits = _exp(projection @ hidden.take(chunk, axis=0).T)
                class_exp = exp_logits[: len(w_class)]
                symbol_exp = exp_logits[len(w_class) :]
                local_ids = targets.take(chunk).astype(np.intp) - class_id**2
                cond_probs = symbol_exp.take(
                    local_ids * len(chunk) + np.arange(len(chunk))
                ) / _column_sums(symbol_exp)
                probs[chunk] = (class_exp[class_id] / _column_sums(class_exp)).astype(
                    np.float64
                ) * cond_probs
        return probs.reshape(-1, self.stride)

    def log_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray, end: int
    ) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text symbol."""
        windows, num_valid, num_windows = self.windows(symbols, lengths, end)
        totals = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOWS_TO_SORT):
            chunk = slice(start, start + _WINDOWS_TO_SORT)
            log_probs = np.log(self.chances(windows[chunk]))
            totals[chunk] = _column_sums(
                (log_probs * self._counted(num_valid[chunk])).T
            )
        return list_sums(totals, num_windows)

    def batches(self, windows: np.ndarray, size: int) -> Iterator[Batch]:
        """Yield batches of ``size`` windows, prepared in chunks. The last batch may be smaller."""
        remainder_start = len(windows) // size * size
        steps = windows[:remainder_start].reshape(-1, size, windows.shape[1])
        for start in range(0, len(steps), _STEPS_PER_CHUNK):
            yield from self.layout.batches(steps[start : start + _STEPS_PER_CHUNK])
        if remainder_start < len(windows):
            yield from self.layout.batches(windows[None, remainder_start:])

    def gradient(self, windows: np.ndarray | Batch, num_valid: np.ndarray) -> Weights:
        """Return the gradient of the mean negative log-likelihood over the valid predictions."""
        batch = (
            windows
            if isinstance(windows, Batch)
            else next(self.layout.batches(windows[None]))
        )
        forward = _ForwardPass(self, batch.inputs)
        grads = {}
        loss_weights = self._counted(num_valid).ravel() * forward.hidden.dtype.type(
            1 / sum(num_valid.tolist())
        )
        grad_hidden = _ClassSoftmax(self.weights, forward.hidden, batch).backward(
            loss_weights, grads
        )
        grad_hidden += _SymbolSoftmax(self, forward.hidden, batch).backward(
            loss_weights, grads
        )
        forward.backward(grad_hidden, grads)
        return grads

    def _counted(self, num_valid: np.ndarray) -> np.ndarray:
        return self.layout.counted.take(num_valid, axis=0)

    def _hidden_rows(self, windows: np.ndarray) -> np.ndarray:
        """Return one hidden state per row, because rows are much faster to reorder than columns."""
        identity = self.layout.identity
        inputs = windows[:, :-1]
        rows = np.empty(
            (len(inputs) * self.stride, len(identity) + 1), self.weights["query"].dtype
        )
        for start in range(0, len(inputs), _WINDOWS_TO_PREDICT):
            hidden = (
                _ForwardPass(self, inputs[start : start + _WINDOWS_TO_PREDICT])
                .hidden[1:]
                .T
            )
            chunk = rows[start * self.stride :][: len(hidden)]
            np.matmul(hidden, identity, chunk[:, 1:])
            chunk[:, 0] = 1
        return rows


class _ForwardPass:
    """Forward pass over a batch of windows. The first row of ``hidden`` is ones, for the biases."""

    def __init__(self, model: Attention, inputs: np.ndarray):
        self.weights = weights = model.weights
        self.stride = stride = model.stride
        self.layout = layout = model.layout
        embedding = weights["embedding"]
        embedding_dim = len(weights["query"])
        self.inputs = inputs
        self.context = embedding.take(inputs, axis=0)
        self.own = self.context[:, stride:].reshape(-1, embedding_dim)
        self.mixed = self.own.T.copy()
        self.hidden = np.empty((embedding_dim + 1, len(self.own)), embedding.dtype)
        self.hidden[0], buffer = 1, self.hidden[1:]
        queries = np.matmul(weights["query"].T * _BITS_PER_NAT, self.mixed, buffer)
        self.odds = _exp(self.context @ self._by_window(queries))
        self.odds *= np.exp(weights["distance"]).take(layout.distances) * layout.visible
        self.scales = 1 / _column_sums(self.odds).ravel()
        self.gathered = self._gather(self.odds, np.empty_like(buffer))
        self.gathered *= self.scales
        self.mixed += np.matmul(weights["value"].T, self.gathered, buffer)
        self.expanded = weights["expand"].T @ self.mixed
        np.maximum(
            self.expanded, np.zeros(len(self.own), buffer.dtype), out=self.expanded
        )
        np.matmul(weights["contract"].T, self.expanded, buffer)
        buffer += self.mixed

    def backward(self, grad_hidden: np.ndarray, grads: Weights) -> None:
        """Backpropagate into ``grads``, overwriting arrays no longer needed to stay in cache."""
        weights = self.weights
        shape = (-1, self.stride, len(grad_hidden))
        grads["contract"] = self.expanded @ grad_hidden.T
        relu_mask = self.expanded > 0
        grad_expanded = np.matmul(weights["contract"], grad_hidden, self.expanded)
        grad_expanded *= relu_mask.view(np.uint8)
        grads["expand"] = self.mixed @ grad_expanded.T
        grad_mixed = np.matmul(weights["expand"], grad_expanded, self.mixed)
        grad_mixed += grad_hidden
        grads["value"] = self.gathered @ grad_mixed.T

        grad_gathered = np.matmul(weights["value"], grad_mixed, grad_hidden)
        grad_gathered *= self.scales
        grad_scores = self.context @ self._by_window(grad_gathered)
        self.gathered *= grad_gathered
        expected_grad = _column_sums(self.gathered)
        grad_scores -= expected_grad.reshape(-1, 1, self.stride).repeat(
            2 * self.stride, axis=1
        )
        grad_scores *= self.odds
        grad_distance = _column_sums(grad_scores.reshape(len(grad_scores), -1))
        grads["distance"] = np.zeros(2 * self.stride, grad_scores.dtype)
        np.add.at(grads["distance"], self.layout.distances.ravel(), grad_distance)
        grad_query = self._gather(grad_scores, self.gathered)
        grads["query"] = (grad_query @ self.own).T

        buffer = self.hidden[1:]
        grad_mixed += np.matmul(weights["query"], grad_query, buffer)
        rows = buffer.reshape(self.own.shape)
        np.matmul(self.own, weights["query"], rows)
        grad_context = np.matmul(grad_scores, rows.reshape(shape), self.context)
        identity = self.layout.identity
        grad_context += self.odds @ np.matmul(grad_gathered.T, identity, rows).reshape(
            shape
        )
        grad_context[:, self.stride :] += np.matmul(
            grad_mixed.T, identity, rows
        ).reshape(shape)
        grads["embedding"] = self.layout.sums_by_symbol(grad_context, self.inputs)

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        return columns.reshape(len(columns), -1, self.stride).swapaxes(0, 1)

    def _gather(self, coefficients: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of the window's embeddings for each prediction."""
        np.matmul(self.context.mT, coefficients, self._by_window(out))
        return out


class _ClassSoftmax:
    """Softmax over all classes for each prediction."""

    def __init__(self, weights: Weights, hidden: np.ndarray, batch: Batch):
        self.hidden = hidden
        self.vectors = weights["class"][:, 1:]
        self.picked = batch.class_cells
        self.odds = _exp((weights["class"] * _BITS_PER_NAT) @ hidden)
        self.totals = _column_sums(self.odds)

    def backward(self, loss_weights: np.ndarray, grads: Weights) -> np.ndarray:
        """Update ``grads`` and return the hidden state gradient. Overwrites ``self.odds``."""
        self.odds.ravel()[self.picked] -= self.totals
        self.odds *= loss_weights / self.totals
        grads["class"] = self.odds @ self.hidden.T
        return self.vectors.T @ self.odds


class _SymbolSoftmax:
    """Softmax over the symbols in the target class of each prediction.

    Classes of similar size are grouped into buckets (``bands``). Within a bucket, every class is
    padded to as many prediction slots (``seats``) as the class with the most predictions, so one
    batched matmul covers the whole bucket. Padding slots do not affect the result. Class 0 has only
    one symbol, so its predictions share a dummy slot and skip the matmul.
    """

    def __init__(self, model: Attention, hidden: np.ndarray, batch: Batch):
        self.layout = layout = model.layout
        self.seats = batch.seats
        self.seated = batch.seated
        self.picked = batch.symbol_cells
        self.hidden = _take_columns(hidden, self.seated)
        table = model.weights["symbol"].take(layout.symbols, axis=0)
        table *= layout.bits
        self.odds = np.empty(batch.symbol_odds, hidden.dtype)
        self.bands = []
        self.odds[0] = self.hidden[:, 0] = 0
        slot = offset = 1
        for (rows, mask), width in zip(layout.bands[1:], batch.widths[1:]):
            if width:
                num_classes, _, height = mask.shape
                slots = slice(slot, slot + num_classes * width)
                logits = self.odds[
                    offset : offset + num_classes * height * width
                ].reshape(num_classes, height, width)
                vectors = table[rows].reshape(num_classes, height, -1)
                bucket_hidden = (
                    self.hidden[:, slots].reshape(-1, num_classes, width).swapaxes(0, 1)
                )
                np.matmul(vectors, bucket_hidden, logits)
                self.bands.append((rows, mask, vectors, bucket_hidden, logits))
                slot, offset = slots.stop, offset + logits.size
        _exp(self.odds)
        totals = [(mask @ exp_logits).ravel() for _, mask, *_, exp_logits in self.bands]
        self.totals = np.concatenate((self.odds[:1], *totals)).take(self.seats)

    def backward(self, loss_weights: np.ndarray, grads: Weights) -> np.ndarray:
        """Update ``grads`` and return the hidden state gradient. Overwrites ``self.odds``.

        The softmax normalization is applied to the smaller operand of each matmul.
        """
        self.odds[self.picked] -= self.totals
        scales = loss_weights / self.totals
        slot_scales = np.zeros(len(self.seated), loss_weights.dtype)
        slot_scales[self.seats] = scales
        self.hidden *= slot_scales
        grad_table = np.zeros(
            (len(self.layout.symbols), len(self.hidden)), loss_weights.dtype
        )
        for rows, _, vectors, bucket_hidden, grad_logits in self.bands:
            np.matmul(
                grad_logits, bucket_hidden.mT, grad_table[rows].reshape(vectors.shape)
            )
            np.matmul(vectors.mT[:, 1:], grad_logits, bucket_hidden[:, 1:])
        grads["symbol"] = grad_table.take(self.layout.rows, axis=0)
        grad_hidden = _take_columns(self.hidden[1:], self.seats)
        grad_hidden *= scales / _BITS_PER_NAT
        return grad_hidden


class _ModelLayout:
    """Precomputed indices and masks that depend only on the model's shape.

    In the padded symbol table, all classes in a bucket (``band``) have the same row count
    (``height``). ``bands`` holds each bucket's row slice and a mask of its non-padding rows.
    ``rows`` maps a symbol to its row, and ``symbols`` is the inverse mapping. ``bits`` scales the
    non-padding rows to produce base-2 logits and zeroes the padding.
    """

    def __init__(self, size: int, embedding_dim: int, stride: int, dtype: np.dtype):
        classes = _symbol_classes(np.arange(size)).astype(np.intp)
        class_sizes = np.bincount(classes)
        bit_lengths = np.frexp(np.arange(len(class_sizes)))[1]
        _, self.firsts, self.band = np.unique(
            bit_lengths, return_index=True, return_inverse=True
        )
        heights = np.maximum.reduceat(class_sizes, self.firsts)
        self.height = heights[self.band]
        starts = sizes_to_offsets(self.height)
        self.rows = starts[classes] + np.arange(size) - classes**2
        self.from_end = starts[classes + 1] - self.rows
        self.symbols = np.full(starts[-1], size)
        self.symbols[self.rows] = np.arange(size)
        mask = (self.symbols < size).astype(np.float32)
        self.bits = (mask[:, None] > 0).repeat(embedding_dim + 1, axis=1) * dtype.type(
            _BITS_PER_NAT
        )
        self.symbols %= size
        spans = map(
            slice, starts[self.firsts].tolist(), starts[[*self.firsts[1:], -1]].tolist()
        )
        self.bands = [
            (span, mask[span].reshape(-1, 1, height))
            for span, height in zip(spans, heights)
        ]

        # Relative distance from each key position (row) to each query position (column).
        self.distances = np.arange(stride, 2 * stride) - np.arange(2 * stride)[:, None]
        self.visible = (self.distances >= 0).astype(np.float32)
        # Loss masks, indexed by the number of valid predictions in a window.
        self.counted = np.tri(stride + 1, stride, -1, np.float32)
        # Transposing via a matmul with the identity is faster than copying.
        self.identity = np.identity(embedding_dim, np.float32)
        self._paired = embedding_dim % 2 == 0
        self._cells = np.arange(size * embedding_dim // (1 + self._paired)).reshape(
            size, -1
        )

    def batches(self, steps: np.ndarray) -> Iterator[Batch]:
        """Build one batch per step, assigning predictions to slots grouped by step and class."""
        targets = steps[..., steps.shape[-1] // 2 + 1 :].reshape(len(steps), -1)
        classes = _symbol_classes(targets).astype(np.intp)
        positions = np.arange(targets.shape[1])
        step_ids = np.arange(len(steps))[:, None]
        num_groups = len(steps) * len(self.band)
        groups = classes + step_ids * len(self.band)
        counts = np.bincount(groups.ravel(), minlength=num_groups)
        order = groups.astype(np.min_scalar_type(num_groups)).argsort(
            axis=None, kind="stable"
        )
        ranks = np.empty(groups.shape, np.intp)
        ranks.ravel()[order] = concat_ranges(0, counts)
        ranks *= classes > 0

        widths = np.maximum.reduceat(
            counts.reshape(len(steps), -1), self.firsts, axis=1
        )
        widths[:, 0] = 1
        capacity = widths.take(self.band, axis=1)
        slot_ends = capacity.cumsum(axis=1)
        logit_ends = (capacity * self.height).cumsum(axis=1)
        slots = (slot_ends - capacity).take(groups) + ranks
        inverse = np.zeros((len(steps), slot_ends.max()), np.intp)
        inverse.ravel()[slots + step_ids * inverse.shape[1]] = np.tile(
            positions, (len(steps), 1)
        )
        return map(
            Batch,
            steps[..., :-1].astype(np.intp),
            classes * len(positions) + positions,
            logit_ends.take(groups)
            - self.from_end.take(targets) * capacity.take(groups)
            + ranks,
            slots,
            [row[:end] for row, end in zip(inverse, slot_ends[:, -1].tolist())],
            widths.tolist(),
            logit_ends[:, -1].tolist(),
        )

    def sums_by_symbol(self, vectors: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Sum vectors by symbol, using a complex view where possible to add two values at once."""
        view_dtype = (
            np.result_type(vectors, np.complex64) if self._paired else vectors.dtype
        )
        sums = np.zeros(self._cells.shape, view_dtype)
        indices = self._cells.take(symbols, axis=0)
        np.add.at(sums.ravel(), indices.ravel(), vectors.view(view_dtype).ravel())
        return sums.view(vectors.dtype)


def _symbol_classes(symbols: np.ndarray) -> np.ndarray:
    return np.sqrt(symbols, dtype=np.float32).astype(np.uint16)


def _column_sums(matrices: np.ndarray) -> np.ndarray:
    """Return the sum of each column."""
    return _ones(matrices.shape[-2], matrices.dtype) @ matrices


@cache
def _ones(size: int, dtype: np.dtype) -> np.ndarray:
    return np.ones(size, dtype)


def _exp(scores: np.ndarray) -> np.ndarray:
    """Exponentiate base-2 logits in place. Checking the bounds is cheaper than always clipping."""
    bound = _SCORE_BOUND * _BITS_PER_NAT
    if scores.item(scores.argmax()) > bound or scores.item(scores.argmin()) < -bound:
        scores.clip(-bound, bound, out=scores)
    return np.exp2(scores, out=scores)


def _take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix.take(indices, axis=1, mode="wrap")
