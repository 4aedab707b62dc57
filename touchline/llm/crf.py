"""A linear-chain conditional random field for BIO (begin, inside, outside) span tagging.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from typing import NamedTuple

import numpy as np

from touchline.llm.adam import Adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class Crf(NamedTuple):
    """Emission (feature, tag) and transition (tag, next tag) scores.

    Sequences are implicitly padded with ``OUTSIDE`` at both ends.
    """

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        steps: int = 300,
        weight_decay: float = 1e-4,
    ) -> "Crf":
        """Fit to tagged sequences of equal length by maximum likelihood with L2 regularization.

        Args:
            features: Feature ids below ``num_features``, indexed by template, sequence and token.
        """
        model = cls(
            np.zeros((num_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
        )
        optimizer = Adam(model._asdict())
        rng = np.random.default_rng(0)
        for step in range(steps):
            batch = rng.integers(len(tags), size=256)
            gradient = model.gradient(features[:, batch], tags[batch])
            regularized_grads = (
                grad + weight_decay * weights for grad, weights in zip(gradient, model)
            )
            optimizer.step(
                dict(zip(cls._fields, regularized_grads)), 0.2 * (1 - step / steps)
            )
        return cls(*(weights.astype(np.float32) for weights in model))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.emission.take(template, axis=0) for template in features)

    def gradient(self, features: np.ndarray, tags: np.ndarray) -> "Crf":
        """Return the gradient of the mean negative log-likelihood, using forward-backward."""
        scores = self.scores(features)
        exp_emission = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transition = np.exp(self.transition)
        batch_size, seq_len, _ = exp_emission.shape
        one_hot = np.eye(len(TAGS))
        observed = one_hot[np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)]
        forward = observed.copy()
        backward = observed.copy()
        for i, j in zip(range(1, seq_len + 1), range(seq_len, 0, -1)):
            forward[:, i] = _normalize(
                forward[:, i - 1] @ exp_transition * exp_emission[:, i - 1]
            )
            backward[:, j] = _normalize(
                backward[:, j + 1] @ exp_transition.T * exp_emission[:, j - 1]
            )
        pair_marginals = _normalize(
            forward[:, :-1, :, None] * exp_transition * backward[:, 1:, None],
            axis=(2, 3),
        )
        grad_pairs = (
            pair_marginals - observed[:, :-1, :, None] * observed[:, 1:, None]
        ) / batch_size

        grad_tokens = np.broadcast_to(
            grad_pairs[:, :-1].sum(axis=2), (*features.shape, len(TAGS))
        )
        num_features = len(self.emission)
        grad_emission = [
            np.bincount(features.ravel(), grad_tokens[..., tag].ravel(), num_features)
            for tag in TAGS
        ]
        return Crf(np.stack(grad_emission, axis=1), grad_pairs.sum(axis=(0, 1)))

    def decode(self, scores: np.ndarray, is_sequence_start: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated sequences, using the Viterbi algorithm.

        If a token's ``OUTSIDE`` score leads by more than any two transitions can offset, the token
        is ``OUTSIDE`` on the best path. Such tokens split the rest into short segments, which are
        decoded as one vectorized batch.
        """
        max_in_gain = (self.transition - self.transition[:, [OUTSIDE]]).max(axis=0)
        max_out_gain = (self.transition - self.transition[OUTSIDE]).max(axis=1)
        upper_bounds = [
            scores[:, tag] + max_in_gain[tag] + max_out_gain[tag]
            for tag in (BEGIN, INSIDE)
        ]
        candidates = np.flatnonzero(np.maximum(*upper_bounds) > scores[:, OUTSIDE])
        segment_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | is_sequence_start[candidates]
        )
        remaining = np.diff(segment_starts, append=len(candidates))

        tags = np.full(len(scores), OUTSIDE, np.int8)
        positions = candidates[segment_starts]
        backpointers = []
        best_scores = self.transition[OUTSIDE] + scores[positions]
        while len(positions):
            is_last = remaining == 1
            tags[positions[is_last]] = (
                best_scores[is_last] + self.transition[:, OUTSIDE]
            ).argmax(axis=1)
            positions = positions[~is_last] + 1
            remaining = remaining[~is_last] - 1
            path_scores = best_scores[~is_last, :, None] + self.transition
            backpointers.append((positions, path_scores.argmax(axis=1)))
            best_scores = path_scores.max(axis=1) + scores[positions]
            best_scores -= best_scores.max(axis=1, keepdims=True)
        for positions, prev_tags in reversed(backpointers):
            tags[positions - 1] = prev_tags[np.arange(len(positions)), tags[positions]]
        return tags


def _normalize(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
