"""Tests for secret scanning. All credentials here are synthetic."""

import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from touchline.llm.crf import OUTSIDE, TAGS, Crf


def path_score(crf, emissions, tags):
    padded_tags = [OUTSIDE, *tags, OUTSIDE]
    return (
        emissions[np.arange(len(tags)), tags].sum()
        + crf.transition[padded_tags[:-1], padded_tags[1:]].sum()
    )


def test_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(30):
        crf = Crf(None, rng.normal(size=(3, 3)))
        scores = rng.normal(size=(3, 5, 3)) * 2 + [1.5, 0, 0]
        decoded = crf.decode(scores.reshape(-1, 3), np.arange(15) % 5 == 0).reshape(
            3, 5
        )
        for emissions, tags in zip(scores, decoded):
            assert tuple(tags) == max(
                product(TAGS, repeat=5),
                key=lambda path: path_score(crf, emissions, path),
            )


def test_gradient_matches_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(6, size=(2, 3, 4))
    tags = rng.integers(3, size=(3, 4))

    def compute_loss():
        return np.mean(
            [
                np.logaddexp.reduce(
                    [
                        path_score(crf, emissions, path)
                        for path in product(TAGS, repeat=4)
                    ]
                )
                - path_score(crf, emissions, true_tags)
                for emissions, true_tags in zip(crf.scores(features), tags)
            ]
        )

    for weights, gradient in zip(crf, crf.gradient(features, tags)):
        loss_before = compute_loss()
        perturbation = rng.normal(size=weights.shape) * 1e-7
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
