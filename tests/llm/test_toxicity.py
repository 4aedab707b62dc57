import pickle

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import TextGenerator
from touchline.llm.convnet import ConvNet
from touchline.llm.toxicity import ToxicityFilter, calibrate_thresholds

# Made-up placeholders for toxic words.
TOXIC_WORDS = ("grumph", "blarg", "snerk")
LABEL_SCHEMA = "doc_id long, toxic int"


def test_unlabelled_documents_are_classified_on_full_text(documents, frame):
    generator = TextGenerator(7)
    toxic_by_id = {id: id % 5 == 0 for id in range(700)}
    rows = [
        (
            id,
            generator.around(generator.choice(TOXIC_WORDS) if is_toxic else ""),
            generator.choice(["aa", "bb", None]),
        )
        for id, is_toxic in toxic_by_id.items()
    ]
    long_text = generator.text(40_000)
    rows += [
        (-1, None, "aa"),
        (-2, "", None),
        (-3, long_text, "cc"),
        (-4, f"{long_text} BLARG!", "cc"),
        rows[1],
    ]
    labels = [(id, int(is_toxic)) for id, is_toxic in toxic_by_id.items() if id < 500]
    labels = frame(LABEL_SCHEMA, labels + [(None, 1), (1, None), (0, 0), (9999, 1)])
    docs_df = documents(rows, "lang string")

    predictions = ToxicityFilter().judge(docs_df, labels).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.rejected} == {
        -4,
        *filter(toxic_by_id.get, toxic_by_id),
    }
    assert 0 < scores[-1] == scores[-2] < 0.5

    null_id_df = documents(
        [(None, "ba snerk", "aa"), (None, "ba do", "aa")], "lang string"
    )
    filtered_df = ToxicityFilter().keep_clean(docs_df.union(null_id_df), labels)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(not row.rejected for row in predictions) + 1


def test_empty_labels_or_documents_reject_nothing(documents, frame):
    docs_df = documents([(1, "blarg", "aa"), (2, None, None)], "lang string")
    assert ToxicityFilter().keep_clean(docs_df, frame(LABEL_SCHEMA, [])).count() == 2
    assert (
        ToxicityFilter()
        .judge(docs_df.limit(0), frame(LABEL_SCHEMA, [(1, 1)]))
        .collect()
        == []
    )


def test_thresholds_are_calibrated_per_language(frame):
    examples = [
        ("harsh", 0.705, False),
        ("harsh", 0.9, True),
        ("mild", 0.1, False),
        ("mild", 0.305, True),
    ]
    examples = examples * 20 + [
        ("plain", 0.0, False),
        ("plain", 1.0, True),
        ("rare", 0.02, True),
    ]
    thresholds_df = calibrate_thresholds(
        frame("language string, score double, toxic boolean", examples)
    )
    assert dict(thresholds_df.collect()) == {
        "harsh": 0.71,
        "mild": 0.3,
        "plain": 0.5,
        "rare": 0.5,
    }


def test_wider_convolution_filters_learn_word_order():
    generator = TextGenerator(8)
    phrases = ["grumph blarg"] * 2 + ["blarg grumph"] + [""] * 5
    texts = pa.array([generator.around(phrases[n % 8], 20) for n in range(2400)])
    labels = np.arange(2400) % 8 < 2
    network = pickle.loads(pickle.dumps(ConvNet().fit(texts[:2000], labels[:2000])))
    assert ((network.scores(texts[2000:]) >= 0.5) == labels[2000:]).mean() > 0.99


def test_gradients_match_finite_differences():
    rng, network = np.random.default_rng(0), ConvNet()
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    embeddings = rng.normal(size=(33, 8))
    offsets = np.array([0, 12, 30])
    labels = np.array([1, 0])

    def compute_loss():
        pooled = np.maximum.reduceat(
            network._convolve(embeddings), offsets[:-1], axis=1
        )
        logits, _ = network._classify(pooled.T)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_gradients, embedding_gradients = network._gradients(
        embeddings, offsets, labels
    )
    for values, gradient in [
        (embeddings, embedding_gradients),
        *((network.weights[n], weight_gradients[n]) for n in weight_gradients),
    ]:
        loss_before = compute_loss()
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
