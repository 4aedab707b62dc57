import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.prose import TextGenerator, split_words
from touchline.llm import arrays, attention, language_model, subwords
from touchline.llm.adam import Adam, FusedAdam
from touchline.llm.attention import Attention
from touchline.llm.language_model import LanguageModel, _Alphabet
from touchline.llm.subwords import SubwordEncoder, read_vocabulary
from touchline.llm.unigram import unigram_scores

EDGE_CASE_TEXTS = [None, "", " \n", "É é x\0 😀", "<|endoftext|>", "A" * 50_000]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    untrained = Attention.untrained(np.arange(11.0, 0, -1), 4, 3)
    return Attention(
        {n: rng.normal(0, 0.5, w.shape) for n, w in untrained.weights.items()}, 3
    )


def test_subwords_decode_to_normalized_text(vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "The Cat's 12 hats,\tthe  cat",
        TextGenerator(15).text(300),
    ]
    ids, counts = SubwordEncoder(vocabulary).encode(pa.array(texts))
    decoded = [
        b"".join(vocabulary[id] for id in row_ids)
        for row_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert decoded == [
        "".join(f" {word}" for word in split_words(text)).encode() for text in texts
    ]


def test_encoder_caches_words_across_calls(vocabulary, monkeypatch):
    encoded_words = []
    original_encode = tiktoken.Encoding.encode_ordinary

    def spy_encode(bpe, text):
        encoded_words.extend(text.split())
        return original_encode(bpe, text)

    monkeypatch.setattr(tiktoken.Encoding, "encode_ordinary", spy_encode)
    encoder = SubwordEncoder(vocabulary)
    for text in ("the red fox", "The fox runs", "runs red"):
        encoder.encode(pa.array([text]))
    assert encoded_words == ["the", "red", "fox", "runs"]


@pytest.mark.parametrize(
    "remembered, slot_bits", [(10**6, 20), (10**6, 3), (300, 20), (0, 20)]
)
def test_encoding_is_independent_of_cache_size(
    vocabulary, monkeypatch, remembered, slot_bits
):
    monkeypatch.setattr(subwords, "_REMEMBERED", remembered, raising=False)
    monkeypatch.setattr(subwords, "_SLOT_BITS", slot_bits, raising=False)
    reference = tiktoken.Encoding(
        "plain",
        pat_str=r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}",
        mergeable_ranks={token: rank for rank, token in enumerate(vocabulary)},
        special_tokens={},
    )
    runs = [
        (unit * 200)[:n]
        for unit in ("the", "é", "120", "=", "a1.")
        for n in (64, 65, 200)
    ]
    generator = TextGenerator(20)
    encoder = SubwordEncoder(vocabulary)
    mixed = [
        [generator.text(300), None, generator.around(" ".join(runs))] for _ in range(3)
    ]
    for texts in (
        [None],
        *mixed,
        EDGE_CASE_TEXTS,
        runs,
        ["".join(runs), "a\xa0b\x1c c"],
        [""],
        *mixed,
    ):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode_ordinary("".join(f" {w}" for w in split_words(t)))
            for t in texts
        ]
        assert [
            row_ids.tolist() for row_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_small_input_splits_share_an_encoder(
    spark, documents, vocabulary, tmp_path, monkeypatch
):
    encoder_count = spark.sparkContext.accumulator(0)

    def create_counted_encoder(tokens):
        encoder_count.add(1)
        return SubwordEncoder(tokens)

    monkeypatch.setattr(language_model, "SubwordEncoder", create_counted_encoder)
    generator = TextGenerator(21)
    path = str(tmp_path / "documents")
    documents([(doc_id, generator.text(20)) for doc_id in range(40)]).write.parquet(
        path
    )
    docs_df = spark.read.parquet(path).union(spark.read.parquet(path))
    assert LanguageModel(vocabulary, rounds=1).scores(docs_df, lit(True)).count() == 80
    assert encoder_count.value == spark.sparkContext.defaultParallelism


def test_predictions_are_causal_and_sum_to_one(model):
    windows = np.tile([1, 7, 3, 0, 9, 2, 5], (11, 1))
    windows[:, 5] = np.arange(11)
    probs = model.chances(windows)
    assert probs[:, 0] == pytest.approx(probs[0, 0])
    assert probs[:, 1].sum() == pytest.approx(1)
    alphabet = _Alphabet.of(np.array([0, 9, 2, 0, 5, 1]), size=3)
    assert np.bincount(alphabet.symbols, np.exp(alphabet.log_shares)) == pytest.approx(
        [1, 1, 1]
    )


def test_windows_predict_each_symbol_once_within_document_boundaries(model):
    texts = [np.arange(size) % 9 + 1 for size in (0, 2, 3, 10)]
    counts = np.array([len(text) for text in texts])
    windows, target_counts, _ = model.windows(np.concatenate(texts), counts, end=0)
    targets = [
        symbol for window, n in zip(windows, target_counts) for symbol in window[4:][:n]
    ]
    assert targets == [symbol for text in texts for symbol in (*text, 0)]
    unbatched = [
        model.log_probabilities(text, np.array([len(text)]), 0)[0] for text in texts
    ]
    assert model.log_probabilities(np.concatenate(texts), counts, 0) == pytest.approx(
        unbatched
    )


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(1)
    symbols = rng.integers(11, size=20)
    counts = np.array([13, 7])
    windows, target_counts, _ = model.windows(symbols, counts, 0)
    for name, grad in model.gradient(windows, target_counts).items():
        before = model.log_probabilities(symbols, counts, 0).sum()
        perturbation = rng.normal(size=grad.shape) * 1e-7
        model.weights[name] += perturbation
        loss_delta = (
            before - model.log_probabilities(symbols, counts, 0).sum()
        ) / target_counts.sum()
        assert loss_delta == pytest.approx((grad * perturbation).sum(), rel=1e-3), name


@pytest.mark.parametrize("count", [0, 3, 4, 150])
def test_precomputed_batches_give_same_gradients_as_raw_windows(model, count):
    rng = np.random.default_rng(5)
    windows = rng.integers(11, size=(count, 7))
    target_counts = rng.integers(1, 4, size=count)
    windows[4:8] = 0
    for start, batch in zip(range(0, count, 4), model.batches(windows, 4), strict=True):
        batch_slice = slice(start, start + 4)
        expected = model.gradient(windows[batch_slice], target_counts[batch_slice])
        for name, grad in model.gradient(batch, target_counts[batch_slice]).items():
            assert np.array_equal(grad, expected[name]), name


def test_gradient_vectorizes_exp_across_classes(monkeypatch):
    calls, exp = [], attention._exp
    monkeypatch.setattr(
        attention, "_exp", lambda scores: calls.append(1) or exp(scores)
    )
    model = Attention.untrained(np.arange(1024.0, 0, -1), 16, 16)
    windows, target_counts, _ = model.windows(np.arange(1024), np.array([1024]), 0)
    assert model.gradient(windows, target_counts)["symbol"][1:].any(axis=1).all()
    assert len(calls) == 3


def test_gradient_uses_fewer_matmuls_than_classes(monkeypatch):
    calls, matmul = [], np.matmul
    model = Attention.untrained(np.arange(4096.0, 0, -1), 16, 16)
    windows, target_counts, _ = model.windows(np.arange(4096), np.array([4096]), 0)
    monkeypatch.setattr(np, "matmul", lambda *args: calls.append(1) or matmul(*args))
    model.gradient(windows, target_counts)
    assert len(calls) < len(model.weights["class"])


@pytest.mark.parametrize(
    "symbols, dimensions, length", [(2, 1, 1), (17, 3, 2), (70, 5, 200)]
)
def test_class_padding_preserves_distribution_and_gradient(symbols, dimensions, length):
    rng = np.random.default_rng(2)
    initial_weights = Attention.untrained(
        np.arange(symbols, 0.0, -1), dimensions, 3
    ).weights
    model = Attention(
        {n: rng.normal(0, 0.5, w.shape) for n, w in initial_weights.items()}, 3
    )
    candidate_windows = np.column_stack(
        (np.ones((symbols, 6), int), np.arange(symbols))
    )
    assert model.chances(candidate_windows)[:, -1].sum() == pytest.approx(1)
    text = rng.integers(symbols, size=length, dtype=np.uint8)
    counts = np.array([length])
    windows, target_counts, _ = model.windows(text, counts, 0)
    for name, grad in model.gradient(windows, target_counts).items():
        before = model.log_probabilities(text, counts, 0).sum()
        perturbation = rng.normal(size=grad.shape) * 1e-7
        model.weights[name] += perturbation
        loss_delta = (
            before - model.log_probabilities(text, counts, 0).sum()
        ) / target_counts.sum()
        assert loss_delta == pytest.approx((grad * perturbation).sum(), rel=1e-3), name


def test_scoring_evaluates_only_symbols_in_target_class(monkeypatch):
    sizes, exp = [], attention._exp
    monkeypatch.setattr(
        attention, "_exp", lambda scores: sizes.append(scores.size) or exp(scores)
    )
    model = Attention.untrained(np.arange(1024.0, 0, -1), 16, 16)
    windows, _, _ = model.windows(np.arange(1, 1024), np.array([1023]), 0)
    model.chances(windows)
    assert sum(sizes) == sum(
        32 + 32 + 2 * math.isqrt(symbol) + 1 for symbol in range(1024)
    )


def test_scores_are_independent_of_batch_size(model, monkeypatch):
    symbols = np.random.default_rng(4).integers(11, size=200)
    counts = np.array([120, 0, 80])
    expected = model.log_probabilities(symbols, counts, 0)
    for name in ("_WINDOWS_TO_PREDICT", "_PREDICTIONS_AT_ONCE"):
        monkeypatch.setattr(attention, name, 3, raising=False)
    monkeypatch.setattr(attention, "_WINDOWS_TO_SORT", 7, raising=False)
    assert model.log_probabilities(symbols, counts, 0) == pytest.approx(
        expected, rel=1e-12
    )


def test_fused_adam_matches_adam(model):
    rng = np.random.default_rng(3)
    adam_weights = {n: w.copy() for n, w in model.weights.items()}
    optimizers = Adam(adam_weights), FusedAdam(model.weights)
    for scale in (1e-8, 0, 1, 1e-3, 0, 5):
        gradients = {
            name: rng.normal(0, scale, w.shape) for name, w in adam_weights.items()
        }
        for optimizer in optimizers:
            optimizer.step(gradients, 0.02)
    for name, expected in adam_weights.items():
        assert model.weights[name] == pytest.approx(expected, rel=1e-9)


def test_model_learns_word_order_from_training_rows_only(documents, vocabulary):
    generator = TextGenerator(16)
    phrases = [
        "the red fox runs home",
        "a small bird sings",
        "my old dog sleeps here",
        "we eat bread",
    ]
    texts = [" ".join(generator.choices(phrases, k=40)) for _ in range(1500)]
    unseen = " ".join(generator.choices(phrases, k=40))
    shuffled = " ".join(generator.sample(unseen.split(), len(unseen.split())))
    held_out = [unseen, shuffled, *["zebra " * 100] * 50, *EDGE_CASE_TEXTS]
    docs_df = documents([*enumerate(texts, 1000), *enumerate(held_out), (None, unseen)])
    model = LanguageModel(vocabulary, symbols=36, task_windows=5000, rounds=2)
    scored = model.scores(docs_df, col("doc_id") >= 1000).collect()
    avg_score = {row.doc_id: row.score / row.n_subwords for row in scored}
    assert len(scored) == docs_df.count() and all(
        -math.inf < value < 0 for value in avg_score.values()
    )
    assert avg_score[None] == pytest.approx(avg_score[0])
    assert avg_score[0] > -0.3 and avg_score[1] < -1 and avg_score[2] < -4
    assert avg_score[52] == pytest.approx(avg_score[53])


def test_every_training_subword_is_used_in_a_gradient_step(
    spark, documents, vocabulary, monkeypatch
):
    prediction_count = spark.sparkContext.accumulator(0)

    class CountingAttention(Attention):
        def gradient(self, windows, used):
            prediction_count.add(int(used.sum()))
            return Attention.gradient(self, windows, used)

    def create_counting_model(model, flat_weights):
        return CountingAttention(
            {name: w.copy() for name, w in model.weights.items()}, model.stride
        )

    monkeypatch.setattr(language_model, "_with_weights", create_counting_model)
    generator = TextGenerator(18)
    texts = [generator.text(2000) for _ in range(10)] * 60 + EDGE_CASE_TEXTS
    docs_df = documents([*enumerate(texts), *[(20, texts[20])] * 3])
    scored = LanguageModel(vocabulary).scores(docs_df, col("doc_id") >= 10).collect()
    subword_count = sum(row.n_subwords for row in scored if row.doc_id >= 10)
    assert prediction_count.value == subword_count > 2_000_000


def test_windows_are_packed_and_scores_ignore_replicas_per_task(
    documents, vocabulary, monkeypatch
):
    row_counts = []
    original_train_round = language_model._train_round

    def spy_train_round(training_data, *args):
        row_counts.append(training_data.count())
        return original_train_round(training_data, *args)

    generator = TextGenerator(19)
    docs_df = documents([(doc_id, generator.text(500)) for doc_id in range(60)])
    model = LanguageModel(vocabulary, task_windows=200, rounds=1)
    expected = sorted(model.scores(docs_df, lit(True)).collect())
    monkeypatch.setattr(language_model, "_train_round", spy_train_round)
    monkeypatch.setattr(language_model, "_TASK_COPIES", 1, raising=False)
    assert sorted(model.scores(docs_df, lit(True)).collect()) == expected
    assert 10 * sum(row_counts) < sum(row.n_subwords for row in expected) / model.stride


def test_row_seeds_are_unique_and_materialized_only_for_duplicates(frame):
    schema = "row_hash long, subwords binary"
    rows = [(1, b"ab"), (2, b"ab")]
    distinct_df, duplicated_df = (
        language_model._with_row_seed(frame(schema, rows * n)) for n in (1, 2)
    )
    assert distinct_df.inputFiles() == []
    seeds = {row.seed for row in duplicated_df.collect()}
    assert (
        len(seeds) == 4
        and len(seeds & {row.seed for row in distinct_df.collect()}) == 2
    )


def test_xxhash64_matches_spark_sql(frame):
    values = [0, 1, -1, 2**63 - 1, -(2**63), 123456789012345]
    hashed = frame("value long", zip(values)).select(xxhash64("value")).collect()
    assert arrays.xxhash64(np.array(values)).tolist() == [row[0] for row in hashed]


def test_word_frequencies_match_brute_force(documents):
    generator = TextGenerator(17)
    texts = [
        generator.text(generator.randint(1, 80)) for _ in range(200)
    ] + EDGE_CASE_TEXTS * 2
    rows = [*enumerate(texts), (1, texts[1]), (None, "BA ba unseen")]
    counts = Counter(
        t for id, text in rows if id and id % 4 for t in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = unigram_scores(
        documents(rows), col("doc_id") % 4 != 0, block_bytes=4000
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        token_counts = [
            counts[token] for token in [*split_words(dict(rows)[row.doc_id]), None]
        ]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )


def test_word_frequencies_match_brute_force_when_relayed(documents, relayed):
    test_word_frequencies_match_brute_force(documents)


def test_scoring_handles_empty_input_and_empty_training_set(documents, vocabulary):
    docs_df = documents([(1, "one two")])
    always_false = lit(False)
    model = LanguageModel(vocabulary, rounds=1)
    assert unigram_scores(docs_df, always_false).first()[1:5] == (
        3,
        0,
        0,
        pytest.approx(0),
    )
    uniform_score = -3 * math.log10(len(vocabulary) + 1)
    assert model.scores(docs_df, always_false).first().score == pytest.approx(
        uniform_score, rel=0.01
    )
    empty_df = docs_df.limit(0)
    assert (
        unigram_scores(empty_df, ~always_false).collect()
        == model.scores(empty_df, ~always_false).collect()
        == []
    )
