import math
import random
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import gru, lm_scoring
from loanloom.llm.gru import END_TOKEN, Gru
from loanloom.llm.lm_scoring import fit_language_model, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

COUNTS = np.array([5, 9, 40, 20, 8, 5, 3, 2, 2, 1])


@pytest.fixture
def network() -> tuple[Gru, np.ndarray]:
    net = Gru.for_counts(COUNTS, hidden=3, embedding=2, classes=4)
    return net, np.random.default_rng(1).normal(size=len(net.initial_weights(COUNTS)))


def test_gradient_matches_finite_differences(network):
    net, weights = network
    rng = np.random.default_rng(2)
    window = *rng.integers(len(COUNTS), size=(2, 6, 5)), rng.normal(size=(3, 5))
    loss, gradient, _ = net.backpropagate(weights, *window)
    perturbed_losses = [
        net.backpropagate(weights + step, *window)[0]
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_factored_softmax_sums_to_one(network):
    net, weights = network
    inputs = np.array([[3]])
    losses = [
        net.backpropagate(weights, inputs, inputs * 0 + s, np.ones((3, 1)))[0]
        for s in range(10)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_state_carries_across_windows_but_not_across_documents(network, monkeypatch):
    net, weights = network
    rng = np.random.default_rng(3)
    docs = [
        np.append(rng.integers(1, 10, size), END_TOKEN) for size in (7, 0, 90, 7, 30)
    ]
    expected = [
        -net.backpropagate(
            weights, np.roll(doc, 1)[:, None], doc[:, None], np.zeros((3, 1))
        )[0]
        for doc in docs
    ]
    monkeypatch.setattr(gru, "_SCORING_WINDOW", 8)
    offsets = np.cumsum([0, *map(len, docs)])
    assert net.log_likelihoods(weights, np.concatenate(docs), offsets) == pytest.approx(
        expected
    )


def test_counts_are_exact_for_lookup_table_and_joined_words(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(40))]
    docs = make_documents_df(spark, texts)
    model = fit_language_model(
        docs.filter("doc_id % 4 != 1"), vocabulary=20, tabled_words=600
    )
    assert 20 < len(model.lexicon.words) <= 600 < model.distinct

    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for n, doc_tokens in enumerate(tokens)
        if n % 4 != 1
        for token in doc_tokens
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    for row, doc_tokens in zip(
        sorted(score_documents(docs, model).collect()), tokens, strict=True
    ):
        probs = [
            (counts[token] + 1) / (model.tokens + model.distinct + 1)
            for token in doc_tokens
        ]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.unigram_score == pytest.approx(
            sum(map(math.log10, probs)), rel=1e-10
        )
        assert -math.inf < row.score < 0


def test_scores_match_reference_and_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_GROUP_TOKENS", 700)
    rng = random.Random(6)
    docs = make_documents_df(
        spark, [*(generate_text(rng, 40) for _ in range(60)), "é ñu 😀"]
    )
    fit_kwargs = dict(vocabulary=20, buckets=13, tabled_words=200)
    model, repartitioned_model = (
        fit_language_model(docs.repartition(n), **fit_kwargs) for n in (1, 20)
    )
    assert (model.weights == repartitioned_model.weights).all()

    counts = dict(model.word_counts.collect())
    lexicon = model.lexicon
    symbol_by_word = dict(
        zip([None, "", *lexicon.words.to_pylist()[:20]], lexicon.entry_symbols)
    )

    def get_symbol(word: str | None) -> int:
        suffix = int.from_bytes((word or "").encode()[-3:])
        return symbol_by_word.get(word, lexicon.bucket_symbols[suffix % 13])

    symbol_counts = Counter(lexicon.bucket_symbols)
    for word, count in counts.items():
        symbol_counts[get_symbol(word)] += count + 1
    params = model.network._parts(model.weights)
    starts = model.network.class_starts
    hidden_size = 24

    def activation(x: np.ndarray) -> np.ndarray:
        return x / np.sqrt(1 + x * x)

    def reference_log_prob(text: str) -> float:
        state = np.zeros(hidden_size)
        symbol = END_TOKEN
        total = 0.0
        for word in [*text.split(), None]:
            inputs = np.append(params.embedding[symbol], 1)
            symbol = get_symbol(word)
            reset, update = np.split(
                0.5 + 0.5 * activation(params.gates @ np.append(state, inputs)), 2
            )
            candidate = activation(params.proposal @ np.append(inputs, reset * state))
            state = update * state + (1 - update) * candidate
            exp_logits = np.exp(params.output @ np.append(state, 1))
            class_id = sum(starts <= symbol) - 1
            class_prob = (
                exp_logits[starts[-1] + class_id] / exp_logits[starts[-1] :].sum()
            )
            in_class_prob = (
                exp_logits[symbol]
                / exp_logits[starts[class_id] : starts[class_id + 1]].sum()
            )
            total += math.log10(
                class_prob
                * in_class_prob
                * (counts.get(word, 0) + 1)
                / symbol_counts[symbol]
            )
        return total

    texts = [generate_text(rng, 50), "never seen é ñu 😀 x", ""]
    scores = collect_by_id(
        score_documents(make_documents_df(spark, texts), model), "score"
    )
    assert scores == pytest.approx(
        [reference_log_prob(text) for text in texts], rel=1e-5
    )


def test_averaged_replicas_learn_word_order(spark):
    rng = random.Random(5)
    sequences = [
        [f"n{(start + i) % 30}" for i in range(rng.randint(40, 90))]
        for start in range(600)
    ]
    model = fit_language_model(
        make_documents_df(spark, [" ".join(words) for words in sequences[1:]])
    )
    held_out = sequences[0], rng.sample(sequences[0], len(sequences[0]))
    ordered, shuffled = sorted(
        score_documents(
            make_documents_df(spark, [*map(" ".join, held_out)]), model
        ).collect()
    )
    assert ordered.unigram_score == pytest.approx(shuffled.unigram_score)
    assert shuffled.score < ordered.unigram_score < 3 * ordered.score
