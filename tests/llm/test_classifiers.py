"""Tests for the language and toxicity classifiers. The languages and toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import Row

from loanloom.llm import language_id, text_cnn
from loanloom.llm.batches import reduce_segments, with_arrow_columns
from loanloom.llm.fitting import balanced_sample, calibrate, sigmoid
from loanloom.llm.folding import from_code_points, normalize_texts
from loanloom.llm.language_id import (
    drop_rejected,
    fit_language_identifier,
    with_language,
)
from loanloom.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

SYLLABLES = {
    "ka": "ka lo mi ten ru sa",
    "sh": "sh th ing er lo wh",
    "zu": "zü ße ach mi keit en",
}
TOXIC_WORDS = ["grobnik", "vexxor", "plonkard"]


def generate_labeled_texts(
    rng: random.Random, count: int
) -> tuple[list[str], list[str]]:
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        generate_text(rng, rng.randint(8, 80), SYLLABLES[lang]) for lang in languages
    ], languages


def test_normalization_preserves_words_per_text():
    code_points, offsets = normalize_texts(["", "Straße,  ＡＢ1!", "?!", "é\nx", ""])
    texts = [from_code_points(code_points[a:b]) for a, b in zip(offsets, offsets[1:])]
    assert texts == ["", " strasse ab1", "", " é x", ""]


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # Deliberately invalid UTF-8: an "a" followed by only the first byte of an "é".
    docs = spark.range(1).selectExpr("CAST(X'61C3' AS string) AS text")
    echo_df = with_arrow_columns(
        docs, lambda texts: {"echo": texts.to_pylist()}, "echo string"
    )
    assert echo_df.select("echo").collect() == [("a\N{REPLACEMENT CHARACTER}",)]


def test_segments_are_reduced_across_blocks():
    rows = np.arange(20.0)[:, None]
    offsets = np.array([0, 0, 3, 4, 4, 17, 20, 20])
    totals = reduce_segments(
        np.add, np.zeros((7, 1)), offsets, lambda a, b: rows[a:b], block=4
    )
    assert totals.ravel().tolist() == [
        rows[a:b].sum() for a, b in zip(offsets, offsets[1:])
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts, _ = generate_labeled_texts(random.Random(1), 500)
    examples = make_documents_df(spark, texts, label=[n < 10 for n in range(500)])
    sample = balanced_sample(examples, max_rows=40, max_chars=30_000)
    assert sample == balanced_sample(
        examples.repartition(5), max_rows=40, max_chars=30_000
    )
    assert (len(sample), sum(row.label for row in sample)) == (30, 10)
    assert (
        0 < sum(len(row.text) for row in balanced_sample(examples, 500, 3_000)) <= 3_000
    )


def test_duplicates_do_not_change_sample(spark):
    examples = make_documents_df(
        spark, generate_labeled_texts(random.Random(1), 300)[0], label=[1] * 300
    )
    duplicates = (
        examples.limit(1).selectExpr("*", "explode(sequence(1, 200000))").drop("col")
    )
    sample = balanced_sample(examples, max_rows=100, max_chars=100_000)
    assert (
        len(sample) == 100
        and balanced_sample(examples.union(duplicates), 100, 100_000) == sample
    )


def test_cnn_trains_on_every_row_and_pooling_matches_reference(monkeypatch):
    texts = [*generate_labeled_texts(random.Random(4), 30)[0], ""]
    original_windows = text_cnn.TextCnn.windows
    input_ids = []
    with monkeypatch.context() as patch:
        patch.setattr(
            text_cnn.TextCnn,
            "windows",
            lambda net, x: input_ids.append(id(x)) or original_windows(net, x),
        )
        net = text_cnn.fit_text_cnn(texts, np.arange(31) % 2, fewest_steps=40)
    assert len(input_ids) == 62 and len(set(input_ids)) == 31

    def reference_margin(text: str) -> float:
        buckets, _ = text_cnn._hash_words_to_buckets(normalize_texts([text]), net.width)
        word_vectors = [
            sum(net.embeddings[bucket] for bucket in word_buckets)
            for word_buckets in buckets.T
        ]
        windows = [
            np.concatenate(word_vectors[i : i + net.width])
            for i in range(len(word_vectors) - 2)
        ]
        max_pooled = [
            max(window @ kernel for window in windows) for kernel in net.filters.T
        ]
        return net.bias + np.maximum(max_pooled + net.filter_bias, 0) @ net.weights

    assert net.margins(normalize_texts(texts)) == pytest.approx(
        [reference_margin(text) for text in texts], abs=1e-4
    )


def test_language_log_odds_match_reference_and_ties_pick_first_language():
    rng = np.random.default_rng(5)
    embeddings = np.column_stack([rng.normal(size=(1 << 17, 3)), np.ones(1 << 17)])
    embeddings[0], weights = 0, rng.normal(size=(3, 2))[:, [0, 1, 1]]
    texts = generate_labeled_texts(random.Random(5), 20)[0]
    predictions = language_id.LanguageIdentifier(
        tuple("abc"), embeddings, weights
    ).predict(normalize_texts(texts))

    def hash_to_bucket(subword: str) -> int:
        hash_value = 0x811C9DC5
        for char in subword:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        return hash_value >> 15

    for text, language, margin in zip(texts, *predictions):
        padded = [f" {word} " for word in text.casefold().split()]
        ngrams = [
            w[i : i + n]
            for w in padded
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        buckets = [
            hash_to_bucket(ngram)
            for ngram in ngrams
            if ngram != " " and hash_to_bucket(ngram)
        ]
        score_a, score_b, _ = np.exp(embeddings[buckets, :3].mean(axis=0) @ weights)
        best = max(score_a, score_b)
        total = score_a + 2 * score_b + np.e
        assert language == ("a" if score_a > score_b else "b")
        assert margin == pytest.approx(np.log(best / (total - best)))


def test_unlabeled_corpus_keeps_all_rows(spark, caplog):
    docs = make_documents_df(spark, ["some words", None]).selectExpr(
        "*", "string(null) AS lang"
    )
    assert drop_rejected(docs, fit_language_identifier(docs)).count() == 2
    assert "no language was learned" in caplog.text


def test_calibration_recovers_slope_and_threshold():
    margins = np.linspace(-6, 9, 60)
    bins = [
        Row(margin=m, rows=10_000, positives=10_000 * sigmoid(2 * (m - 1.5)))
        for m in margins
    ]
    assert calibrate(bins) == pytest.approx((2, 1.5), abs=0.01)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(2)
    texts, languages = generate_labeled_texts(rng, 200)
    identifier = fit_language_identifier(
        make_documents_df(spark, [*texts, "x"], lang=[*languages, None])
    )

    texts, languages = generate_labeled_texts(rng, 100)
    texts.append(
        generate_text(rng, 2_000, SYLLABLES["ka"])
        + " "
        + generate_text(rng, 20_000, SYLLABLES["zu"])
    )
    docs = make_documents_df(
        spark, [*texts, "привет как ваши дела", None, "", "12 ²!"], rejected=["x"] * 105
    )
    *known, unknown, null, empty, digits = sorted(
        with_language(docs, identifier).collect()
    )
    assert [row.lang_pred for row in known] == [*languages, "zu"]
    assert all(0.5 < row.lang_score <= 1 and not row.rejected for row in known)
    assert unknown.rejected and unknown.lang_pred in SYLLABLES
    assert {(r.lang_pred, r.lang_score, r.rejected) for r in (null, empty, digits)} == {
        ("und", 0, True)
    }
    assert collect_by_id(drop_rejected(docs, identifier), "rejected") == ["x"] * 101


def test_detects_toxicity_at_any_position_in_held_out_texts(spark):
    rng = random.Random(3)

    def generate_examples(count: int) -> tuple[list, list, list]:
        texts, languages = generate_labeled_texts(rng, count)
        labels = [int(rng.random() < 0.2) for _ in texts]
        for i in np.flatnonzero(labels):
            words = texts[i].split()
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
            texts[i] = " ".join(words)
        return texts, languages, labels

    texts, languages, labels = generate_examples(400)
    model = fit_toxicity_model(
        make_documents_df(spark, texts, lang=languages, toxic=[None, *labels[1:]])
    )
    assert len(set(model.by_language.values())) == len(SYLLABLES)

    texts, _, labels = generate_examples(200)
    long_text = generate_text(rng, 30_000, SYLLABLES["ka"])
    docs = make_documents_df(
        spark, [*texts, f"{long_text} GROBNIK!!", long_text, *EDGE_CASE_TEXTS]
    )
    rows = sorted(with_toxicity(docs, model).collect())
    assert all(
        0 <= row.toxicity <= 1 and row.is_toxic == (row.toxicity >= 0.5) for row in rows
    )
    assert sum(row.is_toxic != label for row, label in zip(rows, labels)) <= 4
    assert [row.is_toxic for row in rows[200:]] == [
        True,
        *[False] * (1 + len(EDGE_CASE_TEXTS)),
    ]
