"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.pii import (
    KINDS,
    fit_pii_model,
    made_up_examples,
    redact_documents,
    with_pii,
)
from loanloom.llm.pii.boosting import fit_boosted_trees
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_edge_case_table,
)

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
EXPECTED_REDACTIONS = {
    "😀 é ana.r@mail.example.com, 10.0.0.255": "😀 é [EMAIL], [IP]",
    "write to ana [at] example [dot] org today": "write to [EMAIL] today",
    "ask josé@example.org for it": "ask [EMAIL] for it",
    "call (415) 555-0134 or 415-555-0199.": "call [PHONE] or [PHONE].",
    "the host 2001:db8:85a3::8a2e:370:7334 and 192[.]0[.]2[.]17 too": "the host [IP] and [IP] too",
    "my card is 4111 1111 1111 1112 thanks": "my card is [CARD] thanks",
    "see +1 (269) 555-3296 4111111111111111 here": "see [PHONE] [CARD] here",
    "both 4111111111111111 4012888888881881 work": "both [CARD] [CARD] work",
}
NON_PII_TEXTS = [
    "Licensed under Apache License, Version 2.0.",
    "order 6625883203433323 shipped on 2026-03-14 at 12:30:45",
    "isbn 978-3-16-148410-0, pages 1999-2004, total $1234.56",
    "we met at noon. Then build 999.300.1.7 failed",
]
# PII and non-PII formats that do not appear in the training data.
HELD_OUT_PII = {
    "email": [
        "ana_r+news@example.co.uk",
        "ana (at) example (dot) com",
        "ana [AT] example [DOT] org",
        "müller@example.de",
        "ana at example dot co dot uk",
        "ana@example[.]com",
    ],
    "ip": [
        "192(.)0(.)2(.)17",
        "198 [dot] 51 [dot] 100 [dot] 7",
        "203[.]0.113.9",
        "fd12:3456:789a::1",
        "2001:DB8:0:0:8:800:200C:417A",
        "2001:0db8:0000:0000:0000:ff00:0042:8329",
    ],
    "card": [
        "4111/1111/1111/1111",
        "3782-822463-10005",
        "3782.822463.10005",
        "4222222222222",
        "3056 930902 5904",
        "5555.5555.5555.4444",
    ],
    "phone": [
        "1-415-555-0134",
        "(415)555-0134",
        "415 555 0134",
        "+44 (0)20 7946 0958",
        "020 7946 0958",
        "030/2312 5000",
        "01.99.00.12.34",
        "+49 30/23125000",
    ],
}
HELD_OUT_NON_PII = [
    "2026/03/14",
    "1,234,567.89",
    "12.5 - 13.75",
    "v10.4.1-rc2",
    "SKU 4471-0098",
    "48.8566, 2.3522",
    "1920x1080",
    "01:02:03",
    "0-306-40615-2",
    "3.14159265358979",
    "05-11-2026",
    "#1700000000",
]
SENTENCE_TEMPLATES = ["It was {} in the end.", "{}", "She wrote down {}, twice"]
LONG_REPETITIVE_TEXTS = [
    "7" * 200_000,
    "1-" * 50_000,
    "a." * 50_000,
    "x@" + "a." * 50_000,
    "é a@b.co " * 3_000,
]
_RNG = random.Random(1)
_FUZZ_FRAGMENTS = [
    *"0129 .-+@(é😀",
    "255.",
    "256.",
    "0001.",
    "a.b",
    "4111111111111111",
    "+1 555 0100",
]
FUZZ_TEXTS = ["".join(_RNG.choices(_FUZZ_FRAGMENTS, k=40)) for _ in range(300)]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_strict_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in KINDS
        for match in re.finditer(STRICT_PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(made_up_examples(spark))


@pytest.fixture(scope="module")
def found(spark, model) -> dict:
    texts = [
        *EXPECTED_REDACTIONS,
        *NON_PII_TEXTS,
        *LONG_REPETITIVE_TEXTS,
        *FUZZ_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return {
        row.text: row
        for row in with_pii(make_documents_df(spark, texts), model).collect()
    }


def test_certain_spans_match_strict_patterns(found):
    seen_kinds = set()
    for text in [*EXPECTED_REDACTIONS, *NON_PII_TEXTS, *FUZZ_TEXTS]:
        certain_spans = [span[:3] for span in found[text].spans if span.certain]
        assert certain_spans == find_strict_spans(text)
        seen_kinds.update(span[0] for span in certain_spans)
    assert seen_kinds == set(KINDS)


def test_model_detects_pii_missed_by_strict_patterns(found):
    assert {
        text: found[text].redacted for text in EXPECTED_REDACTIONS
    } == EXPECTED_REDACTIONS


def test_recall_and_false_positive_rate_on_held_out_formats(spark, model):
    kind_by_value = {
        value: kind for kind, examples in HELD_OUT_PII.items() for value in examples
    }
    cases = [
        (value, template)
        for value in [*kind_by_value, *HELD_OUT_NON_PII]
        for template in SENTENCE_TEMPLATES
    ]
    docs = make_documents_df(
        spark, [template.format(value) for value, template in cases]
    )
    errors = [
        value
        for (value, template), redacted in zip(
            cases, collect_by_id(with_pii(docs, model), "redacted")
        )
        if redacted
        != template.format(
            f"[{kind_by_value[value].upper()}]" if value in kind_by_value else value
        )
    ]
    false_negatives = [value for value in errors if value in kind_by_value]
    assert len(false_negatives) <= 0.2 * len(kind_by_value) * len(
        SENTENCE_TEMPLATES
    ), errors
    assert len(errors) - len(false_negatives) <= 0.2 * len(HELD_OUT_NON_PII) * len(
        SENTENCE_TEMPLATES
    ), errors


def test_non_pii_and_edge_case_texts_are_unchanged(found):
    for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS]:
        assert (found[text].spans, found[text].redacted) == ([], text)


def test_redaction_removes_exactly_the_characters_of_overlapping_spans(found):
    for text in FUZZ_TEXTS:
        redacted_positions = {
            pos for span in found[text].spans for pos in range(span.start, span.end)
        }
        expected = "".join(
            char for pos, char in enumerate(text) if pos not in redacted_positions
        )
        assert re.sub(r"\[[A-Z]+\]", "", found[text].redacted) == expected


def test_handles_long_repetitive_texts_and_many_spans(found):
    assert [len(found[text].spans) for text in LONG_REPETITIVE_TEXTS] == [
        0,
        0,
        0,
        1,
        3_000,
    ]
    assert found[LONG_REPETITIVE_TEXTS[-1]].redacted == "é [EMAIL] " * 3_000


def test_redaction_preserves_rows_and_schema_without_python_udfs_or_shuffle(
    spark, model, capsys
):
    docs = spark.createDataFrame(make_edge_case_table()).coalesce(1)
    redacted_df = redact_documents(docs, model)
    assert redacted_df.schema.simpleString() == docs.schema.simpleString()
    assert redacted_df.drop("n_chars").collect() == docs.drop("n_chars").collect()
    redacted_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange|from_json", capsys.readouterr().out
    )


def test_untrained_model_detects_only_certain_spans(spark):
    untrained_model = fit_pii_model(made_up_examples(spark, rows=0))
    docs = make_documents_df(spark, ["a@b.co or (415) 555-0134"], n_chars=[24])
    assert redact_documents(docs, untrained_model).collect() == [
        (0, "[EMAIL] or (415) 555-0134", 25)
    ]


def test_tree_expression_matches_reference_traversal(spark):
    features = np.random.default_rng(1).integers(0, 40, (300, 6))
    labels = (features[:, 0] > 10) & ((features[:, 3] > 20) | (features[:, 5] < 8))
    ensemble = fit_boosted_trees(
        features, np.ones(300), labels * 1.0, rounds=12, depth=3
    )

    def reference_margin(vector: np.ndarray) -> float:
        margin = 0.0
        for tree in json.loads(ensemble.trees):
            leaves = tree["leaves"]
            for split in tree["splits"]:
                left, right = np.split(np.array(leaves), 2)
                leaves = right if vector[split["feature"]] > split["above"] else left
            margin += leaves[0]
        return margin

    features_df = spark.createDataFrame(pa.table({"features": features.tolist()}))
    margins = [
        row[0]
        for row in features_df.select(
            ensemble.margin(features_df["features"])
        ).collect()
    ]
    assert margins == pytest.approx(list(map(reference_margin, features)))
    assert [margin > 0 for margin in margins] == labels.tolist()
