import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from loanloom.llm.bpe import (
    MergeTable,
    WordBpe,
    resolve_tokenizer_path,
    with_decoded,
    with_round_trip,
    with_token_ids,
)
from loanloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from loanloom.llm.token_counts import (
    SpanTokenizer,
    concat_fields_with_spans,
    paragraph_spans,
    sentence_spans,
    with_token_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df


@pytest.fixture(scope="module")
def ours() -> WordBpe:
    return WordBpe(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_table_matches_naive_bpe(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = (min(rng.choices(range(len(vocab)), k=2)) for _ in "lr")
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right))
            vocab.append(vocab[left] + vocab[right])
    table = MergeTable(["a", "b"], merges)
    for _ in range(100):
        tokens = rng.choices([0, 0, 1], k=rng.randint(1, 30))
        word = "".join(vocab[token] for token in tokens)
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
        ]:
            rank, pos = min(candidates)
            tokens[pos : pos + 2] = [rank + 2]
        assert table.encode(word) == tokens


def test_token_ids_match_library_on_unicode_and_sample_data(library, sample_data):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x20000, 53),
    ]
    texts = [f"A{c}b {c}{c}'S 1{c}" for c in map(chr, code_points)]
    texts += pq.read_table(sample_data / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    actual = (
        WordBpe(resolve_tokenizer_path(WORD_TOKENIZER))
        .encode(pa.array(texts))
        .to_pylist()
    )
    for text, ids in zip(texts, actual, strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_edge_case_round_trip_matches_library(spark, ours, library):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).coalesce(1)
    expected = [
        library.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    digests = [sha256(np.array(ids, "<u4")).hexdigest() for ids in expected]
    round_trip_df = with_round_trip(docs_df, ours).select(
        "token_ids", "ids_sha256", "decoded"
    )
    assert round_trip_df.collect() == list(zip(expected, digests, decoded))
    assert (
        collect_by_id(with_decoded(with_token_ids(docs_df, ours), ours), "decoded")
        == decoded
    )


def test_decode_skips_null_and_out_of_range_ids(library):
    ids = pa.array([None, [320, None, -4, 10**6, 321], []], pa.list_(pa.int32()))
    decoded = WordBpe(resolve_tokenizer_path(WORD_TOKENIZER)).decode(ids)
    assert decoded.to_pylist() == ["", library.decode([320, 321]), ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_token_attribution_matches_brute_force_over_reference_offsets(spark, rule):
    rng = random.Random(1)
    reference = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    reference.encode_special_tokens, reference.post_processor = True, None
    texts = [
        *EDGE_CASE_TEXTS[:-3],
        *["Understanding international relationships. 你好 😀 é\n\nok"] * 20,
    ]
    boundaries = [
        sorted(rng.choices(range(len(text or "") + 3), k=14)) for text in texts
    ]
    sections = [
        rng.sample([dict(start=a, end=b) for a, b in pairwise(offsets)], 10)
        for offsets in boundaries
    ]
    docs_df = make_documents_df(spark, texts, parts=sections).coalesce(1)
    counts_df = with_token_counts(
        docs_df,
        col("parts"),
        SpanTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)),
        rule,
    )

    for row in counts_df.collect():
        spans = reference.encode(row.text or "", add_special_tokens=False).offsets
        section_by_pos = {
            pos: n for n, s in enumerate(row.parts) for pos in range(s.start, s.end)
        }
        counts, n_crossing = [0] * 10, 0
        for start, end in spans:
            overlaps = [
                section_by_pos[pos]
                for pos in range(start, end)
                if pos in section_by_pos
            ]
            if overlaps:
                counts[
                    {
                        "first": overlaps[0],
                        "last": overlaps[-1],
                        "most": max(overlaps, key=overlaps.count),
                    }[rule]
                ] += 1
            n_crossing += len(set(overlaps)) > 1
        assert (row.n_tokens, row.section_tokens, row.n_crossing) == (
            len(spans),
            counts,
            n_crossing,
        )
        assert row.n_outside == len(spans) - sum(counts)


def test_token_counts_for_field_spans_and_invalid_sections(spark):
    tokenizer = SpanTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    text, field_spans = concat_fields_with_spans(["title", "note", "body"], "\n")
    fields_df = make_documents_df(
        spark,
        [""],
        title=["A title"],
        note=pa.nulls(1, pa.string()),
        body=["one two three"],
    )
    counts_df = with_token_counts(
        fields_df.withColumn("text", text), field_spans, tokenizer
    )
    assert counts_df.select("section_tokens", "n_outside").collect() == [([2, 0, 3], 2)]

    bounds = [(None, 5), (0, None), (3, 99), (-5, 7), (9, 2)]
    parts = [None, [dict(start=a, end=b) for a, b in bounds], [None]]
    docs_df = make_documents_df(spark, ["one two three"] * 3, parts=parts).coalesce(1)
    counts_df = with_token_counts(docs_df, col("parts"), tokenizer)
    assert collect_by_id(counts_df, "section_tokens") == [[], [0, 0, 1, 2, 0], [0]]


def test_long_character_runs_are_encoded_without_truncation():
    texts = ["a" * 1_200_000, " " * 1_200_000 + "x", "\n" * 1_200_001]
    _, ends, counts = SpanTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER)).spans(texts)
    assert counts.tolist() == [300_000, 1_200_000, 600_001] and ends[-1] == sum(
        map(len, texts)
    )


def test_sentence_and_paragraph_spans_cover_entire_text(spark):
    text = "\nOne v1.2 é😀. Two?!  Three\n\nfour..."
    row = (
        spark.range(1)
        .select(sentence_spans(lit(text)), paragraph_spans(lit(text)))
        .first()
    )
    assert [[text[start:end] for start, end in spans] for spans in row] == [
        ["\n", "One v1.2 é😀. ", "Two?!  ", "Three\n\n", "four..."],
        ["\n", "One v1.2 é😀. Two?!  Three\n\n", "four..."],
    ]
