"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately would not match the tokens seen in training, because a token can
cross a section boundary. Instead, token character spans are joined to sections within each task,
so the counts add up to the document total and tokens are never shuffled.
"""

import base64
import os
from functools import cached_property
from operator import add
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
    zip_with,
)

from loanloom.llm.batches import to_list_array, lengths_to_offsets, with_arrow_columns
from loanloom.llm.columns import let, prefix_scan, unique_column_name

# How to attribute a token that overlaps several sections: to the first, the last, or the one with
# the largest character overlap (ties go to the first).
AttributionRule = Literal["first", "last", "most"]

# Pre-tokenization pattern for byte-level rank files. Long whitespace runs are matched in chunks,
# which produces the same splits but limits the regex engine's stack usage.
BYTE_LEVEL_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s"
)

_SENTENCE_PATTERN = r"(?s)(?=.)(?:[^.!?\n]++|[.!?]++(?!\s))*+[.!?]*+\s*+"
_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"


class SpanTokenizer:
    """A byte-level tokenizer loaded from a rank file. It is lossless, so lengths give offsets."""

    def __init__(self, path: str | os.PathLike, pattern: str = BYTE_LEVEL_PATTERN):
        self._source = Path(path).read_bytes()
        self._pattern = pattern

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and token counts per text.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        encoding, char_counts, is_continuation = self._index
        encoded = [
            encoding.encode_to_numpy(text, disallowed_special=()) for text in texts
        ]
        ids = np.concatenate(encoded)
        ends = np.cumsum(char_counts[ids])
        return (
            ends - char_counts[ids] - is_continuation[ids],
            ends,
            np.array([len(tokens) for tokens in encoded]),
        )

    @cached_property
    def _index(self) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        """The encoder, plus each token's UTF-8 lead byte count and if it starts mid-character."""
        lines = map(bytes.split, self._source.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        char_counts, is_continuation = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in ranks.items():
            is_lead_byte = [byte & 0xC0 != 0x80 for byte in token]
            char_counts[rank], is_continuation[rank] = sum(is_lead_byte), not all(
                is_lead_byte[:1]
            )
        encoding = tiktoken.Encoding(
            "ranks", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, char_counts, is_continuation


def sentence_spans(text: Column) -> Column:
    """Return sentence spans, split after a newline or after ., ! or ? followed by whitespace."""
    return _spans_from_parts(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0))


def paragraph_spans(text: Column) -> Column:
    """Return one span per line, including its trailing newlines."""
    return _spans_from_parts(regexp_extract_all(text, lit(_PARAGRAPH_PATTERN), 0))


def concat_fields_with_spans(
    fields: list[Column | str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one span per field, treating null fields as empty.

    Separators are excluded from the spans.
    """
    parts = array(*(coalesce(field, lit("")) for field in fields))
    return array_join(parts, separator), _spans_from_parts(parts, len(separator))


def with_token_counts(
    docs: DataFrame,
    sections: Column,
    tokenizer: SpanTokenizer,
    rule: AttributionRule = "most",
) -> DataFrame:
    """Add ``n_tokens``, and ``section_tokens`` with one count per entry of ``sections``.

    Sections are structs with a ``start`` and exclusive ``end`` in code points, in any order. Each
    token is counted once. ``n_crossing`` counts tokens that overlap several sections, which are
    attributed by ``rule``; ``n_outside`` counts tokens that overlap none. A range shared by
    overlapping sections belongs to the one that starts first, with ties broken by array order.
    Bounds are clipped to the text.

    Null texts and null section arrays are treated as empty, and a section with a null bound has no
    tokens. Duplicate rows get identical counts. Empty input returns an empty DataFrame.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")

    def count_tokens(texts: pa.Array, spans: pa.ListArray) -> dict:
        texts = texts.to_pylist()
        token_starts, token_ends, n_tokens = tokenizer.spans(texts)
        n_sections = spans.value_lengths().fill_null(0).to_numpy()
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        text_starts = np.repeat(text_offsets[:-1], n_sections)
        text_ends = np.repeat(text_offsets[1:], n_sections)
        starts, ends = (
            pc.struct_field(spans.flatten(), field) for field in ("start", "end")
        )
        span_starts = np.clip(
            text_starts + starts.fill_null(text_offsets[-1]).to_numpy(),
            text_starts,
            text_ends,
        )
        span_ends = np.clip(
            text_starts + ends.fill_null(0).to_numpy(), text_starts, text_ends
        )
        section_ids, is_crossing = _assign_tokens_to_sections(
            token_starts, token_ends, span_starts, span_ends, rule
        )

        offsets = lengths_to_offsets(n_sections)
        counts = np.bincount(section_ids, minlength=len(span_starts))
        crossing_counts = np.bincount(
            section_ids[is_crossing], minlength=len(span_starts)
        )
        return {
            "n_tokens": n_tokens,
            "section_tokens": to_list_array(counts, offsets),
            "n_crossing": np.diff(lengths_to_offsets(crossing_counts)[offsets]),
            "n_outside": n_tokens - np.diff(lengths_to_offsets(counts)[offsets]),
        }

    schema = "n_tokens bigint, section_tokens array<bigint>, n_crossing bigint, n_outside bigint"
    # Spark cannot plan a Python UDF over nested lambdas; explode keeps them in an earlier operator.
    sections_col = unique_column_name(docs, "_sections")
    docs = docs.withColumn(sections_col, explode(array(sections)))
    return with_arrow_columns(docs, count_tokens, schema, col(sections_col)).drop(
        sections_col
    )


def _spans_from_parts(parts: Column, sep_length: int = 0) -> Column:
    def build_spans(lengths: Column) -> Column:
        ends = prefix_scan(transform(lengths, lambda length: length + sep_length), add)
        return zip_with(
            lengths,
            ends,
            lambda length, end: struct(
                (end - sep_length - length).alias("start"),
                (end - sep_length).alias("end"),
            ),
        )

    return let(transform(parts, lambda part: F.length(part)), build_spans)


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections; return each matched token's section and crossing flag."""
    order = np.argsort(span_starts, kind="stable")
    span_starts = span_starts[order]
    span_ends = span_ends[order]
    span_starts[1:] = np.maximum(span_starts[1:], np.maximum.accumulate(span_ends)[:-1])
    non_empty = span_starts < span_ends
    order = order[non_empty]
    span_starts = span_starts[non_empty]
    span_ends = span_ends[non_empty]

    first = np.searchsorted(span_ends, token_starts, "right")
    last = np.searchsorted(span_starts, token_ends) - 1
    assigned = (last if rule == "last" else first).copy()
    is_crossing = first < last
    if rule == "most" and is_crossing.any():
        offsets = np.arange((last - first).max() + 1)
        candidates = np.minimum(
            first[is_crossing, None] + offsets, last[is_crossing, None]
        )
        overlap = np.minimum(span_ends[candidates], token_ends[is_crossing, None])
        overlap -= np.maximum(span_starts[candidates], token_starts[is_crossing, None])
        assigned[is_crossing] += overlap.argmax(axis=1)
    is_matched = first <= last
    return order[assigned[is_matched]], is_crossing[is_matched]
