"""Render a DataFrame of turns with a compiled template, shuffling the text only once."""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.batches import valid_utf8_text, slice_by_bytes, with_arrow_columns
from loanloom.llm.chat.compiler import TurnRenderer, compile_template
from loanloom.llm.chat.escaping import unescape
from loanloom.llm.chat.formats import CHATML, ChatFormat
from loanloom.operators.ordering import group_sum, sum_before, with_running_aggregates

PIECE_SCHEMA = """conv_id long, first_turn long, n_turns long, is_whole boolean, text string,
    loss_spans array<struct<start: int, end: int>>"""

_MAX_TURN_INDEX = (1 << 63) - 1


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = CHATML,
    *,
    add_generation_prompt: bool = False,
    piece_turns: int = 1024,
    piece_chars: int = 1 << 22,
    **template_vars: object,
) -> DataFrame:
    """Render each conversation to ``text``, with ``loss_spans`` marking its generation blocks.

    ``turns`` must have integer ``conv_id`` and ``turn`` columns, plus ``role`` and ``text``; other
    columns are ignored. Spans are end-exclusive code point offsets. ``template_vars`` are passed to
    the template.

    Each conversation produces one row with ``is_whole`` set, unless it is very long. Long
    conversations are split into pieces at turn boundaries: at turn numbers that are multiples of
    ``piece_turns``, and whenever a piece reaches ``piece_chars``. This spreads them across tasks.
    To rebuild the text, concatenate the pieces by ``first_turn``, the number of preceding turns.

    A null role or text is treated as empty, and rows with a null id form one conversation. Turns
    are ordered by turn number (nulls last), then role, then text. Duplicate rows become repeated
    turns, and rows with the same turn number stream through one task. Empty input returns no rows.
    """
    template_vars["add_generation_prompt"] = add_generation_prompt
    render = compile_template(chat_format.template, chat_format.controls, template_vars)
    arrow_schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )
        rows = (
            row
            for sub_batch in sub_batches
            for row in zip(*sub_batch.to_pydict().values())
        )
        buffer, buffered_chars = [], 0
        for piece in _render_pieces(rows, render, piece_chars):
            buffer.append(piece)
            buffered_chars += len(piece["text"]) + 1
            if buffered_chars >= piece_chars:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    cleaned_df = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        valid_utf8_text().alias("text"),
    )
    bucket = coalesce(expr(f"turn div {piece_turns:d}"), lit(_MAX_TURN_INDEX))
    aggregates = {"index": sum_before(lit(1)), "length": group_sum(lit(1))}
    indexed_df = with_running_aggregates(
        cleaned_df, ["conv_id"], ["turn", "role", "text"], aggregates, bucket
    )
    sorted_df = indexed_df.select(
        "conv_id", bucket.alias("stretch"), "role", "text", *aggregates
    )
    return sorted_df.mapInArrow(render_partition, PIECE_SCHEMA)


def with_turns_read_back(
    pieces_df: DataFrame, chat_format: ChatFormat = CHATML
) -> DataFrame:
    """Parse each piece's text and add unescaped ``turns`` and ``loss_text`` columns.

    Both are derived only from the text and its spans, so they reflect what a trainer would receive.
    """
    pattern = re.compile(chat_format.turn_pattern)

    def parse_batch(texts: pa.Array, spans: pa.Array) -> dict:
        texts = texts.to_pylist()
        return {
            "turns": [
                [tuple(map(unescape, turn)) for turn in pattern.findall(t)]
                for t in texts
            ],
            "loss_text": [
                "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in row_spans or ()
                )
                for text, row_spans in zip(texts, spans.to_pylist())
            ],
        }

    schema = "turns array<struct<role: string, text: string>>, loss_text string"
    return with_arrow_columns(pieces_df, parse_batch, schema, col("loss_spans"))


class _Piece:
    """Accumulates the rendered text and loss spans of consecutive turns in one conversation."""

    def __init__(self, conv_id: int | None, first_turn: int, length: int):
        self.conv_id = conv_id
        self.first_turn = first_turn
        self.length = length
        self.next_turn, self.chars = first_turn, 0
        self._texts, self._spans = [], []

    def add(self, segments: Iterable[tuple[str, bool]]) -> None:
        prev_in_loss = False
        for text, in_loss in segments:
            if not text:
                continue
            if in_loss:
                start = self._spans.pop()[0] if prev_in_loss else self.chars
                self._spans.append((start, self.chars + len(text)))
            self._texts.append(text)
            self.chars, prev_in_loss = self.chars + len(text), in_loss
        self.next_turn += 1

    def as_row(self) -> dict:
        n_turns = self.next_turn - self.first_turn
        return {
            "conv_id": self.conv_id,
            "first_turn": self.first_turn,
            "n_turns": n_turns,
            "is_whole": n_turns == self.length,
            "text": "".join(self._texts),
            "loss_spans": self._spans,
        }


def _render_pieces(
    rows: Iterable[tuple], render: TurnRenderer, max_chars: int
) -> Iterator[dict]:
    """Render each turn and concatenate consecutive turns from the same bucket into pieces."""
    for (conv_id, _), group in groupby(rows, lambda row: row[:2]):
        piece = None
        for _, _, role, text, index, length in group:
            if piece and (index != piece.next_turn or piece.chars >= max_chars):
                yield piece.as_row()
                piece = None
            piece = piece or _Piece(conv_id, index, length)
            piece.add(render(role, text, index, length))
        yield piece.as_row()
