"""Content digests for validating formatted conversations against their source data."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.llm.batches import slice_by_bytes
from loanloom.llm.chat.formats import CHATML, ChatFormat
from loanloom.llm.chat.formatting import with_turns_read_back

_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")


def conversation_digests(
    pieces_df: DataFrame, chat_format: ChatFormat = CHATML
) -> DataFrame:
    """Return one row per conversation with counts and SHA-256 digests of its parsed content.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers all text within the loss spans. Single-piece conversations are hashed before the shuffle.
    Partial SHA-256 digests cannot be merged, so the pieces of a longer conversation are hashed
    incrementally in order, without collecting them in memory.
    """
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    hash_inputs = zip(_HASH_COLUMNS, (array_join(turn_texts, ""), col("loss_text")))
    is_whole = col("is_whole")
    partials_df = with_turns_read_back(pieces_df, chat_format).select(
        "conv_id",
        "first_turn",
        is_whole,
        size("turns").alias("n_turns"),
        length("loss_text").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        *(
            when(is_whole, unhex(sha2(text, 256)))
            .otherwise(text.cast("binary"))
            .alias(name)
            for name, text in hash_inputs
        ),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["turns_sha256"])
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        digests = (
            _digest_conversation(group)
            for _, group in groupby(rows, lambda row: row["conv_id"])
        )
        for output_rows in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    sorted_df = partials_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(digest_partition, _SCHEMA)


def _digest_conversation(pieces: Iterator[dict]) -> dict:
    result = next(pieces)
    if result["is_whole"]:
        return result | {name: result[name].hex() for name in _HASH_COLUMNS}
    hashers = {name: sha256(result[name]) for name in _HASH_COLUMNS}
    for piece in pieces:
        for name in _COUNT_COLUMNS:
            result[name] += piece[name]
        for name in _HASH_COLUMNS:
            hashers[name].update(piece[name])
    return result | {name: hashers[name].hexdigest() for name in _HASH_COLUMNS}
