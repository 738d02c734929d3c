"""Small corpora for tests. All text, including personal data, is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = " ".join(f"w{number * number % 977}x." for number in range(12_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "Two  WORDS",
    "12 34 !!",
    "a\x00b\x1cc\x85d\xa0e f",
    "Ünï ΟΔΟΣ İß é J\u030c 😀👍🏽 你好世界",
    "it's <|endoftext|>don't<|startoftext|> <|ENDOFTEXT|> </w>",
    "z" * 20_000,
    "la " * 3_000,
    LONG_TEXT,
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "label",
    "score",
    "spans",
    "matches",
    "simhash",
    "identity",
    "rejected",
    "anchors",
    "n_tokens",
    "token_ids",
    "_record",
    "_salt",
    "digest",
    "shard",
    "copy",
    "a.b",
)


def make_documents_table(
    texts: Sequence[str | None], ids: Sequence | None = None, **columns
) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **columns,
        }
    )


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None, **columns
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids, **columns)).coalesce(
        2
    )


def make_edge_case_table() -> pa.Table:
    """Build a table of edge-case texts with a duplicate row, reused and null IDs, and conflicting columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "another text under a used id",
        "no id at all",
        "no id at all",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, 5, None, None]
    lang = pa.array([("en", "de", None)[n % 3] for n in range(len(ids))])
    n_chars = pa.array([text and len(text) or None for text in texts], pa.int64())
    return make_documents_table(
        texts,
        ids,
        lang=lang,
        n_chars=n_chars,
        **dict.fromkeys(CONFLICTING_COLUMNS, ["x"] * len(ids)),
    )


def save_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi ten ru sa vo pel di nu",
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by ``doc_id``, which must be unique."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
