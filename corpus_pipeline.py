"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact, tokenize.

Each stage reads the previous stage's output. All stages except the last preserve the input schema,
including any extra columns, regardless of their names. Every stage processes texts without
truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.language_id import drop_rejected, fit_language_identifier
from loanloom.llm.pii import fit_pii_model, made_up_examples, redact_documents
from loanloom.llm.queries import read_table, tokenize_documents
from loanloom.llm.simhash import drop_near_duplicates
from loanloom.session import build_session, new_scratch_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the corpus's labels and drop texts that match no language.

    Texts that are null, empty, contain no letters or tie between languages are dropped. Duplicate
    rows are kept or dropped together. If no row is labeled, there is no training data and all rows
    are kept.
    """
    return drop_rejected(docs, fit_language_identifier(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, duplicate rows are kept once, and null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including all their duplicates.

    Null and empty texts are kept. Short items that occur in ordinary text by chance are only
    reported.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card numbers and phone numbers with tags. Keeps all rows."""
    return redact_documents(docs, fit_pii_model(made_up_examples(spark)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and digests. Null text is encoded as empty."""
    return tokenize_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_pii),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``<out>/<stage>``.

    These paths must not exist yet. ``out`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir)
    out = out or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the result of each stage")
    given = parser.parse_args()
    run(build_session(), given.source, given.out)
