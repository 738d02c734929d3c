"""Tests for the reports and pipeline on edge-case, empty and sample tables. All PII is synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

import corpus_pipeline
from loanloom.llm import queries
from tests.comparing import values
from tests.llm.corpora import (
    make_edge_case_table,
    generate_text,
    save_tables,
    make_documents_table,
)

REPORTS = [
    queries.pii_spans,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.shard_assignment,
    queries.languages,
    queries.toxicity_scores,
    queries.token_digests,
    queries.sentence_token_counts,
]
EDGE_CASE_TABLES = {
    "documents": make_edge_case_table(),
    "benchmark": pa.table(
        {"item_id": [1, None], "text": [None, "nothing that any document says"]}
    ),
    "labels": pa.table(
        {"doc_id": [0, 1, 3, 5, 6, 8, None], "toxic": [1, 0, 0, 1, None, 0, 1]}
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def outcomes(request, spark, tmp_path_factory):
    """Return the input document IDs and a future holding each job's output rows.

    The jobs run concurrently because they spend most of their time planning and waiting.
    """
    row_limit = None if request.param == "odd" else 0
    tables = {name: table[:row_limit] for name, table in EDGE_CASE_TABLES.items()}
    data_dir = save_tables(tmp_path_factory.mktemp(request.param), **tables)
    with ThreadPoolExecutor(4) as pool:
        jobs = corpus_pipeline.run, *REPORTS
        futures = {
            job: pool.submit(lambda run: values(run(spark, data_dir)), job)
            for job in jobs
        }
    return tables["documents"]["doc_id"].to_pylist(), futures


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_one_complete_row_per_document(outcomes, report):
    ids, rows = outcomes[0], outcomes[1][report].result()
    assert sorted(str(row[0]) for row in rows) == sorted(map(str, ids))
    if report is queries.near_duplicates:
        assert all(
            (doc_id is None) == (component is None) for doc_id, _, component in rows
        )
        rows = [row for row in rows if row[0] is not None]
    result_columns = (
        slice(1, -1) if report is queries.shard_assignment else slice(1, None)
    )
    assert all(
        value is not None and value == value
        for row in rows
        for value in row[result_columns]
    )


def test_pipeline_drops_blank_and_duplicate_rows(outcomes):
    input_ids = outcomes[0]
    output_ids = [row[0] for row in outcomes[1][corpus_pipeline.run].result()]
    assert bool(output_ids) == bool(input_ids)
    assert (
        not {0, 1, 2, 4, 6} & set(output_ids)
        and output_ids.count(3) <= 1
        and output_ids.count(None) <= 1
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 400, syllables)
        for syllables in ["ka lo mi ru", "sh th ing er"] * 10
    ]
    item = generate_text(rng, 30, "ka lo mi ru")
    pii_prefix = generate_text(rng, 50, "ka lo mi ru")
    texts += [
        "совсем другой язык без метки",
        texts[0],
        texts[1].upper() + " sh",
        f"{generate_text(rng, 50, 'ka lo mi ru')} {item[:40]}XX{item[43:]}",
        f"{pii_prefix} ana@example.org",
    ]
    docs = make_documents_table(
        texts, lang=["ka", "sh"] * 10 + [None] * 5, n_chars=[*map(len, texts)]
    )
    data_dir = save_tables(
        tmp_path, documents=docs, benchmark=pa.table({"item_id": [7], "text": [item]})
    )
    encoded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    *stages, _ = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage.columns == docs.column_names for stage in stages)
    assert [values(stage, "doc_id") for stage in [*stages, encoded_df]] == [
        [*range(20), *extra_ids]
        for extra_ids in ([21, 22, 23, 24], [23, 24], [24], [24], [24])
    ]
    assert values(stages[-1].filter("doc_id = 24"), "text") == [f"{pii_prefix} [EMAIL]"]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded_df.collect())


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")

    def evaluate_held_out(report, table: str, metric_expr: str) -> float:
        joined_df = report(spark, data_dir).join(
            queries.read_table(spark, data_dir, table), "doc_id"
        )
        return joined_df.filter("held_out").selectExpr(metric_expr).first()[0]

    assert (
        evaluate_held_out(queries.languages, "documents", "avg(int(lang_pred = lang))")
        > 0.98
    )
    assert (
        evaluate_held_out(
            queries.toxicity_scores, "labels", "avg(int(predicted = toxic))"
        )
        > 0.95
    )
    assert (
        evaluate_held_out(
            queries.language_model_scores, "documents", "avg(int(score > base_score))"
        )
        > 0.9
    )


def test_held_out_toxicity_recall_and_precision_are_at_least_90_percent(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, num_toxic, num_flagged = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert (
        num_toxic > 50
        and true_positives >= 0.9 * num_toxic
        and true_positives >= 0.9 * num_flagged
    )
