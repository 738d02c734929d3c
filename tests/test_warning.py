import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from loanloom import jobs
from loanloom.models import Input, LinearModel, TreeEnsemble, load_model, supplied_model
from loanloom.plain_sql import inline_shared_views
from loanloom.plans.warning.training import MODEL_FOLDER, MODEL_TESTS
from loanloom.sources.store import Store
from tests.comparing import run_sql, values


def load_labeled_examples(data_dir: Path) -> pd.DataFrame:
    """Load the labeled examples and their scorecard scores using the reference SQL."""
    columns, rows = run_sql(
        data_dir, inline_shared_views("FROM example WHERE period < '202610'")
    )
    return pd.DataFrame(rows, columns=columns)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_walk_forward_selects_and_saves_model_with_lowest_brier_score(
    spark, sample_data, out
):
    data_dir = sample_data / "sf0.01"
    scored_pdf = jobs.warning_model_walk_forward(spark, data_dir, out).toPandas()
    test_pdf = load_labeled_examples(data_dir).query("period >= '202607'")
    joined_pdf = test_pdf.merge(scored_pdf, on=["period", "note_id", "label"])
    assert len(joined_pdf) == len(scored_pdf) == 2 * len(test_pdf)
    for _, rows in joined_pdf.groupby("model"):
        assert auc(rows.label, rows.probability) >= auc(rows.label, rows.score) - 0.02

    joined_pdf["error"] = (joined_pdf.probability / 100 - joined_pdf.label) ** 2
    best_model = joined_pdf.groupby("model").error.mean().idxmin()
    assert (joined_pdf.chosen == (joined_pdf.model == best_model)).all()
    (model_path,) = (Path(out) / MODEL_FOLDER).iterdir()
    assert isinstance(
        load_model(spark, model_path),
        {"linear": LinearModel, "trees": TreeEnsemble}[best_model],
    )

    fold_metrics = Store(spark, out).table(MODEL_TESTS).read().collect()
    assert len(fold_metrics) == 6
    for metrics in fold_metrics:
        rows = joined_pdf[
            (joined_pdf.model == metrics.model) & (joined_pdf.period == metrics.period)
        ]
        assert metrics.auc == pytest.approx(auc(rows.label, rows.probability))
        assert metrics.brier == pytest.approx(rows.error.mean())


def test_every_edge_case_example_gets_a_valid_probability(spark, datasets):
    scored_df = jobs.warning_model_training(spark, datasets["awkward"])
    holdout_pdf = load_labeled_examples(datasets["awkward"]).query("period == '202609'")
    assert values(scored_df, "note_id", "label") == sorted(
        zip(holdout_pdf.note_id, holdout_pdf.label)
    )
    assert all(
        0 <= probability <= 100 for probability in values(scored_df, "probability")
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "awkward"])
def test_calibration_matches_isotonic_regression(spark, datasets, dataset):
    data_dir = datasets[dataset]
    counts = load_labeled_examples(data_dir).groupby("score").label.agg(["size", "sum"])
    cum_sizes, cum_sums = (
        np.concatenate([[0], counts[name].cumsum()]) for name in ("size", "sum")
    )

    def min_segment_mean(start: int, i: int) -> float:
        return (
            (cum_sums[i + 1 :] - cum_sums[start])
            / (cum_sizes[i + 1 :] - cum_sizes[start])
        ).min()

    # Max-min formula for isotonic regression: max over starts of the min segment mean over ends.
    expected = [
        max(min_segment_mean(start, i) for start in range(i + 1))
        for i in range(len(counts))
    ]
    scaled_scores, actual_sizes, positives, calibrated = zip(
        *values(jobs.warning_score_calibration(spark, data_dir))
    )
    assert list(scaled_scores) == [round(score * 100) for score in counts.index]
    assert (list(actual_sizes), list(positives)) == (
        list(counts["size"]),
        list(counts["sum"]),
    )
    assert calibrated == pytest.approx(expected)


def test_alert_reasons_are_top_positive_feature_contributions(spark, bank):
    bank.staffed().lend(
        dict(note_id="A", rate=60, dpd=5, n_rescheduled=1), dict(note_id="calm")
    )
    inputs = [
        Input("rate"),
        Input("dpd"),
        Input("restructured", "equals", "SI"),
        Input("income"),
    ]
    model = LinearModel(inputs, -4.0, [0.1, -0.1, 1.0, 1.0], [30.0, 1.0, 0.25, 0.0])
    reasons_df = jobs.alert_reasons(spark, bank, model=model)
    explanation_columns = (
        "position",
        "feature",
        "value",
        "contribution",
        "odds_factor",
    )
    assert values(reasons_df, "note_id", *explanation_columns) == [
        ("A", 1, "rate", "60.0", 3.0, pytest.approx(math.exp(3))),
        ("A", 2, "restructured", "SI", 0.75, pytest.approx(math.exp(0.75))),
    ]


def test_alert_reasons_support_tree_ensembles(spark, bank):
    bank.staffed().lend(dict(note_id="A", dpd=5, n_rescheduled=1, instalment=900))
    reasons_df = jobs.alert_reasons(spark, bank, model=supplied_model("boosted_trees"))
    assert values(reasons_df, "position", "feature", "contribution") == [
        (1, "dpd", pytest.approx(3.5)),
        (2, "restructured", pytest.approx(1.6)),
    ]
