"""Shared helpers for the small classifiers: bounded training samples and full-data calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    exp,
    greatest,
    least,
    length,
    lit,
)

from loanloom.llm.columns import hash_uniform

_CALIBRATION_FRACTION = 0.2
_BINS_PER_UNIT = 8
_MAX_MARGIN = 30.0
_MAX_LABELS = 10_000


def split_for_calibration(
    examples: DataFrame, key: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Split into training and calibration sets. Rows with the same ``key`` go to the same set."""
    is_holdout = hash_uniform("calibration", key) < _CALIBRATION_FRACTION
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def balanced_sample(examples: DataFrame, max_rows: int, max_chars: int) -> list[Row]:
    """Collect untruncated (``text``, ``label``) rows within both limits, split evenly by label.

    Rows are deduplicated and sampled by a hash of their text, so neither the sample nor its order
    depends on the partitioning. Raises ValueError if there are more than 10,000 labels.
    """
    # Each row costs at least max_chars / max_rows, so a single budget enforces both limits.
    cost = greatest(length("text"), lit(-(-max_chars // max_rows))).alias("cost")
    cost_df = examples.select(
        "text", "label", cost, hash_uniform("sample", "text").alias("lot")
    )
    deduped_df = cost_df.drop("text").distinct()
    totals = deduped_df.groupBy("label").agg(F.sum("cost")).take(_MAX_LABELS + 1)
    if len(totals) > _MAX_LABELS:
        raise ValueError(f"more than {_MAX_LABELS} different labels")
    if not totals:
        return []
    label_budget = max_chars // len(totals)
    fractions = create_map(
        *(lit(x) for label, total in totals for x in (label, 2 * label_budget / total))
    )
    candidates_df = cost_df.filter(
        (col("lot") < fractions[col("label")]) & (col("cost") <= label_budget)
    )
    running_cost = F.sum("cost").over(Window.partitionBy("label").orderBy("lot"))
    sample_df = (
        candidates_df.distinct()
        .withColumn("spent", running_cost)
        .filter(col("spent") <= label_budget)
    )
    return sorted(sample_df.select("lot", "label", "text").collect())


class Calibration(NamedTuple):
    """Platt scaling: a sigmoid with the given ``slope`` that maps ``threshold`` to 0.5."""

    slope: float = 1.0
    threshold: float = 0.0

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + exp(self.slope * (self.threshold - margin)))


def margin_histogram(scored_df: DataFrame, *group_cols: str) -> list[Row]:
    """Count total and ``positive`` rows in a few hundred ``margin`` bins per group."""
    clipped = least(greatest("margin", lit(-_MAX_MARGIN)), lit(_MAX_MARGIN))
    bin_centre = (F.round(clipped * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("margin")
    counts = count("*").alias("rows"), count_if("positive").alias("positives")
    return sorted(scored_df.groupBy(*group_cols, bin_centre).agg(*counts).collect())


def calibrate(
    bins: list[Row], prior: Calibration = Calibration(), l2_penalty: float = 4.0
) -> Calibration:
    """Fit a calibration to a margin histogram. Regularization keeps small samples near ``prior``."""
    if not bins:
        return prior
    margin, counts, positives = np.array(
        [(b.margin, b.rows, b.positives) for b in bins], float
    ).T
    features = np.column_stack([margin, np.ones_like(margin)])
    coef = prior_coef = np.array([prior.slope, -prior.slope * prior.threshold])

    def loss(trial_coef: np.ndarray) -> float:
        logits = features @ trial_coef
        delta = trial_coef - prior_coef
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + l2_penalty / 2 * delta @ delta
        )

    for _ in range(50):
        probs = sigmoid(features @ coef)
        gradient = features.T @ (counts * probs - positives) + l2_penalty * (
            coef - prior_coef
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        coef = min(
            (coef - newton_step / 2**halvings for halvings in range(20)), key=loss
        )
    return (
        Calibration(float(coef[0]), float(-coef[1] / coef[0])) if coef[0] > 0 else prior
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
