"""Evaluation metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loanloom.functions.money import null_to_zero, safe_divide, total
from loanloom.operators.ordering import preceding_rows_window


def score_histogram(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``examples`` and ``positives`` per ``probability``, in at most 10,001 rows per group."""
    return scored_df.groupBy(*group_cols, "probability").agg(
        count("*").alias("examples"), count_if(col("label") == 1).alias("positives")
    )


def evaluate_scores(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute precision and recall at ``threshold``, and exact ``auc`` and ``brier``, per group.

    All metrics are derived from the score histogram, which avoids sorting or self-joining examples.
    """
    examples = col("examples")
    positives = col("positives")
    negatives = examples - positives
    probability = col("probability") / 100
    lower_scores_window = preceding_rows_window(group_cols, "probability")
    # Mann-Whitney U: pair each positive with every lower-scored negative, counting ties as half.
    concordant_pairs = positives * (
        null_to_zero(F.sum(negatives).over(lower_scores_window)) + negatives / 2
    )
    squared_error = positives * (1 - probability) ** 2 + negatives * probability**2

    is_flagged = col("probability") >= threshold
    flagged = total(when(is_flagged, examples))
    true_positives = total(when(is_flagged, positives))
    return (
        score_histogram(scored_df, group_cols)
        .withColumn("wins", concordant_pairs)
        .groupBy(*group_cols)
        .agg(
            F.sum(examples).alias("examples"),
            F.sum(positives).alias("positives"),
            flagged.alias("flagged"),
            true_positives.alias("hits"),
            safe_divide(true_positives, flagged).alias("precision"),
            safe_divide(true_positives, F.sum(positives)).alias("recall"),
            safe_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            safe_divide(F.sum(squared_error), F.sum(examples)).alias("brier"),
        )
    )
