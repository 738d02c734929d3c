"""Feature engineering for the early-warning model."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from loanloom.functions.dates import snapshot_date
from loanloom.functions.loans import (
    is_scorable,
    loan_type,
    member_type,
    overdue_amount,
    restructured_flag,
)
from loanloom.functions.money import MONEY, null_to_zero, safe_divide
from loanloom.models.column_table import (
    COLUMN_TABLE_SCHEMA,
    to_dense_array,
    fit_column_table,
    with_sparse_inputs,
)
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.operators.star import JoinSide
from loanloom.plans.loanbook import (
    get_current_snapshot,
    get_active_loan_rows,
    with_product,
)
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store
from loanloom.sources.tables import Source, Tables, open_tables

NUMERIC_FEATURES = (
    "balance",
    "overdue",
    "dpd",
    "amount",
    "term",
    "rate",
    "instalment",
    "overdue_amount",
    "income",
    "surplus",
)
CATEGORICAL_FEATURES = (
    "branch_id",
    "product",
    "member_type",
    "activity",
    "frequency",
    "loan_type",
    "restructured",
)
# Optional model inputs, derived from the features above by ``prepare_model_features``.
DERIVED_NUMERIC_FEATURES = ("already_late", "instalment_burden")
EVALUATION_FEATURES = {"income", "surplus", "instalment_burden"}

_ZERO_FILLED_FEATURES = ("term", "instalment", "income", "surplus")
_GRANTED_STATUS = "3"


def get_scorable_rows(
    snapshots_df: DataFrame, tables: Tables, settings: Settings, *extra_sides: JoinSide
) -> DataFrame:
    """Return active loan rows that are current or became overdue within their snapshot month."""
    is_eligible = is_scorable(snapshot_date(col("period"), settings.as_of))
    return get_active_loan_rows(
        snapshots_df.filter(is_eligible), tables, settings, *extra_sides
    )


def get_granted_applications(tables: Tables) -> DataFrame:
    """Return the income and surplus declared on each granted application."""
    granted_df = tables["applications"].filter(col("status") == _GRANTED_STATUS)
    return granted_df.select("note_id", "income", "surplus")


def max_income_evaluation_side(tables: Tables) -> JoinSide:
    """Return a join side with only the highest-income evaluation per note, to avoid fan-out."""
    max_income_df = keep_latest_per_key(
        get_granted_applications(tables), ["note_id"], ["income", "surplus"]
    )
    return JoinSide(max_income_df, "note_id", "left")


def with_features(
    df: DataFrame, zero_fill_columns: Collection[str] = _ZERO_FILLED_FEATURES
) -> DataFrame:
    """Complete the 17 features on rows joined with loan, member, product and evaluation data."""
    return df.withColumns(
        {
            **{name: null_to_zero(name) for name in zero_fill_columns},
            "overdue_amount": overdue_amount(),
            "member_type": member_type(col("joined"), col("granted_at")),
            "loan_type": loan_type(),
            "restructured": restructured_flag(),
        }
    )


def build_feature_rows(
    snapshots_df: DataFrame,
    tables: Tables,
    settings: Settings,
    needed: Collection[str] = NUMERIC_FEATURES + CATEGORICAL_FEATURES,
) -> DataFrame:
    """Build features for the scorable rows, with one row per granted application of each note.

    Tables that supply none of the ``needed`` features are not read.
    """
    if EVALUATION_FEATURES.intersection(needed):
        evaluation_side = JoinSide(get_granted_applications(tables), "note_id", "left")
        df = get_scorable_rows(snapshots_df, tables, settings, evaluation_side)
    else:
        null_columns = dict.fromkeys(("income", "surplus"), lit(None).cast(MONEY))
        df = get_scorable_rows(snapshots_df, tables, settings).withColumns(null_columns)
    if "product" in needed:
        df = with_product(df, tables["products"])
    return with_features(df)


def prepare_model_features(features_df: DataFrame) -> DataFrame:
    """Add the derived features, and treat an income or surplus of 0 as a missing value."""
    instalment_to_income = safe_divide(col("instalment"), col("income"))
    return features_df.withColumns(
        {
            **{name: nullif(col(name), lit(0)) for name in ("income", "surplus")},
            "already_late": (col("dpd") > 0).cast("double"),
            "instalment_burden": when(instalment_to_income > 1, 1.0).otherwise(
                instalment_to_income
            ),
        }
    )


def warning_features(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 17 features and five display columns for today's scorable loans."""
    tables = open_tables(spark, source)
    return build_feature_rows(
        get_current_snapshot(tables, settings), tables, settings
    ).select(
        "branch",
        "note_id",
        "account_id",
        "member",
        "officer",
        "balance",
        "overdue",
        "dpd",
        "branch_id",
        "product",
        "member_type",
        "activity",
        "amount",
        "term",
        "rate",
        "frequency",
        "instalment",
        "overdue_amount",
        "income",
        "surplus",
        "loan_type",
        "restructured",
    )


def warning_feature_encoding(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save the column table on the last closed month, and use it to encode today's rows."""
    tables = open_tables(spark, source)
    last_month_df = tables["loan_months"].filter(
        col("period") == settings.months_back(1)
    )
    training_df = build_feature_rows(
        last_month_df, tables, settings, needed=CATEGORICAL_FEATURES
    )
    column_table_path = Store(spark, out).new_folder("warning_columns")
    fit_column_table(training_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES).write.parquet(
        column_table_path
    )

    features_df = prepare_model_features(
        warning_features(spark, tables, settings=settings)
    )
    encoded_df, vector_size = with_sparse_inputs(
        features_df.select(
            "note_id", "account_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        ),
        spark.read.schema(COLUMN_TABLE_SCHEMA).parquet(column_table_path),
    )
    vector = to_dense_array(col("inputs"), vector_size)
    return encoded_df.select("note_id", "account_id", vector.alias("features"))
