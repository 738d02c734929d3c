"""Training of models that predict which performing loans become overdue in the next month."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from loanloom.functions.dates import snapshot_date
from loanloom.functions.loans import is_scorable
from loanloom.models import Model, load_model, save_model
from loanloom.models.fitting import TrainingSet
from loanloom.models.quality import evaluate_scores
from loanloom.operators.keyed import keep_latest_per_key
from loanloom.operators.sizing import repartition_by_keys, estimate_partitions
from loanloom.operators.star import JoinSide, star_join
from loanloom.plans.loanbook import (
    LOAN_KEY,
    get_current_snapshot,
    has_balance,
    get_loan_terms,
    deduplicate_snapshots,
    get_member_profiles,
    adjacent_month_row,
    build_officer_roster,
    with_officer,
    with_product,
)
from loanloom.plans.warning.features import (
    CATEGORICAL_FEATURES,
    DERIVED_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
    max_income_evaluation_side,
    build_feature_rows,
    prepare_model_features,
    with_features,
)
from loanloom.session import run_concurrently, materialize
from loanloom.settings import DEFAULTS, Settings
from loanloom.sources.store import Store, TableSpec
from loanloom.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

MODEL_FOLDER = "warning_model"
MODEL_TESTS = TableSpec(
    "warning_model_tests",
    "model string, period string, examples bigint, positives bigint, auc double, brier double",
)

# Order matters: the first candidate wins a tie on test error.
_CANDIDATE_TRAINERS = {"linear": TrainingSet.fit_linear, "trees": TrainingSet.fit_trees}


def last_labelled_period(settings: Settings) -> str:
    """Return the latest period whose labels are final because the following month has closed."""
    return settings.months_back(2)


def build_labelled_examples(
    snapshots_df: DataFrame, loans_df: DataFrame, settings: Settings
) -> DataFrame:
    """Join deduplicated, scorable snapshots to loans; ``label`` is 1 if overdue a month later."""
    closed_months_df = snapshots_df.filter(col("period") < settings.period)
    scorable = is_scorable(snapshot_date(col("period"), settings.as_of))
    num_partitions = estimate_partitions(closed_months_df)
    return (
        deduplicate_snapshots(closed_months_df)
        .withColumn("outcome", adjacent_month_row(["overdue"], 1))
        .filter(has_balance() & scorable & col("outcome").isNotNull())
        .withColumn("label", when(col("outcome.overdue") > 0, 1).otherwise(0))
        .drop("outcome")
        .transform(repartition_by_keys, num_partitions, *LOAN_KEY)
        .join(repartition_by_keys(loans_df, num_partitions, *LOAN_KEY), LOAN_KEY)
    )


def warning_model_training(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a logistic model, then score the last labelled month as a holdout set."""
    examples = _build_examples_with_features(open_tables(spark, source), settings)
    holdout_period = last_labelled_period(settings)
    model_path = _save(
        _build_training_set(examples, before=holdout_period).fit_linear(),
        Store(spark, out),
    )
    scored_df = load_model(spark, model_path).score(
        examples.filter(col("period") == holdout_period)
    )
    return scored_df.select("note_id", "label", "probability")


def warning_model_walk_forward(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    months: int = 3,
) -> DataFrame:
    """Select between a logistic model and boosted trees using walk-forward validation.

    For each of the last ``months`` labelled months, both candidates are trained on all earlier
    months and tested on that month. The candidate with the lower mean squared error is selected,
    and its latest fit is saved.
    """
    store = Store(spark, out)
    examples = _build_examples_with_features(open_tables(spark, source), settings)
    periods = [settings.months_back(offset) for offset in range(months + 1, 1, -1)]
    fold_models = run_concurrently(
        spark, *(partial(_fit_candidates, examples, period) for period in periods)
    )

    prediction_dfs = (
        model.score(examples.filter(col("period") == period)).select(
            lit(model_type).alias("model"), "period", "note_id", "label", "probability"
        )
        for period, models in zip(periods, fold_models)
        for model_type, model in models.items()
    )
    scored_df = materialize(reduce(DataFrame.unionByName, prediction_dfs))

    metrics_table = store.table(MODEL_TESTS)
    metrics_table.replace(
        evaluate_scores(scored_df, ["model", "period"], settings.high_risk)
    )
    squared_error = F.sum(col("brier") * col("examples"))
    errors = dict(metrics_table.read().groupBy("model").agg(squared_error).collect())
    best_type = min(
        _CANDIDATE_TRAINERS, key=lambda model_type: errors.get(model_type, 0.0)
    )
    _save(fold_models[-1][best_type], store)
    return scored_df.withColumn("chosen", col("model") == best_type)


def alert_reasons(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    model: Model | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the top positive feature contributions for each note the model currently flags.

    ``contribution`` is the feature's effect on the log-odds relative to a typical loan, and
    ``odds_factor`` is the same effect as an odds ratio. For a note with several scores, the highest
    is explained. If no ``model`` is given, a logistic model is trained first.
    """
    tables = open_tables(spark, source)
    if model is None:
        model = _build_training_set(
            _build_examples_with_features(tables, settings), settings.period
        ).fit_linear()
    features_df = prepare_model_features(
        build_feature_rows(get_current_snapshot(tables, settings), tables, settings)
    )
    output_cols = [
        "branch",
        "officer",
        "note_id",
        "account_id",
        "member",
        "probability",
    ]
    feature_cols = sorted(model.features.intersection(features_df.columns))
    alerts_df = model.score(features_df).filter(
        col("probability") >= settings.high_risk
    )
    alerts_df = keep_latest_per_key(
        alerts_df.select(*output_cols, *feature_cols),
        ["note_id"],
        [*output_cols[::-1], *feature_cols],
    )

    contributions = model.contributions(alerts_df)
    reason_structs = (
        struct(
            contributions[name].alias("contribution"),
            lit(name).alias("feature"),
            col(name).cast("string").alias("value"),
        )
        for name in feature_cols
    )
    top_reasons = F.slice(sort_array(array(*reason_structs), asc=False), 1, count)
    return (
        alerts_df.select(*output_cols, posexplode(top_reasons).alias("index", "reason"))
        .filter(col("reason.contribution") > 0)
        .select(
            *output_cols,
            (col("index") + 1).alias("position"),
            "reason.feature",
            "reason.value",
            "reason.contribution",
            exp("reason.contribution").alias("odds_factor"),
        )
    )


def _build_examples_with_features(tables: Tables, settings: Settings) -> DataFrame:
    """Build labelled examples with the scoring features, none of which leak future months' data."""
    branches_df = build_officer_roster(tables["officers"], settings).select(
        "officer_id", "branch_id"
    )
    # Join members and evaluations to loans first, since there are far fewer loans than examples.
    members_side = JoinSide(
        get_member_profiles(tables["members"]), "account_id", "left"
    )
    loans_df = star_join(get_loan_terms(tables), members_side)
    labelled_df = build_labelled_examples(
        tables["loan_months"],
        loans_df.join(*max_income_evaluation_side(tables)),
        settings,
    )
    labelled_df = with_officer(
        with_product(labelled_df, tables["products"]), branches_df, "left"
    )
    features_df = prepare_model_features(with_features(labelled_df))
    # Cast to double once; otherwise every fit would convert the decimals in several passes.
    numeric_cols = (
        col(name).cast("double") for name in NUMERIC_FEATURES + DERIVED_NUMERIC_FEATURES
    )
    return materialize(
        features_df.select(
            "period", "note_id", "label", *numeric_cols, *CATEGORICAL_FEATURES
        )
    )


def _build_training_set(examples: DataFrame, before: str) -> TrainingSet:
    train_df = examples.filter(col("period") < before)
    return TrainingSet(
        train_df, NUMERIC_FEATURES + DERIVED_NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def _fit_candidates(examples: DataFrame, before: str) -> dict[str, Model]:
    training_set = _build_training_set(examples, before)
    fit_tasks = (partial(fit, training_set) for fit in _CANDIDATE_TRAINERS.values())
    return dict(
        zip(_CANDIDATE_TRAINERS, run_concurrently(examples.sparkSession, *fit_tasks))
    )


def _save(model: Model, store: Store) -> str:
    model_path = store.new_folder(MODEL_FOLDER)
    save_model(store.spark, model, model_path)
    log.info("saved the model in %s", model_path)
    return model_path
