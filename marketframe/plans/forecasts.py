"""Jobs that train, evaluate and apply forward return models."""

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, row_number

from marketframe import columns
from marketframe.columns import CORE_FEATURES, DEFAULT_LABEL
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.functions.dates import as_date
from marketframe.functions.windows import ticker_window
from marketframe.models import forest, lasso, logistic, ridge
from marketframe.operators import evaluation
from marketframe.operators.datasets import select_model_columns
from marketframe.operators.entries import EntryRules, choose_thresholds
from marketframe.operators.tick_quality import CLEAN, flag_bad_prints
from marketframe.operators.tickers import filter_tickers
from marketframe.plans.matrix import Matrix
from marketframe.plans.run import Run
from marketframe.scratch import materialize
from marketframe.sources.snapshots import load_or_build, write_snapshot

log = logging.getLogger(__name__)


def pooled_return_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Fit and save one linear model for all funds as of the training date, or reuse it."""
    training_matrix = Matrix(Run(spark, data_dir, settings), training=True)
    return load_or_fit_pooled_model(training_matrix, features, label).drop("trained_on")


def per_ticker_return_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    min_rows: int = 60,
) -> DataFrame:
    """Fit and save a linear model for each fund with enough complete rows, or reuse them."""
    training_matrix = Matrix(Run(spark, data_dir, settings), training=True)

    def fit() -> DataFrame:
        examples = training_matrix.examples(features, [label])
        return ridge.fit_ridge(
            examples, features, label, per=["ticker"], min_rows=min_rows
        )

    parameters = {"features": features, "label": label, "min_rows": min_rows}
    return load_or_build(
        training_matrix.dataset_snapshot("fund_models", **parameters), fit
    )


def morning_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
) -> DataFrame:
    """Score the run date's rows with the saved pooled model and save them under that date."""
    return forecast_morning(Matrix(Run(spark, data_dir, settings)), features, label)


def forecast_morning(matrix: Matrix, features: Sequence[str], label: str) -> DataFrame:
    """Run `morning_forecasts` on an existing matrix, for jobs that also use the matrix."""
    settings = matrix.run.settings
    if settings.run_date < settings.training_date:
        log.warning("the model was trained on prices later than %s", settings.run_date)
    model = load_or_fit_pooled_model(matrix.for_training(), features, label)
    run_date_rows = matrix.dataset(
        features, [label], dates=(settings.run_date, settings.run_date)
    )
    snapshot = matrix.dataset_snapshot("forecasts", features=features, label=label)
    return write_snapshot(snapshot, ridge.score(run_date_rows, model))


def walk_forward_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    gap_days: int = 14,
) -> DataFrame:
    """Generate out-of-sample forecasts from a pooled model that is refitted every month."""
    examples = Matrix(Run(spark, data_dir, settings)).examples(features, [label])
    return ridge.walk_forward(examples, features, label, gap_days)


def forecast_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    gap_days: int = 14,
) -> DataFrame:
    """Evaluate the out-of-sample forecasts against a zero-return baseline for each month."""
    examples = Matrix(Run(spark, data_dir, settings)).examples(features, [label])
    return evaluation.compute_scorecard(
        ridge.walk_forward(examples, features, label, gap_days)
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    gap_days: int = 14,
    cost: float = 0.0005,
) -> DataFrame:
    """Backtest trading the out-of-sample forecasts at each open, net of transaction costs.

    `cost` is the fraction of each traded amount lost to spreads and fees. Every row with complete
    features is scored, labelled or not, so the weights have no look-ahead bias.
    """
    matrix = Matrix(Run(spark, data_dir, settings))
    return evaluation.backtest(
        _build_signals(matrix, features, label, gap_days), matrix.rows, cost
    )


def trade_slippage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    gap_days: int = 14,
    delays: Sequence[int] = (0, 1, 5, 30),
) -> DataFrame:
    """Measure the slippage of the backtest's trades at actual ticks, `delays` minutes after the open."""
    run = Run(spark, data_dir, settings)
    matrix = Matrix(run)
    ticks = run.table("trade_ticks")
    portfolio = evaluation.build_portfolio(
        _build_signals(matrix, features, label, gap_days), matrix.rows
    )
    # One row per session of the trade log, so it is safe to broadcast.
    session_dates = broadcast(
        ticks.select(col("session_date").alias("date")).distinct()
    )
    fund_ticks = filter_tickers(
        ticks.withColumn("ticker", col("sym")), run.universe
    ).drop("ticker")
    clean_ticks = flag_bad_prints(fund_ticks).filter(col("verdict") == CLEAN)
    delay_minutes = sorted(set(map(int, delays)))
    return evaluation.slippage(
        portfolio.join(session_dates, "date", "left_semi"), clean_ticks, delay_minutes
    )


def entry_threshold_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    horizon: int = EntryRules.holding_sessions,
    thresholds: Sequence[float] = EntryRules.thresholds,
    cost: float = EntryRules.cost,
    gap_days: int = EntryRules.gap_days,
) -> DataFrame:
    """Select the forecast threshold for entering a trade, per traded fund and month.

    Each threshold is backtested on the out-of-sample forecasts of the scaled return over `horizon`
    sessions. Each month uses the threshold that was most profitable before that month.
    """
    rules = EntryRules(tuple(map(float, thresholds)), horizon, cost, gap_days)
    run = Run(spark, data_dir, settings)
    return_col = columns.forward_return_name(horizon)
    label = columns.scaled(return_col)
    dataset = select_model_columns(Matrix(run).in_range, features, [label, return_col])
    numbered = dataset.withColumn("session", row_number().over(ticker_window()))
    examples = numbered.dropna(subset=[*features, label]).withColumnRenamed(
        return_col, "gain"
    )
    signals = ridge.walk_forward(
        examples, features, label, gap_days, keep=["session", "gain"]
    )
    return choose_thresholds(filter_tickers(signals, run.traded), rules)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] | None = None,
    recent_days: int = 28,
) -> DataFrame:
    """Measure how far each feature's recent values have drifted from its training distribution."""
    dataset = (
        Matrix(Run(spark, data_dir, settings)).dataset(features).drop(DEFAULT_LABEL)
    )
    return evaluation.feature_drift(
        dataset, settings.run_date - dt.timedelta(recent_days)
    )


def horizon_period_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    train_before: dt.date | str = "2018-06-01",
    test_from: dt.date | str = "2018-07-09",
) -> DataFrame:
    """Evaluate each combination of horizon and number of periods on held-out forward returns."""
    run = Run(spark, data_dir, settings)
    split_dates = as_date(train_before), as_date(test_from)
    return ridge.search_horizons(Matrix(run).rows, run.config, *split_dates)


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = CORE_FEATURES,
    label: str = DEFAULT_LABEL,
    train_before: dt.date | str = "2018-07-01",
    score_from: dt.date | str = "2018-07-15",
) -> DataFrame:
    """Predict the probability that a fund rises, training on earlier dates and scoring later ones."""
    examples = Matrix(Run(spark, data_dir, settings)).examples(features, [label])
    split_dates = as_date(train_before), as_date(score_from)
    return logistic.classify_direction(examples, features, label, *split_dates)


def sparse_feature_selection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    label: str = DEFAULT_LABEL,
    penalty: float = 0.02,
) -> DataFrame:
    """Select features by fitting a lasso on the training dataset."""
    features = columns.columns_known_at_open(settings.features)
    dataset = Matrix(Run(spark, data_dir, settings), training=True).dataset(
        features, [label]
    )
    return lasso.select_features(dataset, features, label, penalty)


def tree_return_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    label: str = DEFAULT_LABEL,
    label_limit: float | None = forest.LABEL_LIMIT,
) -> DataFrame:
    """Train and save a random forest; report its held-out forecasts and feature importances.

    Training labels are clipped to plus or minus `label_limit`, since a single 100x price outlier
    would otherwise dominate every split. Pass None to disable clipping.
    """
    features = columns.columns_known_at_open(settings.features)
    matrix = Matrix(Run(spark, data_dir, settings), training=True)
    train, test = forest.split_by_time(materialize(matrix.dataset(features, [label])))
    model = (
        None
        if train.isEmpty()
        else forest.fit_forest(train, features, label, label_limit)
    )
    if model is not None:
        # Update the pointer snapshot only after the model has been fully written.
        pointer = matrix.dataset_snapshot("forest", label=label)
        model_dir = f"models/{uuid.uuid4().hex}"
        model.save(f"{pointer.path}/{model_dir}")
        write_snapshot(
            pointer, spark.sql("SELECT :name AS folder", {"name": model_dir})
        )
    return forest.forest_report(model, test, label)


def saved_forest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *,
    label: str = DEFAULT_LABEL,
) -> PipelineModel:
    """Load the model that `tree_return_model` last saved with these settings."""
    matrix = Matrix(Run(spark, data_dir, settings), training=True)
    pointer = matrix.dataset_snapshot("forest", label=label)
    return PipelineModel.load(f"{pointer.path}/{pointer.read().first().folder}")


def load_or_fit_pooled_model(
    training_matrix: Matrix, features: Sequence[str], label: str
) -> DataFrame:
    """Load the pooled model's coefficients, fitting and saving the model first if none exists."""

    def fit() -> DataFrame:
        model = ridge.fit_ridge(
            training_matrix.examples(features, [label]), features, label
        )
        return model.withColumn(
            "trained_on", lit(training_matrix.run.settings.run_date)
        )

    snapshot = training_matrix.dataset_snapshot(
        "pooled_model", features=features, label=label
    )
    return load_or_build(snapshot, fit)


def _build_signals(
    matrix: Matrix, features: Sequence[str], label: str, gap_days: int
) -> DataFrame:
    """Generate out-of-sample forecasts for all rows with complete features, labelled or not."""
    dataset = select_model_columns(matrix.in_range, features, [label]).dropna(
        subset=list(features)
    )
    return ridge.walk_forward(dataset, features, label, gap_days)
