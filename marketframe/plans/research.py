"""Research jobs that analyze funds and features: rankings, predictive power, risk and trend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketframe import columns
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.functions.returns import trailing_return
from marketframe.functions.windows import sessions_ago
from marketframe.models.correlation import correlation_matrix
from marketframe.operators import cross_section, signals
from marketframe.operators.sketches import feature_quantiles
from marketframe.plans.matrix import Matrix
from marketframe.plans.run import Run

DEFAULT_OUTCOME = columns.forward_return_name(5)
MOMENTUM = columns.trailing_return_name(20)
RANKED_FEATURES = (
    columns.trailing_return_name(1),
    columns.trailing_return_name(5),
    columns.trailing_return_name(20),
    columns.distance_to_average(100),
    columns.OVERNIGHT_RETURN,
)


def trailing_return_leaders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    horizon: int = 20,
    places: int = 10,
) -> DataFrame:
    """Return each session's top funds by trailing return and how long each has ranked there."""
    funds = Run(spark, data_dir, settings).fund_technicals()
    funds = funds.withColumn("trailing_return", trailing_return(sessions_ago, horizon))
    return cross_section.top_ranked_funds(funds, "trailing_return", places)


def cross_section_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    horizon: int = 20,
) -> DataFrame:
    """Compute the cross-sectional z-score and percentile of each fund's trailing return."""
    run = Run(spark, data_dir, settings)
    funds = run.fund_technicals()
    funds = funds.withColumn("trailing_return", trailing_return(sessions_ago, horizon))
    return cross_section.peer_scores(funds, "trailing_return", run.universe_size())


def quintile_returns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    signal: str = MOMENTUM,
    outcome: str = DEFAULT_OUTCOME,
) -> DataFrame:
    """Compute forward return and turnover by daily quintile of `signal` (momentum by default)."""
    run = Run(spark, data_dir, settings)
    return cross_section.quintile_returns(
        Matrix(run).rows, signal, outcome, run.universe_size()
    )


def feature_rank_correlations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    features: Sequence[str] = RANKED_FEATURES,
    outcome: str = DEFAULT_OUTCOME,
) -> DataFrame:
    """Compute each feature's daily rank correlation with the forward return (rank IC)."""
    run = Run(spark, data_dir, settings)
    return cross_section.rank_correlations(
        Matrix(run).rows, features, outcome, run.universe_size()
    )


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations of the features and label to identify redundant features."""
    return correlation_matrix(Matrix(Run(spark, data_dir, settings)).dataset())


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate tail quantiles, quartiles and median of each feature and the label."""
    return feature_quantiles(Matrix(Run(spark, data_dir, settings)).dataset())


def index_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    length: int = 60,
) -> DataFrame:
    """Compute each fund's rolling beta and correlation to changes in the volatility index."""
    run = Run(spark, data_dir, settings)
    index_ticker = run.config.index_ticker
    return signals.index_sensitivity(
        run.technicals(), run.universe, index_ticker, length
    )


def index_regime_returns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    outcome: str = DEFAULT_OUTCOME,
    calm_below: float = 13.0,
    stressed_from: float = 18.0,
) -> DataFrame:
    """Summarize forward returns in calm, normal and stressed regimes, per fund and overall."""
    matrix = Matrix(Run(spark, data_dir, settings)).rows
    index_level_col = columns.of_index("px_last")
    return cross_section.regime_returns(
        matrix, index_level_col, outcome, calm_below, stressed_from
    )


def max_drawdowns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return signals.max_drawdowns(Run(spark, data_dir, settings).merged_bars())


def moving_average_crossovers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    fast: int = 10,
    slow: int = 30,
) -> DataFrame:
    """Find the sessions on which a fund's fast moving average crosses its slow moving average."""
    funds = Run(spark, data_dir, settings).fund_technicals()
    return signals.moving_average_crossovers(funds, fast, slow)


def market_breadth(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    trend_length: int = 100,
) -> DataFrame:
    """Compute per-session advancers, decliners, median change and funds above their moving average."""
    run = Run(spark, data_dir, settings)
    moving_avg_col = columns.moving_average(trend_length)
    return cross_section.market_breadth(
        run.fund_technicals(), moving_avg_col, run.universe_size()
    )


def ewma_volatility(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    decay: float = 0.94,
) -> DataFrame:
    """Compute EWMA volatility, which reacts faster than the one-year standard deviation."""
    return signals.ewma_volatility(Run(spark, data_dir, settings).technicals(), decay)
