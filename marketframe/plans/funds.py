"""Jobs that model funds from their trailing year of daily returns."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.models import clusters, garch, portfolio, similarity
from marketframe.models.vectors import return_vectors
from marketframe.plans.run import Run
from marketframe.scratch import materialize


def similar_funds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 5
) -> DataFrame:
    """Find each fund's `count` nearest neighbours by return correlation."""
    return similarity.similar_funds(
        _build_return_vectors(Run(spark, data_dir, settings)), count
    )


def fund_families(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    threshold: float = 0.95
) -> DataFrame:
    """Group funds that are highly correlated, directly or transitively (connected components)."""
    return similarity.fund_families(
        _build_return_vectors(Run(spark, data_dir, settings)), threshold
    )


def fund_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    n_clusters: int = 8
) -> DataFrame:
    """Cluster funds into sector-like groups using only their returns."""
    return clusters.fund_clusters(
        _build_return_vectors(Run(spark, data_dir, settings)), n_clusters
    )


def market_factor_loadings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each fund's loading on the dominant common factor of all funds."""
    return portfolio.market_factor_loadings(
        _build_return_vectors(Run(spark, data_dir, settings))
    )


def risk_parity_weights(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    shrinkage: float = 0.1
) -> DataFrame:
    """Compute long-only portfolio weights that give every fund an equal risk contribution."""
    return portfolio.risk_parity_weights(
        _build_return_vectors(Run(spark, data_dir, settings)), shrinkage
    )


def garch_volatility_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a GARCH(1,1) model per fund and forecast the next session's volatility."""
    return garch.garch_models(_build_return_vectors(Run(spark, data_dir, settings)))


def _build_return_vectors(run: Run) -> DataFrame:
    return materialize(return_vectors(run.fund_technicals(), run.config.vol_window))
