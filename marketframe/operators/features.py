"""Model features and forward-return labels, computed from the technicals table.

A feature block builds a set of named column expressions. Any number of blocks are evaluated in one
pass over each ticker's rows, so combining them needs no join, and rows become wide only in the
final projection. The only join adds the index features, which have one row per session.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.config import FeatureConfig
from marketframe.functions import returns
from marketframe.functions.numeric import finite_or_null
from marketframe.functions.returns import Lookup, lag_eod_features
from marketframe.functions.windows import OffsetCache
from marketframe.operators.tickers import Tickers, filter_tickers

FeatureExprs = dict[str, Column]
FeatureBlock = Callable[[Lookup], FeatureExprs]


def return_features(
    funds: DataFrame, lookback: int, horizon: int, periods: int
) -> DataFrame:
    """Compute `periods` trailing `lookback`-session returns and the raw `horizon` forward return."""

    def block(at: Lookup) -> FeatureExprs:
        label = {
            columns.forward_return_name(horizon): returns.forward_return(at, horizon)
        }
        return returns.lagged_returns(at, lookback, periods) | label

    return compute_block(funds, block)


def horizon_features(funds: DataFrame, config: FeatureConfig) -> DataFrame:
    """Compute raw and scaled trailing returns and labels for each horizon."""
    return compute_block(funds, partial(horizon_block, config=config))


def open_features(
    technicals: DataFrame, universe: Tickers, config: FeatureConfig
) -> DataFrame:
    """Compute the open, overnight and intraday returns, and volatility for funds and the index."""
    funds = compute_block(filter_tickers(technicals, universe), open_block)
    return attach_index_open(funds, technicals, config)


def trend_features(
    technicals: DataFrame, universe: Tickers, config: FeatureConfig
) -> DataFrame:
    """Compute the last price and its distance from each moving average for funds and the index."""
    funds = compute_block(
        filter_tickers(technicals, universe), partial(trend_block, config=config)
    )
    return attach_index_eod(funds, technicals, config)


def eod_features(funds: DataFrame, config: FeatureConfig) -> DataFrame:
    """Compute fund-level horizon and trend features as of each session's close, without a lag."""
    return compute_block(
        funds, lambda at: horizon_block(at, config) | trend_block(at, config)
    )


def feature_matrix(
    technicals: DataFrame, universe: Tickers, config: FeatureConfig
) -> DataFrame:
    """Build all features and labels for each fund as of each session's open.

    End-of-day columns, including labels, are lagged by one session; open columns use the current
    session's values. Columns are sorted by name.
    """

    def fund_block(at: Lookup) -> FeatureExprs:
        lagged_at = lag_eod_features(at)
        return (
            horizon_block(lagged_at, config)
            | trend_block(lagged_at, config)
            | open_block(at)
        )

    def index_block(at: Lookup) -> FeatureExprs:
        return _index_eod_block(lag_eod_features(at), config) | _index_open_block(at)

    funds = compute_block(filter_tickers(technicals, universe), fund_block)
    matrix = _attach_index(funds, technicals, config, index_block)
    names = sorted(columns.non_key_columns(matrix.columns))
    return matrix.select(
        *KEY_COLUMNS, *(finite_or_null(name).alias(name) for name in names)
    )


def attach_index_eod(
    df: DataFrame, technicals: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Join the index's moving-average distances, level and daily change by date."""
    return _attach_index(
        df, technicals, config, partial(_index_eod_block, config=config)
    )


def attach_index_open(
    df: DataFrame, technicals: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Join the index's open features by date."""
    return _attach_index(df, technicals, config, _index_open_block)


def compute_block(technicals: DataFrame, block: FeatureBlock) -> DataFrame:
    """Evaluate a feature block and return the key columns and its features."""
    offsets = OffsetCache()
    exprs = [expr.alias(name) for name, expr in block(offsets).items()]
    return offsets.fetch(technicals).select(*KEY_COLUMNS, *exprs)


def combine_features(*tables: DataFrame) -> DataFrame:
    """Full outer join separately built feature tables on the key columns."""
    names = [
        name for table in tables for name in columns.non_key_columns(table.columns)
    ]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"columns in more than one table: {', '.join(duplicates)}")
    return reduce(
        lambda left, right: left.join(right, list(KEY_COLUMNS), "full"), tables
    )


def horizon_block(at: Lookup, config: FeatureConfig) -> FeatureExprs:
    """Build expressions for each horizon's trailing returns and open-adjusted label, raw and scaled."""
    exprs = {}
    for horizon in config.horizons:
        raw_returns = returns.lagged_returns(at, horizon, config.periods)
        raw_returns[columns.forward_return_name(horizon)] = (
            returns.adjust_forward_to_open(at, horizon)
        )
        exprs |= raw_returns | returns.scale_returns(at, raw_returns, horizon)
    return exprs


def trend_block(at: Lookup, config: FeatureConfig) -> FeatureExprs:
    """Build expressions for the distance from each moving average and the last price."""
    distances = {
        columns.distance_to_average(length): returns.price_to_moving_average(at, length)
        for length in config.ma_windows
    }
    return distances | {"px_last": at("px_last", 0)}


def open_block(at: Lookup) -> FeatureExprs:
    """Build expressions for the open, raw and scaled overnight and intraday returns, and volatility."""
    exprs = {"open": at("open", 0)}
    for raw_returns in (
        {columns.OVERNIGHT_RETURN: returns.overnight_return(at)},
        {columns.INTRADAY_RETURN: returns.intraday_return(at)},
    ):
        exprs |= raw_returns | returns.scale_returns(at, raw_returns)
    return exprs | {"stdev_1d": at("stdev_1d", 0)}


def _index_eod_block(at: Lookup, config: FeatureConfig) -> FeatureExprs:
    return trend_block(at, config) | {"chg_pct_1d": at("chg_pct_1d", 0)}


def _index_open_block(at: Lookup) -> FeatureExprs:
    # The index is quoted in percentage points; convert its open to a fraction for the models.
    return open_block(at) | {"open": at("open", 0) / 100}


def _attach_index(
    df: DataFrame, technicals: DataFrame, config: FeatureConfig, block: FeatureBlock
) -> DataFrame:
    def renamed_block(at: Lookup) -> FeatureExprs:
        return {columns.of_index(name): expr for name, expr in block(at).items()}

    index_features = compute_block(
        technicals.filter(col("ticker") == config.index_ticker), renamed_block
    )
    # One row per session regardless of the number of funds, so it is safe to broadcast.
    index_features = broadcast(
        index_features.drop("ticker").withColumnRenamed("date", "index_date")
    )
    return df.join(index_features, col("date") == col("index_date"), "left").drop(
        "index_date"
    )
