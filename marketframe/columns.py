"""Names of the generated columns, built in one place so that no job has to parse them."""

from collections.abc import Iterable

from marketframe.config import FeatureConfig

KEY_COLUMNS = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
OVERNIGHT_RETURN = "open_to_yday_close_return"
INTRADAY_RETURN = "close_to_open_return"


def scaled(name: str) -> str:
    """Return the column name for a volatility-scaled return, measured in standard deviations."""
    return f"{name}_scaled"


def of_index(name: str) -> str:
    """Return the column name for a volatility index feature joined onto the funds."""
    return f"vix_{name}"


def moving_average(length: int) -> str:
    """Return the column name for the mean close over the last `length` sessions."""
    return f"mov_avg_{length}d"


def distance_to_average(length: int) -> str:
    """Return the column name for the last price's relative distance from a moving average."""
    return f"px_last_to_{moving_average(length)}"


def trailing_return_name(horizon: int, skip: int = 0) -> str:
    """Return the column name for the `horizon`-session return ending `skip` sessions ago."""
    return f"total_return_{horizon}d_bk_{skip}d"


def trailing_return_names(horizon: int, periods: int) -> list[str]:
    """Return the column names for consecutive, non-overlapping trailing returns, latest first."""
    return [
        trailing_return_name(horizon, period * horizon) for period in range(periods)
    ]


def trailing_names_by_horizon(config: FeatureConfig) -> dict[str, list[str]]:
    """Return the lagged trailing return column names, grouped into one series per horizon."""
    return {
        f"total_returns_{h}d_bk": trailing_return_names(h, config.periods)
        for h in config.horizons
    }


def forward_return_name(horizon: int) -> str:
    """Return the column name for the return over the next `horizon` sessions."""
    return f"total_return_{horizon}d_fwd"


def columns_known_at_open(config: FeatureConfig) -> list[str]:
    """Return the feature columns that depend on neither the same day's close nor later prices."""
    return_cols = [
        name
        for h in config.horizons
        for name in trailing_return_names(h, config.periods)
    ]
    price_cols = [
        "open",
        OVERNIGHT_RETURN,
        "px_last",
        *map(distance_to_average, config.ma_windows),
    ]
    index_cols = map(of_index, [*price_cols, "chg_pct_1d"])
    return sorted([*return_cols, *map(scaled, return_cols), *price_cols, *index_cols])


def feature_matrix_columns(config: FeatureConfig) -> list[str]:
    """Return all non-key columns of the feature matrix."""
    label_cols = [forward_return_name(horizon) for horizon in config.horizons]
    eod_cols = [
        "stdev_1d",
        scaled(OVERNIGHT_RETURN),
        INTRADAY_RETURN,
        scaled(INTRADAY_RETURN),
    ]
    lookahead_cols = [
        *label_cols,
        *map(scaled, label_cols),
        *eod_cols,
        *map(of_index, eod_cols),
    ]
    return sorted([*columns_known_at_open(config), *lookahead_cols])


def non_key_columns(names: Iterable[str]) -> list[str]:
    """Return the given column names, excluding the panel's key columns."""
    return [name for name in names if name not in KEY_COLUMNS]


def require_columns(required: Iterable[str], available: Iterable[str]) -> None:
    """Raise a ValueError listing all required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")


DEFAULT_LABEL = scaled(forward_return_name(5))

# A small feature set with little redundancy, for the linear models.
CORE_FEATURES = (
    scaled(trailing_return_name(1)),
    scaled(trailing_return_name(5)),
    scaled(trailing_return_name(20)),
    scaled(trailing_return_name(20, skip=20)),
    distance_to_average(100),
    OVERNIGHT_RETURN,
    of_index("open"),
)
