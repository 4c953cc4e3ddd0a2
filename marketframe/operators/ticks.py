"""Validation, deduplication and ordering of trade ticks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag

from marketframe.functions.dates import epoch_ms, in_regular_hours

TICK_COLUMNS = ("tick_id", "session_date", "time_ms", "sym", "price")
SYMBOL_SESSION_KEYS = ("sym", "session_date")
# Number of possible `tick_id` values. SQL parses this as a decimal, so products with it are exact.
N_TICK_IDS = 2**64
# Deduplication uses about 300 bytes of task memory per tick.
TICKS_PER_TASK = 500_000


def has_valid_price() -> Column:
    """Check whether the price is finite and positive. Spark orders NaN above infinity."""
    return (col("price") > 0) & (col("price") < float("inf"))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and a valid price. Duplicates are not removed."""
    return ticks.filter(col("sym").isNotNull() & has_valid_price())


def regular_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks traded during regular hours."""
    return ticks.filter(in_regular_hours(col("time_ms")))


def unique_ticks(ticks: DataFrame, n_ticks: int | None = None) -> DataFrame:
    """Deduplicate ticks by `tick_id`.

    Rows with the same `tick_id` are exact copies, so adding the symbol to the key does not change
    the result. It leaves only numeric columns to aggregate, which lets Spark use hash aggregation
    instead of sorting. Duplicates are rare, so they are dropped only after the shuffle: a map-side
    aggregation would hold every tick that a task reads in memory.

    Spark would size partitions by compressed bytes, under a tenth of their in-memory size, so the
    ticks are counted and the partition count is set explicitly if they exceed `TICKS_PER_TASK`.
    Pass an estimate as `n_ticks` when counting would trigger an expensive recomputation. It only
    affects the number of partitions.
    """
    keys = ["tick_id", "sym"]
    if n_ticks is None:
        n_ticks = ticks.count()
    if n_ticks <= TICKS_PER_TASK:
        return ticks.repartition(*keys).dropDuplicates(keys)
    n_cores = ticks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, 1 + n_ticks // TICKS_PER_TASK)
    return ticks.repartition(n_partitions, *keys).dropDuplicates(keys)


def is_replay(window: WindowSpec) -> Column:
    """Check whether a row has the same `tick_id` as the previous row in `window`.

    Cheaper than `unique_ticks` when the ticks have to be sorted anyway.
    """
    return lag("tick_id").over(window).eqNullSafe(col("tick_id"))


def session_trade_window() -> WindowSpec:
    """Return a window per symbol and session in trade order; only for symbols that fit one task."""
    return Window.partitionBy(*SYMBOL_SESSION_KEYS).orderBy("time_ms", "tick_id")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid and duplicate ticks."""
    return unique_ticks(valid_ticks(ticks))


def trade_epoch_ms() -> Column:
    """Return the trade time in milliseconds since the Unix epoch."""
    return epoch_ms(col("session_date"), col("time_ms"))


def trade_sort_key() -> Column:
    """Return a numeric key that orders ticks by time and then `tick_id`, for `min_by` and `max_by`.

    With a numeric key, Spark keeps one value per group. A struct key would force a sort-based
    aggregation.
    """
    return trade_epoch_ms() * expr(str(N_TICK_IDS)) + col("tick_id")


def trade_sort_key_sql(epoch_ms_expr: str, tick_id_expr: str) -> str:
    """Return `trade_sort_key` as SQL, built from the given trade time and tick ID expressions."""
    return f"({epoch_ms_expr}) * {N_TICK_IDS} + {tick_id_expr}"
