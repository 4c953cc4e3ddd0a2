"""Select each fund's forecast threshold for trade entry by walk-forward backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    datediff,
    explode,
    lit,
    signum,
    size,
    sort_array,
    struct,
    trunc,
    try_element_at,
    when,
)

# Round scores so that floating-point differences from summation order do not break ties.
SCORE_DECIMALS = 10


@dataclass(frozen=True)
class EntryRules:
    """Parameters for simulating trades.

    Attributes:
        thresholds: Candidate thresholds; a trade opens when the absolute forecast exceeds the
            selected one.
        holding_sessions: Holding period, including the entry session, during which no new trade
            can open.
        cost: Transaction cost per trade (spreads and fees), expressed as a return.
        gap_days: Each month's threshold is selected using only trades opened more than this many
            days before the month starts, to avoid look-ahead bias.
    """

    thresholds: Sequence[float] = (0.0, 0.1, 0.2, 0.4, 0.8)
    holding_sessions: int = 5
    cost: float = 0.001
    gap_days: int = 14

    def __post_init__(self) -> None:
        if not self.thresholds or min(self.thresholds) < 0 or self.holding_sessions < 1:
            raise ValueError(f"no trade can be replayed by {self}")


def choose_thresholds(
    signals: DataFrame, rules: EntryRules = EntryRules()
) -> DataFrame:
    """Select the `threshold` with the highest historical return for each `ticker` and `month`.

    `signals` has one row per ticker and `date`, with the `session` index, the `forecast`, and the
    holding-period return as `gain`. The result includes the selected threshold's `past_return` and
    its out-of-sample `n_trades` and `month_return`. Ties go to the largest threshold.

    Each entry depends on earlier trades, so a fund's signals are collected into one array and
    processed sequentially. The array's size is bounded by the number of trading sessions.
    """
    net_return = (col("gain") * signum("forecast") - rules.cost).alias("earning")
    signal = struct("session", "date", F.abs("forecast").alias("strength"), net_return)
    signals_by_ticker = signals.groupBy("ticker").agg(
        sort_array(collect_list(signal)).alias("signals"),
        collect_set(trunc("date", "month")).alias("months"),
    )
    thresholds = lit(sorted(set(map(float, rules.thresholds))))
    simulated = signals_by_ticker.withColumn("threshold", explode(thresholds)).select(
        "ticker", "months", "threshold", _trades(rules.holding_sessions).alias("trades")
    )

    month = col("month")
    past_trades = F.filter(
        "trades", lambda trade: datediff(month, trade["date"]) > rules.gap_days
    )
    month_trades = F.filter(
        "trades", lambda trade: trunc(trade["date"], "month") == month
    )
    scored = simulated.withColumn("month", explode("months")).withColumns(
        {"past_return": _total_pnl(past_trades), "present": month_trades}
    )
    candidate = struct(
        F.round("past_return", SCORE_DECIMALS).alias("score"),
        "threshold",
        "past_return",
        size("present").cast("long").alias("n_trades"),
        _total_pnl(col("present")).alias("month_return"),
    )
    best_candidates = scored.groupBy("ticker", "month").agg(
        F.max(candidate).alias("best")
    )
    return best_candidates.select("ticker", "month", "best.*").drop("score")


def _trades(holding_sessions: int) -> Column:
    """Return the `signals` that open a trade at the row's `threshold`."""

    def append_if_flat(trades: Column, signal: Column) -> Column:
        sessions_since_entry = (
            signal["session"] - try_element_at(trades, lit(-1))["session"]
        )
        has_open_position = sessions_since_entry < holding_sessions
        return when(has_open_position, trades).otherwise(concat(trades, array(signal)))

    above_threshold = F.filter(
        "signals", lambda signal: signal["strength"] > col("threshold")
    )
    return aggregate(above_threshold, F.slice("signals", 1, 0), append_if_flat)


def _total_pnl(trades: Column) -> Column:
    return aggregate(trades, lit(0.0), lambda acc, trade: acc + trade["earning"])
