"""Window helpers partitioned by ticker and ordered by date.

Inputs must have at most one row per ticker and date. Partition size is then bounded by the
calendar length, regardless of a ticker's raw row count, and any number of these windows share
one shuffle and one sort.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def up_to_now(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sessions_ago(name: str, sessions: int) -> Column:
    """Lag a column by `sessions` rows within each ticker; a negative offset acts as a lead."""
    if sessions == 0:
        return col(name)
    return expr(_lag_sql(name, sessions))


class SlidingSums:
    """Per-ticker rolling sums whose cost is independent of the window length.

    Spark re-aggregates a sliding frame for every row, so this class takes differences of running
    totals instead. To stop an old outlier from adding rounding error to all later sums, each term
    is split into high- and low-order parts with separate totals, each exact in a double. Rare
    terms too large for this are collected in an array and added only to frames that contain them.

    Each keyword argument defines a term as a list of integer-valued factors. Build the expressions
    with this object first, then select them from the DataFrame returned by `accumulate`.
    """

    PART_SIZE = 2.0**36
    # One running count packs both counters: non-null terms in the low bits, oversized in the high.
    OVERSIZED = 2**32

    def __init__(self, **term_factors: Sequence[Column]) -> None:
        self._terms = {
            name: reduce(operator.mul, factors)
            for name, factors in term_factors.items()
        }
        self._parts = {
            name: range(len(factors) + 1) for name, factors in term_factors.items()
        }
        self._gains: dict[str, str] = {}

    def total(self, name: str, sessions: int) -> Column:
        """Return the sum of the named term over the last `sessions` rows."""
        exact_sum = " + ".join(
            self._gain(f"{name}_total_{n}", sessions) for n in self._parts[name]
        )
        n_oversized = (
            f"int({self._gain(f'{name}_count', sessions)} div {self.OVERSIZED})"
        )
        oversized = f"slice({name}_oversized, -{n_oversized}, {n_oversized})"
        return expr(
            f"{exact_sum} + if({n_oversized} = 0, 0, aggregate({oversized}, 0D, (a, b) -> a + b))"
        )

    def is_complete(self, name: str, sessions: int) -> Column:
        """Check that the frame has `sessions` rows and the term is non-null in all of them."""
        return expr(
            f"{self._gain(f'{name}_count', sessions)} % {self.OVERSIZED} = {sessions}"
        )

    def accumulate(self, df: DataFrame) -> DataFrame:
        """Add the helper columns that the expressions reference. Spark prunes any unused ones."""
        totals = {}
        for name, parts in self._parts.items():
            term = f"{name}_term"
            in_range = f"abs({term}) < {self.PART_SIZE ** len(parts)}D"
            increment = (
                f"if({term} IS NULL, 0, if({in_range}, 1, {1 + self.OVERSIZED}))"
            )
            totals[f"{name}_count"] = f"sum({increment})"
            totals[f"{name}_oversized"] = f"collect_list(if({in_range}, NULL, {term}))"
            remainder = f"if({in_range}, {term}, 0)"
            for n in reversed(parts):
                scale = f"{self.PART_SIZE**n}D"
                part = f"rint({remainder} / {scale}) * {scale}" if n else remainder
                totals[f"{name}_total_{n}"], remainder = (
                    f"sum({part})",
                    f"({remainder} - {part})",
                )
        over_clause = (
            "OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)"
        )
        return (
            df.withColumns({f"{name}_term": term for name, term in self._terms.items()})
            .selectExpr(
                "*",
                *(f"{total} {over_clause} AS {name}" for name, total in totals.items()),
            )
            .selectExpr(
                "*", *(f"{delta} AS {name}" for name, delta in self._gains.items())
            )
        )

    def _gain(self, running_total: str, sessions: int) -> str:
        name = f"{running_total}_gain_{sessions}"
        self._gains[name] = (
            f"{running_total} - coalesce({_lag_sql(running_total, sessions)}, 0)"
        )
        return name


class OffsetCache:
    """Drop-in replacement for `sessions_ago` that computes each distinct lag only once.

    Spark evaluates identical window expressions separately. Build the expressions with this object
    first, then call `fetch` to add the columns they reference.
    """

    def __init__(self) -> None:
        self._wanted: dict[str, tuple[str, int]] = {}

    def __call__(self, name: str, sessions: int) -> Column:
        """Register a lag and return a reference to the column that `fetch` will add for it."""
        alias = f"{name}@{sessions}"
        self._wanted[alias] = name, sessions
        return col(alias)

    def fetch(self, df: DataFrame) -> DataFrame:
        """Add a column for each registered lag."""
        return df.withColumns(
            {alias: sessions_ago(*lag_args) for alias, lag_args in self._wanted.items()}
        )


def _lag_sql(name: str, sessions: int) -> str:
    return f"lag(`{name}`, {sessions}) OVER (PARTITION BY ticker ORDER BY date)"
