"""Numeric helpers that use null in place of NaN, infinity and division-by-zero errors."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, try_divide


def finite_or_null(col_name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return expr(
        f"CASE WHEN abs(`{col_name}`) < double('Infinity') THEN `{col_name}` END"
    )


def relative_change(new: Column, old: Column) -> Column:
    """Return `new / old - 1`, or null if `old` is zero."""
    return try_divide(new, old) - 1


def round_quote(value: Column, decimals: int) -> Column:
    """Round as market-data terminals do: scale up, round half to even, then scale back.

    Spark's `round` and `bround` use a double's decimal representation and give different results
    on ties.
    """
    scale = 10.0**decimals
    # Adding 0.0 normalizes the -0.0 produced by rounding a tiny negative value.
    return rint(value * scale) / scale + 0.0


def rounded_sort_key(value: Column) -> Column:
    """Build a sort key that treats returns differing only by floating-point noise as ties."""
    return round_quote(value, 10)


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Scale `value` by `10**decimals` and round to a whole number."""
    return rint(value * 10.0**decimals)
