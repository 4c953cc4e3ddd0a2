"""Panel reshaping: sorting, pivoting, unpivoting and field selection."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    create_map,
    desc,
    explode,
    lit,
    size,
    translate,
    trim,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.operators.tickers import Tickers, filter_tickers


def sort_panel(panel: DataFrame, ascending: bool = True) -> DataFrame:
    """Sort rows by date and then ticker, and value columns by name."""
    keys = [key for key in KEY_COLUMNS if key in panel.columns]
    date_order = asc("date") if ascending else desc("date")
    names = sorted(columns.non_key_columns(panel.columns))
    reordered = panel.select(
        *keys, *("`{}`".format(name.replace("`", "``")) for name in names)
    )
    return reordered.orderBy(date_order, *(key for key in keys if key != "date"))


def pivot_panel(
    panel: DataFrame, tickers: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot to one row per date of the full panel and one `ticker__field` column per pair."""
    columns.require_columns(fields, columns.non_key_columns(panel.columns))
    if len({ticker.lower() for ticker in tickers}) < len(tickers):
        raise ValueError("tickers must differ by more than case to become column names")
    pivot_columns = [
        F.max(when(col("ticker") == ticker, col(field))).alias(
            f"{ticker.lower()}__{field}"
        )
        for ticker in tickers
        for field in fields
    ]
    pivoted = filter_tickers(panel, tickers).groupBy("date").agg(*pivot_columns)
    return panel.select("date").distinct().join(pivoted, "date", "left")


def select_fields(
    panel: DataFrame,
    tickers: Tickers | None = None,
    names: Sequence[str] = (),
    contains: Sequence[str] = (),
) -> DataFrame:
    """Select fields by exact name or substring, optionally filtering to the given tickers."""
    fields = columns.non_key_columns(panel.columns)
    columns.require_columns(names, fields)
    selected = [
        name
        for name in fields
        if name in names or any(part in name for part in contains)
    ]
    filtered = panel if tickers is None else filter_tickers(panel, tickers)
    return filtered.select(*KEY_COLUMNS, *selected)


def melt_panel(panel: DataFrame) -> DataFrame:
    """Unpivot to one row per ticker, date and field, dropping null values."""
    fields = columns.non_key_columns(panel.columns)
    field_map = create_map(
        *(expr for name in fields for expr in (lit(name), col(name)))
    )
    melted = panel.select(
        *KEY_COLUMNS,
        explode(field_map.cast("map<string,double>")).alias("field", "value"),
    )
    return melted.filter(col("value").isNotNull())


def value_vectors(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pack the named columns into a `vector` array so they can all be aggregated at once.

    An all-null row is appended. Aggregates ignore it, but it ensures that every column gets a
    result even when the input is empty.
    """
    vectors = df.select(array(*names).cast("array<double>").alias("vector"))
    return vectors.union(
        df.sparkSession.sql(f"SELECT array_repeat(NULL, {len(names)})")
    )


def match_field_list(
    field_list: DataFrame, fields: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the fields matched by a manually maintained list, and its unmatched entries.

    An entry matches every field whose name contains it, ignoring padding and ASCII case.
    """
    entry = translate(
        trim("field_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    entries = field_list.select(entry.alias("entry")).filter(col("entry") != "")
    matches = F.filter(lit(list(fields)), lambda name: name.contains(col("entry")))
    matched = (
        entries.select(explode(matches).alias("name"))
        .agg(collect_set("name"))
        .first()[0]
    )
    unmatched = entries.filter(size(matches) == 0).distinct()
    return [name for name in fields if name in matched], unmatched
