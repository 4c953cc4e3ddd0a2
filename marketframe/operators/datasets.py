"""Build training and inference datasets from the feature matrix."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.functions.dates import as_date
from marketframe.operators.joins import lookup_join
from marketframe.operators.tickers import Tickers, ticker_table


@dataclass(frozen=True)
class DatasetRequest:
    """A named request for a "training" or "inference" dataset over an inclusive date range."""

    name: str
    mode: str
    start: dt.date | str
    end: dt.date | str
    features: Sequence[str]
    labels: Sequence[str]

    def check(self, available_columns: Sequence[str]) -> None:
        """Validate the mode, date range and requested columns."""
        if self.mode not in ("training", "inference"):
            raise ValueError(
                f"request {self.name!r} has the unknown mode {self.mode!r}"
            )
        if as_date(self.start) > as_date(self.end):
            raise ValueError(f"request {self.name!r} ends before it starts")
        check_model_columns(self.features, self.labels, available_columns)


def build_requested_datasets(
    matrix: DataFrame, requests: Sequence[DatasetRequest]
) -> DataFrame:
    """Union the `model_dataset` of each `request`, with nulls in columns it did not request."""
    eligible_by_label = {
        label: lookup_join(
            matrix, eligible_tickers(matrix, label), ["ticker"], "left_semi"
        )
        for label in {request.labels[0] for request in requests}
    }

    def build_dataset(request: DatasetRequest) -> DataFrame:
        df = select_model_columns(
            eligible_by_label[request.labels[0]], request.features, request.labels
        )
        # Completeness is checked per date, so filter first and read only the requested range.
        df = slice_dates(df, request.start, request.end)
        df = drop_incomplete_dates(df) if request.mode == "training" else df
        return df.select(lit(request.name).alias("request"), "*")

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_dataset, requests),
    )


def model_dataset(
    matrix: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    start: dt.date | str,
    end: dt.date | str,
    training: bool,
) -> DataFrame:
    """Select the features and labels of eligible funds within a date range.

    A fund is eligible if its first label is non-null on any date. A training dataset keeps only
    dates that are complete for every eligible fund. The date filter is applied last, so it does
    not affect eligibility.
    """
    df = select_model_columns(matrix, features, labels)
    df = lookup_join(df, eligible_tickers(matrix, labels[0]), ["ticker"], "left_semi")
    return slice_dates(drop_incomplete_dates(df) if training else df, start, end)


def select_model_columns(
    matrix: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Select the key, feature and label columns, in that order. Raise on unknown columns."""
    check_model_columns(features, labels, columns.non_key_columns(matrix.columns))
    return matrix.select(*KEY_COLUMNS, *features, *labels)


def check_model_columns(
    features: Sequence[str], labels: Sequence[str], available_columns: Sequence[str]
) -> None:
    """Validate that there is at least one label and that all columns exist and are unique."""
    names = [*features, *labels]
    columns.require_columns(names, available_columns)
    if not labels:
        raise ValueError("at least one label is needed")
    if len(set(names)) < len(names):
        raise ValueError(
            "a column may be named only once among the features and labels"
        )


def eligible_tickers(matrix: DataFrame, label: str) -> DataFrame:
    """Return the distinct tickers with a non-null label on at least one date."""
    return matrix.filter(col(label).isNotNull()).select("ticker").distinct()


def filter_eligible(matrix: DataFrame, label: str) -> DataFrame:
    """Filter to `eligible_tickers` in a single pass, for a matrix that is not yet materialized."""
    n_labels = count(label).over(Window.partitionBy("ticker"))
    return (
        matrix.withColumn("n_labels", n_labels).filter("n_labels > 0").drop("n_labels")
    )


def drop_incomplete_dates(df: DataFrame) -> DataFrame:
    """Drop all rows for any date on which at least one ticker has a null value."""
    incomplete_rows = df.filter(" OR ".join(f"`{name}` IS NULL" for name in df.columns))
    # Safe to broadcast: at most one row per calendar date.
    incomplete_dates = broadcast(incomplete_rows.select("date").distinct())
    return df.join(incomplete_dates, "date", "left_anti").select(df.columns)


def slice_dates(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Filter to dates between `start` and `end`, inclusive."""
    return df.filter(col("date").between(as_date(start), as_date(end)))


def select_complete_rows(
    dataset: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Select the model columns and drop individual rows with nulls, rather than whole dates."""
    return select_model_columns(dataset, features, labels).dropna()


def split_features_labels(
    dataset: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the dataset into feature and label DataFrames with matching keys and no nulls."""
    complete_rows = select_complete_rows(dataset, features, labels)
    return complete_rows.select(*KEY_COLUMNS, *features), complete_rows.select(
        *KEY_COLUMNS, *labels
    )


def label_coverage(matrix: DataFrame, universe: Tickers, label: str) -> DataFrame:
    """Report label counts, null counts and the labelled date range for each fund in the universe."""
    columns.require_columns([label], matrix.columns)
    label_date = when(col(label).isNotNull(), col("date"))
    counts = matrix.groupBy("ticker").agg(
        count(label).alias("n_labels"),
        count_if(col(label).isNull()).alias("n_missing"),
        F.min(label_date).alias("first_label_date"),
        F.max(label_date).alias("last_label_date"),
    )
    coverage = ticker_table(matrix.sparkSession, universe).join(
        counts, "ticker", "left"
    )
    return coverage.fillna(0).withColumn("is_eligible", col("n_labels") > 0)


def date_coverage(dataset: DataFrame, label: str) -> DataFrame:
    """Report completeness metrics for each date, including the ticker with the most nulls."""
    with_null_counts = dataset.withColumn(
        "n_nulls", _null_count(columns.non_key_columns(dataset.columns))
    )
    is_incomplete = col("n_nulls") > 0
    most_nulls = F.min(when(is_incomplete, struct(-col("n_nulls"), "ticker")))
    return with_null_counts.groupBy("date").agg(
        count("*").alias("n_tickers"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(col(label).isNull()).alias("n_missing_label"),
        F.sum("n_nulls").alias("n_null_values"),
        most_nulls["ticker"].alias("worst_ticker"),
        (count_if(is_incomplete) == 0).alias("is_complete"),
    )


def _null_count(names: Sequence[str]) -> Column:
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in names))
