"""Tests for date, time and rounding functions and configuration validation."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from marketframe import FeatureConfig, Settings
from marketframe.functions import dates
from marketframe.functions.numeric import finite_or_null, round_quote
from tests.market import INF, NAN


def evaluate(spark, expression, values, value_type):
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("text", ["20181031", "2018-10-31", " 2018/10/31 "])
def test_run_date_parses_with_or_without_separators(text):
    assert Settings(run_date=text).run_date == dt.date(2018, 10, 31)


@pytest.mark.parametrize("text", ["", "2018131", "20180230", "2018-10-31 16:00"])
def test_invalid_start_date_is_rejected(text):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        Settings(start=text)


@pytest.mark.parametrize(
    "parameters",
    [{"horizons": ()}, {"ma_windows": (0,)}, {"periods": 0}, {"vol_window": 1}],
)
def test_invalid_feature_parameters_are_rejected(parameters):
    with pytest.raises(ValueError):
        FeatureConfig(**parameters)


DATE_LIKE_STRATEGY = strategies.from_regex(
    r"[ +x]?[0-9]{4}[-/.]?[01][0-9][-/ ]?[0-3][0-9]?[\n٣]?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(strategies.lists(DATE_LIKE_STRATEGY, min_size=20, max_size=40))
def test_spark_and_python_date_parsers_agree(spark, date_strings):
    def to_iso_date_or_none(text):
        try:
            return dates.as_date(text).isoformat()
        except ValueError:
            return None

    parsed = dates.parse_trade_date(col("x")).cast("string")
    assert evaluate(spark, parsed, date_strings, "string") == [
        to_iso_date_or_none(text) for text in date_strings
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, -2.0, None, NAN, INF, -INF]
    assert (
        evaluate(spark, finite_or_null("x"), values, "double")
        == [1.5, 0.0, -2.0] + [None] * 4
    )


def test_round_quote_matches_numpy_on_ties(spark):
    ties = (np.arange(-2000, 2000) + 0.5) / 100
    rounded = evaluate(spark, round_quote(col("x"), 2), ties.tolist(), "double")
    assert rounded == np.around(ties, 2).tolist()


def test_interval_index_floors_positive_and_negative_values(spark):
    indices = evaluate(
        spark, dates.interval_index(col("x"), 10), [-11, -10, -1, 0, 9, 10], "int"
    )
    assert indices == [-2, -1, -1, 0, 0, 1]


def test_exchange_timestamps_ignore_session_time_zone(spark):
    # 02:30 falls in the daylight saving gap of the test Spark session's time zone.
    epoch_ms = dates.epoch_ms(lit(dt.date(2018, 3, 11)), col("x"))
    actual = evaluate(spark, dates.epoch_ms_to_timestamp(epoch_ms), [9_000_123], "int")
    assert actual == [dt.datetime(2018, 3, 11, 2, 30, 0, 123_000)]
