"""Tests for features, labels, model datasets and panel reshaping."""

import pytest
from pyspark.sql.functions import col

from marketframe import FeatureConfig, Settings, columns
from marketframe.operators import datasets, features, reshape
from marketframe.operators.technicals import technicals
from marketframe.plans import history
from marketframe.plans.run import Run
from tests.compare import assert_same_rows
from tests.market import get_ticker_series, typed_bars, weekdays

SHORT_WINDOW_CONFIG = FeatureConfig(
    horizons=(1,), periods=2, ma_windows=(2,), vol_window=2
)
FOUR_DAY_PRICES = [(100, 100), (102, 110), (121, 99), (99, 108.9)]


def build_feature_matrix(spark, config=SHORT_WINDOW_CONFIG, **series):
    universe = [ticker for ticker in series if ticker != config.index_ticker]
    technicals_df = technicals(typed_bars(spark, **series), config)
    return features.feature_matrix(technicals_df, universe, config)


@pytest.fixture(scope="module")
def four_days(spark):
    return build_feature_matrix(
        spark, A=FOUR_DAY_PRICES, VIX=[(18.5, 20), (21, 22), (23, 24), (25, 26)]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("open_to_yday_close_return", [None, 0.02, 0.1, 0]),
        ("close_to_open_return", [0, 110 / 102 - 1, 99 / 121 - 1, 0.1]),
        ("total_return_1d_bk_0d", [None, None, 0.1, -0.1]),
        ("total_return_1d_bk_1d", [None, None, None, 0.1]),
        ("total_return_1d_fwd", [None, 0.08, -0.2, 0.1]),
        ("total_return_1d_fwd_scaled", [None, None, None, 0.1 / 0.02**0.5]),
        ("px_last_to_mov_avg_2d", [None, None, 110 / 105 - 1, 99 / 104.5 - 1]),
        ("vix_px_last", [None, 20, 22, 24]),
        ("vix_open", [0.185, 0.21, 0.23, 0.25]),
    ],
)
def test_features_and_labels_are_aligned_to_session_open(four_days, name, expected):
    assert get_ticker_series(four_days, name, "A") == pytest.approx(expected)


def test_feature_matrix_matches_declared_columns(spark):
    config = FeatureConfig(
        index_ticker="FEAR", horizons=(3, 2), periods=3, ma_windows=(4,)
    )
    matrix_df = build_feature_matrix(spark, config, A=[1, 2], FEAR=[10, 20])
    assert matrix_df.columns == [
        "ticker",
        "date",
        *columns.feature_matrix_columns(config),
    ]
    assert get_ticker_series(matrix_df, "vix_open", "A") == [0.1, 0.2]


def test_index_columns_are_null_when_index_is_missing(spark):
    assert (
        get_ticker_series(
            build_feature_matrix(spark, A=FOUR_DAY_PRICES), "vix_open", "A"
        )
        == [None] * 4
    )


def test_default_features_have_no_lookahead_bias(spark):
    def get_day_six_features(close, next_price):
        prior_prices = [10, 11, 13, 12, 14]
        prices = [*prior_prices, (15, close), next_price]
        matrix_df = build_feature_matrix(spark, A=prices, VIX=prices).filter(
            col("date") == weekdays(7)[5]
        )
        return matrix_df.select(
            columns.columns_known_at_open(SHORT_WINDOW_CONFIG)
        ).first()

    assert get_day_six_features(16, 17) == get_day_six_features(3, 90)
    assert None not in get_day_six_features(16, 17)


@pytest.fixture
def patchy(spark):
    day1, day2, day3 = weekdays(3)
    rows = [
        *[
            ("A", day1, 1.0, None, 1.0),
            ("A", day2, None, None, 1.0),
            ("A", day3, 1.0, None, 1.0),
        ],
        *[
            ("B", day1, 1.0, None, 1.0),
            ("B", day2, 1.0, None, 1.0),
            ("B", day3, 1.0, None, None),
        ],
        *[("UNLABELLED", day, None, None, None) for day in (day1, day2, day3)],
    ]
    return spark.createDataFrame(
        rows, "ticker string, date date, x double, other double, y double"
    )


def test_training_drops_dates_with_any_incomplete_fund(patchy):
    first_date, _, last_date = weekdays(3)
    train_df = datasets.model_dataset(
        patchy, ["x"], ["y"], first_date, last_date, training=True
    )
    assert sorted(train_df.collect()) == [
        ("A", first_date, 1, 1),
        ("B", first_date, 1, 1),
    ]


def test_inference_keeps_incomplete_rows_and_filters_funds_on_full_history(patchy):
    last_date = weekdays(3)[-1]
    inference_df = datasets.model_dataset(
        patchy, ["x"], ["y"], last_date, last_date, training=False
    )
    assert sorted(inference_df.collect()) == [
        ("A", last_date, 1, 1),
        ("B", last_date, 1, None),
    ]


def test_split_features_and_labels_share_keys(patchy):
    features_df, labels_df = datasets.split_features_labels(patchy, ["x"], ["y"])
    assert (features_df.columns, labels_df.columns) == (
        ["ticker", "date", "x"],
        ["ticker", "date", "y"],
    )
    assert features_df.count() == 4
    assert_same_rows(features_df.drop("x"), labels_df.drop("y"))


def test_combine_features_keeps_all_keys_and_rejects_duplicate_columns(patchy):
    left_df = patchy.filter("ticker = 'A'").select("ticker", "date", "x")
    right_df = patchy.filter("ticker = 'B'").select("ticker", "date", "y")
    assert features.combine_features(left_df, right_df).count() == 6
    with pytest.raises(ValueError, match="more than one table: x"):
        features.combine_features(left_df, patchy)


def test_sort_panel_supports_descending_date_order(patchy):
    sorted_df = reshape.sort_panel(patchy, ascending=False)
    assert sorted_df.columns == ["ticker", "date", "other", "x", "y"]
    expected = [
        (day, ticker)
        for day in weekdays(3)[::-1]
        for ticker in ("A", "B", "UNLABELLED")
    ]
    assert [(row.date, row.ticker) for row in sorted_df.collect()] == expected


def test_pivot_keeps_all_dates_for_missing_tickers_with_special_characters(patchy):
    wide_df = reshape.sort_panel(reshape.pivot_panel(patchy, ["BRK.B", "A `B"], ["x"]))
    assert wide_df.columns == ["date", "a `b__x", "brk.b__x"]
    assert wide_df.collect() == [(day, None, None) for day in weekdays(3)]


def test_export_is_written_in_date_order(spark, small_dir, tmp_path):
    history.wide_panel_export(spark, small_dir, Settings(output_dir=str(tmp_path)))
    files = sorted(tmp_path.rglob("*.parquet"))
    dates = [
        row.date for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert dates and dates == sorted(dates)


def test_reports_unmatched_field_list_entries(spark, awkward_dir, tmp_path, caplog):
    settings = Settings(output_dir=str(tmp_path))
    history.field_slice(spark, awkward_dir, settings)
    report = Run(spark, awkward_dir, settings).snapshot("unmatched_fields")
    assert sorted(row.entry for row in report.read().collect()) == [
        "\tlow",
        "%",
        "hİgh",
    ]
    assert report.path in caplog.text
