"""Code paths for large or skewed data return the same results and distribute the work."""

import datetime as dt
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timezone,
    expr,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from marketframe import Settings
from marketframe.cli import discover_jobs
from marketframe.operators import ranking
from marketframe.operators.components import connected_components
from marketframe.operators.groups import transform_groups_with_skew
from marketframe.operators.joins import (
    MAX_BROADCAST_BYTES_KEY,
    fits_broadcast,
    lookup_join,
)
from marketframe.operators.tickers import filter_tickers
from marketframe.plans import accounts, research
from marketframe.plans.loading import InputLoader
from marketframe.plans.matrix import Matrix
from marketframe.plans.run import Run
from marketframe.scratch import AQE_ENABLED_KEY, materialize_by, get_checkpoint_dir
from marketframe.streaming.pubsub import fan_out, count_deliveries_by_route
from tests.compare import assert_same_rows, run_reference_query
from tests.market import session_options

NO_BROADCAST_OR_COALESCE_CONF = {
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 3)
    with session_options(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_splits_hot_key_across_partitions(spark, as_if_large, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    facts = spark.range(40_000).withColumn("key", key)
    lookup = spark.range(900).selectExpr("int(id) AS key", "id AS found")
    joined = lookup_join(facts, lookup, ["key"], "left")
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
    assert (
        largest_partition_fraction(joined)
        < 0.25
        < 0.5
        < largest_partition_fraction(facts.join(lookup, "key", "left"))
    )


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "struct(id, text)",
        "array(NULL, text)",
        "map(id, array(struct(text)))",
    ],
)
def test_broadcast_size_check_includes_variable_length_and_nested_data(spark, value):
    def make_lookup(n_chars):
        text_df = spark.range(2).withColumn("text", repeat(lit("x"), n_chars))
        return text_df.selectExpr(f"if(id = 0, NULL, {value}) AS `the.value`")

    with session_options(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        assert fits_broadcast(make_lookup(10)) and not fits_broadcast(make_lookup(1000))


def test_duplicate_rows_are_numbered_across_partitions(spark, as_if_large):
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "0 AS shelf", "if(id % 2 = 0, 7, id) AS key"
    )
    numbered = ranking.with_position(df, ["shelf"], ["key"])
    assert largest_partition_fraction(numbered) < 0.25
    sorted_pdf = numbered.orderBy("position").toPandas()
    assert (
        sorted_pdf.position.tolist() == list(range(40_000))
        and sorted_pdf.key.is_monotonic_increasing
    )


def test_fan_out_splits_hot_symbol_across_partitions(spark, as_if_large):
    ticks = spark.range(40_000).withColumn(
        "sym", expr("string(if(id % 2 = 0, 7, id % 1000))")
    )
    routes = spark.range(900).selectExpr("id AS subscriber_id", "string(id) AS topic")
    delivered = fan_out(ticks, count_deliveries_by_route(ticks, routes))
    assert_same_rows(
        delivered, ticks.join(routes.withColumnRenamed("topic", "sym"), "sym")
    )
    assert largest_partition_fraction(delivered) < 0.25


def test_scenarios_over_broadcast_limit_are_split_into_blocks(
    spark, awkward_dir, capsys
):
    with session_options(spark, {MAX_BROADCAST_BYTES_KEY: "8000"}):
        risk_df = accounts.account_value_at_risk(spark, awkward_dir)
    plan = get_query_plan(risk_df, capsys)
    assert "Union" in plan and "Join" not in plan
    assert_same_rows(risk_df, run_reference_query("account_value_at_risk", awkward_dir))


def test_holdings_are_not_sorted_by_account_before_shuffle_by_ticker(
    spark, awkward_dir, as_if_large, capsys
):
    risk_df = accounts.account_value_at_risk(spark, awkward_dir)
    assert "rangepartitioning" not in get_query_plan(risk_df, capsys)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch, capsys):
    """Capture the query plan before each checkpoint, since checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df, eager=True):
        plans.append(get_query_plan(df, capsys))
        return original_checkpoint(df, eager)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return plans


def test_session_window_uses_one_index_level_per_time_bucket(
    spark, small_dir, checkpointed_plans
):
    discover_jobs()["ticks_with_index_level"](spark, small_dir)
    plan = re.sub(r"#\d+L?", "", "".join(checkpointed_plans))
    windows = set(re.findall(r"windowspecdefinition\((.*?) ASC", plan))
    assert windows == {"session_date, stretch", "session_date, stretch, own_slot"}


def test_filter_tickers_uses_skew_join_for_large_ticker_list(
    spark, small_dir, as_if_large, capsys
):
    loaded_tickers = Run(spark, small_dir, Settings()).loaded
    raw = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id > 9, 'VIX', 'B') ticker"
    )
    max_ids = filter_tickers(raw, loaded_tickers).groupBy("ticker").agg(F.max("id"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_options(spark, skew_join_conf):
        assert max_ids.collect() == [("VIX", 49_999)]
    assert "skew=true" in get_query_plan(max_ids, capsys)


def test_single_group_of_ties_is_ranked_across_partitions(spark, as_if_large):
    df = spark.range(20_000).withColumns({"day": lit(1), "value": lit(0.0)})
    ranked = ranking.with_position(df, ["day"], ["value", "id"])
    assert ranked.where("position != id OR group_size != 20000").isEmpty()
    assert largest_partition_fraction(ranked) < 0.25


def test_only_skewed_groups_are_split(spark, as_if_large):
    key = (
        when(col("id") % 3 == 0, None).when(col("id") % 3 == 1, -1).otherwise(col("id"))
    )
    transforms = (
        lambda df, label=label: df.withColumn("way", lit(label))
        for label in ("whole", "split")
    )
    result = transform_groups_with_skew(
        spark.range(3000).withColumn("key", key), ["key"], *transforms
    )
    assert dict(result.groupBy("way").count().collect()) == {
        "whole": 1000,
        "split": 2000,
    }


@pytest.mark.parametrize("name", ["late_tick_report", "intraday_price_statistics"])
def test_ticks_of_non_skewed_symbols_are_shuffled_once(spark, small_dir, capsys, name):
    assert (
        get_query_plan(discover_jobs()[name](spark, small_dir), capsys)
        .split("\n\n")[0]
        .count(" Exchange")
        == 1
    )


def test_long_unordered_chain_forms_one_connected_component(spark):
    chain = [(step * 37 % 101, (step + 1) * 37 % 101) for step in range(100)]
    edges = spark.createDataFrame(
        [*chain, (201, 200), (200, 201), (300, 300)], "a int, b int"
    )
    expected = dict.fromkeys(range(1, 101), 0) | {201: 200}
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())


def test_matrix_shuffles_only_to_merge_bars_and_pack_histories(
    spark, small_dir, capsys, checkpointed_plans
):
    final_plan = get_query_plan(
        Matrix(Run(spark, small_dir, Settings())).unsaved, capsys
    ).split("\n\n")[0]
    merge_plan, pack_plan = (plan.split("\n\n")[0] for plan in checkpointed_plans)
    assert (
        merge_plan.count(" Exchange") == pack_plan.count(" Exchange") == 1
        and "Adaptive" in merge_plan
    )
    assert (final_plan.count(" Exchange"), final_plan.count(" Sort ")) == (0, 2)
    for slow_operator in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SortMergeJoin",
    ):
        assert slow_operator not in merge_plan + pack_plan + final_plan


def test_partitioned_checkpoint_is_written_once_and_keeps_aqe_enabled(spark, capsys):
    def list_checkpoints():
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()
        )

    get_checkpoint_dir(spark)
    before = list_checkpoints()
    df = materialize_by(
        spark.range(100, numPartitions=3).selectExpr("id % 10 AS key"), "key"
    )
    counts = df.groupBy("key").count()
    assert sorted(counts.collect()) == [(key, 10) for key in range(10)]
    assert (
        "Exchange" not in get_query_plan(counts, capsys)
        and len(list_checkpoints() - before) == 1
    )
    assert spark.conf.get(AQE_ENABLED_KEY) == "true"


def test_partitioned_checkpoint_inherits_session_conf_without_modifying_it(spark):
    def with_timezone(df):
        return df.withColumn("zone", current_timezone())

    get_checkpoint_dir(spark)
    with patch.object(spark.conf, "set", side_effect=AssertionError):
        df = materialize_by(spark.range(3), "id", with_timezone)
    assert df.sparkSession is spark and df.first().zone == "America/St_Johns"


def test_export_includes_all_sessions_for_tickers_without_bars(spark, small_dir):
    wide = discover_jobs()["wide_panel_export"](
        spark, small_dir, tickers=["NONE"], fields=["open"]
    )
    assert_same_rows(
        wide.select("date"),
        run_reference_query("wide_panel_export", small_dir).select(["date"]),
    )


def test_unused_features_are_not_computed(spark, small_dir, capsys):
    matrix = Matrix(Run(spark, small_dir, Settings())).unsaved
    plan = get_query_plan(matrix.select("total_return_5d_fwd"), capsys)
    assert "square_total" not in plan and "close_total" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    run = Run(spark, small_dir, Settings(loaded=("VIX", "ZQALU")))
    plan = get_query_plan(
        InputLoader(run, received_before=dt.date(2018, 1, 1)).history(), capsys
    )
    assert (
        "In(ticker, [VIX,ZQALU])" in plan and "LessThan(received_on,2018-01-01)" in plan
    )
    assert "volume" not in plan
    assert "EqualTo(sec_type,STK)" in get_query_plan(
        accounts.etf_positions(spark, small_dir), capsys
    )


def test_return_leaders_apply_partial_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(research.trailing_return_leaders(spark, small_dir), capsys)
    assert "row_number(), 10, Partial" in plan
