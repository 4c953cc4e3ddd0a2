"""As-of joins that find the last trade at or before a given timestamp.

A per-symbol window or a range join would send all rows of a hot symbol to one task. Both joins here
bucket time into slots instead, carry the last preceding trade into each slot, and search only within
that slot. Trades are first aggregated to one per millisecond, which bounds the size of a slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from marketframe.functions.dates import (
    MINUTE_MS,
    timestamp_to_epoch_ms,
    interval_index,
    epoch_ms_to_timestamp,
)
from marketframe.functions.numeric import finite_or_null
from marketframe.functions.windows import preceding_rows, up_to_now
from marketframe.operators.groups import transform_groups_with_skew
from marketframe.operators.joins import lookup_join
from marketframe.operators.ticks import (
    trade_sort_key,
    trade_epoch_ms,
    unique_ticks,
    valid_ticks,
)
from marketframe.scratch import materialize

LEVELS_PER_SLOT = 4
MIN_SLOT_MS = 50
SLOT_GROUP_MS = 10 * MINUTE_MS
SESSION_SLOT_KEYS = ("session_date", "slot")


def mark_to_market(positions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Value each position at its ticker's last trade at or before `reported_at`."""
    keyed_positions = positions.withColumns(
        {
            "shares": finite_or_null("shares"),
            "sym": col("ticker"),
            "at_ms": timestamp_to_epoch_ms(col("reported_at")),
        }
    )
    marks = last_trades_as_of(
        keyed_positions.select("sym", "at_ms").dropna().distinct(), ticks
    )
    return lookup_join(keyed_positions, marks, ["sym", "at_ms"], "left").select(
        "account_id",
        "ticker",
        "shares",
        "reported_at",
        epoch_ms_to_timestamp(col("trade_ms")).alias("mark_time"),
        col("price").alias("mark_price"),
        (col("shares") * col("price")).alias("market_value"),
    )


def last_trades_as_of(
    queries: DataFrame, ticks: DataFrame, slot_ms: int = 15 * MINUTE_MS
) -> DataFrame:
    """Return the last trade's `trade_ms` and `price` as of each distinct (`sym`, `at_ms`) query."""
    slot = interval_index(col("at_ms"), slot_ms)
    slotted_queries = queries.withColumn("slot", slot)
    query_slots = slotted_queries.select("sym", "slot").distinct()
    trades = (
        valid_ticks(ticks)
        .select(
            "sym",
            trade_epoch_ms().alias("at_ms"),
            "tick_id",
            "price",
            trade_sort_key().alias("rank"),
        )
        .withColumn("slot", slot)
    )

    trades_and_query_slots = trades.unionByName(
        query_slots.withColumn("is_asked", lit(True)), allowMissingColumns=True
    )
    last_trade = struct(
        F.max("at_ms").alias("at_ms"), max_by("price", "rank").alias("price")
    )
    slot_closes = trades_and_query_slots.groupBy("sym", "slot").agg(
        last_trade.alias("trade"), bool_or("is_asked").alias("is_asked")
    )
    prior_slots_window = preceding_rows(Window.partitionBy("sym").orderBy("slot"))
    prior_trades = slot_closes.withColumn(
        "trade", F.max("trade").over(prior_slots_window)
    ).filter("is_asked")
    # Few trades share a millisecond, so map-side aggregation would only waste memory.
    in_slot_trades = (
        lookup_join(trades.drop("rank"), query_slots, ["sym", "slot"], "left_semi")
        .repartition("sym", "at_ms")
        .groupBy("sym", "at_ms")
        .agg(max_by("price", "tick_id").alias("price"))
        .select(
            "sym", slot.alias("slot"), "at_ms", struct("at_ms", "price").alias("trade")
        )
    )

    timeline = slotted_queries.withColumn("is_question", lit(True))
    for candidate_trades in (prior_trades.drop("is_asked"), in_slot_trades):
        timeline = timeline.unionByName(candidate_trades, allowMissingColumns=True)
    # Nulls sort first, so the prior trade starts the slot and trades precede queries at the same time.
    as_of_window = up_to_now(
        Window.partitionBy("sym", "slot").orderBy("at_ms", "is_question")
    )
    query_results = timeline.withColumn(
        "trade", F.max("trade").over(as_of_window)
    ).filter("is_question")
    return query_results.select(
        "sym", "at_ms", col("trade.at_ms").alias("trade_ms"), "trade.price"
    )


def attach_index_level(ticks: DataFrame, index_ticker: str) -> DataFrame:
    """As-of join each non-index trade to the session's latest index price, including its age."""
    is_index = col("sym") == index_ticker
    first_ms, last_ms, n_sessions, n_index_ticks = (
        valid_ticks(ticks)
        .agg(
            zeroifnull(F.min("time_ms")),
            zeroifnull(F.max("time_ms")),
            approx_count_distinct("session_date"),
            count_if(is_index),
        )
        .first()
    )
    # Use shorter slots when the index ticks more often, so each trade scans only a few levels.
    avg_gap_ms = (last_ms - first_ms) * n_sessions // max(n_index_ticks, 1)
    slot_ms = min(max(avg_gap_ms * LEVELS_PER_SLOT, MIN_SLOT_MS), MINUTE_MS)

    slot_levels = _levels_by_slot(
        valid_ticks(ticks).filter(is_index), slot_ms, last_ms // slot_ms
    )
    time_ms = col("time_ms")
    trades = valid_ticks(ticks.filter(~is_index)).withColumn(
        "slot", interval_index(time_ms, slot_ms)
    )
    latest_level = array_max(
        F.filter("levels", lambda level: level["time_ms"] <= time_ms)
    )
    return (
        _deduplicate_and_join_levels(trades, materialize(slot_levels))
        .withColumn("level", latest_level)
        .select(
            "tick_id",
            "sym",
            "session_date",
            "time_ms",
            "price",
            col("level.price").alias("vix_price"),
            (time_ms.cast("long") - col("level.time_ms")).alias("vix_age_ms"),
        )
    )


def _deduplicate_and_join_levels(
    trades: DataFrame, slot_levels: DataFrame
) -> DataFrame:
    """Deduplicate trades and join each to its slot's index `levels`.

    A replayed tick falls in the same slot as its original, so deduplication and the join share one
    shuffle. Only trades in skewed slots are distributed across tasks separately for each step.
    """

    def transform_normal(df: DataFrame) -> DataFrame:
        deduplicated = df.dropDuplicates([*SESSION_SLOT_KEYS, "tick_id", "sym"])
        return deduplicated.join(
            slot_levels.hint("shuffle_hash"), list(SESSION_SLOT_KEYS), "left"
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        return lookup_join(unique_ticks(df), slot_levels, SESSION_SLOT_KEYS, "left")

    return transform_groups_with_skew(
        trades, SESSION_SLOT_KEYS, transform_normal, transform_skewed
    )


def _levels_by_slot(index_ticks: DataFrame, slot_ms: int, last_slot: int) -> DataFrame:
    """Return the candidate as-of `levels` for each slot from a session's first index tick onward.

    Levels are forward-filled within slot groups (`stretch`) of a few minutes, so the session-wide
    window processes only one level per group.
    """
    ms_prices = index_ticks.groupBy("session_date", "time_ms").agg(
        max_by("price", "tick_id").alias("price")
    )
    slots_per_group = max(1, SLOT_GROUP_MS // slot_ms)
    active_slots = (
        ms_prices.groupBy(
            "session_date", interval_index(col("time_ms"), slot_ms).alias("own_slot")
        )
        .agg(collect_list(struct("time_ms", "price")).alias("own_levels"))
        .withColumn("stretch", interval_index(col("own_slot"), slots_per_group))
    )
    closing_level = array_max("own_levels")
    group = col("stretch")

    # Seed each group with the last preceding level, placed in the slot just before the group starts.
    group_closes = active_slots.groupBy("session_date", "stretch").agg(
        F.max(closing_level).alias("level")
    )
    session_window = Window.partitionBy("session_date").orderBy("stretch")
    last_group_to_seed = lead("stretch", 1, last_slot // slots_per_group).over(
        session_window
    )
    seed_slots = (
        group_closes.withColumn("last_heir", last_group_to_seed)
        .filter("last_heir > stretch")
        .withColumn("stretch", explode(sequence(group + 1, "last_heir")))
        .withColumns(
            {"own_slot": group * slots_per_group - 1, "own_levels": array("level")}
        )
    )

    group_window = Window.partitionBy("session_date", "stretch").orderBy("own_slot")
    group_end = least((group + 1) * slots_per_group, lit(last_slot + 1))
    fill_ranges = active_slots.union(
        seed_slots.select(active_slots.columns)
    ).withColumns(
        {
            "opening": lag(closing_level).over(group_window),
            "quiet_until": coalesce(lead("own_slot").over(group_window), group_end) - 1,
        }
    )
    first_slot = greatest("own_slot", group * slots_per_group)
    slot_range = when(
        first_slot <= col("quiet_until"), sequence(first_slot, "quiet_until")
    )
    filled_slots = fill_ranges.withColumn("slot", explode(slot_range))
    levels = when(
        col("slot") == col("own_slot"), array_append("own_levels", col("opening"))
    ).otherwise(array(closing_level))
    return filled_slots.select("session_date", "slot", levels.alias("levels"))
