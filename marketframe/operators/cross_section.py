"""Cross-sectional statistics that compare funds on the same date.

`max_funds` arguments are an upper bound on the rows per date, such as the size of the universe.
They only select the ranking strategy (see `ranking`) and never affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from marketframe.columns import KEY_COLUMNS
from marketframe.functions.numeric import rounded_sort_key
from marketframe.functions.windows import ticker_window, sessions_ago, up_to_now
from marketframe.operators.ranking import with_position, with_rank


def top_ranked_funds(funds: DataFrame, value_col: str, top_n: int = 10) -> DataFrame:
    """Return each date's `top_n` funds by `value_col`, with their streak of sessions in the top."""
    numbered = funds.select(
        *KEY_COLUMNS, value_col, row_number().over(ticker_window()).alias("session")
    )
    rank_window = Window.partitionBy("date").orderBy(
        rounded_sort_key(col(value_col)).desc(), "ticker"
    )
    # Spark also applies the limit within each task, so only the local top N rows are shuffled.
    top_funds = (
        numbered.filter(col(value_col).isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    with_streak_id = top_funds.withColumn(
        "spell", col("session") - row_number().over(ticker_window())
    )
    streak = row_number().over(Window.partitionBy("ticker", "spell").orderBy("date"))
    return with_streak_id.select(
        "date", "place", "ticker", value_col, streak.cast("long").alias("streak")
    )


def peer_scores(
    funds: DataFrame, value_col: str, max_funds: int | None = None
) -> DataFrame:
    """Compute the z-score and percentile of each fund's `value_col` among that date's funds."""
    valid_df = funds.filter(col(value_col).isNotNull()).select(
        *KEY_COLUMNS, value_col, rounded_sort_key(col(value_col)).alias("level")
    )
    peer_stats = valid_df.groupBy("date").agg(
        count("*").alias("n_funds"),
        avg(value_col).alias("mean"),
        when(F.min("level") < F.max("level"), stddev_samp(value_col)).alias(
            "deviation"
        ),
    )
    ranked = with_rank(valid_df, ["date"], "level", "ticker", max_funds)
    # One row per session, so it is safe to broadcast.
    return ranked.join(broadcast(peer_stats), "date").select(
        *KEY_COLUMNS,
        "n_funds",
        try_divide(col(value_col) - col("mean"), "deviation").alias("z_score"),
        zeroifnull(try_divide("n_lower", col("n_funds") - 1)).alias("percentile"),
    )


def quintile_returns(
    feature_matrix: DataFrame,
    signal_col: str,
    label_col: str,
    max_funds: int | None = None,
) -> DataFrame:
    """Compute the mean `label_col` and number of entrants per date and `signal_col` quintile."""
    valid_df = feature_matrix.select(
        *KEY_COLUMNS,
        row_number().over(ticker_window()).alias("session"),
        rounded_sort_key(col(signal_col)).alias("level"),
        label_col,
    ).dropna()
    ranked = with_position(valid_df, ["date"], ["level", "ticker"], max_funds)
    bucketed = ranked.withColumn(
        "quintile", expr("int(5 * position div group_size) + 1")
    )
    in_same_quintile = (sessions_ago("session", 1) == col("session") - 1) & (
        sessions_ago("quintile", 1) == col("quintile")
    )
    return (
        bucketed.withColumn("stayed", in_same_quintile)
        .groupBy("date", "quintile")
        .agg(
            count("*").alias("n_funds"),
            avg(label_col).alias("mean_forward_return"),
            (count("*") - count_if("stayed")).alias("n_entrants"),
        )
    )


def rank_correlations(
    feature_matrix: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_funds: int | None = None,
) -> DataFrame:
    """Compute each feature's Spearman correlation with `label_col` per date, given 3+ funds."""
    # Identify features by index, since the rows are sorted twice and long names would slow that.
    unpivoted = posexplode(array(*(rounded_sort_key(col(name)) for name in features)))
    df = feature_matrix.select(
        *KEY_COLUMNS,
        rounded_sort_key(col(label_col)).alias("y"),
        unpivoted.alias("feature", "x"),
    )
    df, group_cols = df.dropna(), ["date", "feature"]
    for col_name in ("x", "y"):
        ranked = with_rank(df, group_cols, col_name, "ticker", max_funds)
        mean_rank = col("n_lower") + (col("n_equal") + 1) / 2
        df = ranked.withColumn(col_name, mean_rank).drop("n_lower", "n_equal")
    correlation = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("n_funds"),
            F.round(correlation, 12).alias("rank_correlation"),
        )
        .filter("n_funds >= 3")
        .withColumn("feature", get(lit(list(features)), "feature"))
    )


def regime_returns(
    feature_matrix: DataFrame,
    level_col: str,
    label_col: str,
    calm_below: float,
    stressed_from: float,
) -> DataFrame:
    """Summarize `label_col` by the regime of the index's `level_col`, per fund and overall."""
    regime = (
        when(col(level_col) < calm_below, "calm")
        .when(col(level_col) >= stressed_from, "stressed")
        .otherwise("normal")
    )
    valid_df = (
        feature_matrix.select("ticker", level_col, label_col)
        .dropna()
        .withColumn("regime", regime)
    )
    cube = valid_df.cube("ticker", "regime").agg(
        count("*").alias("n_rows"),
        avg(label_col).alias("mean_return"),
        stddev_samp(label_col).alias("stdev_return"),
        # A label is a difference of two ratios, so rounding error can make a zero return positive.
        avg((col(label_col) > 1e-10).cast("double")).alias("hit_rate"),
    )
    scope = when(col("ticker").isNull(), "universe").otherwise("fund").alias("scope")
    return (
        cube.filter("n_rows > 0")
        .select(scope, "*")
        .fillna({"ticker": "", "regime": "all"})
    )


def market_breadth(
    funds: DataFrame, moving_avg_col: str, max_funds: int | None = None
) -> DataFrame:
    """Compute daily advances, declines, exact median change and trend for funds with a close."""
    change = col("chg_pct_1d")
    valid_df = funds.filter(col("close").isNotNull()).select(
        *KEY_COLUMNS,
        change,
        change.isNotNull().alias("has_change"),
        (col("close") - col(moving_avg_col) > 1e-9).alias("is_above"),
    )
    ranked = with_position(
        valid_df, ["date", "has_change"], ["chg_pct_1d", "ticker"], max_funds
    )
    session_stats = ranked.groupBy("date").agg(
        count("*").alias("n_funds"),
        count_if(change > 0).alias("n_advancing"),
        count_if(change < 0).alias("n_declining"),
        avg(when(_is_median_position(), change)).alias("median_change"),
        count_if("is_above").alias("n_above_average"),
    )
    # There is now one row per session, so an unpartitioned window is safe.
    net_advances = col("n_advancing") - col("n_declining")
    advance_decline_line = F.sum(net_advances).over(up_to_now(Window.orderBy("date")))
    return session_stats.select(
        "date",
        "n_funds",
        "n_advancing",
        "n_declining",
        advance_decline_line.alias("advance_decline_line"),
        "median_change",
        "n_above_average",
    )


def _is_median_position() -> Column:
    return F.abs(2 * col("position") + 1 - col("group_size")) <= 1
