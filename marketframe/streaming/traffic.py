"""Track the feed's heavy-hitter symbols with a fixed-size frequency summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketframe.operators.sketches import (
    find_heavy_hitters,
    count_session_ticks,
    merge_frequency_summary,
)
from marketframe.streaming.outputs import Destination, LiveResult


def track_busiest_symbols(
    ticks: DataFrame, destination: Destination, share: float = 0.01, counters: int = 800
) -> LiveResult:
    """Track the symbols that make up at least `share` of each session's rows, including replays.

    Counts may be underestimated by up to 1 / `counters` of the session's rows, and symbols within
    that margin of the threshold may also be reported.
    """
    summary = destination.table("traffic", col("session_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.merge(
            count_session_ticks(batch_df),
            lambda old, new: merge_frequency_summary(old, new, counters),
            batch_id,
        )

    result = destination.each_batch("traffic", ticks, process_batch)
    return result.view(lambda df: find_heavy_hitters(df, share, counters))
