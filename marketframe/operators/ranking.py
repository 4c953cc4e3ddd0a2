"""Exact positions and ranks within groups that may be too large for one task.

A window partitioned by date would send all of that date's funds to a single task. Unless the
caller can bound the group size by `ROWS_PER_TASK`, the rows are instead range-partitioned and
sorted, which can split groups and even runs of tied values, and each partition is offset by the
preceding row counts. The group key must have low cardinality, as dates and sessions do.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from marketframe.functions.windows import preceding_rows
from marketframe.operators.joins import shuffle_partition_count
from marketframe.scratch import materialize

ROWS_PER_TASK = 200_000


def sort_into_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into even range partitions, adding `chunk` (partition ID) and `serial` (row ID).

    `serial` is consecutive within a chunk. Ties are broken by input partition, so long runs of
    tied rows can be split. Spark samples the range boundaries, so the result is checkpointed to
    give every consumer, and every retry after an executor loss, the same IDs.
    """
    tagged = df.withColumn("came_from", spark_partition_id())
    sort_keys = [*order_by, "came_from"]
    ordered = tagged.repartitionByRange(
        shuffle_partition_count(df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    id_columns = {
        "chunk": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(ordered.drop("came_from").withColumns(id_columns))


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    group_window = Window.partitionBy(*group_by)
    if _fits_single_partition(max_group_size):
        position = row_number().over(group_window.orderBy(*order_by)).cast("long") - 1
        return df.withColumns(
            {"position": position, "group_size": count("*").over(group_window)}
        )

    chunked = sort_into_chunks(df, [*group_by, *order_by])
    chunk_stats = chunked.groupBy(*group_by, "chunk").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    n_preceding = zeroifnull(
        F.sum("size").over(preceding_rows(group_window.orderBy("chunk")))
    )
    offsets = chunk_stats.select(
        *group_by,
        "chunk",
        (n_preceding - col("first_serial")).alias("offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    # Safe to broadcast: sorted data yields at most one offset per group plus one per chunk.
    joined = chunked.join(broadcast(offsets), [*group_by, "chunk"])
    position = col("serial") + col("offset")
    return joined.select(*df.columns, position.alias("position"), "group_size")


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    key: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the number of rows in the group with a lower (`n_lower`) and equal (`n_equal`) `value`.

    `key` must be unique within a group, and `value` must not be null.
    """
    if _fits_single_partition(max_group_size):
        rank_window = Window.partitionBy(*group_by).orderBy(value)
        n_lower = rank().over(rank_window).cast("long") - 1
        n_equal = count("*").over(rank_window) - n_lower
        return df.withColumns({"n_lower": n_lower, "n_equal": n_equal})

    positioned = with_position(df, group_by, [value, key])
    # Bucket long runs of ties to avoid skew; the window only sees one aggregate row per bucket.
    positioned = positioned.withColumn("piece", expr(f"position div {ROWS_PER_TASK}"))
    bucket_stats = positioned.groupBy(*group_by, value, "piece").agg(
        F.min("position").alias("first_position"), count("*").alias("size")
    )
    tie_window = Window.partitionBy(*group_by, value)
    ranks = bucket_stats.withColumns(
        {
            "n_lower": F.min("first_position").over(tie_window),
            "n_equal": F.sum("size").over(tie_window),
        }
    )
    return positioned.join(ranks, [*group_by, value, "piece"]).select(
        *df.columns, "n_lower", "n_equal"
    )


def _fits_single_partition(max_group_size: int | None) -> bool:
    return max_group_size is not None and max_group_size <= ROWS_PER_TASK
