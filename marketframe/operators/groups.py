"""Skew-aware transformations on grouped data, such as ticks grouped by symbol.

Splitting a group across tasks takes several shuffles, but only a few hot keys need it. Group sizes
are counted first so that all other groups are shuffled just once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from marketframe.operators import ranking
from marketframe.operators.joins import find_hot_keys

Transformation = Callable[[DataFrame], DataFrame]


def transform_groups_with_skew(
    df: DataFrame,
    keys: Sequence[str],
    transform_normal: Transformation,
    transform_skewed: Transformation,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform_skewed` to hot keys and `transform_normal` to the rest; union the results.

    Both must produce the same result for a given group. `transform_normal` receives rows
    partitioned by `keys`, so its per-group aggregations and windows need no further shuffle.
    `transform_skewed` must never put an entire group in one task. Pass `key_counts` if each
    group's `count` is already available.
    """
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(df, key_hash, ranking.ROWS_PER_TASK, key_counts)
    if hot_keys.isEmpty():
        return transform_normal(df.repartition(*keys))
    join_args = broadcast(hot_keys), key_hash == col("key_hash")
    normal_rows = df.join(*join_args, "left_anti").repartition(*keys)
    return transform_normal(normal_rows).unionByName(
        transform_skewed(df.join(*join_args, "left_semi"))
    )
