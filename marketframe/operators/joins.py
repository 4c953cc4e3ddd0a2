"""Broadcast and salted joins for large tables with skewed keys, such as a high-volume symbol."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from marketframe.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.marketframe.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
LANES_PER_TASK = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup table with an "inner", "left", "left_semi" or "left_anti" join.

    The lookup is checkpointed and, if its estimated size fits `spark.marketframe.maxBroadcastBytes`,
    broadcast to avoid shuffling the fact table. Otherwise this falls back to `split_join`.
    """
    _check_join_type(how)
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return split_join(facts, lookup, on, how)


def split_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted `lookup_join`, for a lookup that grows with the fact table and is never broadcast.

    Both sides are shuffled. Each hot key is split into salt buckets, and its lookup rows are
    replicated to every bucket. The fact table is read twice, first to count rows per key.
    """
    _check_join_type(how)
    facts, lookup = _with_salt_counts(facts, lookup, on)
    # Hashing the partition ID also spreads identical rows, and is stable across task retries.
    atomic_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salt_hash = xxhash64(spark_partition_id(), *atomic_columns)
    facts = facts.withColumn("lane", pmod(salt_hash, col("n_lanes")))
    lookup = lookup.withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    lookup = lookup.drop("n_lanes").hint("merge")
    return facts.drop("n_lanes").join(lookup, [*on, "lane"], how).drop("lane")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether its estimated size fits `spark.marketframe.maxBroadcastBytes`."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return _estimate_size_bytes(df) <= max_bytes


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a table for reuse across joins, adding a broadcast hint if it is small enough."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame,
    key_hash: Column,
    min_bucket_size: int = 1,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each `key_hash` with more rows than one salt bucket, and its bucket count as `n_lanes`.

    A bucket holds a small fraction of an average shuffle partition, and at least `min_bucket_size`
    rows. There are fewer hot keys than buckets, so the result is safe to broadcast. If `key_counts`
    provides one row per key with its `count`, `df` is not scanned.
    """
    if key_counts is None:
        hash_counts = materialize(df.groupBy(key_hash.alias("key_hash")).count())
    else:
        hash_counts = key_counts.select(key_hash.alias("key_hash"), "count")
    n_rows, max_count = hash_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    bucket_size = max(
        min_bucket_size, n_rows / (LANES_PER_TASK * shuffle_partition_count(df))
    )
    hot_keys = (
        hash_counts.filter(col("count") > bucket_size)
        if max_count > bucket_size
        else hash_counts.limit(0)
    )
    return hot_keys.select(
        "key_hash", ceil(col("count") / bucket_size).alias("n_lanes")
    )


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")


def _with_salt_counts(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `n_lanes` to both sides, sized so each salt bucket is a small fraction of a partition."""
    # Counting by hash also detects skew on null keys, which a left join must preserve. Cast first,
    # because equal keys only have equal hashes if their data types match.
    key_hash = xxhash64(
        *(col(name).try_cast(facts.schema[name].dataType) for name in on)
    )
    hot_keys = broadcast(materialize(find_hot_keys(facts, key_hash)))

    def add_salt_count(df: DataFrame) -> DataFrame:
        df = (
            df.withColumn("key_hash", key_hash)
            .join(hot_keys, "key_hash", "left")
            .drop("key_hash")
        )
        return df.withColumn("n_lanes", coalesce("n_lanes", lit(1)))

    return add_salt_count(facts), add_salt_count(lookup)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_structs = df.select(struct("*").alias("row"))
    return (
        row_structs.agg(F.sum(_value_size_bytes(col("row"), df.schema))).first()[0] or 0
    )


def _value_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size: 8 bytes for a fixed-width scalar, otherwise 16 bytes plus its payload."""
    if (fixed_size := _fixed_size_bytes(kind)) is not None:
        return lit(fixed_size).cast("long")
    if isinstance(kind, StructType):
        payload_size = sum(
            _value_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, MapType):
        payload_size = _value_size_bytes(map_keys(value), ArrayType(kind.keyType))
        payload_size += _value_size_bytes(map_values(value), ArrayType(kind.valueType))
    elif not isinstance(kind, ArrayType):
        payload_size = octet_length(value).cast("long")
    elif (element_size := _fixed_size_bytes(kind.elementType)) is not None:
        payload_size = array_size(value).cast("long") * element_size
    else:
        zero = lit(0).cast("long")
        payload_size = aggregate(
            value, zero, lambda acc, x: acc + _value_size_bytes(x, kind.elementType)
        )
    return zeroifnull(payload_size) + 16


def _fixed_size_bytes(kind: DataType) -> int | None:
    """Return the estimated size of a fixed-width data type, or None if it is variable-width."""
    if isinstance(kind, StructType):
        field_sizes = [_fixed_size_bytes(field.dataType) for field in kind]
        return None if None in field_sizes else sum(field_sizes) + 16
    return (
        None if isinstance(kind, StringType | BinaryType | ArrayType | MapType) else 8
    )
