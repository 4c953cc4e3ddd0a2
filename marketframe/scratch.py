"""Intermediate results, checkpointed to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketframe.sources.files import FilePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# About half a million bars or ticks on disk.
INPUT_BYTES_PER_TASK = 4 * 1024 * 1024
_NON_AQE_SESSIONS: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which is made ready for checkpoints.

    Only a local session may leave it open; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and truncate the lineage, for results that are read repeatedly."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_by(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Repartition `rows` by `key`, apply `transform` and checkpoint, preserving the partitioning.

    Downstream windows over the key then need no shuffle. Checkpointing an adaptive plan loses its
    output partitioning, so the last step runs in a copy of the session with AQE disabled. The
    original session is not modified. These partitions cannot be split later, so their number
    scales with the size of the input files of `rows`.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    n_partitions = int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    n_partitions = max(
        n_partitions, estimate_partition_count(spark, map(unquote, rows.inputFiles()))
    )
    # The lazy checkpoint only isolates the upstream plan, which still uses AQE. It is never written.
    isolated = _bind_to_session(
        _get_non_aqe_session(spark), rows.checkpoint(eager=False)
    )
    transformed = transform(isolated.repartition(n_partitions, key))
    # Only aliased columns keep the expression IDs that the output partitioning refers to.
    checkpointed = transformed.toDF(
        *(f"saved_{name}" for name in transformed.columns)
    ).checkpoint()
    return _bind_to_session(spark, checkpointed).toDF(*transformed.columns)


def estimate_partition_count(spark: SparkSession, paths: Iterable[str]) -> int:
    """Estimate how many partitions the data at `paths` needs for each task to sort in memory."""
    return (
        1 + sum(FilePath(spark, path).size() for path in paths) // INPUT_BYTES_PER_TASK
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it starts no Python task."""
    row_type = DataType.fromDDL(schema)
    batch = pa.RecordBatch.from_struct_array(
        pa.array(list(rows), to_arrow_type(row_type))
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]), row_type)


def _get_non_aqe_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same configuration but with adaptive query execution disabled."""
    session = _NON_AQE_SESSIONS.get(spark) or _NON_AQE_SESSIONS.setdefault(
        spark, spark.newSession()
    )
    target_conf = spark.conf.getAll | {AQE_ENABLED_KEY: "false"}
    current_conf = session.conf.getAll
    for option in current_conf.keys() - target_conf.keys():
        session.conf.unset(option)
    for option, value in target_conf.items() - current_conf.items():
        if session.conf.isModifiable(option):
            session.conf.set(option, value)
    return session


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind `rows` to `spark`. A union takes its first input's session, and empty inputs are pruned."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return spark.range(1).limit(0).select(*null_columns).union(rows)
