"""Batch and streaming readers for the tables that the broker and the tick feed deliver."""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, lit

from marketframe.functions.dates import as_date, parse_trade_date
from marketframe.operators.bars import normalize_bars
from marketframe.operators.tickers import Tickers, filter_tickers
from marketframe.sources.files import FilePath
from marketframe.sources.schemas import SCHEMAS

# Fail fast on malformed JSON and CSV records, so they are not mistaken for missing prices.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
}
# By default Spark skips files over a week older than the newest one, as backfilled files often are.
# With this `maxFileAge` (in days), it tracks the name of every file instead.
UNLIMITED_FILE_AGE = "36500d"
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# A table's files land in its root folder, or in successive subfolders that match this glob.
LANDING_FOLDER_GLOB = "landing-*"
ROOT_FOLDER = ""


def read_table(
    spark: SparkSession, path: str, table: str, source_format: str = "parquet"
) -> DataFrame:
    """Read a file, or a folder and its landing folders, using the declared schema of `table`."""
    _resolve_table_path(spark, path, table)
    reader = spark.read.schema(SCHEMAS[table]).options(**FORMAT_OPTIONS[source_format])
    landing_paths = (f"{path}/{name}" for name in list_landing_folders(spark, path))
    return reader.load([path, *landing_paths], source_format)


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    source_format: str = "parquet",
    files_per_batch: int = 2000,
    landing: str = ROOT_FOLDER,
) -> DataFrame:
    """Read a file or folder as a replayable stream, using the declared schema of `table`.

    Every new file is read, regardless of its age. This requires tracking every file name, so the
    stream reads a single `landing` folder; `streaming.rollover` advances to the next one.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **FORMAT_OPTIONS[source_format]
    )
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.load(_resolve_stream_path(spark, path, table, landing), source_format)


def list_landing_folders(spark: SparkSession, path: str) -> list[str]:
    """List the names of a table's landing folders, oldest first."""
    return sorted(FilePath(spark, path).children(LANDING_FOLDER_GLOB))


def list_landed_files(spark: SparkSession, folder: str) -> list[str]:
    """List the relative paths that a stream reads in one landing folder, including partitions."""
    directory = FilePath(spark, folder)
    names = sorted(
        set(directory.children("[!._]*")).difference(
            directory.children(LANDING_FOLDER_GLOB)
        )
    )
    partition_files = (
        f"{name}/{child}"
        for name in names
        if "=" in name
        for child in list_landed_files(spark, f"{folder}/{name}")
    )
    return [*names, *partition_files]


def woken_by(stream: DataFrame, path: str) -> DataFrame:
    """Also trigger a micro-batch of `stream` whenever a file lands under `path`, adding no rows."""
    spark = stream.sparkSession
    options = {
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
        "maxFileAge": UNLIMITED_FILE_AGE,
    }
    reader = spark.readStream.schema(FILE_LISTING_SCHEMA).options(**options)
    empty_stream = reader.load(
        _resolve_stream_path(spark, path, "watched"), "binaryFile"
    ).filter("length < 0")
    return stream.unionByName(empty_stream, allowMissingColumns=True).select(
        stream.columns
    )


def scan_bars(
    daily_bars: DataFrame, tickers: Tickers, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Return the normalized bars for `tickers` from `start` to `end`, inclusive.

    A row with an unparseable date may belong to the range, so it is kept for quarantine: its
    `date` is null and `bad_date` holds the raw string. If the source is partitioned by
    `bar_date`, only the in-range and unparseable partitions are read.
    """
    start, end = as_date(start), as_date(end)

    def may_be_in_range(date: Column) -> Column:
        bounds = (lit(str(day)).cast("date") for day in (start, end))
        return coalesce(call_function("between", date, *bounds), lit(True))

    # Compare strings first, so nearly all in-range rows avoid being parsed twice.
    raw_date = col("bar_date")
    in_string_range = raw_date.between(
        *(str(day).replace("-", "") for day in (start, end))
    )
    candidates = daily_bars.filter(
        in_string_range | may_be_in_range(parse_trade_date(raw_date))
    )
    return normalize_bars(filter_tickers(candidates, tickers)).filter(
        may_be_in_range(col("date"))
    )


def scan_open_snapshot(
    open_quotes: DataFrame, tickers: Tickers, as_of: dt.date | str
) -> DataFrame:
    """Return the normalized quotes for `tickers` fetched on `as_of`; see `scan_bars` for bad dates."""
    quotes = open_quotes.filter(col("run_date") == as_date(as_of))
    return normalize_bars(filter_tickers(quotes, tickers), keep=["quote_id"])


def _resolve_stream_path(
    spark: SparkSession, path: str, table: str, landing: str = ROOT_FOLDER
) -> str:
    """Convert the path to a glob unless it is an existing folder, as file streams accept only those."""
    is_file = _resolve_table_path(spark, path, table).is_file()
    path = f"{path}/{landing}".rstrip("/")
    is_folder = not is_file and FilePath(spark, path).exists()
    return path if is_folder else re.sub(r"(.)$", r"[\1]", path)


def _resolve_table_path(spark: SparkSession, path: str, table: str) -> FilePath:
    location = FilePath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"the {table} source is unavailable: nothing at {path}")
    return location
