"""Command-line interface for running jobs, reading their output and managing the bar archive."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from marketframe import plans
from marketframe.config import FeatureConfig, Settings
from marketframe.functions.dates import as_date
from marketframe.session import build_session
from marketframe.sources.bar_archive import BarArchive
from marketframe.sources.landing import FORMAT_OPTIONS, read_table
from marketframe.sources.table import Table
from marketframe.streaming import pubsub
from marketframe.streaming.inbox import Inbox

Job = Callable[..., DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], None]


def discover_jobs() -> dict[str, Job]:
    """Find all functions in `marketframe.plans` that take `data_dir` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                "data_dir" in signature.parameters
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketframe").setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(_describe_job(name, job) for name, job in discover_jobs().items())
        )
    elif args.command == "run":
        _show_or_save(_run_job(args, parser), args)
    else:
        args.carry_out(build_session(args.master), args)


def _read_table(spark: SparkSession, given: argparse.Namespace) -> None:
    _show_or_save(Table(spark, given.path).read(given.partition), given)


def _read_trades(spark: SparkSession, given: argparse.Namespace) -> None:
    trades_df = pubsub.read_trade_log(spark, given.folder, given.sessions)
    _show_or_save(pubsub.filter_by_symbols(trades_df, given.symbols), given)


def _take_deliveries(spark: SparkSession, given: argparse.Namespace) -> None:
    inbox = Inbox(pubsub.open_delivery_log(spark, given.folder), given.inbox)
    if given.follow:
        for batch_df in inbox.follow(given.subscribers):
            batch_df.show(given.show, truncate=False)
    else:
        _show_or_save(inbox.take(given.subscribers), given)
        inbox.tidy()


def _file_bars(spark: SparkSession, given: argparse.Namespace) -> None:
    bars_df = read_table(spark, given.path, "daily_bars", given.source_format)
    is_new = BarArchive(spark, given.archive).file(given.name or given.path, bars_df)
    print("filed" if is_new else "already filed")


def _read_bars(spark: SparkSession, given: argparse.Namespace) -> None:
    _show_or_save(
        BarArchive(spark, given.archive).read(given.tickers, given.start, given.end),
        given,
    )


def _describe_job(name: str, job: Job) -> str:
    defaults = (job.__kwdefaults__ or {}).items()
    options = [
        f"{option}={json.dumps(value, ensure_ascii=False)}"
        for option, value in defaults
    ]
    return "\n    ".join([f"{name}: {inspect.getdoc(job).splitlines()[0]}", *options])


def _run_job(given: argparse.Namespace, parser: argparse.ArgumentParser) -> DataFrame:
    job = discover_jobs()[given.job]
    raw_options = dict(given.option)
    unknown = sorted(raw_options.keys() - (job.__kwdefaults__ or {}).keys())
    if unknown:
        parser.error(f"{given.job} has no option {', '.join(unknown)}")
    options = {
        name: _parse_option_value(text, job.__annotations__[name])
        for name, text in raw_options.items()
    }
    try:
        features = FeatureConfig(**_get_kwargs_for(FeatureConfig, given))
        overrides = _get_kwargs_for(Settings, given)
        settings = Settings(features=features, sources=dict(given.source), **overrides)
    except ValueError as error:
        parser.error(str(error))
    return job(build_session(given.master), given.data_dir, settings, **options)


def _show_or_save(df: DataFrame, given: argparse.Namespace) -> None:
    if given.save is None:
        df.show(given.show, truncate=40, vertical=len(df.columns) > 12)
    else:
        df.write.option("header", True).save(given.save, given.save_format)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    common_parser.add_argument(
        "--save-format", choices=FORMAT_OPTIONS, default="parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="otherwise print rows"
    )

    parser = argparse.ArgumentParser(prog="marketframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and their options")
    _add_job_arguments(
        subparsers.add_parser("run", parents=[common_parser], help="run a job")
    )

    def add_command(
        name: str,
        handler: Command,
        summary: str,
        parent: argparse.ArgumentParser = common_parser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=summary)
        subparser.set_defaults(carry_out=handler)
        return subparser

    read_parser = add_command("read", _read_table, "read a table that a job has saved")
    read_parser.add_argument("path", help="the table's folder, as logged by the job")
    read_parser.add_argument(
        "--partition", nargs="+", help='only these, e.g. a date or "quarantine"'
    )

    trades_parser = add_command(
        "trades", _read_trades, "read the trade log of a publisher or subscriber"
    )
    trades_parser.add_argument("folder", help="the job's folder, which holds `trades`")
    trades_parser.add_argument(
        "--sessions", type=as_date, nargs="+", metavar="DATE", help="only these"
    )
    trades_parser.add_argument(
        "--symbols", nargs="+", metavar="SYMBOL", help="only these"
    )

    take_parser = add_command(
        "take", _take_deliveries, "take subscribers' new deliveries into their inbox"
    )
    take_parser.add_argument(
        "folder", help="the publisher's folder, which holds `deliveries`"
    )
    take_parser.add_argument(
        "inbox", help="the folder of the subscribers' own tables and places"
    )
    take_parser.add_argument("subscribers", type=int, nargs="+", metavar="subscriber")
    take_parser.add_argument(
        "--follow", action="store_true", help="keep taking, and print each read"
    )

    file_parser = add_command(
        "file",
        _file_bars,
        "file a delivery of daily bars in an archive",
        session_parser,
    )
    file_parser.add_argument("archive", help="the archive's folder")
    file_parser.add_argument("path", help="the delivered file or folder")
    file_parser.add_argument(
        "--name", help="what tells this delivery from others; by default its path"
    )
    file_parser.add_argument(
        "--source-format", choices=FORMAT_OPTIONS, default="parquet"
    )

    bars_parser = add_command(
        "bars", _read_bars, "read a range of dates from an archive"
    )
    bars_parser.add_argument("archive", help="the archive's folder")
    bars_parser.add_argument("start", type=as_date)
    bars_parser.add_argument("end", type=as_date)
    bars_parser.add_argument(
        "--tickers", nargs="+", metavar="TICKER", help="only these"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from `list`"
    )
    parser.add_argument("data_dir", help="folder of the landed tables")
    parser.add_argument(
        "--output-dir", help="where saved results are kept and found again"
    )
    parser.add_argument(
        "--option",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of this job; JSON, plain text, or a list with commas",
    )

    inputs = parser.add_argument_group("input")
    inputs.add_argument(
        "--source",
        type=_assignment,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a table that lies outside the data folder",
    )
    inputs.add_argument("--source-format", choices=FORMAT_OPTIONS)
    inputs.add_argument(
        "--bar-archive", metavar="PATH", help="take the history from this archive"
    )
    inputs.add_argument("--run-date", type=as_date, help="the morning to run for")
    inputs.add_argument("--start", type=as_date, help="first date of the history")
    inputs.add_argument("--end", type=as_date, help="last date of the history")
    inputs.add_argument(
        "--dataset-start", type=as_date, help="first date cut from the matrix"
    )
    inputs.add_argument(
        "--dataset-end", type=as_date, help="last date cut from the matrix"
    )
    inputs.add_argument(
        "--training-date", type=as_date, help="run date that models learn from"
    )
    inputs.add_argument(
        "--strict", action="store_true", help="fail on unreadable dates"
    )
    for name in ("loaded", "universe", "traded"):
        inputs.add_argument(
            f"--{name}", nargs="+", metavar="TICKER", help="instead of instruments"
        )

    features = parser.add_argument_group("features")
    features.add_argument("--index-ticker")
    features.add_argument("--horizons", type=int, nargs="+", metavar="SESSIONS")
    features.add_argument("--periods", type=int)
    features.add_argument("--ma-windows", type=int, nargs="+", metavar="SESSIONS")
    features.add_argument("--vol-window", type=int, metavar="SESSIONS")

    streams = parser.add_argument_group("streams")
    streams.add_argument(
        "--trigger", metavar="INTERVAL", help='keep polling, e.g. "10 seconds"'
    )
    streams.add_argument("--files-per-batch", type=int)
    streams.add_argument(
        "--use-saved-technicals",
        action="store_true",
        help="those that technicals_refresh keeps",
    )


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_option_value(text: str, annotation: object) -> object:
    """Parse a value as JSON, falling back to plain text. List options may be comma-separated."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        value = text
    expects_list = Sequence in map(get_origin, (annotation, *get_args(annotation)))
    return (
        text.split(",")
        if expects_list and not isinstance(value, list | None)
        else value
    )


def _get_kwargs_for(config_cls: type, given: argparse.Namespace) -> dict[str, object]:
    values = {
        field.name: getattr(given, field.name, None) for field in fields(config_cls)
    }
    return {name: value for name, value in values.items() if value is not None}
