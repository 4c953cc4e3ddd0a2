"""Run one corpus job on a directory of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from marketframe.llm import jobs
from marketframe.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.secret_report,
    jobs.page_verdicts,
    jobs.token_counts,
    jobs.packed_sequences,
    jobs.shard_manifest,
    jobs.formatted_conversations,
    jobs.nearest_neighbours,
    jobs.quality_verdicts,
    jobs.cleaned_documents,
    jobs.strongest_phrases,
    jobs.document_proofs,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    summaries = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m marketframe.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "data_dir", help="folder of the tables, each named <table>.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
