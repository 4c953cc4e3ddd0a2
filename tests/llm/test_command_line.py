"""Tests for the command-line interface, using synthetic input tables."""

import pytest

from marketframe.llm.__main__ import JOBS, main
from marketframe.scratch import create_literal_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
    "pages": "page_id long, url string",
    "blocked_urls": "url string",
}


def write_input_tables(spark, folder, **tables):
    for name, rows in tables.items():
        create_literal_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def null_dir(spark, tmp_path_factory):
    tables = {
        name: [(None,) * len(schema.split(","))]
        for name, schema in TABLE_SCHEMAS.items()
    }
    return write_input_tables(spark, tmp_path_factory.mktemp("nulls"), **tables)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{job.__name__}: " in help_text for job in JOBS)


def test_writes_job_output(spark, tmp_path):
    pages = [(1, "http://example.org/a"), (2, "http://example.org/b")]
    folder = write_input_tables(
        spark, tmp_path, pages=pages, blocked_urls=[("https://www.example.org/b/",)]
    )
    main(["page_verdicts", folder, f"{folder}/out"])
    output_df = spark.read.parquet(f"{folder}/out").select("page_id", "verdict")
    assert collect_sorted(output_df) == [(1, "allow"), (2, "block")]


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_job_handles_all_null_row(spark, null_dir, tmp_path, name):
    main([name, null_dir, str(tmp_path / "out")])
    empty_output_jobs = (
        "benchmark_leaks",
        "nearest_neighbours",
        "cleaned_documents",
        "strongest_phrases",
    )
    expected_counts = dict.fromkeys(empty_output_jobs, 0) | {
        "formatted_conversations": 3
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == expected_counts.get(
        name, 1
    )
