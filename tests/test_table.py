"""Table commits are atomic and rewrite only the affected partitions."""

import pytest
from pyspark.sql.functions import col, raise_error

from marketframe.sources.files import FilePath
from marketframe.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "with space"), col("key") % 2)


@pytest.fixture
def sums(spark, table):
    """Return a writer that shares the path of `table` and sums values by key."""
    return Table(spark, table.path, col("key") % 2, totals={"value": "sum(value)"})


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key int, value long")


def content(table, partitions=None):
    return sorted(table.read(partitions).collect())


def test_read_raises_for_missing_table_but_not_for_empty_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(rows(spark))
    assert table.read().dtypes == [("key", "int"), ("value", "bigint")]
    assert content(table) == []


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(rows(spark, (1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            rows(spark, (2, 2)).filter(raise_error("made-up failure").isNull())
        )
    assert content(table) == [(1, 1)]


def test_reads_have_snapshot_isolation(spark, table):
    table.overwrite(rows(spark, (1, 1)))
    snapshot = table.read()
    table.overwrite(rows(spark, (2, 2)))
    assert (snapshot.collect(), content(table)) == ([(1, 1)], [(2, 2)])
    assert len(table.superseded_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.upsert(rows(spark, (1, 1), (2, 2), (3, 3)), ["key"])
    even_files = table.read([0]).inputFiles()
    table.upsert(rows(spark, (3, 30), (5, 50)), ["key"])
    assert content(table) == [(1, 1), (2, 2), (3, 30), (5, 50)]
    assert table.read([0]).inputFiles() == even_files


def test_merge_drops_emptied_partition(spark, table):
    table.overwrite(rows(spark, (1, 1), (2, 2)))
    table.merge(
        rows(spark, (1, 0)),
        lambda existing, deletes: existing.join(deletes, "key", "left_anti"),
    )
    assert (content(table), table.partitions()) == ([(2, 2)], ["0"])


def test_append_is_idempotent_per_batch_id(spark, table, sums):
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 4):
        sums.append(rows(spark, (1, 10), (1, 1)), batch_id)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.append(rows(spark, (1, 1)), batch_id=1)
    assert content(table) == [(1, 55)]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    table.overwrite(rows(spark, (1, 1)))

    def merge_with_concurrent_append(existing, updates):
        table.append(rows(spark, (2, 2)))
        return updates

    with pytest.raises(FileExistsError):
        table.merge(rows(spark, (1, 10)), merge_with_concurrent_append)
    assert content(table) == [(1, 1), (2, 2)]


def test_partition_with_many_appends_is_compacted_when_idle(spark, table, monkeypatch):
    monkeypatch.setattr("marketframe.sources.table.MAX_WRITES_WHEN_QUIET", 3)
    batches = [(1, 0), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5)]
    for key, batch_id in batches:
        assert not table.exists() or not table.superseded_folders()
        table.append(rows(spark, (key, batch_id)), batch_id)
    assert content(table) == batches and table.read_last_write().collect() == [(2, 5)]
    assert len(table.superseded_folders()) == 4


def test_totals_are_merged_on_read_until_active_partition_is_compacted(
    spark, table, sums, monkeypatch
):
    monkeypatch.setattr("marketframe.sources.table.MAX_WRITES_WHEN_BUSY", 2)
    sums.append(rows(spark, (1, 1), (2, 7)))
    for total, n_superseded in ((2, 0), (3, 0), (4, 2)):
        sums.append(rows(spark, (1, 1)))
        assert content(table) == [(1, total), (2, 7)]
        assert len(table.superseded_folders()) == n_superseded


def test_compaction_does_not_commit_parameters_of_pending_write(
    spark, table, monkeypatch
):
    monkeypatch.setattr("marketframe.sources.table.MAX_WRITES_WHEN_BUSY", 0)
    Table(spark, table.path, parameters={"step": 1}).append(rows(spark, (1, 1)))
    failing_df = rows(spark, (1, 2)).filter(raise_error("made-up stop").isNull())
    with pytest.raises(Exception, match="made-up stop"):
        Table(spark, table.path, parameters={"step": 2}).append(failing_df)
    assert table.superseded_folders() and table.saved_parameters() == {"step": 1}


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = FilePath(spark, str(tmp_path / "note"))
    file.publish_text("first ö")
    with pytest.raises(FileExistsError):
        file.publish_text("second")
    assert file.read_text() == "first ö"
