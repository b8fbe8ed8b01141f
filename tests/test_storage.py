"""Tests for table and scratch storage: atomic overwrites and safe file cleanup."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from filmledger.ingestion.checkpoints import compact
from filmledger.network import queries as network
from filmledger.operators.totals import sums_per_key
from filmledger.sources import plain, scratch
from filmledger.sources.files import Folder
from filmledger.sources.inputs import CATALOG, RAW_MOVIES
from filmledger.sources.plain import PlainTable
from filmledger.sources.tables import MissingTableError, VersionedTable
from filmledger.streaming.films import LeaderboardStream, CatalogStream
from filmledger.streaming.keyed import KeyedTable
from tests.rows import (
    append_rows,
    film,
    create_input_df,
    record,
    create_df,
    to_sorted_tuples,
)


def read_ids_without_spark(path):
    """Return the sorted IDs visible to an external Parquet reader (PyArrow)."""
    return sorted(row["id"] for row in pq.read_table(path).to_pylist())


def find_parquet_dirs(root_dir):
    return {file.parent for file in Path(root_dir).rglob("*.parquet")}


def test_table_can_be_overwritten_from_itself_without_breaking_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "new" / "folder")
    original_df = table.replace(spark.range(3))
    table.replace(table.read().filter("id > 1"))
    assert to_sorted_tuples(VersionedTable(spark, table.path).read()) == [(2,)]
    assert original_df.count() == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(1))
    failing_df = spark.range(9, numPartitions=1).filter(
        assert_true(col("id") < 8).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.unused_folders() == []


def test_orphan_files_from_killed_writer_are_not_read_or_deleted(spark, tmp_path):
    orphan_dir = tmp_path / "_data" / "data-killed"
    spark.range(5).write.parquet(str(orphan_dir))
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(2))
    table.replace(spark.range(1))
    table.remove_own_unused_folders()
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.unused_folders() == [str(orphan_dir)]


def test_reruns_retain_two_versions_and_external_readers_see_only_the_export(
    spark, tmp_path
):
    for row_count in (1, 2, 3, 4):
        VersionedTable(spark, tmp_path).replace(spark.range(row_count))
    assert (
        len(find_parquet_dirs(tmp_path)) == 2 and read_ids_without_spark(tmp_path) == []
    )
    VersionedTable(spark, tmp_path).export()
    assert (
        read_ids_without_spark(tmp_path)
        == read_ids_without_spark(tmp_path / "current")
        == [0, 1, 2, 3]
    )


def test_compaction_removes_old_versions_and_uncommitted_writes(
    spark, tmp_path, monkeypatch
):
    raw_df = create_input_df(spark, RAW_MOVIES, [record(1, 1), record(2, 1)])
    for _ in range(3):
        VersionedTable(spark, tmp_path).replace(raw_df)
    with monkeypatch.context() as patch:
        for method_name in ("_commit", "_remove_own_except"):
            patch.setattr(VersionedTable, method_name, lambda *_: None)
        VersionedTable(spark, tmp_path).replace(raw_df)
    assert len(find_parquet_dirs(tmp_path)) == 3
    assert to_sorted_tuples(compact(VersionedTable(spark, tmp_path)), "record_id") == [
        (2,)
    ]
    assert len(find_parquet_dirs(tmp_path)) == 1


def test_plain_table_replaces_and_deletes_previous_version_only_on_success(
    spark, tmp_path
):
    table = PlainTable(spark, tmp_path / "new" / "folder")
    table.replace(table.replace(spark.range(3)).filter("id > 0"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9, numPartitions=1).filter(assert_true(col("id") < 8).isNull())
        )
    assert read_ids_without_spark(table.path) == [1, 2] and find_parquet_dirs(
        tmp_path
    ) == {Path(table.path)}
    table.replace(create_input_df(spark, CATALOG, []))
    assert spark.read.parquet(table.path).schema == CATALOG.schema


def test_plain_table_archives_previous_run_output_and_rejects_unmanaged_directory(
    spark, tmp_path, monkeypatch, caplog
):
    PlainTable(spark, tmp_path).replace(spark.range(3))
    monkeypatch.setattr(plain, "_THIS_RUN", "a later run")
    PlainTable(spark, tmp_path).replace(spark.range(1))
    assert (
        read_ids_without_spark(tmp_path) == [0]
        and len(find_parquet_dirs(tmp_path)) == 2
    )
    assert "earlier run's edition" in caplog.text
    (tmp_path / "theirs" / "current").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="other than a published table"):
        PlainTable(spark, tmp_path / "theirs").replace(spark.range(1))


def test_stream_table_exports_merged_rows_and_rejects_unmerged_reads(spark, tmp_path):
    job = CatalogStream(spark, str(tmp_path / "job"))
    for records in ([record(1, 1), record(2, 2)], [record(3, 1, status="Canceled")]):
        append_rows(tmp_path, RAW_MOVIES, records)
        job.catch_up(RAW_MOVIES.stream(spark, str(tmp_path)))
    job.export()
    assert read_ids_without_spark(tmp_path / "job" / "current") == [2]
    with pytest.raises(ValueError, match="a stream's changes"):
        VersionedTable(spark, tmp_path / "job" / "films").read()


def test_leaderboard_stream_does_not_accumulate_batch_directories(spark, tmp_path):
    job = LeaderboardStream(spark, str(tmp_path))
    for batch_id in range(4):
        job.store(
            job.changes(
                create_input_df(spark, CATALOG, [film(batch_id, popularity=1.0)])
            ),
            batch_id,
        )
    assert job.result().count() == 4 and len(find_parquet_dirs(tmp_path)) == 2


@pytest.mark.parametrize(
    "query", [network.collaboration_components, network.degrees_of_separation]
)
def test_graph_query_cleans_up_intermediate_tables(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result_dirs = {
        Path(file.removeprefix("file://")).parent
        for file in query(spark, odd_dir).inputFiles()
    }
    assert set(tmp_path.iterdir()) == result_dirs and len(result_dirs) == 1


def test_folder_does_not_delete_or_overwrite_unowned_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, tmp_path)
    with pytest.raises(PermissionError):
        folder.remove_own("theirs")
    with pytest.raises(FileExistsError):
        folder.create_file("theirs", b"lost")
    assert (folder.names(), folder.read_text("theirs")) == (["theirs"], "kept")


def test_batch_replay_is_idempotent_and_compaction_skips_large_part(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    keyed_table = KeyedTable(
        versioned_table, partial(sums_per_key, key="key"), max_parts=3
    )
    keyed_table.update(
        spark.range(9_000).selectExpr("id AS key", "1 AS calls"), batch_id=0
    )
    large_part = versioned_table.parts()["batch-0"]
    for batch_id in (1, 2, 3, 3, 4):
        keyed_table.update(
            create_df(spark, "key long, calls int", [(0, 10), (-1, 1)]), batch_id
        )
    assert to_sorted_tuples(keyed_table.read().filter("key < 2")) == [
        (-1, 4),
        (0, 41),
        (1, 1),
    ]
    assert to_sorted_tuples(
        keyed_table.lookup_before(create_df(spark, "key long", [(0,)]), 4)
    ) == [(0, 31)]
    assert (
        len(versioned_table.parts()) == 3
        and versioned_table.parts()["batch-0"] == large_part
    )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_CONF)).as_uri()
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cluster_treats_only_uris_and_checkpoint_dir_as_shared_paths(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda _: False)
    paths = [
        "data/raw",
        "/data/raw",
        "hdfs:///raw",
        scratch.new_work_folder(spark, "raw"),
    ]
    assert [scratch.is_shared_path(spark, path) for path in paths] == [
        False,
        False,
        True,
        True,
    ]


def test_missing_input_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="movie_catalog"):
        CATALOG.read(spark, str(tmp_path))
