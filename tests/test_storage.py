"""Tests for versioned tables, append-only tables and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from drivetrace.operators import joins
from drivetrace.sources import revisions
from drivetrace.sources.revisions import Journal, VersionedTable
from drivetrace.sources.sinks import append_new_rows, write_table
from drivetrace.sources.workspace import scratch_dir, shared_dir
from tests.support import create_integer_df, to_sorted_tuples


def test_revisions_overwrite_and_delete_slices_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FOLD", 2)
    table = VersionedTable(spark, str(tmp_path), ["run_id"])
    changes = [
        ([(1, 10), (2, 20), (3, 30)], [1, 2, 3]),
        ([(1, 11), (1, 12)], [1, 2]),
        ([(4, 40)], [4]),
        ([(4, 41)], [4]),
    ]
    for revision, (rows, affected_run_ids) in enumerate(changes):
        table.publish(
            revision,
            create_integer_df(spark, rows, "run_id value"),
            create_integer_df(spark, zip(affected_run_ids), "run_id"),
        )
    table.publish(3, create_integer_df(spark, [(4, 99)], "run_id value"))

    reopened = VersionedTable(spark, str(tmp_path), ["run_id"])
    assert to_sorted_tuples(reopened.read()) == [(1, 11), (1, 12), (3, 30), (4, 41)]
    assert to_sorted_tuples(
        reopened.read(create_integer_df(spark, [(2,), (4,)], "run_id"), before=3)
    ) == [(4, 40)]
    input_files = [
        path
        for path in reopened.read(
            create_integer_df(spark, [(1,)], "run_id")
        ).inputFiles()
        if "/slices/" not in path
    ]
    assert input_files and all("/folded/2/" in path for path in input_files)
    with pytest.raises(ValueError, match="lacks revision 4"):
        reopened.publish(5, create_integer_df(spark, [(5, 50)], "run_id value"))


@pytest.mark.parametrize("fold", [2, 8])
def test_journal_retains_all_rows_and_detects_new_rows(
    spark, tmp_path, monkeypatch, fold
):
    monkeypatch.setattr(revisions, "FOLD", fold)
    journal = Journal(spark, str(tmp_path), ["run_id"])
    for revision, rows in enumerate(
        [[(1, 1)], [(1, 1), (1, 2)], [(1, 1), (1, 2), (2, 1)], [(3, 1)]]
    ):
        journal.publish(
            revision,
            journal.unseen(create_integer_df(spark, rows, "run_id seq"), revision),
        )
    assert to_sorted_tuples(journal.read()) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert to_sorted_tuples(journal.read_touched(1)) == [(1, 1), (1, 2)]


def get_scanned_files(df) -> list[Path]:
    """Return the data files a query scans. Unlike `inputFiles`, this accounts for partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if leaves.apply(n).nodeName().startswith("Scan parquet")
    ]
    partitions = [
        partition for scan in scans for partition in scan.inputRDD().partitions()
    ]
    paths = {
        file.toPath().toString()
        for partition in partitions
        for file in partition.files()
    }
    return [
        Path(path.removeprefix("file:")) for path in paths if "/slices/" not in path
    ]


@pytest.mark.parametrize("minutes", [20, 100])
def test_late_data_scan_size_is_independent_of_history_length(
    spark, tmp_path, monkeypatch, minutes
):
    monkeypatch.setattr(revisions, "FILE_ROWS", 3000)
    ids_df = spark.range(1500 * minutes, numPartitions=2)
    history_df = ids_df.selectExpr(
        f"id div {minutes} AS run_id", f"id % {minutes} AS minute"
    )
    journal = Journal(spark, str(tmp_path), ["run_id", "minute"])
    journal.publish(0, history_df)
    journal.publish(1, history_df.where("minute = 7 AND run_id < 1100"))
    affected_df = journal.read_touched(1)
    assert affected_df.count() == 2 * 1100
    # The scan covers five groups of 256 runs in one four-minute bucket, plus the late rows.
    assert (
        sum(pq.read_metadata(path).num_rows for path in get_scanned_files(affected_df))
        == 5 * 256 * 4 + 1100
    )


def test_compaction_limits_scanned_directories_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FOLD", 3)
    table = VersionedTable(spark, str(tmp_path), ["run_id"])
    for revision in range(11):
        table.publish(
            revision,
            create_integer_df(
                spark, [(revision, revision), (-1, revision)], "run_id value"
            ),
        )
    assert to_sorted_tuples(table.read()) == [
        (-1, 10),
        *((revision, revision) for revision in range(11)),
    ]
    scanned_files = get_scanned_files(table.read())
    assert {path.parts[-4:-2] for path in scanned_files} == {
        ("rows", "0"),
        ("folded", "9"),
        ("rows", "9"),
        ("rows", "10"),
    }
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("folded/9/*/*.parquet")
        )
        == 8 + 1
    )
    # The compacted row for run -1 has since been superseded, so its partition is pruned.
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in scanned_files
            if "folded" in path.parts
        )
        == 8
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_read_locates_rows_by_partition_not_file_name(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table = VersionedTable(spark, str(tmp_path), ["run_id", "minute"])
    initial_rows = [(1, -1, 1), (1, -2, 2), (1, 9, 3), (600, -1, 4), (600, 9, 5)]
    table.publish(0, create_integer_df(spark, initial_rows, "run_id minute value"))
    table.publish(1, create_integer_df(spark, [(1, -2, 6)], "run_id minute value"))
    for path in list(tmp_path.glob("rows/**/*.parquet")):
        path.rename(path.with_name(f"other-{path.name}"))

    result_df = table.read(
        create_integer_df(spark, [(1, -1), (1, -2), (600, 9)], "run_id minute")
    )
    assert to_sorted_tuples(result_df) == [(1, -2, 6), (1, -1, 1), (600, 9, 5)]
    assert {
        str(path.parent.relative_to(tmp_path)) for path in get_scanned_files(result_df)
    } == {
        "rows/0/run_group=0/time_bucket=-1",
        "rows/0/run_group=2/time_bucket=2",
        "rows/1/run_group=0/time_bucket=-1",
    }


def test_table_can_be_reopened_after_empty_revisions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), ["run_id"])

    df = create_integer_df(spark, [(1, 10), (2, 20)], "run_id value")
    open_table().publish(0, df.limit(0))
    assert open_table().read().dtypes == df.dtypes
    open_table().publish(1, df)
    open_table().publish(2, df.limit(0), create_integer_df(spark, [(1,)], "run_id"))
    assert to_sorted_tuples(open_table().read()) == [(2, 20)]


def test_unpartitioned_table_is_rejected(spark, tmp_path):
    (tmp_path / "published").mkdir()
    (tmp_path / "published" / "0.json").write_text("{}")
    with pytest.raises(ValueError, match="without partitions"):
        Journal(spark, str(tmp_path), ["run_id"]).publish(
            1, create_integer_df(spark, [(1,)], "run_id")
        )


def test_append_scans_only_matching_run_groups(spark, tmp_path):
    append_new_rows(
        create_integer_df(spark, [(1, 1, 0), (5000, 1, 0)], "run_id seq status"),
        f"{tmp_path}/table",
        folder="status",
    )
    next(tmp_path.glob("table/status=0/run_group=0/*.parquet")).write_bytes(
        b"deliberately unreadable"
    )
    append_new_rows(
        create_integer_df(spark, [(5000, 1, 0), (5000, 2, 0)], "run_id seq status"),
        f"{tmp_path}/table",
        folder="status",
    )
    assert to_sorted_tuples(
        pq.read_table(tmp_path / "table/status=0/run_group=19")
    ) == [(5000, 1), (5000, 2)]


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with pytest.raises(InterruptedError), scratch_dir(spark) as folder:
        spark.range(1).write.parquet(folder)
        assert Path(folder.removeprefix("file:")).exists()
        raise InterruptedError
    assert not Path(folder.removeprefix("file:")).exists()


def test_write_table_overwrites_table_but_not_unrelated_files(spark, tmp_path):
    for value in (1, 2):
        assert to_sorted_tuples(
            write_table(
                create_integer_df(spark, [(value,)], "value"), str(tmp_path), "report"
            )
        ) == [(value,)]
    (tmp_path / "report" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(create_integer_df(spark, [(3,)], "value"), str(tmp_path), "report")


def test_append_ignores_uncommitted_files_from_failed_write(spark, tmp_path):
    df = create_integer_df(spark, [(1, 1, 0), (1, 2, 0)], "run_id seq status")
    uncommitted_dir = (
        tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000" / "status=0"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(df.drop("status").toArrow(), uncommitted_dir / "part-00000.parquet")
    append_new_rows(df, str(tmp_path), folder="status")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)).drop("run_group")
    ) == to_sorted_tuples(df)


class FakeContext:
    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, folder: str) -> None:
        self.folder = f"{folder}/application"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=FakeContext("yarn"),
        conf={"spark.checkpoint.dir": "hdfs:///checkpoints"},
    )
    assert shared_dir(cluster_session) == "hdfs:///checkpoints/application"
    cluster_session.sparkContext.setCheckpointDir("/somewhere/else")
    assert shared_dir(cluster_session) == "hdfs:///checkpoints/application"
    assert shared_dir(SimpleNamespace(sparkContext=FakeContext("local[2]"), conf={}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=FakeContext("yarn"), conf={}))
