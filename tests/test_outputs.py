"""Tests for batch job output files, reruns and invalid input handling."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drivetrace import ExportSettings, cli
from drivetrace.plans import (
    can,
    console,
    coverage,
    exports,
    exports_sql,
    frames,
    fusion,
)
from drivetrace.plans.fleet_table import FleetTable
from drivetrace.sources import files
from drivetrace.sources.schemas import (
    FUSED_SCHEMA,
    SENSOR_TABLES,
    TABLE_SCHEMAS,
    ValidationError,
)
from drivetrace.sources.sinks import count_written, read_rotated
from drivetrace.sources.tables import read_validated_table, read_table
from tests.support import (
    MS,
    SECOND,
    make_obd_response,
    create_arrow_table,
    assert_tables_equal,
    point,
    run_sql,
    sample,
    to_sorted_tuples,
    write_tables,
)


def read_parquet_footers(folder: Path) -> dict[str, list[pq.FileMetaData]]:
    """Return the footers of all Parquet files under a directory, grouped by subdirectory."""
    footers_by_dir = {}
    for path in sorted(folder.rglob("*.parquet")):
        footers_by_dir.setdefault(str(path.parent.relative_to(folder)), []).append(
            pq.read_metadata(path)
        )
    return footers_by_dir


def group_sizes(footer: pq.FileMetaData) -> list[int]:
    return [footer.row_group(index).num_rows for index in range(footer.num_row_groups)]


def get_compression_codecs(folder: Path) -> set[str]:
    return {
        footer.row_group(0).column(0).compression
        for footers in read_parquet_footers(folder).values()
        for footer in footers
    }


@pytest.fixture
def two_minutes(tmp_path) -> str:
    return write_tables(
        tmp_path / "in", imu_samples=[sample(35 * SECOND), sample(62 * SECOND)]
    )


def test_export_has_one_sorted_file_per_rotation_after_rerun(
    spark, two_minutes, tmp_path
):
    output = tmp_path / "with space"
    for _ in range(2):
        fusion.fuse_and_export(spark, two_minutes, str(output))
    layout = {
        folder: [*map(group_sizes, footers)]
        for folder, footers in read_parquet_footers(output / "fused").items()
    }
    assert layout == {
        "run=1/rotation=0": [[1000, 1000, 499]],
        "run=1/rotation=1": [[202]],
    }
    assert get_compression_codecs(output) == {"SNAPPY"}
    assert count_written(read_rotated(spark, str(output / "fused")))[:2] == (2701, 2)
    for path in output.rglob("*.parquet"):
        rows = pq.ParquetFile(path).read()
        assert rows.column_names == FUSED_SCHEMA.names and rows == rows.sort_by(
            "timestamp_ns"
        )


@pytest.mark.usefixtures("spark")
def test_cli_passes_paths_and_settings(two_minutes, tmp_path, monkeypatch):
    monkeypatch.setattr("drivetrace.session.DEFAULTS", {})
    empty_data = write_tables(tmp_path / "empty")
    output = tmp_path / "out"
    path_args = [
        "--data",
        empty_data,
        "--table",
        "imu_samples",
        f"{two_minutes}/imu_samples.parquet",
        "--output",
        str(output),
    ]
    cli.main(
        [
            "fuse_and_export",
            *path_args,
            "--output-hz",
            "10",
            "--rotation-s",
            "50",
            "--compression",
            "gzip",
        ]
    )
    assert [
        footers[0].num_rows for footers in read_parquet_footers(output).values()
    ] == [149, 122]
    assert get_compression_codecs(output) == {"GZIP"}
    cli.main(["sensor_dropouts", *path_args])
    assert pq.read_table(output / "sensor_dropouts")["duration_ns"].to_pylist() == [
        27 * SECOND
    ]


@pytest.mark.parametrize(
    "mistake",
    [["--compression", "rar"], ["--table", "gps", "somewhere"], ["--max-points", "x"]],
)
def test_cli_rejects_invalid_arguments(mistake):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["fuse_and_export", "--output", "unused", *mistake])


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(cli.JOBS)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in ([], *([name] for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--gyro-weight" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("compression", "codec"), [("zstd", "ZSTD"), ("none", "UNCOMPRESSED")]
)
def test_manifest_matches_written_files(spark, tmp_path, compression, codec):
    rows = [
        {"timestamp_ns": n * 10 * MS, "uploaded_at": datetime(2025, 1, 1), "qw": -0.0}
        for n in range(250)
    ]
    data = write_tables(
        tmp_path / "in",
        fused_exports=rows[::-1],
        runs=[{"boot_time": datetime(2025, 1, 1)}],
    )
    settings = ExportSettings(rotation_s=2, rows_per_group=60, compression=compression)
    manifest = exports.export_rotated_files(spark, data, str(tmp_path), settings)
    assert to_sorted_tuples(
        manifest.select("label", "row_count", "row_groups", "last_ns")
    ) == [
        ("telemetry_20250101_000000_0000", 200, 4, 1990 * MS),
        ("telemetry_20250101_000002_0001", 50, 1, 2490 * MS),
    ]
    assert get_compression_codecs(tmp_path / "fused") == {codec}
    assert str(pq.read_table(tmp_path / "fused")["qw"][0].as_py()) == "-0.0"


def test_compaction_writes_each_row_once_and_limits_file_size(spark, awkward, tmp_path):
    settings = ExportSettings(
        rows_per_group=None, max_rows_per_file=40, compression="zstd"
    )
    for _ in range(2):
        daily_stats = exports.export_compaction(
            spark, awkward, str(tmp_path), settings
        ).collect()
    expected = run_sql(exports_sql.ARCHIVED_ROWS, awkward)
    assert_tables_equal(spark.read.parquet(str(tmp_path / "archive")), expected)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    footers_by_partition = read_parquet_footers(tmp_path / "archive")
    runs_per_day = Counter(
        day
        for day, _ in set(to_sorted_tuples(expected.select(["archive_day", "run_id"])))
    )
    assert {day.archive_day: day.run_count for day in daily_stats} == runs_per_day
    for day in daily_stats:
        sizes = [
            footer.num_rows
            for footer in footers_by_partition[f"archive_day={day.archive_day}"]
        ]
        assert (day.row_count, day.file_count, day.max_file_rows) == (
            sum(sizes),
            len(sizes),
            max(sizes),
        )
        assert 0 < min(sizes) <= max(sizes) <= 40 and len(sizes) <= 2 * -(
            -sum(sizes) // 40
        )


def test_compaction_preserves_other_day_partitions(spark, tmp_path):
    for day in (1, 2):
        upload = {"timestamp_ns": 0, "uploaded_at": datetime(2025, 1, 3)}
        data = write_tables(
            tmp_path / f"in{day}",
            fused_exports=[upload],
            runs=[{"boot_time": datetime(2025, 1, day)}],
        )
        assert to_sorted_tuples(
            exports.export_compaction(spark, data, str(tmp_path))
        ) == [(f"2025-01-0{day}", 1, 1, 1, 1)]
    assert len(read_parquet_footers(tmp_path / "archive")) == 2


def test_upload_merge_handles_interrupted_out_of_order_and_partial_loads(
    spark, awkward, tmp_path, monkeypatch
):
    uploads = read_table(spark, awkward, "fused_exports")
    fleet = FleetTable(spark, str(tmp_path / "fleet"))
    fleet.merge(
        uploads.where(
            "uploaded_at > TIMESTAMP_NTZ '2025-03-11' OR hour(uploaded_at) = 3"
        )
    )
    rows_before = fleet.read().toArrow()
    applied_before = fleet.applied()

    def interrupt_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", interrupt_publish)
        fleet.merge(uploads)
    assert fleet.applied() == applied_before
    assert_tables_equal(fleet.read(), rows_before)

    for _ in range(2):
        merged_df = exports.export_upload_merge(spark, awkward, str(tmp_path))
    assert_tables_equal(merged_df, run_sql(exports_sql.EXPORT_UPLOAD_MERGE, awkward))
    assert [metadata["day"][-2:] for metadata in fleet.table.notes()] == [
        "09",
        "12",
        "09",
        "10",
    ]


def test_upload_merge_distinguishes_same_day_loads_of_equal_size(spark, tmp_path):
    def merge_load(name: str, run_id: int, hour: int):
        rows = [
            {
                "run_id": run_id,
                "timestamp_ns": n,
                "uploaded_at": datetime(2025, 1, 1, hour),
            }
            for n in range(2)
        ]
        data = write_tables(
            tmp_path / name, fused_exports=[{**row, "file_name": name} for row in rows]
        )
        return exports.export_upload_merge(spark, data, str(tmp_path))

    for load in [("first", 1, 5), ("other_run", 2, 5), ("earlier_upload", 1, 3)] * 2:
        merged_df = merge_load(*load)
    expected = [(1, "first", 2)] * 2 + [(2, "other_run", 1)] * 2
    assert (
        to_sorted_tuples(merged_df.select("run_id", "file_name", "upload_count"))
        == expected
    )
    assert len(FleetTable(spark, str(tmp_path / "fleet")).table.notes()) == 3


@pytest.mark.parametrize(
    "job",
    [fusion.fuse_and_export, fusion.fusion_late_backfill, exports.export_rotated_files],
)
def test_rerun_rejects_different_rotation_interval(spark, tmp_path, side_by_side, job):
    def check(job):
        folder = tmp_path / job.__name__
        upload = {"timestamp_ns": 35 * SECOND, "uploaded_at": datetime(2025, 1, 1)}
        data = write_tables(
            folder / "in", imu_samples=[sample(35 * SECOND)], fused_exports=[upload]
        )
        job(spark, data, str(folder))
        with pytest.raises(ValueError, match="rotates every 60 s"):
            job(spark, data, str(folder), export=ExportSettings(rotation_s=30))
        assert list(read_parquet_footers(folder / "fused")) == ["run=1/rotation=0"]

    side_by_side(check)


def test_backfill_rerun_does_not_add_or_replace_files(spark, tmp_path):
    # The late sample has the same run, minute and seq as an on-time lidar point.
    samples = [sample(20 * MS), sample(0), sample(0, run_id=2)]
    data = write_tables(
        tmp_path / "in", imu_samples=samples, lidar_points=[point(0), point(MS)]
    )
    fusion.fusion_late_backfill(spark, data, str(tmp_path / "out"))
    paths_before = set((tmp_path / "out").rglob("*"))
    rerun_df = fusion.fusion_late_backfill(spark, data, str(tmp_path / "out"))
    assert set((tmp_path / "out").rglob("*")) == paths_before
    assert [
        row[2]
        for row in to_sorted_tuples(
            rerun_df.select("run_id", "timestamp_ns", "late_rows")
        )
    ] == [1, 0, 0, 0]


@pytest.mark.usefixtures("spark")
def test_cli_passes_fleet_specific_settings(tmp_path, monkeypatch):
    monkeypatch.setattr("drivetrace.session.DEFAULTS", {})
    data = write_tables(
        tmp_path / "in",
        queue_depths=[{"timestamp_ns": 0, "queue_name": "imu", "depth": 1000}],
        stage_events=[{"timestamp_ns": 0, "stage": "imu"}],
        can_frames=[make_obd_response(0, "03410D24", dlc=3)],
    )

    def run_cli(table: str, *arguments: str) -> pa.Table:
        cli.main([*arguments, "--data", data, "--output", str(tmp_path)])
        return pq.read_table(tmp_path / table)

    episodes = "queue_backpressure_episodes"
    assert (
        len(run_cli(episodes, episodes)),
        len(run_cli(episodes, episodes, "--imu-capacity", "1024")),
    ) == (0, 1)
    assert (
        len(run_cli("readings", "obd_decode")),
        len(run_cli("readings", "obd_decode", "--strict-dlc")),
    ) == (1, 0)
    run_cli(
        "queue_headroom",
        "queue_headroom_report",
        "--imu-capacity",
        "1024",
        "--report-interval-s",
        "7",
    )
    for scenario, episode_count, uptime_s in (("default", 0, 5), ("resized", 1, 7)):
        assert (
            len(pq.read_table(tmp_path / scenario / "backpressure_episodes"))
            == episode_count
        )
        assert pq.read_table(tmp_path / scenario / "health_reports")[
            "uptime_s"
        ].to_pylist() == [uptime_s]


@pytest.mark.parametrize(
    "arguments",
    [
        ["queue_headroom_report", "--obd-capacity", "3000"],
        ["lidar_backlog_report", "--capacities", "4,6"],
    ],
)
def test_capacity_must_be_power_of_two(capsys, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments, "--output", "unused"])
    assert "power of two" in capsys.readouterr().err


def test_ingest_summary_matches_stored_rows_after_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        summary = coverage.sensor_ingest(spark, awkward, str(tmp_path)).collect()
    for sensor, name in SENSOR_TABLES.items():
        stored_rows = pq.read_table(tmp_path / name).to_pylist()
        assert Counter(
            (row["status"], row["reason"] is None) for row in stored_rows
        ) == {
            ("accepted", True): sum(
                row.accepted_rows for row in summary if row.sensor == sensor
            ),
            ("quarantined", False): sum(
                row.quarantined_rows for row in summary if row.sensor == sensor
            ),
        }


def test_decoder_writes_rejected_frames_with_reason(spark, awkward, tmp_path):
    can.obd_decode(spark, awkward, str(tmp_path))
    rejects_df = can.can_reject_reasons(spark, awkward).where(
        "outcome NOT IN ('ok', 'beyond_dlc')"
    )
    expected = dict(rejects_df.groupBy("outcome").agg(F.sum("frame_count")).collect())
    assert (
        Counter(pq.read_table(tmp_path / "rejects")["reason"].to_pylist()) == expected
    )


def test_frame_log_rotates_by_frame_count_and_time(spark, tmp_path):
    data = write_tables(
        tmp_path / "in",
        logged_frames=[{"timestamp_ns": n * 10 * SECOND} for n in range(14)],
    )
    frames.frame_log_flatten(
        spark, data, str(tmp_path), ExportSettings(rotation_s=120, max_rows_per_file=5)
    )
    assert [
        [footer.num_rows for footer in footers]
        for footers in read_parquet_footers(tmp_path / "flat_frames").values()
    ] == [[5, 5, 2], [2]]


def test_flagged_frames_are_written_to_anomalies_table(spark, awkward, tmp_path):
    rows = frames.frame_diagnostics(spark, awkward, str(tmp_path)).collect()
    flagged_keys = sorted(
        row[:2]
        for row in rows
        if row.sudden_acceleration or row.lidar_dropout or row.imu_dropout
    )
    assert (
        to_sorted_tuples(
            pq.read_table(tmp_path / "frame_anomalies").select(["run_id", "seq"])
        )
        == flagged_keys
    )
    assert 0 < len(flagged_keys) < len(rows)


def retyped(rows: pa.Table, name: str) -> pa.Table:
    return rows.set_column(
        rows.column_names.index(name), name, rows[name].cast(pa.float64())
    )


@pytest.mark.parametrize(
    ("job", "name", "spoil", "complaint"),
    [
        (exports.export_validation, "fused_exports", lambda rows: rows, "has no rows"),
        (
            exports.export_validation,
            "fused_exports",
            lambda rows: rows.drop_columns("rpm"),
            "rpm is missing",
        ),
        (
            exports.export_validation,
            "fused_exports",
            lambda rows: rows.select(rows.column_names[::-1]),
            "order",
        ),
        (
            console.acceptance_check,
            "fused_exports",
            lambda rows: retyped(rows, "qx"),
            "qx is double, not float",
        ),
        (
            coverage.sensor_ingest,
            "lidar_points",
            lambda rows: rows.drop_columns("z"),
            "z is missing",
        ),
        (
            coverage.sensor_ingest,
            "can_frames",
            lambda rows: retyped(rows, "dlc"),
            "dlc is double, not int",
        ),
        (fusion.fuse_and_export, "imu_samples", lambda rows: rows, "has no rows"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, tmp_path, job, name, spoil, complaint
):
    data = write_tables(tmp_path)
    pq.write_table(spoil(create_arrow_table(name, [])), tmp_path / f"{name}.parquet")
    with pytest.raises(ValidationError, match=complaint):
        job(spark, data)


CORRUPTIONS_BY_ERROR = {
    "{} is missing": lambda rows, column: rows.drop_columns(column),
    "{} is double, not float": retyped,
    "order .*{}": lambda rows, column: rows.select(rows.column_names[::-1]),
}


@pytest.mark.parametrize("bad_file", ["a.parquet", "z.parquet"])
@pytest.mark.parametrize(
    ("job", "name", "column", "complaint"),
    [
        *[
            (exports.export_validation, "fused_exports", "rpm", error_pattern)
            for error_pattern in CORRUPTIONS_BY_ERROR
        ],
        *[
            (console.acceptance_check, "fused_exports", "rpm", error_pattern)
            for error_pattern in CORRUPTIONS_BY_ERROR
        ],
        *[
            (coverage.sensor_ingest, "lidar_points", "intensity", error_pattern)
            for error_pattern in list(CORRUPTIONS_BY_ERROR)[:2]
        ],
    ],
)
def test_schema_is_validated_for_every_file(
    spark, tmp_path, job, name, column, complaint, bad_file
):
    data = write_tables(tmp_path)
    folder = tmp_path / "two files"
    folder.mkdir()
    rows = create_arrow_table(name, [{"timestamp_ns": 0}])
    pq.write_table(rows, folder / "m.parquet")
    pq.write_table(CORRUPTIONS_BY_ERROR[complaint](rows, column), folder / bad_file)
    with pytest.raises(
        ValidationError, match=f"two files/{bad_file} .*{complaint.format(column)}"
    ):
        job(
            spark,
            {table: f"{data}/{table}.parquet" for table in TABLE_SCHEMAS}
            | {name: str(folder)},
        )


def test_schema_validation_accepts_partition_columns(spark, tmp_path):
    pq.write_to_dataset(
        create_arrow_table("lidar_points", [point(0, run_id=8)]), tmp_path, ["run_id"]
    )
    assert (
        read_validated_table(spark, {"lidar_points": str(tmp_path)}, "lidar_points")
        .first()
        .run_id
        == 8
    )
