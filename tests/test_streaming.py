"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from drivetrace import StreamSettings
from drivetrace.cli import JOBS
from drivetrace.operators.fusion import fuse
from drivetrace.operators.joins import union_all
from drivetrace.sources import files, revisions
from drivetrace.sources.schemas import TABLE_SCHEMAS
from drivetrace.sources.tables import Sensors, stream_sensors, stream_table
from drivetrace.streaming.fusion import StreamingFusionJob
from drivetrace.streaming.health import StreamingQueueGaugeJob, StreamingReportJob
from tests.awkward_fleet import RUN_ORIGINS_NS
from tests.support import (
    SECOND,
    make_obd_response,
    create_arrow_table,
    assert_tables_equal,
    create_integer_df,
    run_sql,
    sample,
    load_spec_sql,
    table,
    to_sorted_tuples,
)

STREAMING_JOBS = [name for name in JOBS if name.endswith("_stream")]


def assign_micro_batch(table_name: str, row_index: int, row: dict) -> int:
    """Return the micro-batch (0, 1 or 2) in which a row arrives.

    The middle of each run arrives first, then its end, and finally its start and any late rows. Later batches thus
    extend runs in both directions, fill gaps, add duplicates and replace uploads, leaving other time ranges unchanged.
    """
    if table_name in ("runs", "can_whitelist"):
        return 0
    if table_name == "console_lines":
        return row_index % 3 if row["run_id"] == 2 else row["line_no"] // 10_000 % 7 % 3
    elapsed_s = (row["timestamp_ns"] - RUN_ORIGINS_NS[row["run_id"]]) / SECOND
    if row["run_id"] == 2:
        return row_index % 3
    if row["run_id"] == 1:
        return (
            2
            if table_name == "imu_samples" and 60 <= elapsed_s < 240
            else int(elapsed_s > 30)
        )
    return 2 if elapsed_s < 0 else int(elapsed_s > 60)


def deliver(source_dir: str, input_dir: Path, batch_id: int) -> None:
    for table_name in TABLE_SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        batch_mask = [
            assign_micro_batch(table_name, *item) == batch_id
            for item in enumerate(source_table.to_pylist())
        ]
        (input_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            source_table.filter(pa.array(batch_mask)),
            input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_after_restarts_and_crash(
    spark, awkward, tmp_path, monkeypatch, side_by_side, name
):
    original_publish = files.publish_text
    crashed_jobs = set()

    def crash_once(session, path, text):
        """Fail each job's second batch just after it has published its first table."""
        original_publish(session, path, text)
        job_dir = path.split("/out/")[0]
        if path.endswith("/1.json") and job_dir not in crashed_jobs:
            crashed_jobs.add(job_dir)
            raise InterruptedError("made-up crash")

    monkeypatch.setattr(files, "publish_text", crash_once)

    def check_job(name):
        input_dir = tmp_path / name / "in"
        output_dir = tmp_path / name / "out"

        def run_job():
            return JOBS[name](
                spark,
                str(input_dir),
                str(output_dir),
                pace=StreamSettings(max_files_per_batch=1),
            )

        deliver(awkward, input_dir, 0)
        expected = run_sql(load_spec_sql(name), str(input_dir))
        (empty_dir := tmp_path / name / "nothing").mkdir()
        assert_tables_equal(
            JOBS[name](spark, dict.fromkeys(TABLE_SCHEMAS, str(empty_dir))),
            expected.slice(0, 0),
        )
        assert_tables_equal(run_job(), expected)
        # The fourth micro-batch is empty.
        for batch_id in (1, 2, 3):
            deliver(awkward, input_dir, batch_id)
        if name != "export_stream":
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_job()
        assert_tables_equal(run_job(), run_sql(load_spec_sql(name), awkward))
        assert_tables_equal(run_job(), run_sql(load_spec_sql(name), awkward))

    side_by_side(check_job)


@pytest.mark.parametrize(
    "name",
    ["speed_rpm_per_second_stream", "drive_segments_stream", "obd_decode_stream"],
)
def test_revision_compaction_preserves_result(
    spark, awkward, tmp_path, monkeypatch, side_by_side, name
):
    # With this setting, the third batch compacts one revision and the fifth compacts that output again.
    monkeypatch.setattr(revisions, "FOLD", 2)

    def check_job(name):
        input_dir = tmp_path / name / "in"
        output_dir = tmp_path / name / "out"
        for table_name in TABLE_SCHEMAS:
            source_table = pq.read_table(f"{awkward}/{table_name}.parquet")
            (table_dir := input_dir / f"{table_name}.parquet").mkdir(parents=True)
            for batch_id in range(6):
                pq.write_table(
                    source_table[batch_id::6], table_dir / f"{batch_id}.parquet"
                )
        result_df = JOBS[name](
            spark,
            str(input_dir),
            str(output_dir),
            pace=StreamSettings(max_files_per_batch=1),
        )
        assert any(output_dir.glob("*/folded/4"))
        assert_tables_equal(result_df, run_sql(load_spec_sql(name), awkward))

    side_by_side(check_job)


def test_late_rows_rewrite_only_affected_partitions(spark, tmp_path):
    def make_sensors(samples: list[dict]) -> Sensors:
        speed_responses = (
            [make_obd_response(0, "03410D24", run_id=run_id) for run_id in (1, 2)]
            if len(samples) > 1
            else []
        )
        return Sensors(
            table(spark, "imu_samples", samples),
            table(spark, "can_frames", speed_responses),
            table(spark, "lidar_points", []),
        )

    on_time_samples = [
        sample(s * SECOND, gyro=(0.0, 0.0, 90.0), run_id=run_id)
        for run_id in (1, 2)
        for s in (30, 130)
    ]
    late_samples = [sample(70 * SECOND, gyro=(0.0, 0.0, -500.0), seq=9)]
    job = StreamingFusionJob(spark, str(tmp_path))
    job.deliver(job.prepare(make_sensors(on_time_samples).tagged()))
    initial_files = set((tmp_path / "fused").rglob("*.parquet"))
    for _ in range(2):
        job.deliver(job.prepare(make_sensors(late_samples).tagged()))

    replaced_files = initial_files - set((tmp_path / "fused").rglob("*.parquet"))
    assert {path.parts[-3:-1] for path in replaced_files} == {
        ("run=1", "rotation=1"),
        ("run=1", "rotation=2"),
    }
    assert_tables_equal(
        job.result(), fuse(make_sensors(on_time_samples + late_samples))
    )


def test_job_with_trigger_runs_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = StreamingQueueGaugeJob(spark, str(tmp_path / "out"))
    query = job.start(
        stream_table(spark, {"queue_depths": str(input_dir)}, "queue_depths"),
        StreamSettings(trigger_s=1),
    )
    try:
        for seq, (timestamp_ns, depth) in enumerate([(5, 3), (1, 8)]):
            row = {
                "seq": seq,
                "timestamp_ns": timestamp_ns,
                "queue_name": "imu",
                "depth": depth,
            }
            pq.write_table(
                create_arrow_table("queue_depths", [row]), input_dir / "_arriving"
            )
            (input_dir / "_arriving").rename(input_dir / f"{seq}.parquet")
            deadline = time.monotonic() + 120
            while job.gauges.next_revision() <= seq and time.monotonic() < deadline:
                query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(job.result()) == [(1, "imu", 5, 3, 8, 2)]


def test_report_job_rejects_interval_change_on_restart(spark, tmp_path):
    trace_dfs = [
        table(spark, "stage_events", [{"timestamp_ns": 0, "stage": "imu"}]),
        table(spark, "queue_depths", []),
    ]
    job = StreamingReportJob(spark, str(tmp_path), interval_s=7)
    job.apply(job.prepare(union_all(trace_dfs)), 0)
    assert job.result().first().uptime_s == 7
    with pytest.raises(ValueError, match="reports every 7 s"):
        StreamingReportJob(spark, str(tmp_path)).apply(
            job.prepare(union_all(trace_dfs)), 1
        )


def test_streaming_and_one_off_batches_cannot_share_output_dir(
    spark, awkward, tmp_path
):
    job = StreamingFusionJob(spark, str(tmp_path))
    job.rows.publish(0, create_integer_df(spark, [(1, 0)], "run_id rotation"))
    with pytest.raises(FileExistsError, match="not the progress"):
        job.start(stream_sensors(spark, awkward).tagged())
    (tmp_path / "checkpoint").mkdir()
    with pytest.raises(FileExistsError, match="belongs to a stream"):
        job.deliver(job.rows.read())
