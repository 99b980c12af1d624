"""Tests that file counts, task sizes and memory use stay bounded as a fleet grows. All test data is synthetic."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drivetrace.cli import JOBS
from drivetrace.operators import (
    clouds,
    coverage,
    imu,
    joins,
    lidar,
    metrics,
    orientation,
    timeline,
    uploads,
)
from drivetrace.session import configured
from drivetrace.sources import revisions, sinks
from drivetrace.sources.tables import Sensors
from drivetrace.sources.units import read_unit_logs
from tests.support import (
    assert_tables_equal,
    create_integer_df,
    point,
    recorded_plans,
    make_metrics_line,
    run_sql,
    sample,
    load_spec_sql,
    table,
    to_sorted_tuples,
    write_tables,
)

# Sparse run IDs, as seen when many fleets allocate them from a shared counter.
RUN_IDS = [i * 16 * 256 for i in range(40)]


def run_and_verify_job(spark, folder: Path, job_name: str, **tables) -> Path:
    """Run a job on the given tables, check the result against its SQL spec, and return the output directory."""
    data = write_tables(folder / "in", **tables)
    assert_tables_equal(
        JOBS[job_name](spark, data, str(folder / "out")),
        run_sql(load_spec_sql(job_name), data),
    )
    return folder / "out"


def file_count(folder: Path) -> int:
    return len(list(folder.rglob("*.parquet")))


def test_gauge_file_count_is_bounded_for_sparse_run_ids(spark, tmp_path):
    depths = [
        {"run_id": run_id, "timestamp_ns": 0, "queue_name": "imu", "depth": 3}
        for run_id in RUN_IDS
    ]
    output = run_and_verify_job(
        spark, tmp_path, "latest_queue_depth_stream", queue_depths=depths
    )
    assert [file_count(output / name) for name in ("samples", "gauges")] == [2, 2]


def test_wide_time_range_from_many_tasks_writes_one_file_per_bucket(spark, tmp_path):
    journal = revisions.Journal(spark, str(tmp_path), ["run_id", "minute"])
    journal.publish(
        0, spark.range(400, numPartitions=8).selectExpr("1L AS run_id", "id AS minute")
    )
    assert file_count(tmp_path) == 32
    assert to_sorted_tuples(
        journal.read(create_integer_df(spark, [(1, 3), (1, 399)], "run_id minute"))
    ) == [(1, 3), (1, 399)]


def test_tables_written_with_more_buckets_support_reads_and_appends(
    spark, tmp_path, monkeypatch
):
    df = create_integer_df(
        spark, [(100_000, 900, 1), (-100_000, -900, 1)], "run_id minute seq"
    )
    journal = revisions.Journal(spark, f"{tmp_path}/journal", ["run_id", "minute"])
    with monkeypatch.context() as patch:
        for module, name in (
            (revisions, "RUN_GROUPS"),
            (revisions, "TIME_BUCKETS"),
            (sinks, "RUN_GROUPS"),
        ):
            patch.setattr(module, name, 1 << 16)
        journal.publish(0, df)
        sinks.append_new_rows(df, f"{tmp_path}/table", folder="minute")
    assert to_sorted_tuples(journal.read(df.drop("seq"))) == to_sorted_tuples(df)
    sinks.append_new_rows(df, f"{tmp_path}/table", folder="minute")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_alert_file_count_is_bounded_for_sparse_run_ids(spark, tmp_path):
    lines = [
        {"run_id": run_id, "line_no": 1, "message": make_metrics_line(4, 1)}
        for run_id in RUN_IDS
    ]
    output = run_and_verify_job(
        spark, tmp_path, "console_alerts_stream", console_lines=lines
    )
    assert [file_count(output / name) for name in ("reports", "alerts")] == [2, 2]


def generate_million_rows(spark, *value_columns: str):
    return spark.range(1_000_000).selectExpr(
        "id % 2 AS run_id",
        "id AS seq",
        "id * 100000 AS timestamp_ns",
        *[f"float(1) AS {name}" for name in value_columns],
    )


FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def count_points_per_partition(df) -> list[int]:
    return [
        count
        for _, count in df.groupBy(F.spark_partition_id())
        .agg(F.sum("point_count"))
        .collect()
    ]


def test_voxel_partitions_scale_with_point_count(spark):
    with configured(spark, FEW_PARTITIONS_CONF):
        partition_sizes = count_points_per_partition(
            clouds.voxelise(generate_million_rows(spark, "x", "y", "z", "intensity"))
        )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_report_file_count_is_bounded_for_sparse_run_ids(spark, tmp_path):
    events = [
        {"run_id": run_id, "timestamp_ns": 0, "stage": "imu", "item_count": 5}
        for run_id in RUN_IDS
    ]
    output = run_and_verify_job(
        spark, tmp_path, "metrics_report_stream", stage_events=events
    )
    assert [
        file_count(output / name) for name in ("trace", "spans", "totals", "reports")
    ] == [2, 2, 2, 2]


def test_orientation_filter_buffer_is_bounded_for_wide_rows():
    ticks = np.arange(300_000)
    keys = {"run_id": 0 * ticks, "gyro_weight": 0.0 * ticks, "_slice": ticks // 7000}
    steps = pa.table(keys | {f"value_{i}": ticks for i in range(20)})
    chunks = list(orientation._iter_complete_slices(iter(steps.to_batches(1000))))
    assert pa.concat_tables(chunks).equals(steps)
    assert all(chunk.num_rows % 7000 == 0 for chunk in chunks[:-1])
    assert max(chunk.nbytes for chunk in chunks) < 12_000_000


def test_frame_statistics_partitions_scale_with_point_count(spark):
    with configured(spark, FEW_PARTITIONS_CONF):
        partition_sizes = count_points_per_partition(
            lidar.frame_statistics(generate_million_rows(spark, "x", "y", "z"))
        )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_tick_mean_partitions_scale_with_sample_count(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = imu.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(imu, "checkpoint", checkpoint_spy)
    with configured(spark, FEW_PARTITIONS_CONF):
        means = imu.compute_tick_means(
            generate_million_rows(spark, *imu.MOTION_COLUMNS)
        )
        assert to_sorted_tuples(means.groupBy("sample_count").count()) == [(50, 20_000)]
    assert checkpointed_dfs[0].rdd.getNumPartitions() == 4


def test_ingest_does_not_split_run_into_one_file_per_task(spark, tmp_path):
    samples = [sample(seq, seq=seq) for seq in range(200)] * 2
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output = run_and_verify_job(
            spark, tmp_path, "sensor_ingest", imu_samples=samples
        )
    assert file_count(output / "imu_samples") == 1


def test_flagging_many_late_rows_uses_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    samples = [sample(seq - 5 * (seq % 10 == 9), seq=seq) for seq in range(-5000, 5000)]
    empty_dfs = [table(spark, name, []) for name in ("can_frames", "lidar_points")]
    sensors = Sensors(table(spark, "imu_samples", samples), *empty_dfs)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = coverage.flag_late_rows(sensors.tagged(), sensors)
        with recorded_plans(spark) as plans:
            assert to_sorted_tuples(flagged_df.select("seq", "is_late")) == [
                (seq, seq % 10 == 9) for seq in range(-5000, 5000)
            ]
    assert "BroadcastHashJoin" in plans[-1]


def test_journal_detects_unseen_rows_within_bitmap_word(spark, tmp_path):
    seq_numbers = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 2**63 - 1]
    journal = revisions.Journal(spark, str(tmp_path), ["run_id"])
    journal.publish(
        0,
        create_integer_df(spark, [(1, seq) for seq in seq_numbers[1::2]], "run_id seq"),
    )
    unseen_df = journal.unseen(
        create_integer_df(spark, [(1, seq) for seq in seq_numbers], "run_id seq"), 1
    )
    assert to_sorted_tuples(unseen_df) == [(1, seq) for seq in seq_numbers[::2]]


def test_frame_file_count_is_bounded_for_sparse_run_ids(spark, tmp_path):
    points = [point(0, run_id=run_id) for run_id in RUN_IDS]
    output = run_and_verify_job(
        spark, tmp_path, "frame_assembly_stream", lidar_points=points
    )
    assert [file_count(output / name) for name in ("sensor_rows", "frames")] == [2, 2]


def test_small_log_files_are_batched_into_few_tasks(spark, tmp_path):
    for run_id in range(600):
        (tmp_path / f"run_id={run_id}").mkdir()
        (tmp_path / f"run_id={run_id}" / "console.log").write_text("one\ntwo\n")
    lines = read_unit_logs(spark, str(tmp_path))
    assert to_sorted_tuples(lines) == [
        (run_id, *line) for run_id in range(600) for line in ((1, "one"), (2, "two"))
    ]
    assert len(lines.inputFiles()) <= 8


def test_fusion_state_file_count_is_bounded_for_sparse_run_ids(spark, tmp_path):
    samples = [sample(0, run_id=run_id) for run_id in RUN_IDS]
    output = run_and_verify_job(
        spark, tmp_path, "fuse_and_export_stream", imu_samples=samples
    )
    assert [
        file_count(output / name)
        for name in ("sensor_rows", "ticks", "states", "fused")
    ] == [2, 2, 2, len(RUN_IDS)]


def test_uploads_are_merged_in_one_pass(spark):
    first = datetime(2025, 1, 1)
    second = datetime(2025, 1, 2)
    rows = [
        {"timestamp_ns": 0, "uploaded_at": uploaded_at, "rpm": rpm}
        for uploaded_at, rpm in ((first, 800.0), (second, 900.0))
    ]
    with recorded_plans(spark) as plans:
        merged_df = uploads.merge_versions(table(spark, "fused_exports", rows * 2))
        assert to_sorted_tuples(
            merged_df.select("uploaded_at", "rpm", "upload_count")
        ) == [(first, None, None), (second, 900.0, 2)]
    assert "Union" not in plans[-1]


def find_write_plan(plans: list[str], folder: Path) -> str:
    return next(plan for plan in plans if f"Arguments: file:{folder}," in plan)


def test_alerts_scan_report_backlog_once(spark, tmp_path):
    lines = [
        {"line_no": 2000 * i, "message": make_metrics_line(i // 3, 1)}
        for i in range(1, 20)
    ]
    with recorded_plans(spark) as plans:
        output = run_and_verify_job(
            spark, tmp_path, "console_alerts_stream", console_lines=lines * 2
        )
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", find_write_plan(plans, output / "alerts/rows/0")
    )
    assert len(read_schemas) == 1
    assert set(re.findall(r"(\w+):", read_schemas[0])) == {
        "run_id",
        "line_no",
        "uptime_s",
        "drops",
        "latency_avg_us",
    }


def test_report_totals_partitions_scale_with_event_count(spark, monkeypatch):
    join_inputs = []

    def join_spy(df, per_run_df):
        join_inputs.append(df)
        return joins.join_per_run(df, per_run_df)

    monkeypatch.setattr(metrics, "join_per_run", join_spy)
    events = spark.range(1_000_000, numPartitions=2).selectExpr(
        "id div 10000 AS run_id",
        "id % 10000 AS seq",
        "seq * 1000000 AS timestamp_ns",
        "'imu' AS stage",
        "1L AS item_count",
        "0L AS latency_ns",
        "false AS dropped",
    )
    events_with_duplicates = events.union(events.where("seq % 100 = 0"))
    depths = table(spark, "queue_depths", [])
    with configured(spark, FEW_PARTITIONS_CONF):
        totals = metrics.aggregate_by_interval(
            events_with_duplicates, depths, metrics.get_event_time_ranges(events), 5
        )
        assert to_sorted_tuples(totals.groupBy("imu_items").count()) == [(5000, 200)]
        partition_stats = (
            join_inputs[0]
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count_distinct("run_id"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 300_000
    assert sum(run_count for _, _, run_count in partition_stats) == 100


@pytest.mark.parametrize(
    "distinct", [70_000, 3], ids=["stuck_clock", "flood_of_copies"]
)
def test_timestamp_skew_does_not_inflate_all_partitions(spark, monkeypatch, distinct):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 50_000)
    uniform_df = spark.range(900_000).selectExpr(
        "id div 10000 AS run_id", "id AS seq", "id * 1000000 AS timestamp_ns"
    )
    skewed_df = uniform_df.union(
        spark.range(70_000).selectExpr("0L", f"10000 + id % {distinct}", "0L")
    )
    framed_df = skewed_df.selectExpr(
        "seq", "run_id", "timestamp_ns div 100000000 AS frame_no"
    )
    with configured(spark, FEW_PARTITIONS_CONF):
        deduplicated_df = timeline.deduplicate_by_period(
            framed_df, "frame_no", like=skewed_df
        )
        partition_sizes = count_points_per_partition(
            deduplicated_df.withColumn("point_count", F.lit(1))
        )
    assert deduplicated_df.columns == framed_df.columns
    assert sum(partition_sizes) == 900_000 + distinct
    assert max(partition_sizes) < 400_000


def test_gap_filling_partitions_scale_with_tick_count(spark):
    samples = generate_million_rows(spark, *imu.MOTION_COLUMNS).withColumn(
        "timestamp_ns", F.expr("seq * 10000000")
    )
    with configured(spark, FEW_PARTITIONS_CONF):
        partition_sizes = count_points_per_partition(
            imu.compute_tick_means(samples).withColumnRenamed(
                "sample_count", "point_count"
            )
        )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 330_000
