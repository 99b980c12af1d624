"""Tests for the query plan properties that determine how jobs perform at scale."""

import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from drivetrace.cli import JOBS
from drivetrace.operators.timeline import (
    SAMPLE_TIMELINE,
    SUM,
    TICK_TIMELINE,
    fill_missing_steps,
    running,
    with_previous,
)
from tests.support import point, recorded_plans, sample, write_tables


@pytest.fixture
def few_rows(tmp_path) -> str:
    upload = {"timestamp_ns": 0, "uploaded_at": datetime(2025, 1, 1)}
    return write_tables(
        tmp_path,
        imu_samples=[sample(0)],
        lidar_points=[point(0)],
        fused_exports=[upload],
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sensor_dropouts", {"run_id", "timestamp_ns"}),
        ("late_arrivals", {"run_id", "seq", "timestamp_ns"}),
        ("can_message_rate", {"run_id", "seq", "timestamp_ns", "can_id"}),
        ("latency_histogram", {"run_id", "seq", "stage", "latency_ns"}),
        ("drive_segments", {"run_id", "uploaded_at", "timestamp_ns", "speed_mps"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward, capsys, name, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(JOBS[name](spark, awkward), capsys)
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


@pytest.mark.parametrize(
    "name", ["fuse_and_export", "world_occupancy_grid", "fusion_late_backfill"]
)
def test_fusion_scans_each_large_table_at_most_twice(spark, few_rows, name):
    with recorded_plans(spark) as plans:
        JOBS[name](spark, few_rows).collect()
    for table in ("lidar_points", "imu_samples"):
        assert 1 <= len(re.findall(rf"Location: .*/{table}", "".join(plans))) <= 2


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("frame_assembly", "lidar_points"),
        ("frame_log_flatten", "logged_frames"),
        ("export_rotated_files", "fused_exports"),
    ],
)
def test_payload_is_shuffled_once_between_scan_and_write(spark, few_rows, name, table):
    with recorded_plans(spark) as plans:
        JOBS[name](spark, few_rows)
    write_plan = next(
        plan for plan in plans if "WriteFiles" in plan and f"/{table}" in plan
    )
    scan_id = re.search(
        rf"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*/{table}", write_plan
    )[1]
    lines_above_scan = write_plan[: write_plan.index(f" ({scan_id})\n")].splitlines()[
        1:
    ]
    ancestors, depth = [], math.inf
    for line in reversed(lines_above_scan):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            ancestors, depth = [*ancestors, line], indent
    assert sum("Exchange" in line for line in ancestors) == 1
    assert not any("content:binary" in plan for plan in plans)


def test_filters_are_pushed_down_to_scan(spark, awkward, capsys):
    assert "GreaterThanOrEqual(latency_ns,0)" in get_query_plan(
        JOBS["latency_histogram"](spark, awkward), capsys
    )


def test_point_limit_is_applied_before_shuffle(spark, awkward, capsys):
    assert re.search(
        r"dense_rank\(.*\), 500, Partial",
        get_query_plan(JOBS["lidar_tick_head"](spark, awkward), capsys),
    )


@pytest.mark.parametrize(
    "name", ["frame_can_messages", "point_imu_interpolation", "imu_latest_obd"]
)
def test_temporal_joins_avoid_cartesian_products(spark, awkward, capsys, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_query_plan(JOBS[name](spark, awkward), capsys),
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: running(df, TICK_TIMELINE, {"value": SUM}),
        lambda df: with_previous(df, TICK_TIMELINE, ["value"]),
        lambda df: fill_missing_steps(
            df.where("tick IN (0, 599999)"), TICK_TIMELINE, {"value": SUM}
        ),
        lambda df: SAMPLE_TIMELINE.cut_evenly(
            df.selectExpr("*", "tick div 600000 AS timestamp_ns", "tick AS seq")
        ),
    ],
    ids=["running", "with_previous", "one_long_pause", "stuck_clock"],
)
def test_single_run_is_distributed_across_partitions(spark, operator):
    single_run_df = spark.range(600_000, numPartitions=2).selectExpr(
        "id div 600000 AS run_id", "id AS tick", "id AS value"
    )
    # Pad the rows so that AQE has no reason to coalesce partitions, except in the one_long_pause case.
    padded_df = single_run_df.selectExpr("*", "sha2(string(tick), 256) AS payload")
    result_df = operator(padded_df).select(
        F.spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    partition_sizes = [
        task.rows
        for task in result_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("content"))
        .collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 600_000 / 4
