"""Tests for as-of joins and the fallbacks for inputs that are too large to broadcast or skewed by duplicates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from drivetrace import FusionSettings
from drivetrace.cli import JOBS
from drivetrace.operators import joins, lidar, repeats, timeline
from drivetrace.operators.asof import asof_backward, asof_interpolate, asof_nearest
from drivetrace.operators.joins import salted_join
from drivetrace.session import configured
from tests.support import (
    MS,
    SECOND,
    assert_tables_equal,
    create_integer_df,
    point,
    run_sql,
    load_spec_sql,
    table,
    to_sorted_tuples,
)

BUCKET_BOUNDARY_NS = 10 * SECOND


@pytest.fixture(scope="module")
def readings(spark):
    """One reading on each side of a time bucket boundary. The first supersedes a row with the same timestamp."""
    records = [
        (1, 1, BUCKET_BOUNDARY_NS - 4 * MS, 99),
        (1, 2, BUCKET_BOUNDARY_NS - 4 * MS, 10),
        (1, 3, BUCKET_BOUNDARY_NS + 4 * MS, 30),
        (2, 1, 0, 77),
    ]
    return create_integer_df(spark, records, "run_id seq timestamp_ns value")


@pytest.fixture(scope="module")
def moments(spark):
    return create_integer_df(
        spark,
        [(1, BUCKET_BOUNDARY_NS + ms * MS) for ms in (-10, -9, -4, 0, 1, 2, 60_000)],
        "run_id timestamp_ns",
    )


def test_asof_nearest_prefers_earlier_row_on_ties_and_respects_tolerance(
    moments, readings
):
    assert [
        row[2] for row in to_sorted_tuples(asof_nearest(moments, readings, ["value"]))
    ] == [None, 10, 10, 10, 30, 30, None]


def test_asof_interpolate_uses_neighbours_within_tolerance(moments, readings):
    assert [
        row[2:]
        for row in to_sorted_tuples(asof_interpolate(moments, readings, ["value"]))
    ] == [
        *[("none", None), ("single", 10), ("single", 10)],
        *[("between", 20), ("between", 22.5)],
        *[("single", 30), ("none", None)],
    ]


def test_asof_backward_keeps_and_flags_stale_values(moments, readings):
    joined_df = asof_backward(moments, readings, ["value"], stale_after_ns=5 * MS).drop(
        "age_ns"
    )
    assert [row[2:] for row in to_sorted_tuples(joined_df)] == [
        *[(None, True)] * 2,
        *[(10, False)] * 3,
        (10, True),
        (30, True),
    ]


def test_asof_backward_returns_null_beyond_tolerance(moments, readings):
    joined_df = asof_backward(moments, readings, ["value"], tolerance_ns=4 * MS)
    assert [row[2:] for row in to_sorted_tuples(joined_df)] == [
        *[(None, None)] * 2,
        (10, 0),
        (10, 4 * MS),
        *[(None, None)] * 3,
    ]


def test_broadcast_size_estimate_includes_string_lengths(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert joins.is_broadcastable(spark.range(10).selectExpr("id", "'short' AS text"))
    assert not joins.is_broadcastable(
        spark.range(10).selectExpr("id", "repeat('long', 50) AS text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 200 END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id div 2 AS key", "id AS value")
    actual_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salted_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"], ["id"]
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(
            skewed_df, skewed_df.select("key").distinct(), ["key"], ["id"]
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 7000


def test_deduplicates_only_when_duplicates_cause_skew(spark):
    assert (
        repeats.deduplicate_if_skewed(
            spark.range(200_000).selectExpr("1L AS run_id", "id div 2 AS seq")
        ).count()
        == 200_000
    )
    assert (
        repeats.deduplicate_if_skewed(
            spark.range(200_000).selectExpr("1L AS run_id", "id % 2 AS seq")
        ).count()
        == 2
    )


@pytest.mark.parametrize("few_ticks", [0, 1, 3])
def test_capped_ticks_count_earliest_points_regardless_of_broadcast_threshold(
    spark, monkeypatch, few_ticks
):
    monkeypatch.setattr(lidar, "FEW_TICKS", few_ticks)
    ahead, behind = 1.0, -1.0
    points_by_tick = [
        [(0, ahead), (2, behind), (9, ahead)],
        [(0, behind), (0, behind), (1, ahead)],
        [(1, ahead), (8, ahead), (9, ahead)],
        [(1, ahead), (9, ahead)],
    ]
    rows = [
        point((10 * tick + ms) * MS, x)
        for tick, points in enumerate(points_by_tick)
        for ms, x in points
    ]
    density_df = lidar.forward_density(
        table(spark, "lidar_points", rows), FusionSettings(max_points=2)
    )
    assert [row[2:4] for row in to_sorted_tuples(density_df)] == [
        (2, 1),
        (2, 0),
        (2, 2),
        (2, 2),
    ]


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_PORTION_ROWS", 1)
    monkeypatch.setattr(lidar, "FEW_TICKS", -1)
    monkeypatch.setattr(lidar, "FLOOD_ROWS", 0)
    monkeypatch.setattr(repeats, "FLOOD_ROWS", 0)
    monkeypatch.setattr(timeline, "SLICE_ROWS", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "can_whitelist_filter",
        "firmware_latency_comparison",
        "frame_can_messages",
        "frame_diagnostics",
        "hardest_braking_clips",
        "lidar_cap_loss",
        "metrics_report",
        "sensor_throughput",
        "vehicle_daily_summary",
        "imu_stuck_readings",
        "orientation_filter",
        "point_imu_interpolation",
        "imu_plot_envelope",
        "imu_latest_obd",
        "imu_sampling_jitter",
        "console_queue_depths",
        "queue_backpressure_episodes",
        "forward_clearance",
        "fuse_and_export",
        "imu_tick_mean",
        "accel_tilt",
        "frame_density",
        "point_cloud_voxels",
        "lidar_tick_head",
        "drops_by_queue_fill",
        "export_rotated_files",
        "frame_log_flatten",
        "frame_assembly",
        "world_occupancy_grid",
        "lidar_backlog_report",
        "queue_headroom_report",
        "fusion_late_backfill",
    ],
)
def test_fallbacks_for_large_and_skewed_input_match_reference_sql(
    spark, awkward, side_by_side, name
):
    side_by_side(
        lambda name: assert_tables_equal(
            JOBS[name](spark, awkward), run_sql(load_spec_sql(name), awkward)
        )
    )
