"""Small test cases with hand-calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from drivetrace import ExportSettings, ForwardSector, FusionSettings
from drivetrace.functions.clock import (
    format_export_file_name,
    floor_div,
    ns_to_timestamp,
    to_nanoseconds,
)
from drivetrace.functions.quaternion import IDENTITY_QUATERNION, unit
from drivetrace.operators import can, console, imu, imu_health, lidar, metrics
from drivetrace.operators.fusion import fuse
from drivetrace.sources.tables import Sensors
from tests.support import (
    MS,
    SECOND,
    G,
    make_obd_response,
    point,
    sample,
    table,
    to_sorted_tuples,
)


def test_obd_decoding_and_rejection_reasons(spark):
    frames = [
        make_obd_response(0, "03410D3C"),
        make_obd_response(0, "04410C1AF8"),
        make_obd_response(0, "03411180", can_id=0x800007E8),
        make_obd_response(0, "03410D00", dlc=3),
        make_obd_response(0, "03410D3C", can_id=0x7DF),
        make_obd_response(0, "03410D3C", dlc=2),
        make_obd_response(0, "037F0D3C"),
        make_obd_response(0, "0341053C"),
        make_obd_response(0, "", data=bytes.fromhex("04410C1A")),
        make_obd_response(0, "", data=None),
    ]
    frames = table(spark, "can_frames", frames)
    assert to_sorted_tuples(can.decode_obd(frames).drop("run_id", "timestamp_ns")) == [
        (0, 60 / 3.6, None, None),
        (1, None, 1726.0, None),
        (2, None, None, 12800 / 255),
        (3, 0.0, None, None),
    ]
    reasons = [
        reason
        for _, reason in to_sorted_tuples(
            can.classify_frames(frames, strict_dlc=True).select("seq", "reason")
        )
    ]
    assert reasons[:3] == [None] * 3
    assert reasons[3:] == [
        "beyond_dlc",
        "other_id",
        "short",
        "not_positive",
        "unsupported_pid",
        "cut",
        "incomplete",
    ]


def test_whitelist_accepts_list_or_empty_table(spark):
    frames_df = table(
        spark,
        "can_frames",
        [
            make_obd_response(0, "", can_id=can_id)
            for can_id in (1, 0x80000002, 3, None)
        ],
    )
    assert to_sorted_tuples(
        can.filter_whitelisted(frames_df, [2, 0x40000003]).select("can_id")
    ) == [(2,), (3,)]
    assert can.filter_whitelisted(
        frames_df, table(spark, "can_whitelist", [])
    ).isEmpty()


def test_tilt_is_identity_when_level_and_null_at_low_acceleration(spark):
    samples_df = table(
        spark, "imu_samples", [sample(0), sample(10 * MS, accel=(0.0, 0.0, 0.5))]
    )
    tilts_df = imu.compute_tick_tilts(
        samples_df, FusionSettings(seed_gravity=False)
    ).select("tick", "qw", "qx", "qy", "qz")
    assert to_sorted_tuples(tilts_df) == [
        (0, *IDENTITY_QUATERNION),
        (1, None, None, None, None),
    ]


def test_stuck_interval_spans_buckets_gaps_and_invalid_samples(spark):
    stuck_samples = [sample(second * SECOND, seq=second) for second in range(1, 36)]
    stuck_samples[9] = sample(10 * SECOND, gyro=(math.nan, 0.0, 0.0), seq=10)
    moving_samples = [
        sample(second * SECOND, gyro=(1.0, 0.0, 0.0), seq=second)
        for second in (0, *range(36, 45))
    ]
    intervals_df = imu_health.find_stuck_intervals(
        table(spark, "imu_samples", (stuck_samples + moving_samples) * 2)
    )
    assert to_sorted_tuples(intervals_df) == [(1, 1, SECOND, 35 * SECOND, 34, False)]


def test_near_zero_quaternion_normalises_to_identity():
    assert unit(0.0, 1e-7, 0.0, 0.0) == IDENTITY_QUATERNION
    assert unit(0.0, 3.0, 0.0, -4.0) == (0.0, 0.6, 0.0, -0.8)


def test_sector_bounds_are_exclusive_and_configurable(spark):
    out_of_bounds = [
        {"x": 0.0},
        {"y": 2.0},
        {"z": -1.0},
        {"z": 2.0},
        {"x": math.inf},
        {"x": math.nan},
        {"y": None},
    ]
    points_df = table(
        spark,
        "lidar_points",
        [point(0, **coords) for coords in [*out_of_bounds, *[{}] * 6]],
    )
    assert to_sorted_tuples(lidar.forward_density(points_df)) == [(1, 0, 13, 6, 0.5)]
    wider_sector = ForwardSector(half_width_m=3, volume_m3=14)
    assert (
        lidar.frame_statistics(points_df, wider_sector).first().forward_density == 0.5
    )


@pytest.mark.parametrize(
    ("settings", "lin_accel_z", "density", "distance"),
    [
        (FusionSettings(), (G + 19) / 2 - G, 0, 10),
        (FusionSettings(seed_gravity=False), 9.5 - G, 0, 10),
        (FusionSettings(keep_zero=True), (G + 19) / 2 - G, 0, 5),
        (FusionSettings(max_points=None), (G + 19) / 2 - G, 1 / 12, 10),
        (FusionSettings(output_hz=20), (G + 19) / 2 - G, 0, 10),
    ],
)
def test_fusion_settings_apply_independently(
    spark, side_by_side, settings, lin_accel_z, density, distance
):
    """Fuse one second at 36 km/h with a stop reported halfway and a tick with only point 501 in the forward sector."""
    sensors = Sensors(
        table(
            spark,
            "imu_samples",
            [sample(0, accel=(0.0, 0.0, 9.0)), sample(MS, accel=(0.0, 0.0, 10.0))],
        ),
        table(
            spark,
            "can_frames",
            [
                make_obd_response(0, "03410D24"),
                make_obd_response(500 * MS, "03410D00"),
                make_obd_response(SECOND - 1, ""),
            ],
        ),
        table(spark, "lidar_points", [*[point(0, x=-1.0)] * 500, point(0)]),
    )

    def check(settings, lin_accel_z, density, distance):
        first, *_, last = rows = sorted(fuse(sensors, settings).collect())
        assert (len(rows), first.timestamp_ns, last.timestamp_ns) == (
            settings.output_hz,
            settings.tick_ns,
            SECOND,
        )
        assert (first.lin_accel_z, first.lidar_density_fwd) == pytest.approx(
            (lin_accel_z, density)
        )
        assert (last.pos_x, last.pos_y, last.pos_z) == pytest.approx((distance, 0, 0))
        assert (last.qw, last.omega_z, last.lin_accel_z, last.rpm) == (1, 0, 0, 0)

    side_by_side(check)


def test_health_report_handles_missing_latencies_and_queue_depths(spark):
    events_df = table(
        spark,
        "stage_events",
        [{"timestamp_ns": 7, "stage": "imu", "item_count": 50, "latency_ns": 9}],
    )
    reports_df = metrics.health_reports(events_df, table(spark, "queue_depths", []))
    assert to_sorted_tuples(reports_df) == [(1, 5, 0, 10, 0, 0, 0, 0, 0, *[None] * 5)]


def test_report_lines_are_parsed_or_flagged_as_malformed(spark):
    # Synthetic log lines; the second and third are intentionally malformed.
    line = "[metrics] uptime=5.0s  lidar=7/s  imu=6/s  can=5/s  fused=4/s  drops=3  fusion_lat avg=0.2us max=1.1us"
    messages = [f"\t{line}\r", line[:30], line + line, "unit: starting", None]
    lines_df = table(
        spark,
        "console_lines",
        [{"line_no": n, "message": text} for n, text in enumerate(messages)] * 2,
    )
    assert to_sorted_tuples(console.parse_reports(lines_df)) == [
        (1, 0, 5.0, 7, 6, 5, 4, 3, 0.2, 1.1)
    ]
    assert to_sorted_tuples(console.damaged_reports(lines_df).select("line_no")) == [
        (1,),
        (2,),
    ]


def test_timestamp_arithmetic(spark):
    timestamps_df = spark.sql(
        "SELECT -1L AS early, 9007199254740993L AS late, TIMESTAMP_NTZ '2025-03-09 02:30:59.9' AS at"
    )
    result_df = timestamps_df.select(
        floor_div("early", 10),
        floor_div("late", 1),
        F.unix_micros(ns_to_timestamp("early", epoch_offset_ns=3000)),
        format_export_file_name("at", F.lit(12345)),
        to_nanoseconds("72000", "5"),
    )
    expected_file_name = "telemetry_20250309_023059_12345"
    assert tuple(result_df.first()) == (
        -1,
        9007199254740993,
        2,
        expected_file_name,
        72_000_000_000_005,
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (FusionSettings, {"output_hz": 7}),
        (FusionSettings, {"gyro_weight": 1.5}),
        (FusionSettings, {"max_points": 0}),
        (ExportSettings, {"compression": "rar"}),
        (ExportSettings, {"rotation_s": -1}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)
