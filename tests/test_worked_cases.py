"""End-to-end job tests on small synthetic edge cases with hand-computed expected rows."""

import math
from datetime import datetime

import pytest

from drivetrace import BacklogSettings, FusionSettings
from drivetrace.cli import JOBS
from tests.support import (
    MS,
    SECOND,
    G,
    make_obd_response,
    is_close,
    point,
    make_metrics_line,
    sample,
    to_sorted_tuples,
    write_tables,
)

NOON = datetime(2025, 1, 1, 12)
LATER = datetime(2025, 1, 2)
NAN = math.nan


def make_upload(timestamp_ns: int, uploaded_at: datetime = NOON, **fields) -> dict:
    return {
        "timestamp_ns": timestamp_ns,
        "uploaded_at": uploaded_at,
        "file_name": "a",
        **fields,
    }


def make_event(stage: str, timestamp_ns: int = 0, **fields) -> dict:
    return {"stage": stage, "timestamp_ns": timestamp_ns, **fields}


def depth(timestamp_s: float, queue_depth: int | None, queue_name: str = "imu") -> dict:
    return {
        "timestamp_ns": int(timestamp_s * SECOND),
        "queue_name": queue_name,
        "depth": queue_depth,
    }


def lines(*messages: str | None, run_id: int = 1) -> list[dict]:
    return [
        {"run_id": run_id, "line_no": line_no, "message": message}
        for line_no, message in enumerate(messages, 1)
    ]


# Frames are anchored at 50, 120, 300 and 400 ms, so the first two windows overlap and are followed by a gap.
FRAME_TABLES = {
    "lidar_points": [
        point(60 * MS, 3.0),
        point(50 * MS, 1.0),
        point(50 * MS, None),
        point(50 * MS, 1.0, seq=1),
        point(120 * MS),
        point(300 * MS),
        point(400 * MS),
        point(0, run_id=2),
    ],
    "imu_samples": [
        sample(48 * MS),
        sample(48 * MS, mag_x=7.0),
        sample(52 * MS),
        sample(125 * MS),
        sample(300 * MS, gyro=(NAN, 0.0, 0.0)),
        sample(305 * MS + 1),
        sample(395 * MS),
    ],
    "can_frames": [
        make_obd_response(ms * MS, "", can_id=0x80000000 + ms)
        for ms in (49, 149, 50, 150, 220)
    ],
}

# At 10 m/s, one sample turns the vehicle left by exactly 90 degrees in tick 100; free fall removes the effect of gravity.
LEFT_TURN_TABLES = {
    "can_frames": [make_obd_response(0, "03410D24")],
    "imu_samples": [sample(SECOND, accel=(0.0, 0.0, -G), gyro=(0.0, 0.0, 2000.0))],
    "lidar_points": [
        point(990 * MS, 2.0, -0.5, 0.5),
        point(1990 * MS, 2.0, 3.0, 0.25),
        point(1991 * MS, 2.5, 2.5, 1.0),
        point(1992 * MS, 2.0, 3.0, 2.0),
        point(1993 * MS, 0.0, 0.0, 0.0),
        point(1994 * MS, 1000.0),
    ],
}
SQRT_HALF = math.sqrt(0.5)

AVERAGES_TABLES = {
    "fused_exports": [
        make_upload(0, speed_mps=99.0, rpm=99.0),
        make_upload(0, LATER, speed_mps=0.0),
        make_upload(SECOND - 1, speed_mps=3.0, rpm=8.0),
        make_upload(SECOND, speed_mps=math.inf),
        make_upload(0, run_id=2, speed_mps=5.0),
        make_upload(-1, run_id=3, rpm=1.0),
    ],
    "runs": [{"boot_time": NOON}, {"run_id": 2, "boot_time": NOON.replace(second=1)}],
}

# Maps each job name to (input tables, columns to compare, expected rows).
CASES = {
    "frame_imu_nearest": (
        FRAME_TABLES,
        "run_id, frame_no, imu_seq, offset_ns",
        [
            (1, 0, 1, -2 * MS),
            (1, 1, 3, 5 * MS),
            (1, 3, None, None),
            (1, 4, 6, -5 * MS),
            (2, 0, None, None),
        ],
    ),
    "frame_can_messages": (
        FRAME_TABLES,
        "frame_no, offset_ns, can_id",
        [(0, 0, 50), (0, 99 * MS, 149), (1, 29 * MS, 149), (1, 30 * MS, 150)],
    ),
    "frame_assembly": (
        FRAME_TABLES,
        "run_id, frame_no, num_points, points.x, imu.timestamp_ns, imu.mag_x, imu_stale, can_messages.can_id",
        [
            (1, 0, 3, [1.0, None, 3.0], 48 * MS, 7.0, False, [50, 149]),
            (1, 1, 1, [5.0], 125 * MS, None, False, [149, 150]),
            (1, 3, 1, [5.0], 125 * MS, None, True, []),
            (1, 4, 1, [5.0], 395 * MS, None, False, []),
            (2, 0, 1, [5.0], None, None, True, []),
        ],
    ),
    "lidar_frame_poses": (
        LEFT_TURN_TABLES,
        "frame_no, qw, qz, yaw_rad, pos_x, pos_y, step_m",
        [
            (9, 1.0, 0.0, 0.0, 10.0, 0.0, None),
            (19, SQRT_HALF, SQRT_HALF, math.pi / 2, 10.0, 10.0, 10.0),
        ],
    ),
    "world_occupancy_grid": (
        LEFT_TURN_TABLES,
        "cell_x, cell_y, point_count, max_z, first_ns, last_ns",
        [(7, 12, 2, 1.0, 1990 * MS, 1991 * MS), (12, -1, 1, 0.5, 990 * MS, 990 * MS)],
    ),
    "tick_alignment": (
        {
            "imu_samples": [sample(-1), sample(-1), sample(-1, seq=0)],
            "can_frames": [
                make_obd_response(0, ""),
                make_obd_response(10 * MS - 1, ""),
            ],
            "lidar_points": [point(30 * MS, None)],
        },
        "tick, tick_end_ns, imu_count, can_count, lidar_count, empty_ticks",
        [
            (-1, 0, 2, 0, 0, 0),
            (0, 10 * MS, 0, 2, 0, 0),
            (1, 20 * MS, 0, 0, 0, 1),
            (2, 30 * MS, 0, 0, 0, 2),
            (3, 40 * MS, 0, 0, 1, 0),
        ],
    ),
    "late_arrivals": (
        {
            "imu_samples": [
                sample(2 * SECOND - lateness_ns)
                for lateness_ns in (0, 0, 1, 10 * MS, 10 * MS + 1, SECOND, SECOND + 1)
            ]
        },
        "*",
        [(1, "imu", 7, 5, 3, 1, SECOND + 1)],
    ),
    "sensor_throughput": (
        {
            "can_frames": [make_obd_response(7, "")],
            "imu_samples": [sample(5 * SECOND + 6), sample(5 * SECOND + 7)],
        },
        "sensor, uptime_s, row_count, interval_per_s, total_count, since_start_per_s",
        [
            ("can", 5, 1, 0.2, 1, 0.2),
            ("can", 10, 0, 0.0, 1, 0.1),
            ("imu", 5, 1, 0.2, 1, 0.2),
            ("imu", 10, 1, 0.2, 2, 0.2),
            ("lidar", 5, 0, 0.0, 0, 0.0),
            ("lidar", 10, 0, 0.0, 0, 0.0),
        ],
    ),
    "speed_rpm_per_second": (
        AVERAGES_TABLES,
        "*",
        [
            (1, 0, NOON, 2, 1.5, 8.0),
            (1, SECOND, NOON.replace(second=1), 1, None, None),
            (2, 0, NOON.replace(second=1), 1, 5.0, None),
            (3, -SECOND, None, 1, None, 1.0),
        ],
    ),
    "fleet_speed_rpm_timeline": (
        AVERAGES_TABLES,
        "*",
        [(NOON, 1, 2, 1.5, 8.0), (NOON.replace(second=1), 2, 2, 5.0, None)],
    ),
    "sudden_acceleration": (
        {
            "fused_exports": [
                make_upload(0, lin_accel_x=4.0, speed_mps=1.0),
                make_upload(50 * MS, lin_accel_x=-5.0, speed_mps=NAN),
                make_upload(100 * MS, lin_accel_x=6.0, speed_mps=2.0),
                make_upload(150 * MS, lin_accel_x=3.0),
                make_upload(160 * MS, lin_accel_x=math.inf),
                make_upload(200 * MS + 1, lin_accel_x=3.5, speed_mps=4.0),
                make_upload(170 * MS, lin_accel_x=9.0),
                make_upload(170 * MS, LATER, lin_accel_x=0.0),
            ]
        },
        "*",
        [
            (1, "accelerate", 0, 100 * MS, 2, 6.0, 1.0, 2.0),
            (1, "accelerate", 200 * MS + 1, 200 * MS + 1, 1, 3.5, 4.0, 4.0),
            (1, "brake", 50 * MS, 50 * MS, 1, -5.0, None, None),
        ],
    ),
    "drive_segments": (
        {
            "fused_exports": [
                make_upload(59 * SECOND, speed_mps=10.0),
                make_upload(60 * SECOND, speed_mps=30.0),
                make_upload(61 * SECOND + 1, speed_mps=NAN),
            ]
        },
        "*",
        [
            (1, 59 * SECOND, 60 * SECOND, 2, 0.4, 30.0),
            (1, 61 * SECOND + 1, 61 * SECOND + 1, 1, 0.0, None),
        ],
    ),
    "hardest_braking_clips": (
        {
            "runs": [
                {"run_id": run_id, "vehicle_id": vehicle_id}
                for run_id, vehicle_id in enumerate([7, 7, 7, 7, 8], 1)
            ],
            "fused_exports": [
                *[
                    make_upload(0, run_id=run_id, lin_accel_x=x)
                    for run_id, x in enumerate([-4, -4, -4, -9, -3, -20], 1)
                ],
                make_upload(SECOND, lin_accel_x=-4.0),
                make_upload(SECOND + 1),
                make_upload(-SECOND, lin_accel_x=-math.inf),
            ],
        },
        "vehicle_id, brake_rank, run_id, offset_ns",
        [
            (7, 1, 4, 0),
            (7, 2, 1, -SECOND),
            (7, 2, 1, 0),
            (7, 2, 1, SECOND),
            (7, 3, 2, 0),
        ],
    ),
    "run_summary": (
        {
            "stage_events": [
                make_event("lidar", item_count=5),
                make_event("lidar", item_count=5, seq=0),
                make_event("LIDAR", item_count=9),
                make_event("imu", latency_ns=9000, dropped=True),
                make_event("fused", item_count=3, latency_ns=2500, dropped=True),
            ],
            "fused_exports": [
                make_upload(0, run_id=2),
                make_upload(0, LATER, run_id=2, file_name="A"),
                make_upload(1, run_id=2),
            ],
        },
        "*",
        [
            (1, 5, 0, 0, 0, 0, 0, 0, 3, 2.5, 0, 0),
            (2, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 2, 2),
        ],
    ),
    "acceptance_check": (
        {
            "console_lines": [
                *lines(
                    make_metrics_line(0, 0),
                    f" {make_metrics_line(0, 10_100)}\r",
                    make_metrics_line(5, 1)[:-1],
                    None,
                ),
                *lines(make_metrics_line(0, 10_000), run_id=2),
                *lines(make_metrics_line(1, 1), run_id=3),
                *lines(make_metrics_line(0, 1), run_id=4),
            ],
            "fused_exports": [make_upload(0, run_id=run_id) for run_id in (1, 2, 3, 5)],
        },
        "*",
        [
            (1, 1, 2, 0, 9999.0, True),
            (2, 1, 1, 0, 10_000.0, False),
            (3, 1, 1, 1, 1.0, False),
            (4, 0, 1, 0, 1.0, False),
            (5, 1, 0, None, None, False),
        ],
    ),
    "end_to_end_latency_sla": (
        {
            "stage_events": [
                make_event("lidar", 5 * MS, frame_no=0, latency_ns=MS),
                make_event("imu", 6 * MS, frame_no=0, latency_ns=4 * MS),
                make_event("can", 0, frame_no=0, latency_ns=-1),
                make_event("fused", 12 * MS, frame_no=0, dropped=True),
                make_event("can", 100 * MS, frame_no=1, latency_ns=0),
                make_event("fused", 102 * MS, frame_no=1),
                make_event("imu", 200 * MS, frame_no=2, latency_ns=0),
                make_event("fused", 199 * MS, frame_no=2),
                make_event("fused", 300 * MS, frame_no=3),
            ]
        },
        "*",
        [(1, 2, 1, 6.0, 9.92, 10.0, True)],
    ),
    "queue_backpressure_episodes": (
        {
            "queue_depths": [
                depth(0, 6553),
                depth(1, 6554),
                depth(2, None),
                depth(4000, 9000),
                depth(4001, 8000),
                depth(4001, 0),
                depth(4002, 7000),
                depth(0, 9000, "IMU"),
            ]
        },
        "start_ns, end_ns, sample_count, peak_depth, recovered_ns",
        [
            (SECOND, 4000 * SECOND, 2, 9000, 4001 * SECOND),
            (4002 * SECOND, 4002 * SECOND, 1, 7000, None),
        ],
    ),
    "queue_capacity_advice": (
        {
            "queue_depths": [
                depth(0, 0),
                depth(1, 7000),
                depth(2, -1),
                depth(0, 819, "obd"),
            ]
        },
        "*",
        [
            ("unknown", "imu", 8192, 2, 6993.0, 7000, 0.5, 16384),
            ("unknown", "obd", 4096, 1, 819.0, 819, 0.0, 1024),
        ],
    ),
    "queue_headroom_report": (
        {
            "queue_depths": [
                depth(0, None),
                depth(1, 9),
                depth(1, 1024),
                depth(5, 2048),
                depth(6, 6144),
                depth(11, 0),
            ]
        },
        "setting, uptime_s, capacity, peak_fill, high_samples, growth_per_s, seconds_to_full",
        [
            ("default", 5, 8192, 0.25, 0, 256.0, 24.0),
            ("default", 10, 8192, 0.75, 0, None, None),
            ("default", 15, 8192, 0.0, 0, None, None),
            ("resized", 10, 4096, 1.5, 1, 1024.0, 0.0),
            ("resized", 20, 4096, 0.0, 0, None, None),
        ],
    ),
    "imu_drift": (
        {
            "imu_samples": [
                sample(10**18, gyro=(1.0, 2.0, 0.0), temperature_c=NAN),
                sample(10**18 + 500 * MS, gyro=(2.0, 2.0, -3.0), temperature_c=30.0),
                sample(10**18 + SECOND, gyro=(1.0, 0.0, 0.0)),
                sample(10**18 + SECOND, gyro=(3.0, 0.0, 0.0)),
            ]
        },
        "*",
        [
            (1, 10**9, 2, 1.5, 2.0, -1.5, 2.0, 0.0, -6.0, 30.0),
            (1, 10**9 + 1, 2, 2.0, 0.0, 0.0, None, None, None, None),
        ],
    ),
    "gyro_temperature_model": (
        {
            "runs": [{"vehicle_id": 7}],
            "can_frames": [
                make_obd_response(0, "03410D24"),
                make_obd_response(0, "03410D00"),
            ],
            "imu_samples": [
                sample(0, gyro=(1.0, 0.0, 2.0), temperature_c=24.0),
                sample(1, gyro=(3.0, 3.0, 2.0), temperature_c=25.0),
                sample(100 * MS, gyro=(5.0, 0.0, 2.0), temperature_c=26.0),
                *[
                    sample(timestamp_ns, gyro=(9.0, 9.0, 9.0), temperature_c=9.0)
                    for timestamp_ns in (-1, 100 * MS + 1)
                ],
            ],
        },
        "*",
        [
            (7, "x", 3, 3.0, 2.0, 0.0),
            (7, "y", 3, 1.0, 0.0, math.sqrt(2)),
            (7, "z", 3, 2.0, 0.0, 0.0),
        ],
    ),
    "console_alerts_stream": (
        {
            "console_lines": lines(
                make_metrics_line(4, 9999.9),
                "noise",
                make_metrics_line(1, 10_000),
                make_metrics_line(3, 0),
            )[::-1]
        },
        "line_no, alert, amount",
        [(1, "drops", 4.0), (3, "latency", 10_000.0), (4, "drops", 2.0)],
    ),
    # Offline timestamps span 10 to 100 ms, with 1,000 RPM from the first row. The onboard RPM lags by 2 ticks.
    "onboard_fusion_audit": (
        {
            "runs": [{"vehicle_id": 7}],
            "can_frames": [
                make_obd_response(0, "04410C0FA0"),
                make_obd_response(90 * MS, ""),
            ],
            "imu_samples": [sample(20 * MS, gyro=(1.0, 0.0, 0.0))],
            "onboard_exports": [
                *[
                    make_upload(ms * MS, rpm=rpm, speed_mps=0.25)
                    for ms, rpm in ((4, 0.0), (15, 0.0), (40, 1000.0))
                ],
                make_upload(
                    25 * MS,
                    rpm=1000.0,
                    omega_x=0.0,
                    omega_y=0.0,
                    omega_z=0.0,
                    pos_x=3.0,
                    pos_y=4.0,
                    pos_z=0.0,
                ),
                make_upload(15 * MS, datetime(2024, 1, 1), speed_mps=50.0),
                make_upload(0, run_id=2, rpm=5.0),
            ],
        },
        "*",
        [
            (1, 7, 4, 10, 5, 3, 1, None, 5.0, 0.25, None, 2, None),
            (2, None, 1, 0, 0, 0, 0, *[None] * 6),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, tmp_path, side_by_side, name):
    def check_job(name):
        tables, columns, expected = CASES[name]
        result_df = JOBS[name](spark, write_tables(tmp_path / name, **tables))
        actual = to_sorted_tuples(result_df.selectExpr(*columns.split(", ")))
        assert is_close(
            list(map(list, actual)), list(map(list, expected)), 1e-9
        ), actual

    side_by_side(check_job)


def test_backlog_carries_across_slices_and_drops_latest_points_on_overflow(
    spark, tmp_path
):
    # One point is dequeued per tick. Six arrive in tick 5,999; only the third and sixth are in front of the vehicle.
    burst = [
        point(59_990 * MS + offset_ns, x)
        for offset_ns, x in ((5, 1), (0, -1), (0, -1), (0, 1), (3, -1), (4, -1))
    ]
    points = [
        point(59 * SECOND),
        *burst,
        *[point(60_010 * MS)] * 3,
        point(60_010 * MS, seq=9),
    ]
    result_df = JOBS["lidar_backlog_report"](
        spark,
        write_tables(tmp_path, lidar_points=points),
        queue=BacklogSettings((2, 4), report_interval_s=1),
        fusion=FusionSettings(max_points=1),
    )
    assert to_sorted_tuples(result_df.drop("run_id")) == [
        (2, 1, 3, 4, 2, 2, 1),
        (2, 2, 2, 1, 1, 2, 1),
        (4, 1, 5, 2, 1, 4, 3),
        (4, 2, 2, 1, 1, 4, 3),
    ]
