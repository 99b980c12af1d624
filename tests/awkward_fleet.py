"""A small synthetic fleet dataset covering the edge cases that the jobs must handle.

Clocks start below zero or beyond the exact integer range of a double. Rows cluster at tick, slice and rotation
boundaries with long gaps in between, include tied timestamps, duplicates and late arrivals, and are stored shuffled.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from drivetrace.sources.schemas import (
    FUSED_VALUE_COLUMNS,
    IMU_CHANNELS,
    MAG_COLUMNS,
    MOTION_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.support import MS, SECOND, G, write_tables

RUN_ORIGINS_NS = {
    1: 0,
    2: 1800 * SECOND,
    3: 1800 * SECOND * 2**17,
    -4: -60 * SECOND,
    5: 600 * SECOND,
    6: 7 * SECOND,
}
CLUSTER_OFFSETS_S = (-1, 0, 1, 5, 10, 60, 61, 240)

# The first run's clock origin falls in New York's DST gap; the second run crosses midnight.
RUNS = [
    (1, 10, datetime(2025, 3, 9, 2, 30), " A ", "R1", None),
    (2, 10, datetime(2025, 3, 3, 23, 29, 59, 999999), "a", "r1 ", None),
    (3, 11, None, None, "", 0),
    (-4, 12, datetime(2025, 3, 5), "a", "r2", 60),
    (5, None, datetime(2025, 3, 6), "b", None, 2**31 - 1),
]

EDGE_LATENCIES_NS = [-1, 0, 999, 1000, 4000, 10 * MS]
STUCK_IMU_READINGS = [
    [0.0] * 6,
    [1.0, 0.0, G, 0.5, 0.0, 0.0],
    [0.0, 0.0, -1.0, 0.0, 0.0, 9.0],
]

# Synthetic console output, some of it intentionally malformed.
METRICS_LINE_TEMPLATE = "[metrics] uptime={}.0s  lidar=1/s imu=2/s   can=3/s fused=4/s drops={} fusion_lat avg={}us max=9.9us"
EDGE_CASE_LOG_LINES = [
    None,
    "",
    "unit: shutdown complete",
    "shutdown complete!",
    "[metrics] uptime",
    "[metrics] uptime=7.5s lid",
    "[metrics] uptime=x",
    "[metrics]   queue[can_raw] depth=7",
    "[metrics] queue[obd] depth=007",
    *(
        "[metrics] queue[OBD] depth=1",
        "[metrics] queue[imu] depth=" + "9" * 19,
        "[metrics] queue[imu] depth=٣",
    ),
    "LiDAR  published=5 dropped=1",
    "LiDAR published=8 dropped=0",
    "IMU published=6 dropped=2",
    "IMU published=6",
    *(
        "Fusion published=" + "9" * 18,
        "Parquet files=1  rows=2",
        "parquet_exporter: closed .parquet",
    ),
    "parquet_exporter: closed /prüf stand/f0.parquet",
    "parquet_exporter: closed lost.parquet",
    *(
        "parquet_exporter: closed f1.parquet.tmp",
        METRICS_LINE_TEMPLATE.format(1, 2, "3.0").replace("] ", "]  "),
    ),
]


class _FleetDataBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def damaged(self, value, probability: float = 0.02):
        if self.random.random() >= probability:
            return value
        return (
            self.pick([None, math.nan, math.inf, -math.inf, -0.0])
            if isinstance(value, float)
            else None
        )

    def times(
        self, run_id: int, cluster_size: int, step_ns: int, max_steps: int
    ) -> list[int]:
        centres = [
            RUN_ORIGINS_NS[run_id] + offset_s * SECOND
            for offset_s in CLUSTER_OFFSETS_S
            if self.random.random() < 0.75
        ]
        return sorted(
            centre
            + self.random.randint(-max_steps, max_steps) * step_ns
            + self.pick([0, 0, 0, -1, 1])
            for centre in centres
            for _ in range(self.pick([1, 3, cluster_size, cluster_size]))
        )

    def delivered(self, run_id: int, rows: list[dict]) -> list[dict]:
        """Assign sequence numbers in a simulated arrival order that includes a few late rows."""
        arrival_order = sorted(
            range(len(rows)), key=lambda index: index + self.pick([0] * 12 + [3, 150])
        )
        seq = self.pick([0, -70, 65_500, 2**40 - 90])
        sequenced_rows = []
        for index in arrival_order:
            seq += self.pick([1, 1, 1, 2, 64])
            sequenced_rows.append({**rows[index], "run_id": run_id, "seq": seq})
        return sequenced_rows

    def stored(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def imu(self, run_id: int) -> list[dict]:
        rows, stuck_reading = [], None
        for time in self.times(run_id, 90, MS, 40):
            if self.random.random() < 0.04:
                stuck_reading = self.pick([None, None, *STUCK_IMU_READINGS])
            motion = stuck_reading or [
                self.random.gauss(mean, 4) for mean in (0, 0, G, 0, 0, 20)
            ]
            values = [
                *motion,
                20.0,
                -2.0,
                45.0,
                30.0 if run_id == 3 else self.random.uniform(10, 40),
            ]
            channels = {
                name: self.damaged(value, 0.01)
                for name, value in zip(IMU_CHANNELS, values)
            }
            rows.append({"timestamp_ns": time, **channels})
        return self.delivered(run_id, rows)

    def message(self, time: int) -> dict:
        header = [
            3,
            self.pick([0x41] * 9 + [0x7F]),
            self.pick([0x0D] * 4 + [0x0C, 0x0C, 0x11, 0x05]),
        ]
        data = bytes(
            [*header, self.pick([0, 0, 1, 90, 255]), self.pick([0, 200]), 0, 0, 0]
        )
        return {
            "timestamp_ns": time,
            "can_id": self.damaged(self.pick([0x7E8] * 6 + [0x800007E8, 0x7E9, 0x123])),
            "dlc": self.damaged(self.pick([8] * 8 + [-1, 2, 3, 4, 15])),
            "data": self.damaged(data[: self.pick([8] * 12 + [0, 2, 3, 4])]),
        }

    def can(self, run_id: int) -> list[dict]:
        return self.delivered(
            run_id, [self.message(time) for time in self.times(run_id, 40, 10 * MS, 14)]
        )

    def point(self) -> dict:
        position = self.pick([(0.0, 0.0, 0.0), (1000.0, 0.0, 0.0), *[None] * 20]) or (
            self.random.randint(-8, 12) / 4,
            self.random.randint(-12, 12) / 4,
            self.pick([-1.0, -0.25, 0.0, 1.5, 2.0]),
        )
        values = (*position, float(self.random.randint(0, 255)))
        return {
            name: self.damaged(value)
            for name, value in zip(("x", "y", "z", "intensity"), values)
        }

    def lidar(self, run_id: int) -> list[dict]:
        burst = [
            RUN_ORIGINS_NS[run_id] + self.random.randrange(10) * MS
            for _ in range({1: 620, 2: 501}.get(run_id, 0))
        ]
        times = sorted(self.times(run_id, 60, 5 * MS, 24) + burst)
        rings = [0, 1, 15, 16, -1, None] if run_id != -4 else [7]
        return self.delivered(
            run_id,
            [
                {"timestamp_ns": t, "ring_id": self.pick(rings), **self.point()}
                for t in times
            ],
        )

    def frames(self, run_id: int) -> list[dict]:
        rows = []
        for time in self.times(run_id, 8, 50 * MS, 8):
            imu = {
                name: self.damaged(self.pick([0.1, -3.0, 3.5]), 0.2)
                for name in (*MOTION_COLUMNS, *MAG_COLUMNS)
            }
            imu["timestamp_ns"] = self.damaged(
                time + self.pick([0, 5 * MS, -5 * MS - 1]), 0.1
            )
            points = [
                self.damaged(self.point(), 0.1) for _ in range(self.pick([0, 1, 9]))
            ]
            messages = [
                self.damaged(self.message(time), 0.1)
                for _ in range(self.pick([0, 1, 9]))
            ]
            nested = {
                "points": points,
                "imu": imu,
                "can_messages": messages,
                "num_points": 4,
            }
            rows.append(
                {
                    "timestamp_ns": time,
                    **{
                        name: self.damaged(value, 0.1) for name, value in nested.items()
                    },
                }
            )
        return self.delivered(run_id, rows)

    def exports(self, run_id: int) -> list[dict]:
        rows = []
        for time in sorted(set(self.times(run_id, 30, 50 * MS, 10))):
            for hours in self.random.sample([0, 1, 30, 75], self.pick([1, 1, 1, 2, 3])):
                values = {name: self.random.gauss(0, 2) for name in FUSED_VALUE_COLUMNS}
                values |= {
                    "qw": self.pick([1.0] * 60 + [0.0, 1.002]),
                    "qx": 0.0,
                    "qy": 0.0,
                    "qz": 0.0,
                }
                values["lin_accel_x"] = self.pick(
                    [-7.0, -3.5, -3.0, 0.0, 3.0, 3.5, 4.0]
                )
                upload = {"file_name": f"f{time // (60 * SECOND) % 3}.parquet"}
                upload["uploaded_at"] = datetime(2025, 3, 9, 2, 15) + timedelta(
                    hours=hours
                )
                corrupted_values = {
                    name: self.damaged(value) for name, value in values.items()
                }
                rows.append(
                    {
                        "run_id": run_id,
                        "timestamp_ns": time,
                        **upload,
                        **corrupted_values,
                    }
                )
        return rows

    def events(self, run_id: int) -> list[dict]:
        rows = [
            {
                "timestamp_ns": time,
                "stage": self.pick(
                    ["lidar", "imu", "can", "fused", "fused", "export", "Fused"]
                ),
                "frame_no": self.damaged(time // (10 * MS), 0.1),
                "item_count": self.damaged(self.pick([0, 10, 3000]), 0.1),
                "latency_ns": self.damaged(
                    self.pick([*EDGE_LATENCIES_NS, self.random.randrange(20 * MS)])
                ),
                "dropped": self.pick([False, False, True, None]),
            }
            for time in self.times(run_id, 40, 2 * MS, 10)
        ]
        return self.delivered(run_id, rows)

    def depths(self, run_id: int) -> list[dict]:
        rows = [
            {
                "timestamp_ns": time,
                "queue_name": self.pick(
                    ["lidar", "imu", "can_raw", "obd", "obd", "fused", "OBD"]
                ),
                "depth": self.damaged(
                    self.pick([-5, 0, 410, 3276, 3277, 6554, 70_000, 2**62]), 0.1
                ),
            }
            for time in self.times(run_id, 30, 4 * MS, 6)
        ]
        return self.delivered(run_id, rows)

    def lines(self, run_id: int) -> list[dict]:
        rows, line_no = [], 0
        for _ in range(self.pick([2, 150, 150])):
            line_no += self.pick([1] * 9 + [4999, 30_000])
            drops = self.pick([0, 3, 9]) * (run_id != 1)
            report = METRICS_LINE_TEMPLATE.format(
                line_no, drops, self.pick(["0.3", "9999.9", "10000.0"])
            )
            message = self.pick(
                [report, self.pick(EDGE_CASE_LOG_LINES), self.pick(EDGE_CASE_LOG_LINES)]
            )
            padded = message and self.pick(["", "", "  ", "\t"]) + message + self.pick(
                ["", "", " \r", "\n"]
            )
            rows.append({"run_id": run_id, "line_no": line_no, "message": padded})
        return rows


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> str:
    builder = _FleetDataBuilder(seed)
    generators = {
        "imu_samples": (builder.imu, (1, 2, 3, -4, 5)),
        "can_frames": (builder.can, (1, 2, 3, -4, 6)),
        "lidar_points": (builder.lidar, (1, 2, -4, 5, 6)),
        "logged_frames": (builder.frames, (1, 3, -4)),
        "fused_exports": (builder.exports, (1, 2, 3, -4, 5, 6)),
        "stage_events": (builder.events, (1, 2, 3, -4, 6)),
        "queue_depths": (builder.depths, (1, 2, 3, -4, 5)),
        "console_lines": (builder.lines, (1, 2, 3, 7, 8)),
        "onboard_exports": (builder.exports, (1, 2, -4, 6)),
    }
    tables = {
        name: builder.stored([row for run in runs for row in generate(run)])
        for name, (generate, runs) in generators.items()
    }
    whitelist = [{"can_id": can_id} for can_id in (0x7E8, 0x7E8, 0x80000123, 0x555)]
    runs = [dict(zip(TABLE_SCHEMAS["runs"].names, run)) for run in RUNS]
    return write_tables(output_dir, runs=runs, can_whitelist=whitelist, **tables)
