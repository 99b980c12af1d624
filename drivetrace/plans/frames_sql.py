"""DuckDB reference queries for the frame jobs."""

from drivetrace.plans.shared_sql import (
    ANCHORS_CTE,
    CAN_CTE,
    IS_FORWARD,
    POINTS_CTE,
    SAMPLES_CTE,
)

_MOTION_COLUMNS = ("accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z")

_CANDIDATES_CTE = f"""{SAMPLES_CTE}, candidates AS (
    SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY run_id, timestamp_ns ORDER BY seq DESC) = 1)"""

_LOGGED_FRAMES_CTE = "logged AS (SELECT DISTINCT ON (run_id, seq) * FROM logged_frames)"

_WINDOW_JOIN_CONDITION = "a.run_id = can.run_id AND can.timestamp_ns >= anchor_ns AND can.timestamp_ns < anchor_ns + 100000000"

FRAME_IMU_NEAREST = f"""
WITH {ANCHORS_CTE}, {_CANDIDATES_CTE}
SELECT a.*, seq AS imu_seq, timestamp_ns - anchor_ns AS offset_ns, {", ".join(_MOTION_COLUMNS)}
FROM anchors a LEFT JOIN candidates c ON a.run_id = c.run_id AND abs(timestamp_ns - anchor_ns) <= 5000000
QUALIFY row_number() OVER (PARTITION BY a.run_id, frame_no ORDER BY abs(offset_ns), offset_ns) = 1
"""

FRAME_CAN_MESSAGES = f"""
WITH {ANCHORS_CTE}, {CAN_CTE}
SELECT a.run_id, frame_no, seq AS can_seq, anchor_ns, timestamp_ns - anchor_ns AS offset_ns, can_id, dlc, data
FROM anchors a JOIN can ON {_WINDOW_JOIN_CONDITION}
"""

FRAME_ASSEMBLY = f"""
WITH {ANCHORS_CTE}, {POINTS_CTE}, {CAN_CTE}, {_CANDIDATES_CTE}, clouds AS (
    SELECT run_id, frame_no, count(*) AS num_points,
        list(struct_pack(x, y, z, intensity) ORDER BY timestamp_ns, seq) AS cloud
    FROM points GROUP BY ALL
), chosen AS (
    SELECT a.run_id, frame_no, anchor_ns - timestamp_ns > 5000000 AS stale,
        struct_pack(timestamp_ns, {", ".join(_MOTION_COLUMNS)}, mag_x, mag_y, mag_z) AS imu
    FROM anchors a JOIN candidates c ON a.run_id = c.run_id AND timestamp_ns <= anchor_ns + 5000000
    QUALIFY row_number() OVER (PARTITION BY a.run_id, frame_no ORDER BY abs(timestamp_ns - anchor_ns), timestamp_ns) = 1
), messages AS (
    SELECT a.run_id, frame_no, list(struct_pack(timestamp_ns, can_id, dlc, data) ORDER BY timestamp_ns, seq) AS sent
    FROM anchors a JOIN can ON {_WINDOW_JOIN_CONDITION} GROUP BY ALL)
SELECT run_id, frame_no, anchor_ns, num_points, cloud AS points, imu, coalesce(stale, true) AS imu_stale,
    coalesce(sent, []) AS can_messages
FROM anchors JOIN clouds USING (run_id, frame_no) LEFT JOIN chosen USING (run_id, frame_no)
LEFT JOIN messages USING (run_id, frame_no)
"""

_INTERPOLATION_EXPRS = ", ".join(
    f"coalesce(a.{name} + (b.{name}::DOUBLE - a.{name}) * share, a.{name}, b.{name}) AS {name}"
    for name in _MOTION_COLUMNS
)

POINT_IMU_INTERPOLATION = f"""
WITH {_CANDIDATES_CTE}, neighbours AS (
    SELECT p.*, CASE WHEN p.timestamp_ns - earlier.timestamp_ns <= 5000000 THEN earlier END AS a,
        CASE WHEN later.timestamp_ns - p.timestamp_ns <= 5000000 THEN later END AS b
    FROM (SELECT DISTINCT run_id, seq, timestamp_ns FROM lidar_points) p
    ASOF LEFT JOIN candidates earlier ON p.run_id = earlier.run_id AND p.timestamp_ns >= earlier.timestamp_ns
    ASOF LEFT JOIN candidates later ON p.run_id = later.run_id AND p.timestamp_ns < later.timestamp_ns)
SELECT run_id, seq, timestamp_ns,
    CASE WHEN share IS NOT NULL THEN 'between' WHEN coalesce(a.seq, b.seq) IS NULL THEN 'none' ELSE 'single' END
        AS match_kind,
    {_INTERPOLATION_EXPRS}
FROM (SELECT *, (timestamp_ns - a.timestamp_ns) / (b.timestamp_ns - a.timestamp_ns) AS share FROM neighbours)
"""


def _last_pid_value_sql(pid: str, hex_digits: int) -> str:
    return f"""('0x' || hex(list_filter(can_messages, lambda m: m.can_id & 536870911 = 2024 AND m.dlc >= 3
        AND hex(m.data)[3:6] = '41{pid}' AND length(hex(m.data)) >= {6 + hex_digits})[-1].data)[7:{6 + hex_digits}])::INTEGER"""


FRAME_LOG_FLATTEN = f"""
WITH {_LOGGED_FRAMES_CTE}
SELECT run_id, seq, timestamp_ns, [p.x FOR p IN points] AS lidar_x, [p.y FOR p IN points] AS lidar_y,
    [p.z FOR p IN points] AS lidar_z, [p.intensity FOR p IN points] AS lidar_intensity,
    {", ".join(f"imu.{name} AS imu_{name}" for name in ("timestamp_ns", *_MOTION_COLUMNS, "mag_x", "mag_y", "mag_z"))},
    coalesce(len(can_messages), 0) AS can_count, {_last_pid_value_sql("0D", 2)} / 3.6::DOUBLE AS can_speed,
    {_last_pid_value_sql("0C", 4)} / 4 AS can_rpm, {_last_pid_value_sql("11", 2)} * 100 / 255 AS can_throttle
FROM logged
"""

FRAME_POINTS_UNNEST = f"""
WITH {_LOGGED_FRAMES_CTE}, entries AS (
    SELECT run_id, seq, (generate_subscripts(points, 1) - 1)::INTEGER AS point_index, timestamp_ns,
        unnest(points, max_depth := 2)
    FROM logged)
SELECT *, CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(z)
    THEN sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) END AS range_m, {IS_FORWARD} AS is_forward
FROM entries
"""

FRAME_DIAGNOSTICS = f"""
WITH {_LOGGED_FRAMES_CTE}, ahead AS (
    SELECT run_id, seq, count(*) AS n FROM (SELECT run_id, seq, unnest(points, max_depth := 2) FROM logged)
    WHERE {IS_FORWARD} GROUP BY ALL
), frames AS (SELECT *, CASE WHEN isfinite(imu.gyro_z) THEN imu.gyro_z::DOUBLE END AS yaw_rate FROM logged)
SELECT run_id, seq, timestamp_ns, coalesce(len(points), 0) AS point_count, coalesce(n, 0) / 12 AS forward_density,
    10::DOUBLE * coalesce(len(can_messages), 0) AS can_per_s,
    yaw_rate - first_value(yaw_rate IGNORE NULLS) OVER so_far AS gyro_z_drift,
    coalesce(isfinite(imu.accel_x) AND abs(imu.accel_x) > 3, false) AS sudden_acceleration,
    timestamp_ns - lag(timestamp_ns) OVER so_far AS gap_ns, coalesce(gap_ns > 150000000, false) AS lidar_dropout,
    coalesce(abs(imu.timestamp_ns::HUGEINT - timestamp_ns) > 5000000, true) AS imu_dropout
FROM frames LEFT JOIN ahead USING (run_id, seq)
WINDOW so_far AS (PARTITION BY run_id ORDER BY timestamp_ns, seq)
"""
