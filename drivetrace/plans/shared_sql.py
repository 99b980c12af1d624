"""CTEs and SQL expressions shared by the DuckDB reference queries."""


def period(width_ns: int, time_expr: str = "timestamp_ns") -> str:
    """Build SQL for floor(time_expr / width_ns) that also handles negative timestamps."""
    return f"(({time_expr} - ({time_expr} % {width_ns} + {width_ns}) % {width_ns}) // {width_ns})"


def tick_range_sql(table: str) -> str:
    """Build a subquery that generates every tick from each run's first to its last in `table`."""
    return f"(SELECT run_id, unnest(range(min(tick), max(tick) + 1)) AS tick FROM {table} GROUP BY run_id)"


TICK = period(10**7)
FRAME = period(10**8)
SECOND = period(10**9)
MINUTE = period(60 * 10**9)

IS_VALID = """coalesce(isfinite(accel_x) AND isfinite(accel_y) AND isfinite(accel_z)
    AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z), false)"""
IS_FORWARD = (
    "coalesce(isfinite(x) AND x > 0 AND abs(y) < 2 AND z > -1 AND z < 2, false)"
)

SAMPLES_CTE = (
    f"samples AS (SELECT DISTINCT *, {TICK} AS tick FROM imu_samples WHERE {IS_VALID})"
)

POINTS_CTE = f"""points AS (
    SELECT DISTINCT *, {TICK} AS tick, {FRAME} AS frame_no, {IS_FORWARD} AS is_forward,
        coalesce(isfinite(x) AND isfinite(y) AND isfinite(z) AND NOT (x = 0 AND y = 0 AND z = 0), false) AS is_echo
    FROM lidar_points)"""

RANKED_POINTS_CTE = f"""{POINTS_CTE}, ranked_points AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, tick ORDER BY timestamp_ns, seq) AS point_rank FROM points)"""

ANCHORS_CTE = f"""anchors AS (
    SELECT run_id, {FRAME} AS frame_no, min(timestamp_ns) AS anchor_ns FROM lidar_points GROUP BY ALL)"""

CAN_CTE = f"""can AS (
    SELECT DISTINCT * REPLACE (can_id & 536870911 AS can_id), {TICK} AS tick,
        try_cast('0x' || nullif(hex(data)[3:4], '') AS INTEGER) AS b1,
        try_cast('0x' || nullif(hex(data)[5:6], '') AS INTEGER) AS b2,
        try_cast('0x' || nullif(hex(data)[7:8], '') AS INTEGER) AS b3,
        try_cast('0x' || nullif(hex(data)[9:10], '') AS INTEGER) AS b4
    FROM can_frames)"""

READINGS_CTE = f"""{CAN_CTE}, readings AS (
    SELECT * FROM (
        SELECT run_id, seq, timestamp_ns, tick,
            CASE b2 WHEN 13 THEN b3 / 3.6::DOUBLE END AS speed_mps,
            CASE b2 WHEN 12 THEN (256 * b3 + b4) / 4 END AS rpm,
            CASE b2 WHEN 17 THEN b3 * 100 / 255 END AS throttle_pct
        FROM can WHERE can_id = 2024 AND dlc >= 3 AND b1 = 65)
    WHERE coalesce(speed_mps, rpm, throttle_pct) IS NOT NULL)"""


def signal_sql(name: str) -> str:
    """Build a subquery that deduplicates a signal in `readings` by run and timestamp, keeping the highest `seq`."""
    return f"""(SELECT run_id, timestamp_ns, arg_max({name}, seq) AS {name}
        FROM readings WHERE {name} IS NOT NULL GROUP BY ALL)"""


SENSOR_TIMESTAMPS_CTE = f"""stamps AS (
    SELECT *, {TICK} AS tick FROM (
        SELECT run_id, 'imu' AS sensor, seq, timestamp_ns FROM imu_samples
        UNION SELECT run_id, 'can', seq, timestamp_ns FROM can_frames
        UNION SELECT run_id, 'lidar', seq, timestamp_ns FROM lidar_points))"""

LATENESS_CTE = """lateness AS (
    SELECT *, max(timestamp_ns) OVER (PARTITION BY run_id, sensor ORDER BY seq) - timestamp_ns AS lateness_ns
    FROM stamps)"""

LATEST_UPLOADS_CTE = """latest AS (
    SELECT * FROM fused_exports
    QUALIFY row_number() OVER (PARTITION BY run_id, timestamp_ns ORDER BY uploaded_at DESC) = 1)"""


def wall_time_sql(clock_ns: str) -> str:
    return f"(boot_time + to_microseconds({period(1000, clock_ns)}))"
