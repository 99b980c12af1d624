"""DuckDB reference queries for the driving analytics jobs."""

from drivetrace.plans.shared_sql import LATEST_UPLOADS_CTE, SECOND, wall_time_sql

_DRIVING_CTE = f"""{LATEST_UPLOADS_CTE}, driven AS (
    SELECT run_id, timestamp_ns, CASE WHEN isfinite(speed_mps) THEN speed_mps END AS speed,
        CASE WHEN isfinite(rpm) THEN rpm END AS engine,
        CASE WHEN isfinite(throttle_pct) THEN throttle_pct END AS throttle,
        CASE WHEN isfinite(lin_accel_x) THEN lin_accel_x END AS accel
    FROM latest)"""

SPEED_RPM_PER_SECOND = f"""
WITH {_DRIVING_CTE}, windowed AS (SELECT *, {SECOND} * 1000000000 AS window_start_ns FROM driven)
SELECT run_id, window_start_ns, {wall_time_sql("window_start_ns")} AS window_start_time, count(*) AS row_count,
    avg(speed) AS avg_speed_mps, avg(engine) AS avg_rpm
FROM windowed LEFT JOIN runs USING (run_id) GROUP BY ALL ORDER BY run_id, window_start_ns
"""

FLEET_SPEED_RPM_TIMELINE = f"""
WITH {_DRIVING_CTE}
SELECT date_trunc('second', {wall_time_sql("timestamp_ns")}) AS window_start_time, count(DISTINCT run_id) AS run_count,
    count(*) AS row_count, avg(speed) AS avg_speed_mps, avg(engine) AS avg_rpm
FROM driven JOIN runs USING (run_id) WHERE boot_time IS NOT NULL GROUP BY ALL ORDER BY window_start_time
"""

SUDDEN_ACCELERATION = f"""
WITH {_DRIVING_CTE}, sudden AS (
    SELECT *, if(accel > 0, 'accelerate', 'brake') AS kind,
        timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY run_id, accel > 0 ORDER BY timestamp_ns) AS gap_ns
    FROM driven WHERE abs(accel) > 3
), numbered AS (
    SELECT *, count(*) FILTER (gap_ns > 100000000) OVER (PARTITION BY run_id, kind ORDER BY timestamp_ns) AS episode
    FROM sudden)
SELECT run_id, kind, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, count(*) AS row_count,
    arg_max(accel, abs(accel)) AS peak_mps2, first(speed ORDER BY timestamp_ns) AS start_speed_mps,
    last(speed ORDER BY timestamp_ns) AS end_speed_mps
FROM numbered GROUP BY run_id, kind, episode
"""

DRIVE_SEGMENTS = f"""
WITH {_DRIVING_CTE}, gaps AS (
    SELECT *, timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY run_id ORDER BY timestamp_ns) AS gap_ns FROM driven
), numbered AS (
    SELECT *, count(*) FILTER (gap_ns > 1000000000) OVER (PARTITION BY run_id ORDER BY timestamp_ns) AS trip FROM gaps)
SELECT run_id, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, count(*) AS row_count,
    0.01 * coalesce(sum(speed), 0) AS distance_m, max(speed) AS max_speed_mps
FROM numbered GROUP BY run_id, trip
"""

VEHICLE_DAILY_SUMMARY = f"""
WITH {_DRIVING_CTE}
SELECT vehicle_id, {wall_time_sql("timestamp_ns")}::DATE AS drive_date, count(DISTINCT run_id) AS run_count,
    count(*) / 100 AS recorded_s, 0.01 * coalesce(sum(speed), 0) AS distance_m, max(speed) AS max_speed_mps,
    avg(engine) AS avg_rpm, avg(throttle) AS avg_throttle_pct, count(*) FILTER (abs(accel) > 3) AS sudden_rows
FROM driven JOIN runs USING (run_id) WHERE vehicle_id IS NOT NULL AND boot_time IS NOT NULL GROUP BY ALL
"""

HARDEST_BRAKING_CLIPS = f"""
WITH {_DRIVING_CTE}, moments AS (
    SELECT run_id, min(accel) AS hardest, first(timestamp_ns ORDER BY accel, timestamp_ns) AS moment_ns
    FROM driven WHERE accel < -3 GROUP BY run_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY hardest, run_id)::INTEGER AS brake_rank
    FROM moments JOIN runs USING (run_id) WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, brake_rank, run_id, timestamp_ns, timestamp_ns - moment_ns AS offset_ns,
    lin_accel_x, speed_mps, throttle_pct, lidar_density_fwd
FROM ranked JOIN latest USING (run_id) WHERE brake_rank <= 3 AND abs(offset_ns) <= 1000000000
"""
