"""DuckDB reference queries for the data completeness and timeliness jobs."""

from drivetrace.plans.shared_sql import (
    FRAME,
    IS_VALID,
    LATENESS_CTE,
    SENSOR_TIMESTAMPS_CTE,
    tick_range_sql,
)

SENSOR_INGEST = f"""
WITH judged AS (
    SELECT run_id, 'imu' AS sensor, seq, timestamp_ns, {IS_VALID} AS sound FROM imu_samples
    UNION ALL
    SELECT run_id, 'can', seq, timestamp_ns, can_id IS NOT NULL AND dlc BETWEEN 0 AND 8 AND octet_length(data) >= dlc
    FROM can_frames
    UNION ALL
    SELECT run_id, 'lidar', seq, timestamp_ns, isfinite(x) AND isfinite(y) AND isfinite(z) AND ring_id BETWEEN 0 AND 15
    FROM lidar_points)
SELECT run_id, sensor, count(*) AS rows_read, count(*) - count(DISTINCT seq) AS repeat_rows,
    count(DISTINCT seq) FILTER (sound IS NOT TRUE) AS quarantined_rows,
    count(DISTINCT seq) FILTER (sound) AS accepted_rows,
    min(timestamp_ns) FILTER (sound) AS first_ns, max(timestamp_ns) FILTER (sound) AS last_ns
FROM judged GROUP BY ALL
"""

TICK_ALIGNMENT = f"""
WITH {SENSOR_TIMESTAMPS_CTE}
SELECT run_id, tick, (tick + 1) * 10000000 AS tick_end_ns, count(*) FILTER (sensor = 'imu') AS imu_count,
    count(*) FILTER (sensor = 'can') AS can_count, count(*) FILTER (sensor = 'lidar') AS lidar_count,
    tick - max(CASE WHEN count(sensor) > 0 THEN tick END) OVER (PARTITION BY run_id ORDER BY tick) AS empty_ticks
FROM {tick_range_sql("stamps")} LEFT JOIN stamps USING (run_id, tick) GROUP BY run_id, tick
"""

SENSOR_THROUGHPUT = f"""
WITH {SENSOR_TIMESTAMPS_CTE}, timed AS (
    SELECT *, 5 * ((timestamp_ns - min(timestamp_ns) OVER (PARTITION BY run_id)) // 5000000000 + 1) AS uptime_s
    FROM stamps
), slots AS (
    SELECT *, unnest(['imu', 'can', 'lidar']) AS sensor
    FROM (SELECT run_id, unnest(range(5, max(uptime_s) + 1, 5)) AS uptime_s FROM timed GROUP BY run_id)
), counted AS (
    SELECT run_id, sensor, uptime_s, count(seq) AS row_count
    FROM slots LEFT JOIN timed USING (run_id, sensor, uptime_s) GROUP BY ALL)
SELECT *, row_count / 5 AS interval_per_s,
    (sum(row_count) OVER (PARTITION BY run_id, sensor ORDER BY uptime_s))::BIGINT AS total_count,
    total_count / uptime_s AS since_start_per_s
FROM counted
"""

SENSOR_DROPOUTS = f"""
WITH {SENSOR_TIMESTAMPS_CTE}
SELECT run_id, sensor, lag(timestamp_ns) OVER (PARTITION BY run_id, sensor ORDER BY timestamp_ns) AS start_ns,
    timestamp_ns AS end_ns, end_ns - start_ns AS duration_ns
FROM stamps QUALIFY duration_ns > if(sensor = 'imu', 10000000, 100000000)
"""

LATE_ARRIVALS = f"""
WITH {SENSOR_TIMESTAMPS_CTE}, {LATENESS_CTE}
SELECT run_id, sensor, count(*) AS row_count, count(*) FILTER (lateness_ns > 0) AS late_rows,
    count(*) FILTER (lateness_ns > 10000000) AS over_10ms_rows,
    count(*) FILTER (lateness_ns > 1000000000) AS over_1s_rows,
    max(lateness_ns) AS max_lateness_ns
FROM lateness GROUP BY ALL
"""

VEHICLE_SENSOR_AVAILABILITY = f"""
WITH {SENSOR_TIMESTAMPS_CTE}, slotted AS (SELECT DISTINCT run_id, sensor, {FRAME} AS tick FROM stamps), slots AS (
    SELECT run_id, tick, count(*) FILTER (sensor = 'imu') AS imu, count(*) FILTER (sensor = 'can') AS can,
        count(*) FILTER (sensor = 'lidar') AS lidar
    FROM {tick_range_sql("slotted")} LEFT JOIN slotted USING (run_id, tick) GROUP BY ALL)
SELECT vehicle_id, count(DISTINCT run_id) AS run_count, count(*) AS slot_count,
    avg(imu) AS imu_share, avg(can) AS can_share, avg(lidar) AS lidar_share,
    avg(imu * can * lidar) AS all_share, avg((imu + can + lidar = 0)::INTEGER) AS none_share
FROM slots JOIN runs USING (run_id) WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""
