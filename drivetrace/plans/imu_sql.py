"""DuckDB reference queries for the IMU jobs."""

from drivetrace.plans.shared_sql import (
    FRAME,
    READINGS_CTE,
    SAMPLES_CTE,
    SECOND,
    TICK,
    tick_range_sql,
    signal_sql,
)


def tilts_cte(gravity_seed: float = 9.80665) -> str:
    """Build the CTEs for `tilts`: per-tick means of `samples` and the orientation derived from acceleration."""
    return f"""{SAMPLES_CTE}, means AS (
        SELECT run_id, tick, count(*) AS sample_count,
            avg(gyro_x) AS omega_x, avg(gyro_y) AS omega_y, avg(gyro_z) AS omega_z, avg(accel_z) AS plain_az,
            avg(accel_x) AS ax, avg(accel_y) AS ay, ({gravity_seed} + sum(accel_z)) / count(*) AS az
        FROM samples GROUP BY ALL
    ), angles AS (
        SELECT *, sqrt(ax * ax + ay * ay + az * az) AS accel_norm,
            CASE WHEN accel_norm > 0.5 THEN greatest(-1, least(1, ax / accel_norm)) END AS ux,
            asin(-ux) / 2 AS p, atan2(ay / accel_norm, sqrt(1 - ux * ux)) / 2 AS r
        FROM means
    ), tilts AS (
        SELECT *, cos(p) * cos(r) AS tw, cos(p) * sin(r) AS tx, sin(p) * cos(r) AS ty, -sin(p) * sin(r) AS tz
        FROM angles)"""


def orientation_filter_cte(weights: str, gravity_seed: float = 9.80665) -> str:
    """Build the recursive CTEs for `filtered`: the orientation after each non-empty tick, for each given weight."""
    return f"""{tilts_cte(gravity_seed)}, turns AS MATERIALIZED (
        SELECT run_id, tick, row_number() OVER (PARTITION BY run_id, tick ORDER BY timestamp_ns, seq) AS n,
            0.0005 * gyro_x::DOUBLE AS i, 0.0005 * gyro_y::DOUBLE AS j, 0.0005 * gyro_z::DOUBLE AS k,
            sqrt(1 + i * i + j * j + k * k) AS size
        FROM samples
    ), rotations(run_id, tick, n, w, x, y, z) AS (
        SELECT run_id, tick, n, 1 / size, i / size, j / size, k / size FROM turns WHERE n = 1
        UNION ALL
        SELECT t.run_id, t.tick, t.n, (w - x * i - y * j - z * k) / size, (x + w * i + y * k - z * j) / size,
            (y + w * j + z * i - x * k) / size, (z + w * k + x * j - y * i) / size
        FROM rotations r JOIN turns t ON t.run_id = r.run_id AND t.tick = r.tick AND t.n = r.n + 1
    ), steps AS MATERIALIZED (
        SELECT t.*, w, x, y, z, row_number() OVER (PARTITION BY t.run_id ORDER BY t.tick) AS step
        FROM tilts t JOIN rotations r ON t.run_id = r.run_id AND t.tick = r.tick AND t.sample_count = r.n
    ), states(run_id, weight, step, qw, qx, qy, qz, miss) AS (
        SELECT run_id, unnest({weights})::DOUBLE, 0::BIGINT, 1::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE
        FROM steps WHERE step = 1
        UNION ALL
        SELECT run_id, weight, step, bw / size, bx / size, bj / size, bz / size, miss FROM (
            SELECT s.run_id, weight, s.step,
                qw * w - qx * x - qy * y - qz * z AS gw, qw * x + qx * w + qy * z - qz * y AS gx,
                qw * y + qy * w + qz * x - qx * z AS gy, qw * z + qz * w + qx * y - qy * x AS gz,
                (gw - tw) ** 2 + (gx - tx) ** 2 + (gy - ty) ** 2 + (gz - tz) ** 2 AS miss,
                coalesce(weight * gw + (1 - weight) * tw, gw) AS bw,
                coalesce(weight * gx + (1 - weight) * tx, gx) AS bx,
                coalesce(weight * gy + (1 - weight) * ty, gy) AS bj,
                coalesce(weight * gz + (1 - weight) * tz, gz) AS bz,
                sqrt(bw * bw + bx * bx + bj * bj + bz * bz) AS size
            FROM states q JOIN steps s ON s.run_id = q.run_id AND s.step = q.step + 1)
    ), filtered AS (
        SELECT *, atan2(2 * (qw * qz + qx * qy), 1 - 2 * (qy * qy + qz * qz)) AS yaw_rad
        FROM states JOIN steps USING (run_id, step))"""


IMU_TICK_MEAN = f"""
WITH {tilts_cte()}
SELECT run_id, tick, coalesce(sample_count, 0) AS sample_count,
    coalesce(omega_x, 0) AS omega_x, coalesce(omega_y, 0) AS omega_y, coalesce(omega_z, 0) AS omega_z,
    coalesce(ax, 0) AS lin_accel_x, coalesce(ay, 0) AS lin_accel_y, coalesce(az - 9.80665, 0) AS lin_accel_z,
    coalesce(plain_az - 9.80665, 0) AS plain_lin_accel_z
FROM {tick_range_sql("samples")} LEFT JOIN means USING (run_id, tick)
"""

ACCEL_TILT = f"""
WITH {tilts_cte()}
SELECT run_id, tick, accel_norm, 2 * p AS pitch_rad, 2 * r AS roll_rad, tw AS qw, tx AS qx, ty AS qy, tz AS qz
FROM tilts
"""

GYRO_INTEGRATION = f"""
WITH RECURSIVE {orientation_filter_cte("[1]")}
SELECT run_id, tick, sample_count, w AS dqw, x AS dqx, y AS dqy, z AS dqz, qw, qx, qy, qz FROM filtered
"""

ORIENTATION_FILTER = f"""
WITH RECURSIVE {orientation_filter_cte("[0.98]")}
SELECT run_id, tick, qw, qx, qy, qz, yaw_rad, miss IS NOT NULL AS blended FROM filtered
"""

FILTER_WEIGHT_SWEEP = f"""
WITH RECURSIVE {orientation_filter_cte("[0.9, 0.95, 0.98, 0.99, 0.995]")}
SELECT run_id, round(weight * 1000)::INTEGER AS weight_permille, count(miss) AS blended_ticks,
    sqrt(avg(miss)) AS rms_correction,
    arg_max(qw, tick) AS qw, arg_max(qx, tick) AS qx, arg_max(qy, tick) AS qy, arg_max(qz, tick) AS qz
FROM filtered GROUP BY ALL
"""

TICK_IMU_FALLBACK = f"""
WITH {SAMPLES_CTE}, stored AS (SELECT run_id, {TICK} AS tick FROM imu_samples), newest AS (
    SELECT * FROM samples
    QUALIFY row_number() OVER (PARTITION BY run_id, tick ORDER BY timestamp_ns DESC, seq DESC) = 1)
SELECT t.run_id, t.tick, seq AS imu_seq, (t.tick + 1) * 10000000 - timestamp_ns AS age_ns,
    coalesce(age_ns > 5000000, true) AS stale, accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z
FROM {tick_range_sql("stored")} t ASOF LEFT JOIN newest n ON t.run_id = n.run_id AND t.tick >= n.tick
"""

IMU_DRIFT = f"""
WITH {SAMPLES_CTE}, timed AS (
    SELECT *, {SECOND} AS second_no, (timestamp_ns - second_no * 1000000000) / 1e9 AS t FROM samples)
SELECT run_id, second_no, count(*) AS sample_count,
    avg(gyro_x) AS offset_x, avg(gyro_y) AS offset_y, avg(gyro_z) AS offset_z,
    CASE WHEN min(t) < max(t) THEN regr_slope(gyro_x, t) END AS drift_x,
    CASE WHEN min(t) < max(t) THEN regr_slope(gyro_y, t) END AS drift_y,
    CASE WHEN min(t) < max(t) THEN regr_slope(gyro_z, t) END AS drift_z,
    avg(temperature_c) FILTER (isfinite(temperature_c)) AS mean_temperature_c
FROM timed GROUP BY run_id, second_no
"""

IMU_STUCK_READINGS = f"""
WITH {SAMPLES_CTE}, changes AS (
    SELECT *, [accel_x, accel_y, accel_z, gyro_x, gyro_y, gyro_z] AS motion,
        motion IS DISTINCT FROM lag(motion) OVER (PARTITION BY run_id ORDER BY timestamp_ns, seq) AS changed
    FROM samples
), stretches AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY run_id ORDER BY timestamp_ns, seq) AS stretch FROM changes)
SELECT run_id, first(seq ORDER BY timestamp_ns, seq) AS first_seq, min(timestamp_ns) AS start_ns,
    max(timestamp_ns) AS end_ns, count(*) AS sample_count, bool_and(motion = [0, 0, 0, 0, 0, 0]) AS all_zero
FROM stretches GROUP BY run_id, stretch HAVING count(*) >= 10
"""

IMU_SAMPLING_JITTER = """
WITH intervals AS (
    SELECT run_id, timestamp_ns - lag(timestamp_ns) OVER (PARTITION BY run_id ORDER BY timestamp_ns) AS ns
    FROM (SELECT DISTINCT run_id, seq, timestamp_ns FROM imu_samples))
SELECT run_id, count(*) AS interval_count, min(ns) AS min_ns, quantile_cont(ns, 0.5) AS p50_ns,
    quantile_cont(ns, 0.99) AS p99_ns, max(ns) AS max_ns,
    count(*) FILTER (ns < 900000 OR ns > 1100000) AS off_period_count
FROM intervals WHERE ns IS NOT NULL GROUP BY run_id
"""

IMU_PLOT_ENVELOPE = f"""
WITH measurements AS (
    UNPIVOT (SELECT DISTINCT * FROM imu_samples) ON COLUMNS(* EXCLUDE (run_id, seq, timestamp_ns))
    INTO NAME channel VALUE reading)
SELECT run_id, channel, {FRAME} * 100000000 AS bucket_start_ns, count(*) AS value_count,
    min(reading) AS min_value, avg(reading) AS mean_value, max(reading) AS max_value,
    first(reading ORDER BY timestamp_ns, seq) AS start_value, last(reading ORDER BY timestamp_ns, seq) AS end_value
FROM measurements WHERE isfinite(reading) GROUP BY ALL
"""

IMU_LATEST_OBD = f"""
WITH {READINGS_CTE}
SELECT i.*, speed_mps, rpm, throttle_pct, i.timestamp_ns - s.timestamp_ns AS speed_age_ns
FROM (SELECT DISTINCT run_id, seq, timestamp_ns FROM imu_samples) i
ASOF LEFT JOIN {signal_sql("speed_mps")} s ON i.run_id = s.run_id AND i.timestamp_ns >= s.timestamp_ns
ASOF LEFT JOIN {signal_sql("rpm")} r ON i.run_id = r.run_id AND i.timestamp_ns >= r.timestamp_ns
ASOF LEFT JOIN {signal_sql("throttle_pct")} t ON i.run_id = t.run_id AND i.timestamp_ns >= t.timestamp_ns
"""

SPEED_IMU_CONSISTENCY = f"""
WITH {READINGS_CTE}, {SAMPLES_CTE}, wheels AS (
    SELECT run_id, {SECOND} AS second_no, count(*) AS reading_count,
        (arg_max(speed_mps, timestamp_ns) - arg_min(speed_mps, timestamp_ns))
            / ((max(timestamp_ns) - min(timestamp_ns)) / 1e9) AS wheel_accel_mps2
    FROM {signal_sql("speed_mps")} GROUP BY ALL HAVING count(*) >= 2
), felt AS (
    SELECT run_id, {SECOND} AS second_no, count(*) AS sample_count, avg(accel_x) AS imu_accel_mps2
    FROM samples GROUP BY ALL)
SELECT run_id, second_no, reading_count, sample_count, wheel_accel_mps2, imu_accel_mps2,
    imu_accel_mps2 - wheel_accel_mps2 AS residual_mps2
FROM wheels JOIN felt USING (run_id, second_no)
"""

GYRO_TEMPERATURE_MODEL = f"""
WITH {READINGS_CTE}, standing AS (
    SELECT vehicle_id, temperature_c::DOUBLE - 25 AS warmth,
        unnest(['x', 'y', 'z']) AS axis, unnest([gyro_x, gyro_y, gyro_z])::DOUBLE AS gyro
    FROM (SELECT DISTINCT * FROM imu_samples) i
    ASOF JOIN {signal_sql("speed_mps")} s ON i.run_id = s.run_id AND i.timestamp_ns >= s.timestamp_ns
    JOIN runs ON runs.run_id = i.run_id
    WHERE speed_mps = 0 AND i.timestamp_ns - s.timestamp_ns <= 100000000 AND vehicle_id IS NOT NULL
        AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z) AND isfinite(temperature_c)
), fits AS (
    SELECT vehicle_id, axis,
        CASE WHEN min(warmth) < max(warmth) THEN regr_slope(gyro, warmth) ELSE 0 END AS slope_per_c,
        avg(gyro) - slope_per_c * avg(warmth) AS bias_at_25c
    FROM standing GROUP BY vehicle_id, axis)
SELECT vehicle_id, axis, count(*) AS sample_count, bias_at_25c, slope_per_c,
    sqrt(avg((gyro - bias_at_25c - slope_per_c * warmth) ** 2)) AS rmse
FROM standing JOIN fits USING (vehicle_id, axis) GROUP BY ALL
"""
