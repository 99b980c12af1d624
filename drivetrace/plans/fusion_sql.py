"""DuckDB reference queries for the sensor fusion jobs."""

from drivetrace.plans.imu_sql import orientation_filter_cte
from drivetrace.plans.shared_sql import (
    ANCHORS_CTE,
    LATENESS_CTE,
    RANKED_POINTS_CTE,
    READINGS_CTE,
    SENSOR_TIMESTAMPS_CTE,
    tick_range_sql,
    period,
)


def _fusion_state_cte(
    corrected: bool = False, sensors: str = "'imu', 'can', 'lidar'"
) -> str:
    """Build the CTEs for `tracked`, which holds the full fusion state at every tick spanned by the given sensors."""
    reading_filter, point_limit = (
        (">= 0", "") if corrected else ("> 0", "AND point_rank <= 500")
    )
    return f"""{orientation_filter_cte("[0.98]", 0 if corrected else 9.80665)}, {READINGS_CTE}, {RANKED_POINTS_CTE}, {SENSOR_TIMESTAMPS_CTE},
    spanning AS (SELECT * FROM stamps WHERE sensor IN ({sensors})), obd AS (
        SELECT run_id, tick,
            last(speed_mps ORDER BY timestamp_ns, seq) FILTER (speed_mps {reading_filter}) AS speed_mps,
            last(rpm ORDER BY timestamp_ns, seq) FILTER (rpm {reading_filter}) AS rpm,
            last(throttle_pct ORDER BY timestamp_ns, seq) FILTER (throttle_pct {reading_filter}) AS throttle_pct
        FROM readings GROUP BY ALL
    ), densities AS (
        SELECT run_id, tick, count(*) / 12 AS density FROM ranked_points WHERE is_forward {point_limit} GROUP BY ALL
    ), held AS (
        SELECT run_id, tick, omega_x, omega_y, omega_z, ax, ay, az, density,
            coalesce(last_value(qw IGNORE NULLS) OVER so_far, 1) AS qw,
            coalesce(last_value(COLUMNS('^(q[xyz]|yaw_rad|speed_mps|rpm|throttle_pct)$') IGNORE NULLS) OVER so_far, 0)
                AS "\\1"
        FROM {tick_range_sql("spanning")} LEFT JOIN filtered USING (run_id, tick) LEFT JOIN obd USING (run_id, tick)
        LEFT JOIN densities USING (run_id, tick)
        WINDOW so_far AS (PARTITION BY run_id ORDER BY tick)
    ), tracked AS (
        SELECT *, speed_mps * cos(yaw_rad) AS vel_x, speed_mps * sin(yaw_rad) AS vel_y,
            0.01 * sum(vel_x) OVER driven AS pos_x, 0.01 * sum(vel_y) OVER driven AS pos_y,
            0.01 * sum(speed_mps) OVER driven AS distance_m
        FROM held WINDOW driven AS (PARTITION BY run_id ORDER BY tick))"""


_FUSED_COLUMNS = """run_id, (tick + 1) * 10000000 AS timestamp_ns,
    qw::FLOAT AS qw, qx::FLOAT AS qx, qy::FLOAT AS qy, qz::FLOAT AS qz,
    coalesce(omega_x, 0)::FLOAT AS omega_x, coalesce(omega_y, 0)::FLOAT AS omega_y,
    coalesce(omega_z, 0)::FLOAT AS omega_z, coalesce(ax, 0)::FLOAT AS lin_accel_x,
    coalesce(ay, 0)::FLOAT AS lin_accel_y,
    coalesce(az - 9.80665, 0)::FLOAT AS lin_accel_z, pos_x, pos_y, 0::DOUBLE AS pos_z,
    speed_mps::FLOAT AS speed_mps, rpm::FLOAT AS rpm, throttle_pct::FLOAT AS throttle_pct,
    coalesce(density, 0)::FLOAT AS lidar_density_fwd"""

FUSE_AND_EXPORT = (
    f"WITH RECURSIVE {_fusion_state_cte()} SELECT {_FUSED_COLUMNS} FROM tracked"
)

FUSION_CORRECTED = f"WITH RECURSIVE {_fusion_state_cte(corrected=True)} SELECT {_FUSED_COLUMNS} FROM tracked"

FUSION_LATE_BACKFILL = f"""
WITH RECURSIVE {_fusion_state_cte()}, {LATENESS_CTE},
late AS (SELECT run_id, tick, count(*) AS n FROM lateness WHERE lateness_ns > 0 GROUP BY ALL)
SELECT {_FUSED_COLUMNS}, coalesce(n, 0) AS late_rows FROM tracked LEFT JOIN late USING (run_id, tick)
"""

DEAD_RECKONING = f"""
WITH RECURSIVE {_fusion_state_cte(sensors="'imu', 'can'")}
SELECT run_id, tick, yaw_rad, speed_mps, vel_x, vel_y, pos_x, pos_y, distance_m FROM tracked
"""

LIDAR_FRAME_POSES = f"""
WITH RECURSIVE {_fusion_state_cte()}, {ANCHORS_CTE}
SELECT a.*, qw, qx, qy, qz, yaw_rad, pos_x, pos_y, speed_mps,
    sqrt((pos_x - lag(pos_x) OVER turns) ** 2 + (pos_y - lag(pos_y) OVER turns) ** 2) AS step_m
FROM anchors a JOIN (SELECT run_id, frame_no, min(tick) AS tick FROM points GROUP BY ALL) USING (run_id, frame_no)
JOIN tracked USING (run_id, tick)
WINDOW turns AS (PARTITION BY run_id ORDER BY frame_no)
"""

WORLD_OCCUPANCY_GRID = f"""
WITH RECURSIVE {_fusion_state_cte()}
SELECT run_id, floor(round(pos_x + x * cos(yaw_rad) - y * sin(yaw_rad), 6))::BIGINT AS cell_x,
    floor(round(pos_y + x * sin(yaw_rad) + y * cos(yaw_rad), 6))::BIGINT AS cell_y,
    count(*) AS point_count, max(z) AS max_z, min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns
FROM points JOIN tracked USING (run_id, tick)
WHERE is_echo AND z > -1 AND z < 2 AND abs(x) < 1000 AND abs(y) < 1000 GROUP BY ALL
"""


def _error_sql(*columns: str) -> str:
    """Build SQL for the Euclidean distance between on-board row `b` and offline row `o` over the given columns.

    Missing offline values are treated as zero. The result is null if the distance is not finite.
    """
    distance = f"sqrt({' + '.join(f'(b.{name}::DOUBLE - coalesce(o.{name}, 0)) ** 2' for name in columns)})"
    return f"CASE WHEN isfinite({distance}) THEN {distance} END"


ONBOARD_FUSION_AUDIT = f"""
WITH offline AS MATERIALIZED ({FUSE_AND_EXPORT}), onboard AS (
    SELECT *, {period(10**7, "(timestamp_ns + 5000000)")} * 10000000 AS nearest_ns FROM onboard_exports
    QUALIFY row_number() OVER (PARTITION BY run_id, timestamp_ns ORDER BY uploaded_at DESC) = 1
), covered AS (
    SELECT o.run_id, count(*) AS offline_rows,
        count(*) FILTER (b.timestamp_ns IS NULL OR b.timestamp_ns < o.timestamp_ns - 10000000) AS missing_rows
    FROM offline o ASOF LEFT JOIN onboard b ON o.run_id = b.run_id AND o.timestamp_ns + 10000000 >= b.timestamp_ns
    GROUP BY ALL
), paired AS (
    SELECT b.run_id, count(*) AS paired_rows,
        count(*) FILTER (b.omega_x = 0 AND b.omega_y = 0 AND b.omega_z = 0
            AND (o.omega_x != 0 OR o.omega_y != 0 OR o.omega_z != 0)) AS starved_rows,
        round(max({_error_sql("qw", "qx", "qy", "qz")}), 6) AS max_q_error,
        round(max({_error_sql("pos_x", "pos_y", "pos_z")}), 6) AS max_pos_error_m,
        round(max({_error_sql("speed_mps")}), 6) AS max_speed_error_mps
    FROM onboard b JOIN offline o ON o.run_id = b.run_id AND o.timestamp_ns = nearest_ns GROUP BY ALL
), means AS (
    SELECT b.run_id, k::INTEGER AS k, round(avg({_error_sql("lin_accel_x", "lin_accel_y", "lin_accel_z")}), 6) AS imu,
        round(avg({_error_sql("rpm")}), 6) AS obd, round(avg({_error_sql("lidar_density_fwd")}), 6) AS lidar
    FROM (SELECT *, unnest(range(51)) AS k FROM onboard SEMI JOIN offline USING (run_id)) b
    LEFT JOIN offline o ON o.run_id = b.run_id AND o.timestamp_ns = nearest_ns - k * 10000000 GROUP BY ALL
), lags AS (
    SELECT run_id, first(k ORDER BY imu, k) FILTER (imu IS NOT NULL) AS imu_lag_ticks,
        first(k ORDER BY obd, k) FILTER (obd IS NOT NULL) AS obd_lag_ticks,
        first(k ORDER BY lidar, k) FILTER (lidar IS NOT NULL) AS lidar_lag_ticks
    FROM means GROUP BY ALL
)
SELECT run_id, vehicle_id, coalesce(COLUMNS('^(.*_rows)$'), 0) AS "\\1", COLUMNS('^max_'), COLUMNS('_lag_ticks$')
FROM (SELECT run_id, count(*) AS onboard_rows FROM onboard GROUP BY ALL)
LEFT JOIN runs USING (run_id) LEFT JOIN covered USING (run_id) LEFT JOIN paired USING (run_id)
LEFT JOIN lags USING (run_id)
"""
