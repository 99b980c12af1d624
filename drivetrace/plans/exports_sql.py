"""DuckDB reference queries for the fused file export jobs."""

from drivetrace.plans.shared_sql import LATEST_UPLOADS_CTE, MINUTE, wall_time_sql
from drivetrace.sources.schemas import FUSED_VALUE_COLUMNS

EXPORT_ROTATED_FILES = f"""
WITH {LATEST_UPLOADS_CTE}, files AS (
    SELECT run_id, {MINUTE} AS rotation, count(*) AS row_count, min(timestamp_ns) AS first_ns,
        max(timestamp_ns) AS last_ns
    FROM latest GROUP BY ALL)
SELECT run_id, rotation, row_number() OVER (PARTITION BY run_id ORDER BY rotation) - 1 AS file_seq,
    strftime({wall_time_sql("first_ns")}, 'telemetry_%Y%m%d_%H%M%S_') || printf('%04d', file_seq) AS label,
    row_count, (row_count + 999) // 1000 AS row_groups, first_ns, last_ns
FROM files LEFT JOIN runs USING (run_id)
"""

EXPORT_STREAM = f"SELECT run_id, {MINUTE} AS rotation, * EXCLUDE (run_id, file_name) FROM fused_exports"

EXPORT_VALIDATION = f"""
WITH judged AS (
    SELECT *, ({" AND ".join(f"isfinite({name})" for name in FUSED_VALUE_COLUMNS)}) IS NOT TRUE AS bad_value,
        sqrt(qw::DOUBLE * qw + qx::DOUBLE * qx + qy::DOUBLE * qy + qz::DOUBLE * qz) AS size
    FROM fused_exports)
SELECT run_id, file_name, uploaded_at, count(DISTINCT timestamp_ns) AS row_count, count(*) - row_count AS repeat_rows,
    count(DISTINCT timestamp_ns) FILTER (bad_value) AS bad_value_rows,
    count(DISTINCT timestamp_ns) FILTER (isfinite(size) AND abs(size - 1) > 0.001) AS bad_quaternion_rows,
    bad_value_rows + bad_quaternion_rows = 0 AS is_valid
FROM judged GROUP BY run_id, file_name, uploaded_at
"""

EXPORT_FILE_REPORT = f"""
WITH files AS (
    SELECT run_id, file_name, count(DISTINCT uploaded_at) AS upload_count, count(DISTINCT timestamp_ns) AS row_count,
        min(timestamp_ns) AS first_ns, max(timestamp_ns) AS last_ns, min(uploaded_at) AS arrived_at
    FROM fused_exports GROUP BY ALL)
SELECT files.* EXCLUDE (arrived_at), CASE WHEN rotation_sec > 0 THEN row_count / 100 / rotation_sec END AS fill_share,
    (epoch_us(arrived_at) - epoch_us({wall_time_sql("last_ns")})) / 1e6 AS upload_delay_s
FROM files LEFT JOIN runs USING (run_id)
"""

EXPORT_UPLOAD_MERGE = f"""
WITH {LATEST_UPLOADS_CTE}, counted AS (
    SELECT run_id, timestamp_ns, count(DISTINCT uploaded_at) AS upload_count FROM fused_exports GROUP BY ALL)
SELECT latest.* EXCLUDE (file_name, uploaded_at), file_name, uploaded_at, upload_count
FROM latest JOIN counted USING (run_id, timestamp_ns)
"""

ARCHIVED_ROWS = f"""
WITH {LATEST_UPLOADS_CTE}
SELECT latest.* EXCLUDE (file_name, uploaded_at),
    coalesce({wall_time_sql("timestamp_ns")}::DATE::VARCHAR, 'unknown') AS archive_day
FROM latest LEFT JOIN runs USING (run_id)
"""
