"""DuckDB reference queries for the console log jobs."""

_INTEGER_PATTERN = "([0-9]{1,18})"
_DECIMAL_PATTERN = "([0-9]{1,18}[.][0-9])"
_REPORT_PATTERN = (
    rf"^\[metrics\] +uptime={_DECIMAL_PATTERN}s +lidar={_INTEGER_PATTERN}/s +imu={_INTEGER_PATTERN}/s +can={_INTEGER_PATTERN}/s +fused={_INTEGER_PATTERN}/s +drops={_INTEGER_PATTERN}"
    rf" +fusion_lat +avg={_DECIMAL_PATTERN}us +max={_DECIMAL_PATTERN}us$"
)
_DEPTH_PATTERN = rf"^\[metrics\] +queue\[([a-z0-9_]+)\] +depth={_INTEGER_PATTERN}$"

_LINES_CTE = """lines AS (
    SELECT DISTINCT run_id, line_no, trim(message, ' ' || chr(9) || chr(13)) AS line FROM console_lines)"""

_REPORTS_CTE = f"""{_LINES_CTE}, reports AS (
    SELECT run_id, line_no, n[1]::DOUBLE AS uptime_s, n[2]::BIGINT AS lidar_per_s, n[3]::BIGINT AS imu_per_s,
        n[4]::BIGINT AS can_per_s, n[5]::BIGINT AS fused_per_s, n[6]::BIGINT AS drops,
        n[7]::DOUBLE AS latency_avg_us, n[8]::DOUBLE AS latency_max_us
    FROM (SELECT *, regexp_extract_all(line, '[0-9.]+') AS n FROM lines WHERE regexp_matches(line, '{_REPORT_PATTERN}')))"""

CONSOLE_METRICS_PARSE = f"WITH {_REPORTS_CTE} SELECT * FROM reports"

CONSOLE_QUEUE_DEPTHS = f"""
WITH {_LINES_CTE}, headers AS (
    SELECT run_id, line_no, try_cast(regexp_extract(line[18:], '^{_DECIMAL_PATTERN}s', 1) AS DOUBLE) AS uptime_s
    FROM lines WHERE starts_with(line, '[metrics] uptime='))
SELECT d.run_id, d.line_no, regexp_extract(line, '{_DEPTH_PATTERN}', 1) AS queue_name,
    regexp_extract(line, '{_DEPTH_PATTERN}', 2)::BIGINT AS depth, h.line_no AS header_line_no, uptime_s
FROM (FROM lines WHERE regexp_matches(line, '{_DEPTH_PATTERN}')) d
ASOF LEFT JOIN headers h ON d.run_id = h.run_id AND d.line_no > h.line_no
"""

_TOTAL_EXPRS = ", ".join(
    f"(arg_max(regexp_extract(line, '^{pattern}$', {group}), line_no) FILTER (regexp_matches(line, '^{pattern}$')))::BIGINT"
    f" AS {name}"
    for pattern, names in (
        (
            f"LiDAR +published={_INTEGER_PATTERN} +dropped={_INTEGER_PATTERN}",
            ("lidar_published", "lidar_dropped"),
        ),
        (
            f"IMU +published={_INTEGER_PATTERN} +dropped={_INTEGER_PATTERN}",
            ("imu_published", "imu_dropped"),
        ),
        (f"Fusion +published={_INTEGER_PATTERN}", ("fused_published",)),
        (
            f"Parquet +files={_INTEGER_PATTERN} +rows={_INTEGER_PATTERN}",
            ("file_count", "row_count"),
        ),
    )
    for group, name in enumerate(names, start=1)
)

CONSOLE_SHUTDOWN_TOTALS = f"""
WITH {_LINES_CTE}
SELECT run_id, coalesce(bool_or(ends_with(line, 'shutdown complete')), false) AS clean_shutdown, {_TOTAL_EXPRS}
FROM lines GROUP BY run_id
"""

CONSOLE_ALERTS = f"""
WITH {_REPORTS_CTE}
SELECT run_id, line_no, 'drops' AS alert, uptime_s,
    (drops - lag(drops, 1, 0) OVER (PARTITION BY run_id ORDER BY line_no))::DOUBLE AS amount
FROM reports QUALIFY amount > 0
UNION ALL
SELECT run_id, line_no, 'latency', uptime_s, latency_avg_us FROM reports WHERE latency_avg_us >= 10000
"""

ACCEPTANCE_CHECK = f"""
WITH {_REPORTS_CTE}, exported AS (SELECT run_id, count(DISTINCT timestamp_ns) AS n FROM fused_exports GROUP BY run_id)
SELECT run_id, coalesce(max(n), 0) AS row_count, count(line_no) AS report_count, max(drops) AS max_drops,
    quantile_cont(latency_avg_us, 0.99) AS p99_latency_us,
    coalesce(row_count > 0 AND max_drops = 0 AND p99_latency_us < 10000, false) AS passed
FROM (SELECT run_id FROM lines UNION SELECT run_id FROM exported)
LEFT JOIN exported USING (run_id) LEFT JOIN reports USING (run_id) GROUP BY run_id
"""

EXPORT_RECONCILIATION = f"""
WITH {_LINES_CTE}, announced AS (
    SELECT run_id, string_split(line[26:], '/')[-1] AS file_name, min(line_no) AS closed_line_no FROM lines
    WHERE starts_with(line, 'parquet_exporter: closed ') AND ends_with(line, '.parquet') GROUP BY ALL
), uploaded AS (SELECT run_id, file_name, count(DISTINCT timestamp_ns) AS n FROM fused_exports GROUP BY ALL)
SELECT run_id, file_name, closed_line_no, coalesce(n, 0) AS row_count,
    CASE WHEN closed_line_no IS NULL THEN 'unlogged' WHEN n IS NOT NULL THEN 'ok'
         WHEN run_id IN (SELECT run_id FROM fused_exports) THEN 'missing' ELSE 'run_not_uploaded' END AS status
FROM announced FULL JOIN uploaded USING (run_id, file_name)
"""
