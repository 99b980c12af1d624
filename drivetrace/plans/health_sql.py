"""DuckDB reference queries for the pipeline health jobs, based on the on-board trace."""

_STAGES = ("lidar", "imu", "can", "fused")
_QUEUES = ("lidar", "imu", "can_raw", "obd", "fused")

_TRACE_CTE = """trace AS (
    SELECT DISTINCT * REPLACE (coalesce(item_count, 0) AS item_count, coalesce(dropped, false) AS dropped),
        CASE WHEN latency_ns >= 0 THEN latency_ns / 1000 END AS us
    FROM stage_events)"""

_CAPACITY_EXPR = """CASE WHEN queue_name = 'lidar' THEN 65536 WHEN queue_name = 'imu' THEN 8192
    WHEN queue_name IN ('can_raw', 'obd', 'fused') THEN 4096 END"""

_QUEUE_GAUGES_CTE = f"""gauged AS (
    SELECT run_id, queue_name, timestamp_ns, arg_max(depth, seq) AS depth, {_CAPACITY_EXPR} AS capacity
    FROM queue_depths WHERE depth IS NOT NULL GROUP BY ALL)"""


def _items(condition: str) -> str:
    return f"coalesce(sum(item_count) FILTER ({condition}), 0)::BIGINT"


_RATE_EXPRS = ", ".join(
    _items(f"stage = '{stage}' AND NOT dropped") + f" / uptime_s AS {stage}_per_s"
    for stage in _STAGES
)
_DEPTH_EXPRS = ", ".join(
    f"arg_max(depth, timestamp_ns) FILTER (queue_name = '{name}') AS depth_{name}"
    for name in _QUEUES
)

METRICS_REPORT = f"""
WITH {_TRACE_CTE}, {_QUEUE_GAUGES_CTE}, reports AS (
    SELECT run_id, min(timestamp_ns) AS start_ns,
        unnest(range(5, (max(timestamp_ns) - start_ns) // 1000000000 + 6, 5)) AS uptime_s
    FROM trace GROUP BY run_id
), totals AS (
    SELECT run_id, uptime_s, {_RATE_EXPRS}, {_items("stage = 'fused' AND dropped")} AS drops,
        coalesce(avg(us) FILTER (stage = 'fused'), 0) AS latency_avg_us,
        coalesce(max(us) FILTER (stage = 'fused'), 0) AS latency_max_us
    FROM reports JOIN trace USING (run_id) WHERE timestamp_ns < start_ns + uptime_s * 1000000000
    GROUP BY run_id, uptime_s
), depths AS (
    SELECT run_id, uptime_s, {_DEPTH_EXPRS}
    FROM reports JOIN gauged USING (run_id) WHERE timestamp_ns < start_ns + uptime_s * 1000000000 GROUP BY ALL)
SELECT * FROM totals LEFT JOIN depths USING (run_id, uptime_s)
"""

_OUTCOME_COUNT_EXPRS = ", ".join(
    _items(f"stage = '{stage}' AND {condition}") + f" AS {stage}_{outcome}"
    for stage in _STAGES
    for outcome, condition in (("published", "NOT dropped"), ("dropped", "dropped"))
)

RUN_SUMMARY = f"""
WITH {_TRACE_CTE}, exported AS (
    SELECT run_id, count(DISTINCT file_name) AS files, count(DISTINCT timestamp_ns) AS n
    FROM fused_exports GROUP BY ALL)
SELECT run_id, {_OUTCOME_COUNT_EXPRS}, coalesce(max(us) FILTER (stage = 'fused'), 0) AS max_latency_us,
    coalesce(max(files), 0) AS file_count, coalesce(max(n), 0) AS row_count
FROM trace FULL JOIN exported USING (run_id) GROUP BY run_id
"""

STAGE_DROP_COUNTS = f"""
WITH {_TRACE_CTE}
SELECT run_id, stage, count(*) AS event_count, count(*) FILTER (dropped) AS dropped_events,
    {_items("NOT dropped")} AS published_items, {_items("dropped")} AS dropped_items,
    dropped_items / nullif(published_items + dropped_items, 0) AS drop_share,
    min(timestamp_ns) FILTER (dropped) AS first_drop_ns, max(timestamp_ns) FILTER (dropped) AS last_drop_ns
FROM trace GROUP BY run_id, stage
"""

LATENCY_PERCENTILES = f"""
WITH {_TRACE_CTE}
SELECT stage, count(*) AS event_count, min(us) AS min_us, avg(us) AS avg_us, quantile_cont(us, 0.5) AS p50_us,
    quantile_cont(us, 0.95) AS p95_us, quantile_cont(us, 0.99) AS p99_us, max(us) AS max_us
FROM trace WHERE us IS NOT NULL GROUP BY stage
"""

LATENCIES_BY_BOARD = f"""
WITH {_TRACE_CTE}
SELECT coalesce(board, 'unknown') AS board, stage, list(us ORDER BY us) AS sorted_us
FROM trace LEFT JOIN runs USING (run_id) WHERE us IS NOT NULL GROUP BY ALL
"""

LATENCY_HISTOGRAM = f"""
WITH {_TRACE_CTE}, bins AS (SELECT (1::BIGINT << n) // 2 AS low_us, 1::BIGINT << n AS high_us FROM range(55) t(n)),
measured AS (SELECT stage, latency_ns // 1000 AS whole_us FROM trace WHERE us IS NOT NULL), shown AS (
    SELECT stage, low_us, high_us
    FROM (SELECT stage, min(whole_us) AS lo, max(whole_us) AS hi FROM measured GROUP BY ALL)
    JOIN bins ON high_us > lo AND low_us <= hi)
SELECT stage, low_us, high_us, count(*) FILTER (whole_us >= low_us AND whole_us < high_us) AS event_count,
    count(*) FILTER (whole_us < high_us) / count(*) AS cumulative_share
FROM shown JOIN measured USING (stage) GROUP BY stage, low_us, high_us
"""

END_TO_END_LATENCY_SLA = """
WITH frames AS (
    SELECT run_id, max(timestamp_ns) FILTER (stage = 'fused')
        - min(timestamp_ns - latency_ns) FILTER (stage IN ('lidar', 'imu', 'can') AND latency_ns >= 0) AS ns
    FROM stage_events WHERE frame_no IS NOT NULL GROUP BY run_id, frame_no)
SELECT run_id, count(*) AS frame_count, count(*) FILTER (ns >= 10000000) AS slow_frames,
    quantile_cont(ns, 0.5) / 1e6 AS p50_ms, quantile_cont(ns, 0.99) / 1e6 AS p99_ms, max(ns) / 1e6 AS max_ms,
    p99_ms < 10 AS meets_target
FROM frames WHERE ns >= 0 GROUP BY run_id
"""

FIRMWARE_LATENCY_COMPARISON = f"""
WITH {_TRACE_CTE}, named AS (
    SELECT run_id, us, coalesce(nullif(lower(trim(board, ' ')), ''), 'unknown') AS board,
        coalesce(nullif(lower(trim(firmware, ' ')), ''), 'unknown') AS firmware
    FROM trace LEFT JOIN runs USING (run_id) WHERE stage = 'fused' AND us IS NOT NULL)
SELECT board, firmware, count(DISTINCT run_id) AS run_count, count(*) AS event_count, avg(us) AS avg_us,
    quantile_cont(us, 0.99) AS p99_us, count(*) FILTER (us >= 10000) / count(*) AS slow_share,
    avg_us / nullif(any_value(board_us), 0) AS ratio_to_board
FROM (SELECT *, avg(us) OVER (PARTITION BY board) AS board_us FROM named) GROUP BY board, firmware
"""

LATEST_QUEUE_DEPTH = """
SELECT run_id, queue_name, max(timestamp_ns) AS latest_ns, last(depth ORDER BY timestamp_ns, seq) AS latest_depth,
    max(depth) AS max_depth, count(DISTINCT seq) AS sample_count
FROM queue_depths WHERE depth IS NOT NULL GROUP BY ALL
"""

QUEUE_BACKPRESSURE_EPISODES = f"""
WITH {_QUEUE_GAUGES_CTE}, marked AS (
    SELECT *, depth >= 0.8 * capacity AS high, lead(timestamp_ns) OVER in_order AS next_ns,
        count(*) FILTER (depth < 0.8 * capacity) OVER in_order AS lows
    FROM gauged WINDOW in_order AS (PARTITION BY run_id, queue_name ORDER BY timestamp_ns))
SELECT run_id, queue_name, min(timestamp_ns) AS start_ns, max(timestamp_ns) AS end_ns, count(*) AS sample_count,
    max(depth) AS peak_depth, last(next_ns ORDER BY timestamp_ns) AS recovered_ns
FROM marked WHERE high GROUP BY run_id, queue_name, lows
"""

DROPS_BY_QUEUE_FILL = f"""
WITH {_TRACE_CTE}, {_QUEUE_GAUGES_CTE}, feeding AS (
    SELECT *, if(stage = 'can', 'obd', stage) AS fed FROM trace WHERE stage IN {_STAGES})
SELECT stage, if(depth IS NULL, -1, greatest(0, least(9, floor(10::DOUBLE * depth / capacity))))::INTEGER AS fill_tenth,
    count(*) AS event_count, count(*) FILTER (dropped) AS dropped_events, dropped_events / event_count AS drop_share,
    avg(us) AS avg_latency_us
FROM feeding e ASOF LEFT JOIN gauged g ON e.run_id = g.run_id AND fed = queue_name AND e.timestamp_ns >= g.timestamp_ns
GROUP BY 1, 2
"""

QUEUE_CAPACITY_ADVICE = f"""
WITH described AS (
    SELECT coalesce(board, 'unknown') AS board, queue_name, capacity, count(*) AS sample_count,
        quantile_cont(depth, 0.999) AS p999_depth, max(depth) AS max_depth,
        count(*) FILTER (depth >= 0.8 * capacity) / count(*) AS high_share
    FROM (SELECT DISTINCT *, {_CAPACITY_EXPR} AS capacity FROM queue_depths) LEFT JOIN runs USING (run_id)
    WHERE depth >= 0 AND capacity IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT min(1::BIGINT << n) FROM range(1, 63) t(n) WHERE n = 62 OR p999_depth < 0.8 * 2 ** n)
    AS suggested_capacity
FROM described
"""

QUEUE_HEADROOM_REPORT = """
WITH settings AS (
    SELECT setting, interval_s, unnest(['lidar', 'imu', 'can_raw', 'obd', 'fused']) AS queue_name,
        unnest(capacities)::BIGINT AS capacity
    FROM (VALUES ('default', 5::BIGINT, [65536, 8192, 4096, 4096, 4096]),
                 ('resized', 10, [131072, 4096, 4096, 4096, 4096])) AS given(setting, interval_s, capacities)
), counted AS (
    SELECT setting, interval_s, run_id, queue_name, capacity, timestamp_ns, arg_max(depth, seq) AS depth,
        min(timestamp_ns) OVER (PARTITION BY run_id) AS start_ns
    FROM queue_depths JOIN settings USING (queue_name) WHERE depth IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT setting, run_id, queue_name,
    ((timestamp_ns - start_ns) // (interval_s * 1000000000) + 1) * interval_s AS uptime_s, capacity,
    max(depth) / capacity AS peak_fill, count(*) FILTER (depth >= 0.8 * capacity) AS high_samples,
    (arg_max(depth, timestamp_ns)::DOUBLE - arg_min(depth, timestamp_ns))
        / nullif((max(timestamp_ns) - min(timestamp_ns)) / 1e9, 0) AS growth_per_s,
    CASE WHEN growth_per_s > 0 THEN greatest(capacity - arg_max(depth, timestamp_ns), 0) / growth_per_s END
        AS seconds_to_full
FROM counted GROUP BY 1, 2, 3, 4, 5
"""
