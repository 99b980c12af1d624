"""DuckDB reference queries for the CAN jobs."""

from drivetrace.plans.shared_sql import CAN_CTE, READINGS_CTE, SECOND, tick_range_sql

OBD_DECODE = f"WITH {READINGS_CTE} SELECT * EXCLUDE (tick) FROM readings"

OBD_CARRY_FORWARD = f"""
WITH {READINGS_CTE}, ticks AS (
    SELECT run_id, tick, count(*) AS n,
        last(speed_mps ORDER BY timestamp_ns, seq) FILTER (speed_mps > 0) AS speed,
        last(rpm ORDER BY timestamp_ns, seq) FILTER (rpm > 0) AS engine,
        last(throttle_pct ORDER BY timestamp_ns, seq) FILTER (throttle_pct > 0) AS throttle
    FROM readings GROUP BY ALL)
SELECT run_id, tick, coalesce(n, 0) AS reading_count,
    coalesce(last_value(speed IGNORE NULLS) OVER so_far, 0) AS speed_mps,
    coalesce(last_value(engine IGNORE NULLS) OVER so_far, 0) AS rpm,
    coalesce(last_value(throttle IGNORE NULLS) OVER so_far, 0) AS throttle_pct
FROM {tick_range_sql("readings")} LEFT JOIN ticks USING (run_id, tick)
WINDOW so_far AS (PARTITION BY run_id ORDER BY tick)
"""

STANDSTILL_FALSE_DISTANCE = f"""
WITH {READINGS_CTE}, ticks AS (
    SELECT run_id, tick, last(speed_mps ORDER BY timestamp_ns, seq) AS newest,
        last(speed_mps ORDER BY timestamp_ns, seq) FILTER (speed_mps > 0) AS positive
    FROM readings WHERE speed_mps IS NOT NULL GROUP BY ALL
), speeds AS (
    SELECT run_id, last_value(newest IGNORE NULLS) OVER so_far AS actual,
        coalesce(last_value(positive IGNORE NULLS) OVER so_far, 0) AS held
    FROM {tick_range_sql("ticks")} LEFT JOIN ticks USING (run_id, tick)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY tick))
SELECT run_id, count(*) AS tick_count, count(*) FILTER (actual = 0) AS standing_ticks,
    0.01 * sum(actual) AS true_distance_m, 0.01 * sum(held) AS held_distance_m,
    0.01 * coalesce(sum(held) FILTER (actual = 0), 0) AS false_distance_m
FROM speeds GROUP BY run_id
"""

CAN_REJECT_REASONS = f"""
WITH {CAN_CTE}, counted AS (
    SELECT run_id, CASE
        WHEN can_id IS NULL OR dlc IS NULL OR data IS NULL THEN 'incomplete'
        WHEN can_id != 2024 THEN 'other_id'
        WHEN dlc < 3 OR octet_length(data) < 3 THEN 'short'
        WHEN b1 != 65 THEN 'not_positive'
        WHEN b2 NOT IN (12, 13, 17) THEN 'unsupported_pid'
        WHEN octet_length(data) < if(b2 = 12, 5, 4) THEN 'cut'
        WHEN dlc < if(b2 = 12, 5, 4) THEN 'beyond_dlc'
        ELSE 'ok' END AS outcome, count(*) AS frame_count
    FROM can GROUP BY ALL)
SELECT *, frame_count / sum(frame_count) OVER (PARTITION BY run_id) AS frame_share FROM counted
"""

CAN_WHITELIST_FILTER = """
SELECT * REPLACE (can_id & 536870911 AS can_id) FROM can_frames f
WHERE f.can_id & 536870911 IN (SELECT can_id & 536870911 FROM can_whitelist)
"""

CAN_MESSAGE_RATE = f"""
WITH {CAN_CTE}, counted AS (
    SELECT run_id, can_id, {SECOND} AS second_no, count(*) AS message_count,
        (max(timestamp_ns) - min(timestamp_ns)) / 1e6 AS span_ms
    FROM can WHERE can_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (span_ms), message_count / sum(message_count) OVER (PARTITION BY run_id, second_no) AS bus_share,
    span_ms / nullif(message_count - 1, 0) AS mean_interval_ms
FROM counted
"""

CAN_ID_INVENTORY = """
SELECT f.can_id & 536870911 AS can_id, count(*) AS stored_rows,
    bool_or(f.can_id & 536870911 IN (SELECT can_id & 536870911 FROM can_whitelist)) AS whitelisted,
    count(DISTINCT run_id) AS runs, count(DISTINCT data) AS payloads
FROM can_frames f WHERE f.can_id IS NOT NULL GROUP BY 1
"""
