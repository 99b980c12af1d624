"""DuckDB reference queries for the LiDAR jobs."""

from drivetrace.plans.shared_sql import (
    POINTS_CTE,
    RANKED_POINTS_CTE,
    READINGS_CTE,
    tick_range_sql,
    signal_sql,
)

LIDAR_TICK_HEAD = f"""
WITH {RANKED_POINTS_CTE}
SELECT run_id, seq, tick, point_rank::INTEGER AS point_rank, timestamp_ns, x, y, z, intensity, ring_id, is_forward
FROM ranked_points WHERE point_rank <= 500
"""

LIDAR_FORWARD_DENSITY = f"""
WITH {RANKED_POINTS_CTE}
SELECT run_id, tick, count(seq) AS points_used, count(*) FILTER (is_forward) AS forward_points,
    forward_points / 12 AS lidar_density_fwd
FROM {tick_range_sql("points")} LEFT JOIN (FROM ranked_points WHERE point_rank <= 500) USING (run_id, tick)
GROUP BY run_id, tick
"""

LIDAR_CAP_LOSS = f"""
WITH {RANKED_POINTS_CTE}
SELECT run_id, count(DISTINCT tick) AS tick_count, count(*) FILTER (point_rank = 501) AS capped_ticks,
    max(point_rank) AS max_tick_points, count(*) AS point_count, count(*) FILTER (is_forward) AS forward_points,
    count(*) FILTER (point_rank > 500) AS ignored_points,
    count(*) FILTER (point_rank > 500 AND is_forward) AS ignored_forward_points
FROM ranked_points GROUP BY run_id
"""

FRAME_DENSITY = f"""
WITH {POINTS_CTE}
SELECT run_id, frame_no, count(*) AS point_count, count(*) FILTER (is_echo) AS echo_count,
    count(*) FILTER (is_forward) AS forward_points, forward_points / 12 AS forward_density,
    avg(sqrt(x * x + y * y + z * z)) FILTER (is_echo) AS mean_range_m,
    max(sqrt(x * x + y * y + z * z)) FILTER (is_echo) AS max_range_m
FROM points GROUP BY run_id, frame_no
"""

FORWARD_CLEARANCE = f"""
WITH {POINTS_CTE}, {READINGS_CTE}, nearest_points AS (
    SELECT run_id, frame_no, count(*) AS forward_points, min(x) AS clearance_m,
        first(timestamp_ns ORDER BY x, timestamp_ns) AS seen_ns
    FROM points WHERE is_forward GROUP BY ALL)
SELECT n.*, speed_mps, clearance_m / nullif(speed_mps, 0) AS headway_s
FROM nearest_points n ASOF LEFT JOIN {signal_sql("speed_mps")} s ON n.run_id = s.run_id AND seen_ns >= s.timestamp_ns
"""

LIDAR_RING_HEALTH = f"""
WITH {POINTS_CTE}, rings AS (
    SELECT vehicle_id, ring_id, count(*) AS point_count, count(*) FILTER (is_echo) AS echoes,
        avg(intensity) FILTER (is_echo AND isfinite(intensity)) AS mean_intensity
    FROM points JOIN runs USING (run_id) WHERE vehicle_id IS NOT NULL AND ring_id BETWEEN 0 AND 15 GROUP BY ALL)
SELECT vehicle_id, ring_id, point_count, echoes / point_count AS echo_share, mean_intensity,
    (SELECT sum(echoes) / sum(point_count) FROM rings other
     WHERE other.vehicle_id = rings.vehicle_id AND other.ring_id != rings.ring_id) AS other_rings_echo_share
FROM rings
"""

POINT_CLOUD_VOXELS = f"""
WITH {POINTS_CTE}
SELECT run_id, frame_no, floor(2 * p.x)::INTEGER AS voxel_x, floor(2 * p.y)::INTEGER AS voxel_y,
    floor(2 * p.z)::INTEGER AS voxel_z, count(*) AS point_count, avg(p.x) AS x, avg(p.y) AS y, avg(p.z) AS z,
    avg(intensity) FILTER (isfinite(intensity)) AS mean_intensity
FROM points p WHERE is_echo AND greatest(abs(p.x), abs(p.y), abs(p.z)) < 1000 GROUP BY ALL
"""

OBSTACLE_CLUSTERS = f"""
WITH RECURSIVE {POINTS_CTE}, located AS (
    SELECT *, floor(2 * x)::INTEGER AS i, floor(2 * y)::INTEGER AS j
    FROM points WHERE is_echo AND z > -1 AND z < 2 AND abs(x) < 1000 AND abs(y) < 1000
), cells AS MATERIALIZED (SELECT DISTINCT run_id, frame_no, i, j FROM located), reached AS (
    SELECT *, i AS from_i, j AS from_j FROM cells
    UNION
    SELECT c.*, from_i, from_j FROM reached r JOIN cells c
    ON c.run_id = r.run_id AND c.frame_no = r.frame_no AND abs(c.i - r.i) <= 1 AND abs(c.j - r.j) <= 1
), named AS (
    SELECT run_id, frame_no, i, j, min(from_i) AS cell_x, first(from_j ORDER BY from_i, from_j) AS cell_y
    FROM reached GROUP BY ALL)
SELECT run_id, frame_no, cell_x, cell_y, count(DISTINCT (i, j)) AS cell_count, count(*) AS point_count,
    count(*) FILTER (is_forward) AS forward_points, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM located JOIN named USING (run_id, frame_no, i, j) GROUP BY ALL
"""

LIDAR_BACKLOG_REPORT = f"""
WITH RECURSIVE {RANKED_POINTS_CTE}, busy AS (
    SELECT run_id, tick, count(*) AS arrivals, row_number() OVER (PARTITION BY run_id ORDER BY tick) AS n
    FROM points GROUP BY run_id, tick
), capacities AS (SELECT unnest([1024, 2048, 4096, 65536])::BIGINT AS capacity), queue AS (
    SELECT run_id, capacity, n, tick, least(arrivals, capacity) AS published, published AS depth
    FROM busy, capacities WHERE n = 1
    UNION ALL
    SELECT run_id, capacity, n, tick, least(arrivals, capacity - waiting), least(waiting + arrivals, capacity)
    FROM (SELECT b.*, capacity, greatest(depth - 500 * (b.tick - q.tick), 0) AS waiting
          FROM queue q JOIN busy b ON b.run_id = q.run_id AND b.n = q.n + 1)
), fates AS (
    SELECT run_id, capacity, tick, published, count(*) - published AS dropped,
        count(*) FILTER (is_forward AND point_rank > published) AS dropped_forward
    FROM queue JOIN ranked_points USING (run_id, tick) GROUP BY run_id, capacity, tick, published
), depths AS (
    SELECT t.*, greatest(depth - 500 * (t.tick - q.tick), 0) AS depth,
        5 * ((t.tick - min(t.tick) OVER (PARTITION BY t.run_id)) // 500 + 1) AS uptime_s
    FROM (SELECT * FROM {tick_range_sql("busy")}, capacities) t
    ASOF JOIN queue q ON t.run_id = q.run_id AND t.capacity = q.capacity AND t.tick >= q.tick
)
SELECT run_id, capacity, uptime_s, coalesce(sum(published), 0)::BIGINT AS published,
    coalesce(sum(dropped), 0)::BIGINT AS dropped, coalesce(sum(dropped_forward), 0)::BIGINT AS dropped_forward,
    max(depth) AS peak_depth, greatest(arg_max(depth, tick) - 500, 0) AS end_depth
FROM depths LEFT JOIN fates USING (run_id, capacity, tick) GROUP BY ALL
"""
