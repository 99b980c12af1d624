"""Douglas-Peucker simplification of dead-reckoned paths of any length.

A segment is the part of a path between two retained vertices. It is split at the point farthest from its chord until
every point is within the tolerance. Segments are independent, so a long run is first split using distributed
searches, and each segment that fits in a single task is then simplified locally.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import MINUTE_NS
from drivetrace.functions.numeric import is_finite
from drivetrace.operators.joins import (
    broadcast_if_small,
    interval_join,
    join_per_run,
    union_all,
)
from drivetrace.operators.repeats import get_latest_uploads
from drivetrace.operators.timeline import SUM, Timeline, running, with_previous
from drivetrace.sources.workspace import checkpoint

# Maximum rows that one task holds in memory: 40 MB, or nearly three hours of driving.
ROWS_PER_TASK = 1_000_000

_TRACK_TIMELINE = Timeline(("timestamp_ns",), 10 * MINUTE_NS)
_POINT_COLUMNS = ("timestamp_ns", "place", "pos_x", "pos_y")

# Number of strips that a long run's extent is divided into when computing bounding boxes for the middle of a segment.
_NUM_STRIPS = 16_384


def simplify_tracks(
    exports: DataFrame, tolerance_m: float = 0.05, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the vertices that approximate each run's path within the tolerance, numbered by `vertex_no` in time order."""
    points = checkpoint(
        get_latest_uploads(exports, ["pos_x", "pos_y"]).where(
            is_finite("pos_x", "pos_y")
        )
    )
    extent = F.expr(
        "hypot(max(pos_x) - min(pos_x), max(pos_y) - min(pos_y)) AS extent_m"
    )
    long_runs = (
        points.groupBy("run_id")
        .agg(F.count("*").alias("size"), extent)
        .where(f"size > {task_rows}")
    )
    if long_runs.isEmpty():
        return _simplify_in_tasks(points, ["run_id"], tolerance_m)
    long_runs = checkpoint(long_runs)
    short_run_points = points.join(broadcast_if_small(long_runs), "run_id", "left_anti")
    return _simplify_in_tasks(short_run_points, ["run_id"], tolerance_m).unionByName(
        _simplify_long_runs(join_per_run(points, long_runs), tolerance_m, task_rows)
    )


def _simplify_long_runs(
    points: DataFrame, tolerance_m: float, task_rows: int
) -> DataFrame:
    points = checkpoint(_with_row_index(points, "place"))
    # A vertex is `flat` if the segment ending at it is known to need no further split.
    vertices = checkpoint(
        points.where("place IN (0, size - 1)").selectExpr(
            "run_id", *_POINT_COLUMNS, "false AS flat"
        )
    )
    while not (
        oversized := _get_pending_segments(vertices).where(
            f"b.place - a.place >= {task_rows}"
        )
    ).isEmpty():
        segment_points = _join_segment_points(checkpoint(oversized), points)
        combined = union_all(
            [
                vertices,
                _find_farthest_points(segment_points, tolerance_m),
                _find_splits_near_endpoints(segment_points, tolerance_m, task_rows),
            ]
        )
        vertices = checkpoint(
            combined.groupBy("run_id", *_POINT_COLUMNS).agg(
                F.expr("bool_or(flat) IS TRUE AS flat")
            )
        )

    segment_points = _join_segment_points(
        checkpoint(_get_pending_segments(vertices)), points
    ).selectExpr("run_id", *_POINT_COLUMNS, "a.place AS leg")
    segment_vertices = _simplify_in_tasks(
        segment_points, ["leg", "run_id"], tolerance_m
    )
    all_vertices = (
        segment_vertices.drop("vertex_no")
        .unionByName(vertices.drop("place", "flat"))
        .distinct()
    )
    return _with_row_index(checkpoint(all_vertices), "vertex_no")


def _with_row_index(rows: DataFrame, index_column: str) -> DataFrame:
    numbered = running(
        rows.selectExpr("*", f"1L AS {index_column}"),
        _TRACK_TIMELINE,
        {index_column: SUM},
    )
    return numbered.withColumn(index_column, F.col(index_column) - 1)


def _get_pending_segments(vertices: DataFrame) -> DataFrame:
    """Return the segments that may still need splitting, each from vertex `a` to vertex `b`."""
    pairs = with_previous(
        vertices,
        _TRACK_TIMELINE,
        _POINT_COLUMNS,
        keep="previous IS NOT NULL AND NOT flat",
    )
    return pairs.select(
        "run_id", F.col("previous").alias("a"), F.struct(*_POINT_COLUMNS).alias("b")
    )


def _join_segment_points(segments: DataFrame, points: DataFrame) -> DataFrame:
    return interval_join(
        segments, points, "a.timestamp_ns", "b.timestamp_ns + 1", MINUTE_NS
    )


def _find_farthest_points(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Return each segment's farthest point if it exceeds the tolerance, otherwise its end point marked as `flat`."""
    return (
        points.selectExpr("*", "pos_x - a.pos_x AS px", "pos_y - a.pos_y AS py")
        .selectExpr("*", "b.pos_x - a.pos_x AS dx", "b.pos_y - a.pos_y AS dy")
        .selectExpr(
            "*",
            "least(1D, greatest(0D, try_divide(px * dx + py * dy, dx * dx + dy * dy))) AS along",
        )
        .selectExpr("*", "px - along * dx AS ex", "py - along * dy AS ey")
        .selectExpr("*", "sqrt(ex * ex + ey * ey) AS distance")
        .groupBy("run_id", "b")
        .agg(
            F.expr(
                f"max((distance, -place AS earliness, ({', '.join(_POINT_COLUMNS)}) AS point)) AS far"
            )
        )
        .selectExpr("*", f"far.distance <= {tolerance_m}D AS flat")
        .selectExpr("run_id", "flat", "IF(flat, b, far.point) AS point")
        .select("run_id", "point.*", "flat")
    )


def _find_splits_near_endpoints(
    points: DataFrame, tolerance_m: float, task_rows: int
) -> DataFrame:
    """Find all successive splits that can be proven from the points near a segment's ends and bounding boxes of the rest.

    On a circuit, each split removes about one lap from an end of the segment and would otherwise need a full pass.
    """
    is_near_endpoint = f"least(place - a.place, b.place - place) <= {task_rows // 2}"
    near_end_points = points.where(is_near_endpoint).selectExpr(
        "run_id", "a.place AS leg", *_POINT_COLUMNS
    )

    def find_splits(group: pa.Table) -> pa.Table:
        is_corner = group["place"].is_null()
        candidates = group.drop_null().sort_by("place")
        corners = _to_position_array(group.filter(is_corner))
        path = _to_position_array(candidates)
        split_indices = []
        first, last = 0, candidates.num_rows - 1
        while True:
            distances = _distances_to_segment(
                path[:, first : last + 1], path[:, first], path[:, last]
            )
            bound = _distances_to_segment(corners, path[:, first], path[:, last]).max(
                initial=tolerance_m
            )
            # The margin allows for floating-point error in the bounding box corners.
            if not distances.max() > bound + 1e-12 * np.abs(corners).max(initial=0):
                return candidates.take(pa.array(split_indices, pa.int64()))
            split_indices.append(first + int(distances.argmax()))
            first, last = (
                (split_indices[-1], last)
                if 2 * split_indices[-1] < candidates.num_rows
                else (first, split_indices[-1])
            )

    points_and_corners = union_all(
        [
            near_end_points,
            _compute_bounding_box_corners(points.where(f"NOT ({is_near_endpoint})")),
        ]
    )
    return (
        points_and_corners.groupBy("leg", "run_id")
        .applyInArrow(find_splits, ", ".join(map(" ".join, near_end_points.dtypes)))
        .drop("leg")
    )


def _compute_bounding_box_corners(points: DataFrame) -> DataFrame:
    """Return the bounding box corners of each strip across a segment. The farthest corner bounds every point's distance."""
    corner_template = "(u{0} * c - v{1} * s AS pos_x, u{0} * s + v{1} * c AS pos_y)"
    corners = ", ".join(
        corner_template.format(along, across) for along in (0, 1) for across in (0, 1)
    )
    return (
        points.selectExpr(
            "*",
            "atan2(b.pos_y - a.pos_y, b.pos_x - a.pos_x) AS heading",
            "a.place AS leg",
        )
        .selectExpr("*", "cos(heading) AS c", "sin(heading) AS s")
        .selectExpr("*", "pos_x * c + pos_y * s AS u", "pos_y * c - pos_x * s AS v")
        .groupBy(
            "run_id",
            "leg",
            "c",
            "s",
            F.expr(f"rint(try_divide(u, extent_m) * {_NUM_STRIPS})"),
        )
        .agg(
            F.min("u").alias("u0"),
            F.max("u").alias("u1"),
            F.min("v").alias("v0"),
            F.max("v").alias("v1"),
        )
        .selectExpr("run_id", "leg", f"inline(array({corners}))")
    )


def _simplify_in_tasks(
    points: DataFrame, group_keys: list[str], tolerance_m: float
) -> DataFrame:
    def simplify_group(group: pa.Table) -> pa.Table:
        group = group.select(["run_id", "timestamp_ns", "pos_x", "pos_y"]).sort_by(
            "timestamp_ns"
        )
        vertex_indices = _douglas_peucker(_to_position_array(group), tolerance_m)
        return group.take(vertex_indices).add_column(
            2, "vertex_no", pa.array(np.arange(len(vertex_indices)))
        )

    schema = "run_id bigint, timestamp_ns bigint, vertex_no bigint, pos_x double, pos_y double"
    return points.groupBy(*group_keys).applyInArrow(simplify_group, schema)


def _douglas_peucker(path: np.ndarray, tolerance_m: float) -> list[int]:
    segments = [(0, path.shape[1] - 1)]
    vertex_indices = set(segments[0])
    while segments:
        first, last = segments.pop()
        if last - first < 2:
            continue
        distances = _distances_to_segment(
            path[:, first + 1 : last], path[:, first], path[:, last]
        )
        farthest = int(distances.argmax())
        if distances[farthest] > tolerance_m:
            split_index = first + 1 + farthest
            vertex_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return sorted(vertex_indices)


def _to_position_array(points: pa.Table) -> np.ndarray:
    return np.stack([points["pos_x"].to_numpy(), points["pos_y"].to_numpy()])


def _distances_to_segment(
    positions: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute distances to a line segment, using the same arithmetic as `_find_farthest_points` so that rounding matches."""
    (px, py), (dx, dy) = positions - start[:, None], end - start
    projection = ((px * dx + py * dy) / (dx * dx + dy * dy or 1.0)).clip(0, 1)
    return np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)
