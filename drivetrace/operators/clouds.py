"""Point cloud operators for visualisation and perception: voxelisation, uniform sampling and obstacle detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.functions.clock import FRAME_NS, floor_div, period_index
from drivetrace.functions.lidar import (
    COORDINATES,
    is_at_vehicle_height,
    is_echo,
    is_return_in_range,
    is_forward,
)
from drivetrace.functions.numeric import finite_or_null
from drivetrace.operators.joins import join_per_run
from drivetrace.operators.repeats import count_distinct_rows, deduplicate_rows
from drivetrace.operators.timeline import deduplicate_by_period
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, ForwardSector
from drivetrace.sources.workspace import checkpoint

# Number of frames labelled per UDF call, to amortise the Python call overhead.
_FRAMES_PER_CALL = 32


def voxelise(points: DataFrame, voxels_per_m: int = 2) -> DataFrame:
    """Compute the echo count, centroid and mean finite intensity per frame and occupied voxel."""
    echoes = points.where(is_return_in_range()).select(
        "run_id",
        "seq",
        period_index(FRAME_NS).alias("frame_no"),
        *COORDINATES,
        finite_or_null("intensity").alias("intensity"),
    )
    voxel_keys = [
        F.expr(f"int(floor({axis} * {voxels_per_m})) AS voxel_{axis}")
        for axis in COORDINATES
    ]
    return (
        deduplicate_by_period(echoes, "frame_no", like=points)
        .groupBy("run_id", "frame_no", *voxel_keys)
        .agg(
            F.count("*").alias("point_count"),
            *[F.avg(axis).alias(axis) for axis in COORDINATES],
            F.avg("intensity").alias("mean_intensity"),
        )
    )


def sample_points(points: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` echoes per run, weighting each by the number of echoes it represents.

    The sample consists of the echoes with the smallest hashes, so duplicates and storage order do not affect it. A
    hash threshold is derived from each run's echo count, and only candidates within it are shuffled and ranked.
    """
    echoes = points.where(is_echo()).select(
        "run_id", "seq", "timestamp_ns", *COORDINATES, "intensity"
    )
    counts = checkpoint(count_distinct_rows(echoes, ["run_id"], {"echo_count": "true"}))
    hashed = join_per_run(echoes, counts).selectExpr(
        "*", f"xxhash64(run_id, seq, {seed}L) AS draw"
    )
    target_size = f"least(echo_count, {size})"
    hash_window = Window.partitionBy("run_id").orderBy("draw", "seq")
    (target_total,) = counts.selectExpr(f"coalesce(sum({target_size}), 0)").first()

    def draw_sample(num_candidates: int) -> DataFrame:
        candidates = deduplicate_rows(
            hashed.where(f"draw / {2.0**64} + 0.5D <= {num_candidates} / echo_count")
        )
        return checkpoint(
            candidates.withColumn("place", F.row_number().over(hash_window)).where(
                f"place <= {size}"
            )
        )

    # By the Chernoff bound, a run has too few candidates with probability below 1e-13; if so, retry with more.
    expected_candidates = 2 * size + 64
    while (sample := draw_sample(expected_candidates)).count() < target_total:
        expected_candidates *= 4
    return sample.selectExpr(
        *echoes.columns, f"echo_count / {target_size} AS sample_weight"
    )


def find_obstacles(
    points: DataFrame,
    sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector,
    cells_per_m: int = 2,
) -> DataFrame:
    """Find each frame's connected components of ground cells with points at vehicle height.

    Components are 8-connected and identified by their minimum cell. Points are aggregated into cells first, so the
    grid bounds the size of a frame.
    """
    gridded_points = points.where(is_at_vehicle_height(sector)).select(
        "run_id",
        "seq",
        "x",
        "y",
        period_index(FRAME_NS).alias("frame_no"),
        is_forward(sector).alias("is_forward"),
        *[
            F.expr(f"int(floor({axis} * {cells_per_m})) AS cell_{axis}")
            for axis in "xy"
        ],
    )
    keys = ["run_id", "frame_no", "cell_x", "cell_y"]
    counts = {"point_count": "true", "forward_points": "is_forward"}
    bounds = {
        f"{agg_func}_{axis}": (agg_func, axis)
        for axis in "xy"
        for agg_func in ("min", "max")
    }
    cells = count_distinct_rows(gridded_points, keys, counts, **bounds)
    return (
        cells.groupBy(floor_div("frame_no", _FRAMES_PER_CALL), "run_id")
        .applyInArrow(_label_cell_components, ", ".join(map(" ".join, cells.dtypes)))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("cell_count"),
            *[F.expr(f"sum({name}) AS {name}") for name in counts],
            *[
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (agg_func, _) in bounds.items()
            ],
        )
    )


def _label_cell_components(cells: pa.Table) -> pa.Table:
    """Replace each cell's indices with those of the minimum cell in its connected component within the frame."""
    frame, x, y = (
        cells[name].to_numpy().astype(np.int64)
        for name in ("frame_no", "cell_x", "cell_y")
    )
    # Give each cell a linear index, padding by one row and column so that neighbours never wrap around.
    width, height = np.ptp(x) + 2, np.ptp(y) + 2
    cell_ids = ((frame - frame.min()) * width + x - x.min()) * height + y - y.min()
    order = np.argsort(cell_ids)
    cell_ids, cells = cell_ids[order], cells.take(order)

    neighbour_ids = cell_ids + np.array([[1], [height - 1], [height], [height + 1]])
    positions = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
    has_neighbour = cell_ids[positions] == neighbour_ids
    roots = _find_component_roots(
        len(cell_ids), np.nonzero(has_neighbour)[1], positions[has_neighbour]
    )
    for name in ("cell_x", "cell_y"):
        cells = cells.set_column(
            cells.schema.get_field_index(name), name, cells[name].take(roots)
        )
    return cells


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component, given edges `src`-`dst`, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
