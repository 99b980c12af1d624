"""Complementary orientation filter, parallelised over time slices.

Each tick applies the gyroscope rotation and then blends the orientation towards the tilt estimated from gravity.
The tilt has no heading component, so heading also decays to zero, matching the on-board units. Quaternion signs
are never flipped, although q and -q blend differently.

The recurrence is not associative, but state errors decay: every blend scales them by the gyroscope weight.
Each run is therefore split into slices that are filtered in parallel, each after a warm-up on the preceding ticks.
Convergence is verified by checking that every slice starts at the previous slice's end state. Slices that do not,
for example after a long dropout or free fall, are replayed from a corrected start until all boundaries match. Only
those slices are checkpointed again. The same approach vectorises the work within a task; see `lanes`.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import floor_div
from drivetrace.functions.quaternion import (
    IDENTITY_QUATERNION,
    ORIENTATION_COLUMNS,
    ROTATION_COLUMNS,
    multiply,
    yaw,
)
from drivetrace.operators.imu import TILT_COLUMNS, compute_tick_steps
from drivetrace.operators.joins import broadcast_if_small, union_all
from drivetrace.operators.lanes import (
    SegmentSummary,
    better_starts,
    run_orientation_filter,
    summarise_segments,
)
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, FusionSettings
from drivetrace.sources.workspace import checkpoint

SLICE_TICKS = 30_000

# A task buffers this many ticks or bytes (including pass-through columns), then filters the complete slices together.
BATCH_TICKS = 250_000
BATCH_BYTES = 8 * 1024 * 1024

# Maximum mismatch at a slice boundary: rounding error only (exact), or small enough for results within 1e-4 (approx).
EXACT_TOLERANCE = 1e-12
APPROX_TOLERANCE = 2e-5

# Beyond this distance from the tilt, blending amplifies orientation errors instead of damping them.
UNSTABLE_CORRECTION = math.sqrt(2)

_REPLAY_KEYS = ["run_id", "gyro_weight"]
_SLICE_KEYS = [*_REPLAY_KEYS, "_slice"]
_RESTART_SCHEMA = (
    "run_id bigint, gyro_weight double, _slice bigint, _start array<double>"
)

# The last row of each slice stores its `SegmentSummary` and whether any of its ticks was unstable.
_BOUNDARY_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "turn"], pa.list_(pa.float64()))
    | {"memory": pa.float64(), "unstable": pa.bool_()}
)
_RESULT_TYPES = {
    **dict.fromkeys([*ORIENTATION_COLUMNS, "correction"], "double"),
    "_seam": "struct<start: array<double>, end: array<double>, turn: array<double>, memory: double, unstable: boolean>",
}


def estimate_orientation(
    steps: DataFrame,
    weights: Sequence[float],
    tolerance: float = EXACT_TOLERANCE,
    slice_ticks: int = SLICE_TICKS,
) -> DataFrame:
    """Filter each run once per gyroscope weight, starting from the identity. The result is checkpointed.

    Args:
        steps: At most one row per run and tick, with `ROTATION_COLUMNS` and `TILT_COLUMNS`. A tick with no rotation
            leaves the state unchanged, and one with no tilt skips blending. Other columns are passed through.
        weights: Gyroscope weights to use for blending.
        tolerance: Maximum distance between a slice's start state and the previous slice's end state.
        slice_ticks: Slice length in ticks, which bounds the rows a task holds in memory.

    Returns:
        The steps with gyro_weight, `ORIENTATION_COLUMNS` at the end of the tick, and `correction`, the distance
        between orientation and tilt just before blending (null if blending was skipped).
    """
    replay_configs = [
        f"({weight}D, {_warm_up_ticks(weight, tolerance, slice_ticks)})"
        for weight in weights
    ]
    slice_ids = F.sequence(
        floor_div("tick", slice_ticks), floor_div("tick + _warm_up", slice_ticks)
    )
    overlapping_slices = (
        steps.selectExpr(
            "*",
            f"inline(array({', '.join(replay_configs)})) AS (gyro_weight, _warm_up)",
        )
        .withColumn("_slice", F.explode(slice_ids))
        .drop("_warm_up")
    )
    states = checkpoint(_replay(overlapping_slices, slice_ticks, tolerance))
    boundaries = _get_slice_boundaries(states)
    if not _find_slices_to_restart(boundaries, tolerance).isEmpty():
        states, boundaries = _reconcile_slice_boundaries(states, slice_ticks, tolerance)
    states = states.drop("_slice", "_seam")

    unstable_runs = boundaries.where("unstable").select("run_id")
    if tolerance <= EXACT_TOLERANCE or unstable_runs.isEmpty():
        return states
    # Boundary errors could grow without bound in these runs, so recompute them with the exact tolerance.
    unstable_runs = broadcast_if_small(checkpoint(unstable_runs.distinct()))
    exact_states = estimate_orientation(
        steps.join(unstable_runs, "run_id", "left_semi"),
        weights,
        EXACT_TOLERANCE,
        slice_ticks,
    )
    return states.join(unstable_runs, "run_id", "left_anti").unionByName(exact_states)


def _reconcile_slice_boundaries(
    states: DataFrame, slice_ticks: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Replay mismatched slices until all boundaries match, and return each slice's latest states and boundaries.

    Each pass checks the boundaries and checkpoints only the slices it replays. Passes are merged once, at the end.
    """
    passes = [states.withColumn("_pass", F.lit(0))]
    boundaries = checkpoint(_get_slice_boundaries(passes[0], "_pass"))
    while not (
        restarts := checkpoint(_find_slices_to_restart(boundaries, tolerance))
    ).isEmpty():
        restart_keys = broadcast_if_small(restarts.select(*_SLICE_KEYS))
        # Encode the corrected start state as a single warm-up tick that rotates the identity to that state.
        rotation_exprs = [
            f"_start[{index}] AS {name}" for index, name in enumerate(ROTATION_COLUMNS)
        ]
        warm_up_steps = restarts.selectExpr(
            *_SLICE_KEYS, f"_slice * {slice_ticks} - 1 AS tick", *rotation_exprs
        )
        replay_steps = states.drop(*_RESULT_TYPES).join(
            restart_keys, _SLICE_KEYS, "left_semi"
        )
        replayed_states = _replay(
            union_all([replay_steps, warm_up_steps]), slice_ticks, tolerance
        )
        passes.append(
            checkpoint(replayed_states.withColumn("_pass", F.lit(len(passes))))
        )
        boundaries = checkpoint(
            boundaries.join(restart_keys, _SLICE_KEYS, "left_anti").unionByName(
                _get_slice_boundaries(passes[-1], "_pass")
            )
        )
    latest_passes = broadcast_if_small(
        boundaries.where("_pass > 0").selectExpr(*_SLICE_KEYS, "_pass AS _last_pass")
    )
    merged_states = (
        union_all(passes)
        .join(latest_passes, _SLICE_KEYS, "left")
        .where("_pass = coalesce(_last_pass, 0)")
    )
    return merged_states.select(*states.columns), boundaries


def filter_orientation(
    imu: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    tolerance: float = EXACT_TOLERANCE,
) -> DataFrame:
    """Return the orientation and heading at the end of each tick with samples, and whether blending was applied."""
    return estimate_orientation(
        _prepare_filter_inputs(imu, settings), [settings.gyro_weight], tolerance
    ).select(
        "run_id",
        "tick",
        *ORIENTATION_COLUMNS,
        yaw().alias("yaw_rad"),
        F.isnotnull("correction").alias("blended"),
    )


def sweep_weights(
    imu: DataFrame,
    weights_permille: Sequence[int],
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Return the blended tick count, RMS gravity correction and final orientation per run and gyroscope weight."""
    return (
        estimate_orientation(
            _prepare_filter_inputs(imu, settings),
            sorted({permille / 1000 for permille in weights_permille}),
        )
        .groupBy("run_id", "gyro_weight")
        .agg(
            F.expr("int(round(gyro_weight * 1000)) AS weight_permille"),
            F.expr("count(correction) AS blended_ticks"),
            F.expr("sqrt(avg(correction * correction)) AS rms_correction"),
            *[
                F.expr(f"max_by({name}, tick) AS {name}")
                for name in ORIENTATION_COLUMNS
            ],
        )
        .drop("gyro_weight")
    )


def integrate_gyro(
    imu: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    slice_ticks: int = SLICE_TICKS,
) -> DataFrame:
    """Compute each tick's rotation and the attitude relative to the start of the run, using only the gyroscope.

    Without blending, state errors never decay, but rotations compose: each slice is integrated from the identity
    and then rotated by the product of the preceding slices.
    """
    columns = ["run_id", "tick", "sample_count", *ROTATION_COLUMNS]
    gyro_steps = compute_tick_steps(imu, settings).select(
        *columns,
        *[F.expr(f"double(NULL) AS {name}") for name in TILT_COLUMNS],
        F.lit(1.0).alias("gyro_weight"),
        floor_div("tick", slice_ticks).alias("_slice"),
    )
    slice_states = checkpoint(
        _replay(gyro_steps, slice_ticks, EXACT_TOLERANCE).drop(*TILT_COLUMNS)
    )
    start = [
        F.expr(f"coalesce(_start[{index}], {default}D)")
        for index, default in enumerate(IDENTITY_QUATERNION)
    ]
    attitude = multiply(start, [F.col(name) for name in ORIENTATION_COLUMNS])
    return slice_states.join(
        _find_slices_to_restart(_get_slice_boundaries(slice_states), 0.0),
        _SLICE_KEYS,
        "left",
    ).select(
        *columns,
        *[
            component.alias(name)
            for component, name in zip(attitude, ORIENTATION_COLUMNS)
        ],
    )


def _prepare_filter_inputs(imu: DataFrame, settings: FusionSettings) -> DataFrame:
    return compute_tick_steps(imu, settings).select(
        "run_id", "tick", *ROTATION_COLUMNS, *TILT_COLUMNS
    )


def _warm_up_ticks(weight: float, tolerance: float, slice_ticks: int) -> int:
    """Return the number of blends for a unit error to decay to `tolerance`, doubled to allow for empty ticks."""
    return (
        min(math.ceil(2 * math.log(tolerance, weight)), slice_ticks)
        if 0 < weight < 1
        else 1
    )


def _replay(steps: DataFrame, slice_ticks: int, tolerance: float) -> DataFrame:
    """Filter each slice starting from the identity, and drop its warm-up rows."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_slices(batches):
            if (
                output_mask := rows["tick"].to_numpy()
                >= rows["_slice"].to_numpy() * slice_ticks
            ).any():
                yield from _replay_slices(
                    rows, np.flatnonzero(output_mask), tolerance
                ).to_batches()

    sorted_df = steps.repartition(*_SLICE_KEYS).sortWithinPartitions(
        *_SLICE_KEYS, "tick"
    )
    return sorted_df.mapInArrow(
        replay_partition,
        ", ".join(map(" ".join, [*steps.dtypes, *_RESULT_TYPES.items()])),
    )


def _find_slice_starts(rows: pa.Table) -> np.ndarray:
    key_changes = [np.diff(rows[key].to_numpy()) != 0 for key in _SLICE_KEYS]
    return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])


def _iter_complete_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count, byte_count = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        row_count = row_count + batch.num_rows
        byte_count = byte_count + batch.nbytes
        if row_count >= BATCH_TICKS or byte_count >= BATCH_BYTES:
            rows = pa.Table.from_batches(buffer)
            last_slice_start = _find_slice_starts(rows)[-1]
            yield rows.slice(0, last_slice_start)
            buffer = rows.slice(last_slice_start).to_batches()
            row_count = 0
            byte_count = 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _replay_slices(
    rows: pa.Table, output_indices: np.ndarray, tolerance: float
) -> pa.Table:
    """Run the filter and return the non-warm-up rows (`output_indices`) with the `_RESULT_TYPES` columns added."""
    identity = np.reshape(IDENTITY_QUATERNION, (4, 1))
    rotations, tilts = (
        np.stack([rows[name].to_numpy() for name in names])
        for names in (ROTATION_COLUMNS, TILT_COLUMNS)
    )
    rotations = np.where(np.isnan(rotations[0]), identity, rotations)
    weights = np.where(np.isnan(tilts[0]), 1, rows["gyro_weight"].to_numpy())
    start_indices = _find_slice_starts(rows)
    states = run_orientation_filter(
        rotations,
        weights,
        (1 - weights) * np.nan_to_num(tilts),
        start_indices,
        tolerance,
    )
    prev_states = np.roll(states, 1, axis=1)
    prev_states[:, start_indices] = identity

    rows, weights = rows.take(output_indices), weights[output_indices]
    rotations, tilts, prev_states, states = (
        values.take(output_indices, axis=1)
        for values in (rotations, tilts, prev_states, states)
    )
    correction = np.linalg.norm(multiply(prev_states, rotations) - tilts, axis=0)
    start_indices = _find_slice_starts(rows)
    end_indices = np.append(start_indices[1:], len(output_indices)) - 1
    is_unstable = np.logical_or.reduceat(
        correction > UNSTABLE_CORRECTION, start_indices
    ).tolist()
    boundaries = zip(
        prev_states[:, start_indices].T.tolist(),
        states[:, end_indices].T.tolist(),
        *summarise_segments(rotations, weights, start_indices),
        is_unstable,
    )
    boundary_indices = np.full(len(output_indices), -1)
    boundary_indices[end_indices] = np.arange(len(end_indices))
    boundary_column = pa.array(list(boundaries), _BOUNDARY_TYPE).take(
        pa.array(boundary_indices, mask=boundary_indices < 0)
    )
    result_columns = [
        *states,
        pa.array(correction, mask=np.isnan(correction)),
        boundary_column,
    ]
    return pa.table(
        [*rows.columns, *result_columns], names=[*rows.column_names, *_RESULT_TYPES]
    )


def _get_slice_boundaries(states: DataFrame, *extra_columns: str) -> DataFrame:
    return states.where("_seam IS NOT NULL").select(
        *_SLICE_KEYS, "_seam.*", *extra_columns
    )


def _find_slices_to_restart(boundaries: DataFrame, tolerance: float) -> DataFrame:
    """Return slices with a boundary mismatch and their corrected start states. One replay usually fixes them all."""
    is_first = "row_number() OVER (PARTITION BY run_id, gyro_weight ORDER BY _slice) = 1 AS is_first"
    sorted_df = boundaries.selectExpr("*", is_first).sortWithinPartitions(*_SLICE_KEYS)
    return sorted_df.mapInArrow(
        partial(_iter_restart_states, tolerance=tolerance), _RESTART_SCHEMA
    )


def _iter_restart_states(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    rows, summaries = tee(row for batch in batches for row in batch.to_pylist())
    for row, start in zip(
        rows,
        better_starts(
            SegmentSummary._make(map(summary.get, SegmentSummary._fields))
            for summary in summaries
        ),
    ):
        if math.dist(start, row["start"]) > tolerance:
            yield pa.RecordBatch.from_pylist(
                [{**{key: row[key] for key in _SLICE_KEYS}, "_start": start}]
            )
