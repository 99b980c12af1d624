"""Vectorised NumPy evaluation of the orientation filter's recurrence within a task.

Tick sequences are split into short segments (lanes) that are evaluated in lockstep, each from an estimated start state.
Lanes whose start does not match the previous lane's end are rerun from a corrected start until all have converged.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from drivetrace.functions.quaternion import (
    IDENTITY_QUATERNION,
    MIN_NORM,
    multiply,
    segment_products,
    unit,
)

LANE_TICKS = 512

# Maximum sequences per batch. Bounds memory, since even the shortest sequence allocates a whole lane.
MAX_SEQUENCES = 512

_IDENTITY_STATE = np.reshape(IDENTITY_QUATERNION, (4, 1))


class SegmentSummary(NamedTuple):
    """The result of running the filter over one segment of ticks.

    Attributes:
        is_first: Whether the segment begins a sequence, so its true start state is the identity quaternion.
        turn: Net rotation over the segment from the gyroscope alone.
        memory: Fraction of the start-state error that remains at the end of the segment.
    """

    is_first: bool
    start: Sequence[float]
    end: Sequence[float]
    turn: Sequence[float]
    memory: float


def better_starts(segments: Iterable[SegmentSummary]) -> Iterator[Sequence[float]]:
    """Yield corrected start states for consecutive segments, predicting how each correction shifts the end state.

    This is the correction step of the Parareal method (Lions, Maday and Turinici, 2001). Each pass fixes the first
    incorrect start of a sequence, which guarantees progress. The prediction is exact both for segments that never
    blend and for those whose end state is independent of their start.
    """
    for is_first, start, end, rotation, decay_factor in segments:
        if is_first:
            state = IDENTITY_QUATERNION
        yield state
        correction = multiply(
            [
                decay_factor * (corrected - assumed)
                for corrected, assumed in zip(state, start)
            ],
            rotation,
        )
        state = unit(*map(math.fsum, zip(end, correction)))


def summarise_segments(
    rotations: np.ndarray, gyro_weights: np.ndarray, offsets: np.ndarray
) -> tuple[list, list]:
    """Return the net rotation (`turn`) and error decay factor (`memory`) of the segments starting at `offsets`."""
    return (
        segment_products(rotations, offsets).T.tolist(),
        np.multiply.reduceat(gyro_weights, offsets).tolist(),
    )


def run_orientation_filter(
    rotations: np.ndarray,
    gyro_weights: np.ndarray,
    corrections: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the state after each of n ticks, for sequences that start from the identity quaternion at `offsets`.

    Each tick updates the state q to unit(gyro_weight * q * rotation + correction). Quaternions are 4 x n arrays.
    """
    offset_batches = np.split(
        offsets, range(MAX_SEQUENCES, len(offsets), MAX_SEQUENCES)
    )
    batch_slices = map(
        slice, offsets[::MAX_SEQUENCES], [*offsets[MAX_SEQUENCES::MAX_SEQUENCES], None]
    )
    return np.hstack(
        [
            _filter_lanes(
                rotations[:, batch],
                gyro_weights[batch],
                corrections[:, batch],
                batch_offsets - batch.start,
                tolerance,
            )
            for batch_offsets, batch in zip(offset_batches, batch_slices)
        ]
    )


def _filter_lanes(
    rotations: np.ndarray,
    gyro_weights: np.ndarray,
    corrections: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    steps = (
        np.arange(len(gyro_weights))
        - np.repeat(offsets, np.diff(offsets, append=len(gyro_weights)))
    ) % LANE_TICKS
    lane_ids = np.cumsum(steps == 0) - 1
    lane_offsets = np.flatnonzero(steps == 0)
    # Pad short lanes with no-op steps.
    inputs = np.zeros((steps.max() + 1, 8, len(lane_offsets)))
    inputs[:, 0] = 1
    inputs[steps, :, lane_ids] = np.vstack((rotations * gyro_weights, corrections)).T
    trajectory = np.empty((len(inputs), 4, len(lane_offsets)))

    is_first = np.isin(lane_offsets, offsets).tolist()
    summaries = summarise_segments(rotations, gyro_weights, lane_offsets)
    start_states = np.tile(_IDENTITY_STATE, len(lane_offsets))
    unconverged = np.arange(len(lane_offsets))
    while len(unconverged):
        state = start_states[:, unconverged]
        for step, step_inputs in enumerate(inputs):
            step_inputs = step_inputs.take(unconverged, axis=1)
            state = _normalise_states(
                multiply(state, step_inputs[:4]) + step_inputs[4:]
            )
            trajectory[step][:, unconverged] = state
        segments = map(
            SegmentSummary,
            is_first,
            start_states.T.tolist(),
            trajectory[-1].T.tolist(),
            *summaries
        )
        corrected_starts = np.array(list(better_starts(segments))).T
        unconverged = np.flatnonzero(
            np.linalg.norm(corrected_starts - start_states, axis=0) > tolerance
        )
        start_states[:, unconverged] = corrected_starts[:, unconverged]
    return trajectory[steps, :, lane_ids].T


def _normalise_states(states: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->j", states, states))
    if norms.min() >= MIN_NORM:
        return states / norms
    return np.where(
        norms >= MIN_NORM, states / np.maximum(norms, MIN_NORM), _IDENTITY_STATE
    )
