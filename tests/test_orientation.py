"""Tests that the parallel orientation filter matches a sequential pass, even when initial-state errors do not decay."""

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivetrace.functions.quaternion import ROTATION_COLUMNS
from drivetrace.operators import lanes, orientation
from drivetrace.operators.imu import TILT_COLUMNS, compute_tick_steps
from drivetrace.operators.lanes import better_starts
from drivetrace.operators.orientation import (
    APPROX_TOLERANCE,
    EXACT_TOLERANCE,
    integrate_gyro,
    estimate_orientation,
)
from drivetrace.plans import imu_sql
from drivetrace.plans.imu import orientation_filter_approx
from drivetrace.sources.workspace import checkpoint
from tests.support import MS, G, run_sql, sample, table, to_sorted_tuples

INVERTED_GRAVITY_ACCEL = (0.0, 0.0, -G)


def _generate_imu_samples(num_samples: int, seed: int) -> list[tuple]:
    noise = np.random.default_rng(seed).normal(size=(num_samples, 6)).astype(np.float32)
    return [
        ((ax, ay, float(np.float32(G + az))), (gx, gy, 8 * gz))
        for ax, ay, az, gx, gy, gz in noise.tolist()
    ]


# One (accel, gyro) sample per tick, except in the last run, where a stalled clock repeats timestamps.
RUNS = {
    1: _generate_imu_samples(5000, seed=1),
    2: [
        *_generate_imu_samples(300, seed=2),
        *[
            (INVERTED_GRAVITY_ACCEL, gyro)
            for _, gyro in _generate_imu_samples(4500, seed=3)
        ],
        *_generate_imu_samples(900, seed=4),
    ],
    # A full rotation leaves the state antipodal to the tilt quaternion, so blending amplifies errors instead of damping them.
    3: [
        *[(INVERTED_GRAVITY_ACCEL, (0.0, 0.0, 6.25))] * 1000,
        *[((0.0, 0.0, 9.75), (0.0, 0.0, 0.0))] * 3500,
    ],
    4: _generate_imu_samples(1500, seed=5),
}


def get_tick(run_id: int, index: int) -> int:
    return index // 700 if run_id == 4 else index


def reference_orientations(gyro_weight: float) -> np.ndarray:
    """Compute the orientation after each tick sequentially, using the matrix form of the quaternion product."""
    states = []
    for run_id, run_samples in RUNS.items():
        q = np.array([1.0, 0, 0, 0])
        for _, tick_samples in groupby(
            enumerate(run_samples), key=lambda item: get_tick(run_id, item[0])
        ):
            accels, gyros = (
                np.array([reading for _, reading in tick_samples], dtype=np.float32)
                .astype(float)
                .swapaxes(0, 1)
            )
            for x, y, z in gyros / 2000:
                q = (
                    np.array(
                        [[1, -x, -y, -z], [x, 1, z, -y], [y, -z, 1, x], [z, y, -x, 1]]
                    )
                    @ q
                )
                q /= np.linalg.norm(q)
            mean_accel = (accels.sum(axis=0) + [0, 0, G]) / len(accels)
            if np.linalg.norm(mean_accel) > 0.5:
                up = mean_accel / np.linalg.norm(mean_accel)
                half_pitch = math.asin(-up[0]) / 2
                half_roll = math.atan2(up[1], math.sqrt(1 - up[0] ** 2)) / 2
                tilt = np.outer(
                    [math.cos(half_pitch), math.sin(half_pitch)],
                    [math.cos(half_roll), math.sin(half_roll)],
                ).ravel()
                q = gyro_weight * q + (1 - gyro_weight) * tilt * [1, 1, 1, -1]
                q /= np.linalg.norm(q)
            states.append(q)
    return np.array(states)


def extract_quaternions(orientations) -> np.ndarray:
    return np.array(
        [
            row[2:]
            for row in to_sorted_tuples(
                orientations.select(["run_id", "tick", "qw", "qx", "qy", "qz"])
            )
        ]
    )


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        sample(get_tick(run_id, index) * 10 * MS, accel, gyro, run_id=run_id)
        for run_id, run_samples in RUNS.items()
        for index, (accel, gyro) in enumerate(run_samples)
    ]
    return table(spark, "imu_samples", rows)


@pytest.mark.parametrize(
    ("weight", "slice_ticks", "tolerance", "error"),
    [
        (0.98, 30_000, EXACT_TOLERANCE, 1e-10),
        (0.98, 2000, EXACT_TOLERANCE, 1e-10),
        (0.98, 300, EXACT_TOLERANCE, 1e-10),
        (0.98, 1100, 1e-7, 1e-6),
        (0.98, 1100, APPROX_TOLERANCE, 1e-4),
        (0.98, 30_000, APPROX_TOLERANCE, 1e-4),
        (0.995, 1000, EXACT_TOLERANCE, 1e-10),
        (1.0, 700, EXACT_TOLERANCE, 1e-10),
        (0.0, 700, EXACT_TOLERANCE, 1e-10),
    ],
)
def test_parallel_filter_matches_sequential_reference(
    samples, side_by_side, weight, slice_ticks, tolerance, error
):
    def check(weight, slice_ticks, tolerance, error):
        actual = extract_quaternions(
            estimate_orientation(
                compute_tick_steps(samples), [weight], tolerance, slice_ticks
            )
        )
        np.testing.assert_allclose(
            actual, reference_orientations(weight), rtol=0, atol=error
        )

    side_by_side(check)


def test_filter_matches_reference_with_multiple_batches_per_task(samples, monkeypatch):
    monkeypatch.setattr(orientation, "BATCH_TICKS", 600)
    actual = extract_quaternions(
        estimate_orientation(compute_tick_steps(samples), [0.9], slice_ticks=1000)
    )
    np.testing.assert_allclose(actual, reference_orientations(0.9), rtol=0, atol=1e-10)


def test_dropout_recheckpoints_only_the_affected_bucket(spark, monkeypatch):
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        df = checkpoint(df)
        if "qw" in df.columns:
            checkpoint_row_counts.append(df.count())
        return df

    monkeypatch.setattr(orientation, "checkpoint", checkpoint_spy)
    constant_cols = dict(
        zip(
            [*ROTATION_COLUMNS, *TILT_COLUMNS],
            map(F.lit, (1.0, 0.0, 0.0, 0.0, 0.8, 0.6, 0.0, 0.0)),
        )
    )
    ticks_df = (
        spark.range(20 * 3000)
        .selectExpr("id div 3000 AS run_id", "id % 3000 AS tick")
        .withColumns(constant_cols)
    )
    orientations_df = estimate_orientation(
        ticks_df.where("run_id != 7 OR tick NOT BETWEEN 400 AND 999"),
        [0.9],
        slice_ticks=1000,
    )
    assert checkpoint_row_counts == [20 * 3000 - 600, 1000]
    assert (
        orientations_df.where("tick >= 1000 AND abs(qx - 0.6) < 1e-10").count()
        == 20 * 2000
    )


def test_each_short_sequence_starts_from_identity():
    start_indices = np.arange(0, 3000, 2)
    quarter_turn = np.tile([[0.5**0.5], [0], [0], [0.5**0.5]], 3000)
    states = lanes.run_orientation_filter(
        quarter_turn, np.ones(3000), np.zeros((4, 3000)), start_indices, EXACT_TOLERANCE
    )
    np.testing.assert_allclose(states[3], [0.5**0.5, 1] * 1500)


def test_looser_tolerance_converges_in_fewer_iterations(monkeypatch):
    def count_iterations(tolerance: float) -> int:
        calls = []
        monkeypatch.setattr(
            lanes,
            "better_starts",
            lambda boundaries: calls.append(1) or better_starts(boundaries),
        )
        noise = np.random.default_rng(0).normal(size=(2, 4, 20_000)) * [
            [[0.003]],
            [[0.1]],
        ] + [[1], [0], [0], [0]]
        rotations, tilts = noise / np.linalg.norm(noise, axis=1, keepdims=True)
        lanes.run_orientation_filter(
            rotations, np.full(20_000, 0.98), 0.02 * tilts, np.array([0]), tolerance
        )
        return len(calls)

    assert count_iterations(APPROX_TOLERANCE) < count_iterations(EXACT_TOLERANCE)


def test_gyro_integration_composes_across_buckets(samples):
    np.testing.assert_allclose(
        extract_quaternions(integrate_gyro(samples, slice_ticks=64)),
        reference_orientations(1.0),
        rtol=0,
        atol=1e-11,
    )


def test_approximate_filter_stays_within_error_bound(spark, awkward):
    expected = extract_quaternions(run_sql(imu_sql.ORIENTATION_FILTER, awkward))
    np.testing.assert_allclose(
        extract_quaternions(orientation_filter_approx(spark, awkward)),
        expected,
        rtol=0,
        atol=1e-4,
    )
