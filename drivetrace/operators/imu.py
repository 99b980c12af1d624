"""Resample IMU data to ticks: means, rotation within each tick, tilt from gravity and gap filling."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import period_index
from drivetrace.functions.numeric import is_finite, norm
from drivetrace.functions.quaternion import (
    IDENTITY_QUATERNION,
    ORIENTATION_COLUMNS,
    ROTATION_COLUMNS,
    multiply,
    segment_products,
)
from drivetrace.operators.asof import TOLERANCE_NS
from drivetrace.operators.repeats import deduplicate_rows
from drivetrace.operators.timeline import (
    LATEST,
    SAMPLE_TIMELINE,
    TICK_TIMELINE,
    deduplicate_by_period,
    fill_missing_steps,
)
from drivetrace.settings import GRAVITY, ONBOARD_FUSION_SETTINGS, FusionSettings
from drivetrace.sources.schemas import (
    ACCEL_COLUMNS,
    GYRO_COLUMNS,
    MOTION_COLUMNS,
    OMEGA_COLUMNS,
)
from drivetrace.sources.workspace import checkpoint

# At or below this acceleration (m/s^2), the sensor is in free fall or has failed, so the gravity direction is unknown.
MIN_TILT_ACCEL = 0.5

TILT_COLUMNS = ("tilt_w", "tilt_x", "tilt_y", "tilt_z")

_TICK_KEYS = ("run_id", "tick")
_INTEGRATED_SCHEMA = ", ".join(
    [f"{name} bigint" for name in (*_TICK_KEYS, "sample_count")]
    + [f"{name} double" for name in (*MOTION_COLUMNS, *ROTATION_COLUMNS)]
)


def is_valid() -> Column:
    """Return a predicate that is true when all six accel and gyro values of a sample are finite."""
    return is_finite(*MOTION_COLUMNS)


def filter_valid_samples(
    imu: DataFrame, channels: tuple[str, ...] = MOTION_COLUMNS
) -> DataFrame:
    """Select the key, timestamp and `channels` of valid samples, without deduplicating."""
    return imu.where(is_valid()).select("run_id", "seq", "timestamp_ns", *channels)


def compute_tick_means(
    imu: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute mean angular velocity and linear acceleration for every tick from a run's first to last valid sample.

    `lin_accel_z` depends on `settings.seed_gravity`, while `plain_lin_accel_z` is always unbiased.
    Empty ticks are zero-filled.
    """
    sums = _sum_per_tick(imu, settings).selectExpr(
        "*", f"accel_z / sample_count - {GRAVITY}D AS plain_lin_accel_z"
    )
    means = _sums_to_means(sums, settings).select(
        *_TICK_KEYS, "sample_count", *motion_output_columns(), "plain_lin_accel_z"
    )
    return fill_missing_steps(checkpoint(means), TICK_TIMELINE).fillna(0)


def motion_output_columns() -> list[Column]:
    """Build the omega and lin_accel columns of a fused row from a tick's mean gyro and accel values."""
    return [
        *[
            F.expr(f"{gyro} AS {omega}")
            for gyro, omega in zip(GYRO_COLUMNS, OMEGA_COLUMNS)
        ],
        F.expr("accel_x AS lin_accel_x"),
        F.expr("accel_y AS lin_accel_y"),
        F.expr(f"accel_z - {GRAVITY}D AS lin_accel_z"),
    ]


def compute_tick_tilts(
    imu: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute pitch, roll and the tilt quaternion per non-empty tick, or nulls if the acceleration is too low."""
    return _with_tilt(
        _sums_to_means(_sum_per_tick(imu, settings), settings)
    ).selectExpr(
        *_TICK_KEYS,
        "accel_norm",
        "pitch_rad",
        "roll_rad",
        *[f"{tilt} AS {q}" for tilt, q in zip(TILT_COLUMNS, ORIENTATION_COLUMNS)],
    )


def compute_tick_steps(
    imu: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    sample_stats: DataFrame | None = None,
) -> DataFrame:
    """Compute the orientation filter inputs for each non-empty tick: means, `ROTATION_COLUMNS` and `TILT_COLUMNS`.

    A tick's rotation is independent of the orientation it is applied to, so per-sample work stays out of the
    sequential part of the filter. Pass precomputed `sample_stats` from `SAMPLE_TIMELINE.census` to avoid a scan.
    """
    samples = _assign_ticks(imu, settings)
    if SAMPLE_TIMELINE.is_overfull(imu, sample_stats):
        range_partitioned = deduplicate_rows(samples).repartitionByRange(
            "run_id", "timestamp_ns", "seq"
        )
        sums = _merge_partial_ticks(
            checkpoint(
                _integrate_partitions(range_partitioned, settings).withColumn(
                    "part", F.spark_partition_id()
                )
            )
        )
    else:
        sums = _integrate_partitions(samples.repartition("tick", "run_id"), settings)
    return _with_tilt(_sums_to_means(sums, settings)).select(
        *sums.columns, *TILT_COLUMNS
    )


def get_latest_sample_per_tick(
    imu: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    stale_after_ns: int = TOLERANCE_NS,
) -> DataFrame:
    """Forward-fill the latest valid sample to every tick of a run, with its age at the tick's end and a `stale` flag."""
    latest_sample = F.max(
        F.when(is_valid(), F.struct("timestamp_ns", "seq", *MOTION_COLUMNS))
    )
    ticks = imu.groupBy(period_index(settings.tick_ns).alias("tick"), "run_id").agg(
        latest_sample.alias("sample")
    )
    age_expr = f"(tick + 1) * {settings.tick_ns} - sample.timestamp_ns"
    return fill_missing_steps(
        checkpoint(ticks), TICK_TIMELINE, {"sample": LATEST}
    ).selectExpr(
        *_TICK_KEYS,
        "sample.seq AS imu_seq",
        f"{age_expr} AS age_ns",
        f"({age_expr} <= {stale_after_ns}) IS NOT TRUE AS stale",
        *[f"sample.{name}" for name in MOTION_COLUMNS],
    )


def _assign_ticks(imu: DataFrame, settings: FusionSettings) -> DataFrame:
    return filter_valid_samples(imu).withColumn("tick", period_index(settings.tick_ns))


def _sum_per_tick(imu: DataFrame, settings: FusionSettings) -> DataFrame:
    samples_by_tick = deduplicate_by_period(
        _assign_ticks(imu, settings).drop("timestamp_ns"), "tick", like=imu
    ).groupBy(*_TICK_KEYS)
    return samples_by_tick.agg(
        F.count("*").alias("sample_count"),
        *[F.expr(f"sum({name}) AS {name}") for name in MOTION_COLUMNS],
    )


def _integrate_partitions(samples: DataFrame, settings: FusionSettings) -> DataFrame:
    """Compute the sample count, sums and rotation per tick within each partition."""
    sorted_samples = samples.sortWithinPartitions(
        "tick", "run_id", "timestamp_ns", "seq"
    ).select(*_TICK_KEYS, "seq", *MOTION_COLUMNS)
    return sorted_samples.mapInArrow(
        partial(_integrate_ticks, half_step_s=0.5 / settings.imu_rate_hz),
        _INTEGRATED_SCHEMA,
    )


def _merge_partial_ticks(partial_aggregates: DataFrame) -> DataFrame:
    """Merge the partial aggregates of ticks too large for one task. Each task emits at most one row per tick."""
    rotation_product = F.aggregate(
        F.sort_array(F.collect_list(F.struct("part", *ROTATION_COLUMNS))),
        F.lit(list(IDENTITY_QUATERNION)).cast("array<double>"),
        lambda acc, rotation: F.array(
            *multiply(
                [acc[index] for index in range(4)],
                [rotation[c] for c in ROTATION_COLUMNS],
            )
        ),
    )
    sum_columns = ("sample_count", *MOTION_COLUMNS)
    return (
        partial_aggregates.groupBy(*_TICK_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            rotation_product.alias("turn"),
        )
        .selectExpr(
            *_TICK_KEYS,
            *sum_columns,
            *[
                f"turn[{index}] AS {name}"
                for index, name in enumerate(ROTATION_COLUMNS)
            ],
        )
    )


def _sums_to_means(sums: DataFrame, settings: FusionSettings) -> DataFrame:
    initial_sums = {"accel_z": GRAVITY} if settings.seed_gravity else {}
    return sums.withColumns(
        {
            name: F.expr(f"({initial_sums.get(name, 0)}D + {name}) / sample_count")
            for name in MOTION_COLUMNS
        }
    )


def _with_tilt(means: DataFrame) -> DataFrame:
    """Add the zero-yaw orientation that aligns gravity with the mean acceleration."""
    return (
        means.withColumn("accel_norm", norm(*ACCEL_COLUMNS))
        .selectExpr(
            "*",
            f"IF(accel_norm > {MIN_TILT_ACCEL}D, greatest(-1D, least(1D, accel_x / accel_norm)), NULL) AS up_x",
            f"IF(accel_norm > {MIN_TILT_ACCEL}D, accel_y / accel_norm, NULL) AS up_y",
        )
        .selectExpr(
            "*",
            "asin(-up_x) AS pitch_rad",
            "atan2(up_y, sqrt(1 - up_x * up_x)) AS roll_rad",
        )
        .selectExpr(
            "*",
            "cos(pitch_rad / 2) * cos(roll_rad / 2) AS tilt_w",
            "cos(pitch_rad / 2) * sin(roll_rad / 2) AS tilt_x",
            "sin(pitch_rad / 2) * cos(roll_rad / 2) AS tilt_y",
            "-sin(pitch_rad / 2) * sin(roll_rad / 2) AS tilt_z",
        )
    )


def _integrate_ticks(
    batches: Iterator[pa.RecordBatch], half_step_s: float
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted samples and compute each tick's count, sums and ordered product of gyroscope rotations.

    A batch's last tick may continue in the next batch, so its partial aggregate is carried over in place of its
    last sample.
    """

    def to_record_batch(
        keys: np.ndarray, sums: np.ndarray, rotations: np.ndarray
    ) -> pa.RecordBatch:
        columns = [*keys[:-1], sums[0].astype(np.int64), *sums[1:], *rotations]
        return pa.record_batch(
            columns,
            names=[*_TICK_KEYS, "sample_count", *MOTION_COLUMNS, *ROTATION_COLUMNS],
        )

    pending_tick = None
    for batch in batches:
        ones = np.ones(batch.num_rows)
        keys = np.stack([batch[name].to_numpy() for name in (*_TICK_KEYS, "seq")])
        sums = np.stack([ones, *(batch[name].to_numpy() for name in MOTION_COLUMNS)])
        rotations = np.vstack([ones, half_step_s * sums[-len(GYRO_COLUMNS) :]])
        if pending_tick:
            keys, sums, rotations = (
                np.hstack(pair) for pair in zip(pending_tick, (keys, sums, rotations))
            )
        distinct_indices = _find_key_boundaries(keys)
        keys, sums, rotations = (
            array.take(distinct_indices, axis=1) for array in (keys, sums, rotations)
        )

        start_indices = _find_key_boundaries(keys[:-1])
        last_indices = np.roll(start_indices, -1) - 1
        tick_aggregates = (
            keys[:, last_indices],
            np.add.reduceat(sums, start_indices, axis=1),
            segment_products(rotations, start_indices),
        )
        yield to_record_batch(*(array[:, :-1] for array in tick_aggregates))
        pending_tick = [array[:, -1:] for array in tick_aggregates]
    if pending_tick:
        yield to_record_batch(*pending_tick)


def _find_key_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal keys."""
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
