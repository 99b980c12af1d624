"""Models trained on fleet-wide fused data. Training uses distributed aggregations and collects only the parameters."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.functions.clock import SECOND_NS, period_index
from drivetrace.functions.numeric import is_finite
from drivetrace.operators.repeats import get_latest_uploads
from drivetrace.operators.timeline import SUM, Timeline, running
from drivetrace.sources.schemas import LIN_ACCEL_COLUMNS, OMEGA_COLUMNS
from drivetrace.sources.workspace import checkpoint

MOTION_FEATURES = (*OMEGA_COLUMNS, *LIN_ACCEL_COLUMNS)

# Regularisation added to each variance to keep the covariance matrix invertible when a feature is constant.
RIDGE = 1e-6

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

STATE_FEATURES = {
    "avg_speed_mps": "speed_mps",
    "avg_rpm": "rpm",
    "avg_lin_accel_x": "lin_accel_x",
    "avg_abs_omega_z": "abs(omega_z)",
}

Vector = list[float]
Matrix = list[Vector]
_ARROW_TYPES = {
    Vector: pa.list_(pa.float64()),
    Matrix: pa.list_(pa.list_(pa.float64())),
}


@dataclass(frozen=True)
class _ModelParameters:
    """Base class for vector and matrix parameters serialised as a single-row DataFrame."""

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in fields(self)]
        )
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)], schema))

    @classmethod
    def from_frame(cls, params_df: DataFrame) -> Self:
        return cls(**params_df.first().asDict())


def extract_motion_features(exports: DataFrame) -> DataFrame:
    """Return the latest upload of each row, keeping only rows with finite angular velocities and accelerations."""
    return get_latest_uploads(exports, MOTION_FEATURES).where(
        is_finite(*MOTION_FEATURES)
    )


@dataclass(frozen=True)
class MotionModel(_ModelParameters):
    """Multivariate Gaussian model of normal motion, defined by a mean vector and a whitening matrix."""

    mean: Vector
    whitening: Matrix

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on the output of `extract_motion_features`, using two passes to avoid catastrophic cancellation."""
        mean = list(
            features.selectExpr(
                *[f"coalesce(avg({name}), 0)" for name in MOTION_FEATURES]
            ).first()
        )
        deviations = _deviation_exprs(MOTION_FEATURES, mean)
        lower_indices = np.tril_indices(len(mean))
        covariance = np.zeros((len(mean), len(mean)))
        covariance[lower_indices] = features.selectExpr(
            *[
                f"coalesce(avg({deviations[i]} * {deviations[j]}), 0)"
                for i, j in zip(*lower_indices)
            ]
        ).first()
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        return cls(
            mean, (eigenvectors / np.sqrt(eigenvalues.clip(min=0) + RIDGE)).T.tolist()
        )

    def score(
        self, features: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Score each row by squared Mahalanobis distance and flag scores above `threshold` as anomalies."""
        deviations = _deviation_exprs(MOTION_FEATURES, self.mean)
        whitened = [
            " + ".join(f"{weight}D * {term}" for weight, term in zip(axis, deviations))
            for axis in self.whitening
        ]
        return features.selectExpr(
            "run_id", "timestamp_ns", f"{_sum_of_squares_sql(whitened)} AS score"
        ).selectExpr("*", f"score > {threshold}D AS is_anomaly")


def aggregate_features_per_second(exports: DataFrame) -> DataFrame:
    """Average the `STATE_FEATURES` per run and second, using only rows where all four are finite."""
    input_columns = ["speed_mps", "rpm", "lin_accel_x", "omega_z"]
    return (
        get_latest_uploads(exports, input_columns)
        .where(is_finite(*input_columns))
        .groupBy("run_id", period_index(SECOND_NS).alias("second_no"))
        .agg(
            *[F.expr(f"avg({expr}) AS {name}") for name, expr in STATE_FEATURES.items()]
        )
    )


@dataclass(frozen=True)
class DrivingStateModel(_ModelParameters):
    """K-means model of driving states. Cluster centres use features standardised as (value - mean) * scale."""

    mean: Vector
    scale: Vector
    centres: Matrix

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        num_states: int = 4,
        max_reassigned_fraction: float = 0.01,
    ) -> Self:
        """Run k-means on per-second features until at most `max_reassigned_fraction` of rows would change cluster.

        Centres are initialised from equal-frequency speed bands. This needs no random seed, tends to number
        the states from slow to fast, and guarantees a fit at least as good as grouping by speed alone.
        """
        mean_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in STATE_FEATURES)
        scale_sql = ", ".join(
            f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0)"
            for name in STATE_FEATURES
        )
        row_count, *scaling = features.selectExpr(
            "count(*)", f"array({mean_sql})", f"array({scale_sql})"
        ).first()
        model = cls(*scaling, centres=[])
        band_means = (
            _assign_speed_bands(features, num_states, row_count)
            .groupBy("band")
            .avg(*STATE_FEATURES)
            .collect()
        )
        centres = (
            np.array([band[1:] for band in sorted(band_means)] or [model.mean])
            - model.mean
        ) * model.scale
        updated_centres, _ = model._step(features, centres, centres)
        while True:
            next_centres, reassigned_count = model._step(
                features, updated_centres, centres
            )
            if reassigned_count <= max_reassigned_fraction * row_count:
                return replace(model, centres=centres.tolist())
            centres = updated_centres
            updated_centres = next_centres

    def label(self, features: DataFrame) -> DataFrame:
        """Add `state_no`, the index of the nearest cluster centre."""
        scaled = [
            f"{term} * {scale}D"
            for term, scale in zip(
                _deviation_exprs(STATE_FEATURES, self.mean), self.scale
            )
        ]
        distances = ", ".join(
            _sum_of_squares_sql(_deviation_exprs(scaled, centre))
            for centre in self.centres
        )
        return features.selectExpr("*", f"array({distances}) AS distances").selectExpr(
            *features.columns,
            "int(array_position(distances, array_min(distances)) - 1) AS state_no",
        )

    def _step(
        self, features: DataFrame, centres: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the updated centres and the number of rows assigned differently by `centres` and `earlier`.

        Each task computes partial sums. In SQL, the new centres would trigger code generation on every iteration.
        """
        compute_stats = partial(
            _compute_cluster_stats,
            mean=self.mean,
            scale=self.scale,
            centres=centres,
            earlier=earlier,
        )
        partition_stats = (
            features.select(*STATE_FEATURES)
            .mapInArrow(compute_stats, "totals array<double>")
            .collect()
        )
        totals = np.reshape(
            partition_stats, (-1, len(centres), len(STATE_FEATURES) + 2)
        ).sum(axis=0)
        sizes = totals[:, :1]
        reassigned_counts = totals[:, 1]
        sums = totals[:, 2:]
        return np.where(sizes > 0, sums / sizes.clip(min=1), centres), int(
            reassigned_counts.sum()
        )


def _compute_cluster_stats(
    batches: Iterator[pa.RecordBatch],
    mean: Vector,
    scale: Vector,
    centres: np.ndarray,
    earlier: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per partition with each cluster's row count, reassigned row count and feature sums."""
    totals = np.zeros((len(centres), len(mean) + 2))
    for batch in batches:
        points = (np.column_stack(batch.columns) - mean) * scale
        labels, prev_labels = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            for centroids in (centres, earlier)
        )
        np.add.at(
            totals,
            labels,
            np.column_stack([np.ones(len(points)), labels != prev_labels, points]),
        )
    yield pa.record_batch({"totals": [totals.ravel()]})


def _assign_speed_bands(
    features: DataFrame, num_bands: int, row_count: int
) -> DataFrame:
    """Add an equal-frequency `band` by exact speed rank, using the partitions of a global sort as timeline slices."""
    sorted_df = features.orderBy("avg_speed_mps", "run_id", "second_no")
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*", "monotonically_increasing_id() AS place", "1L AS rank", "0 AS fleet"
        )
    )
    ranked_df = running(
        indexed_df, Timeline(("place",), 1 << 33, ("fleet",)), {"rank": SUM}
    )
    return ranked_df.selectExpr(
        "*", f"(rank - 1) * {num_bands} div {max(row_count, 1)} AS band"
    )


def _deviation_exprs(exprs: Iterable[str], offsets: Vector) -> list[str]:
    return [f"({expr} - {offset}D)" for expr, offset in zip(exprs, offsets)]


def _sum_of_squares_sql(terms: Sequence[str]) -> str:
    return " + ".join(f"({term}) * ({term})" for term in terms)
