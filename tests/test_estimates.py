"""Tests that compare fitted models and approximate aggregates with reference calculations."""

import math
from datetime import datetime

import numpy as np
import pytest

from drivetrace.operators import models
from drivetrace.operators.can import summarise_identifiers
from drivetrace.plans import can_sql, health_sql
from drivetrace.plans.can import can_id_inventory_approx
from drivetrace.plans.driving import driving_state_clusters, motion_anomaly_scores
from drivetrace.plans.health import latency_percentiles_approx
from drivetrace.plans.shared_sql import LATEST_UPLOADS_CTE
from drivetrace.plans.shared_sql import SECOND as SECOND_SQL
from drivetrace.sources.tables import read_table
from tests.support import (
    SECOND,
    assert_tables_equal,
    run_sql,
    table,
    to_sorted_tuples,
    write_tables,
)


def build_all_finite_predicate(expressions) -> str:
    return " AND ".join(f"isfinite({expr})" for expr in expressions)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, awkward, tmp_path):
    feature_cols = models.MOTION_FEATURES
    sql = f"WITH {LATEST_UPLOADS_CTE} SELECT run_id, timestamp_ns, {', '.join(feature_cols)} FROM latest WHERE {build_all_finite_predicate(feature_cols)}"
    rows = to_sorted_tuples(run_sql(sql, awkward))
    deviations = np.array([row[2:] for row in rows])
    deviations -= deviations.mean(axis=0)
    inverse_covariance = np.linalg.inv(
        np.cov(deviations.T, bias=True) + 1e-6 * np.eye(6)
    )
    expected = np.einsum("ij,jk,ik->i", deviations, inverse_covariance, deviations)

    scored_df = motion_anomaly_scores(spark, awkward, str(tmp_path))
    assert to_sorted_tuples(scored_df) == [
        (*row[:2], pytest.approx(score), score > 22.46)
        for row, score in zip(rows, expected)
    ]
    saved_model = models.MotionModel.from_frame(
        spark.read.parquet(str(tmp_path / "motion_model"))
    )
    assert_tables_equal(
        saved_model.score(
            models.extract_motion_features(read_table(spark, awkward, "fused_exports"))
        ),
        scored_df,
    )


def test_driving_state_clusters_converge_with_no_more_inertia_than_speed_quartiles(
    spark, awkward, tmp_path
):
    labelled_df = driving_state_clusters(spark, awkward, str(tmp_path))
    avg_exprs = ", ".join(
        f"avg({expr}) AS {name}" for name, expr in models.STATE_FEATURES.items()
    )
    sql = f"""WITH {LATEST_UPLOADS_CTE} SELECT run_id, {SECOND_SQL} AS second_no, {avg_exprs} FROM latest
        WHERE {build_all_finite_predicate(models.STATE_FEATURES.values())} GROUP BY ALL"""
    assert_tables_equal(labelled_df.drop("state_no"), run_sql(sql, awkward))

    rows = sorted(
        labelled_df.collect(),
        key=lambda row: (row.avg_speed_mps, row.run_id, row.second_no),
    )
    features, states = np.array([row[2:6] for row in rows]), np.array(
        [row.state_no for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((features - features[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
                for cluster in range(4)
            ]
        )

    speed_quartiles = 4 * np.arange(len(rows)) // len(rows)
    assert np.mean(compute_squared_distances(states).argmin(axis=0) == states) >= 0.99
    assert (
        states.choose(compute_squared_distances(states)).sum()
        <= speed_quartiles.choose(compute_squared_distances(speed_quartiles)).sum()
    )
    saved_model = models.DrivingStateModel.from_frame(
        spark.read.parquet(str(tmp_path / "driving_states"))
    )
    assert_tables_equal(saved_model.label(labelled_df.drop("state_no")), labelled_df)


@pytest.mark.parametrize("seconds", [0, 1, 6])
def test_models_handle_empty_and_constant_input(spark, tmp_path, side_by_side, seconds):
    def check(seconds):
        features = dict.fromkeys([*models.MOTION_FEATURES, "speed_mps", "rpm"], 0.1)
        rows = [
            {
                "timestamp_ns": n * SECOND,
                "uploaded_at": datetime(2025, 1, 1),
                **features,
            }
            for n in range(seconds)
        ]
        data_dir = write_tables(tmp_path / str(seconds), fused_exports=rows)
        assert [
            row.state_no for row in driving_state_clusters(spark, data_dir).collect()
        ] == [0] * seconds
        assert [
            row.score for row in motion_anomaly_scores(spark, data_dir).collect()
        ] == pytest.approx([0] * seconds)

    side_by_side(check)


def test_approximate_latency_percentiles_are_within_rank_error(spark, awkward):
    groups = run_sql(health_sql.LATENCIES_BY_BOARD, awkward).to_pylist()
    latencies_by_key = {
        (group["board"], group["stage"]): group["sorted_us"] for group in groups
    }
    rows = latency_percentiles_approx(spark, awkward).collect()
    assert sorted(row[:2] for row in rows) == sorted(latencies_by_key)
    for row in rows:
        latencies = latencies_by_key[row[:2]]
        assert (row.event_count, row.min_us, row.max_us) == (
            len(latencies),
            latencies[0],
            latencies[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.95, row.p95_us),
            (0.99, row.p99_us),
        ):
            min_rank = math.floor((quantile - 0.001) * len(latencies))
            max_rank = math.ceil((quantile + 0.001) * len(latencies))
            assert (
                latencies[max(min_rank - 1, 0)]
                <= estimate
                <= latencies[min(max_rank, len(latencies) - 1)]
            )


def test_can_id_inventory_approximates_exact_counts(spark, awkward):
    exact_rows = to_sorted_tuples(run_sql(can_sql.CAN_ID_INVENTORY, awkward))
    for actual, expected in zip(
        to_sorted_tuples(can_id_inventory_approx(spark, awkward)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_can_id_inventory_is_accurate_at_high_cardinality(spark):
    frames_df = spark.range(300_000).selectExpr(
        "id % 50000 AS run_id", "7L AS can_id", "binary(string(id)) AS data"
    )
    row = summarise_identifiers(frames_df, table(spark, "can_whitelist", [])).first()
    assert (row.approx_runs, row.approx_payloads) == pytest.approx(
        (50_000, 300_000), rel=0.03
    )
