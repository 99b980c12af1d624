"""Tests for path simplification, obstacle detection and point sampling."""

import math
from datetime import datetime

import numpy as np
import pytest

from drivetrace.operators.clouds import find_obstacles, sample_points
from drivetrace.operators.track import simplify_tracks
from tests.support import SECOND, point, table, to_sorted_tuples

_random_walk = np.random.default_rng(2).normal(0.02, 0.03, (900, 2)).cumsum(axis=0)
PATHS = {
    1: [complex(x, y) for x, y in _random_walk],
    # Drifting laps, so each recursive split separates only one lap.
    2: [
        complex(math.cos(step / 4) + step / 400, math.sin(step / 4))
        for step in range(700)
    ],
    # Round trip with a stop at the turnaround: the endpoints coincide and many points tie for maximum distance.
    3: [complex(min(step, 100, 400 - step), 0) for step in range(401)],
    4: [complex(step, 2 * step) for step in range(500)],
    5: [3 + 4j],
    6: [0j, 0j],
    7: [complex(step, step % 2) for step in range(160)],
}


def reference_simplify_path(path: list[complex], first: int, last: int) -> set[int]:
    def distance_to_segment(index: int) -> float:
        offset = path[index] - path[first]
        chord = path[last] - path[first]
        fraction = (
            min(
                1,
                max(
                    0,
                    (offset * chord.conjugate()).real
                    / (chord * chord.conjugate()).real,
                ),
            )
            if chord
            else 0
        )
        residual = offset - fraction * chord
        return math.sqrt(residual.real**2 + residual.imag**2)

    farthest = max(range(first, last + 1), key=distance_to_segment)
    if distance_to_segment(farthest) <= 0.05:
        return {first, last}
    return reference_simplify_path(path, first, farthest) | reference_simplify_path(
        path, farthest, last
    )


@pytest.mark.parametrize("task_rows", [10_000, 450, 150])
def test_simplified_tracks_match_recursive_douglas_peucker(
    spark, side_by_side, task_rows
):
    def make_export_row(
        run_id: int, index: int, upload_day: int, position: complex
    ) -> dict:
        timestamps = {
            "timestamp_ns": index * 7 * SECOND,
            "uploaded_at": datetime(2025, 1, upload_day),
        }
        return {
            "run_id": run_id,
            **timestamps,
            "pos_x": position.real,
            "pos_y": position.imag,
        }

    rows = [
        make_export_row(run_id, index, 2, position)
        for run_id, path in PATHS.items()
        for index, position in enumerate(path)
    ]
    superseded_or_invalid = [
        make_export_row(1, 5, 1, 99j),
        make_export_row(1, -1, 1, 99j),
        make_export_row(1, -1, 2, complex(math.nan, 0)),
    ]
    exports_df = table(spark, "fused_exports", rows + rows[::9] + superseded_or_invalid)
    expected = [
        (run_id, index * 7 * SECOND, vertex_no, path[index].real, path[index].imag)
        for run_id, path in PATHS.items()
        for vertex_no, index in enumerate(
            sorted(reference_simplify_path(path, 0, len(path) - 1))
        )
    ]

    def check(task_rows):
        assert (
            to_sorted_tuples(simplify_tracks(exports_df, task_rows=task_rows))
            == expected
        )

    side_by_side(check)


def test_long_chain_of_connected_cells_forms_one_obstacle(spark):
    wall_cells = [(x, y) for y in range(0, 120, 2) for x in range(-30, 30)]
    wall_cells += [(30 if y % 4 == 1 else -31, y) for y in range(1, 118, 2)]
    points = [point(0, x / 2, y / 2, 1.0) for x, y in [*wall_cells, (1999, -1999)]]
    obstacles_df = find_obstacles(table(spark, "lidar_points", points)).select(
        "cell_x", "cell_y", "cell_count"
    )
    assert to_sorted_tuples(obstacles_df) == [
        (-31, 3, len(wall_cells)),
        (1999, -1999, 1),
    ]


def test_point_sample_is_fixed_size_uniform_and_deterministic(spark):
    run_sizes = {1: 20_000, 2: 40}
    valid_points = [
        point(seq, x=seq + 1.0, run_id=run_id, seq=seq)
        for run_id, size in run_sizes.items()
        for seq in range(size)
    ]
    invalid_points = [
        point(0, x=x, seq=-1 - index)
        for index, x in enumerate([0.0, None, math.nan, math.inf] * 50)
    ]
    sampled_rows = to_sorted_tuples(
        sample_points(table(spark, "lidar_points", valid_points + invalid_points))
    )
    assert sampled_rows == to_sorted_tuples(
        sample_points(
            table(spark, "lidar_points", valid_points[:3000] * 2 + valid_points[::-1])
        )
    )

    large_run, small_run = (
        [row for row in sampled_rows if row[0] == run_id] for run_id in (1, 2)
    )
    assert len({row[1] for row in large_run}) == len(large_run) == 1000 and {
        row[-1] for row in large_run
    } == {20.0}
    assert len(small_run) == 40 and {row[-1] for row in small_run} == {1.0}
    assert all(x == seq + 1 for _, seq, _, x, *_ in sampled_rows)
    assert (
        max(abs(row[1] / 20_000 - rank / 1000) for rank, row in enumerate(large_run))
        < 0.06
    )
