"""Time-sliced operators match a sequential pass over each run, regardless of slice boundaries."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest

from drivetrace.operators.percentiles import compute_distribution
from drivetrace.operators.repeats import count_distinct_rows
from drivetrace.operators.timeline import (
    LATEST,
    MAX,
    SUM,
    EpisodeMergeRule,
    Timeline,
    fill_missing_steps,
    running,
    with_previous,
)
from tests.support import create_integer_df, to_sorted_tuples

AGGREGATIONS = {"total": SUM, "peak": MAX, "held": LATEST}

_random = random.Random(3)
RUNS = {
    run_id: {
        step: _random.choice([None, None, 1, -4, 9])
        for step in sorted(_random.sample(range(-60, 90), size))
    }
    for run_id, size in enumerate([1, 2, 9, 70, 150])
}


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (run_id, step, value)
        for run_id, steps in RUNS.items()
        for step, value in steps.items()
    ]
    return create_integer_df(spark, records, "run_id step value").selectExpr(
        "*", *[f"value AS {name}" for name in AGGREGATIONS]
    )


@pytest.fixture(params=[1, 7, 1000])
def line(request):
    return Timeline(("step",), request.param)


def folded(steps: dict, max_step: int) -> tuple:
    values = [
        value for step, value in steps.items() if step <= max_step and value is not None
    ]
    return (sum(values), max(values), values[-1]) if values else (None, None, None)


@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_match_reference(rows, line, exclusive):
    assert to_sorted_tuples(running(rows, line, AGGREGATIONS, exclusive)) == [
        (run_id, step, value, *folded(steps, step - exclusive))
        for run_id, steps in RUNS.items()
        for step, value in steps.items()
    ]


def test_fill_missing_steps_forward_fills_aggregates(rows, line):
    assert to_sorted_tuples(fill_missing_steps(rows, line, AGGREGATIONS)) == [
        (run_id, step, steps.get(step), *folded(steps, step))
        for run_id, steps in RUNS.items()
        for step in range(min(steps), max(steps) + 1)
    ]


def test_with_previous_filters_on_lagged_values(rows, line):
    lagged_df = with_previous(rows, line, ["step"], keep="step - previous.step > 1")
    assert to_sorted_tuples(
        lagged_df.selectExpr("run_id", "step", "previous.step AS before")
    ) == [
        (run_id, step, prev_step)
        for run_id, steps in RUNS.items()
        for prev_step, step in zip(steps, list(steps)[1:])
        if step - prev_step > 1
    ]


def test_with_previous_preserves_existing_slices(rows, line):
    for sliced_df in (line.sliced(rows), line.cut_evenly(rows)):
        assert to_sorted_tuples(
            with_previous(sliced_df, line, ["step"]).drop("previous")
        ) == to_sorted_tuples(sliced_df)


def test_timeline_operators_ignore_duplicates(rows, line):
    duplicated_df = rows.union(rows).union(rows)
    dedup_timeline = line._replace(has_copies=True)
    assert to_sorted_tuples(
        running(duplicated_df, dedup_timeline, {"peak": MAX}, True)
    ) == to_sorted_tuples(running(rows, line, {"peak": MAX}, True))
    assert to_sorted_tuples(
        with_previous(duplicated_df, dedup_timeline, ["step"])
    ) == to_sorted_tuples(with_previous(rows, line, ["step"]))


def test_merge_rule_groups_nearby_steps_into_episodes(rows, line):
    expected = []
    for run_id, steps in RUNS.items():
        episode_ids = accumulate(
            step - prev_step > 2 for prev_step, step in zip([min(steps), *steps], steps)
        )
        for _, members in groupby(zip(episode_ids, steps), key=lambda pair: pair[0]):
            episode = [step for _, step in members]
            expected.append((run_id, episode[0], episode[-1], len(episode)))
    merge_rule = EpisodeMergeRule(
        line._replace(order=("step", "until")),
        continues="step - previous.until <= 2",
        measures={"step": "min(step)", "until": "max(until)", "size": "sum(size)"},
    )
    assert (
        to_sorted_tuples(
            merge_rule.episodes(
                rows.selectExpr("run_id", "step", "step AS until", "1 AS size")
            )
        )
        == expected
    )


def test_count_distinct_rows_ignores_duplicates_for_any_seq(spark):
    seqs = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    duplicated_df = create_integer_df(
        spark, [(run_id, seq) for run_id in (1, 2) for seq in seqs] * 3, "run_id seq"
    )
    counts_df = count_distinct_rows(
        duplicated_df, [], {"rows": "true", "early": "seq < 0"}, stored=("sum", "1")
    )
    assert to_sorted_tuples(counts_df) == [(20, 8, 60)]


def test_distribution_matches_numpy(spark):
    rng = np.random.default_rng(5)
    groups = [
        [7],
        [0, 10**15],
        [5] * 400 + [6],
        rng.lognormal(12, 3, 3000).astype(int).tolist(),
    ]
    records = [(key, value) for key, values in enumerate(groups) for value in values]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    distribution_df = compute_distribution(
        create_integer_df(spark, records, "key value"),
        ["key"],
        "value",
        quantiles,
        "value > 5",
    )
    for row, values in zip(sorted(distribution_df.collect()), groups, strict=True):
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values, [*quantiles.values()]), rel=1e-12
        )
        assert (row.value_count, row.flagged_count) == (
            len(values),
            sum(value > 5 for value in values),
        )
