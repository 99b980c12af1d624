"""Simulate the depth and drops of a bounded LiDAR queue from recorded points.

Each tick updates the backlog q to clamp(q + arrivals - service_rate, 0, capacity - service_rate). Composing two such
steps gives another shift and clamp, so the backlog is computed as a prefix scan: first within each slice of a run,
then over one summary row per slice.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import period_index
from drivetrace.operators.joins import join_per_run, salted_join
from drivetrace.operators.lidar import flag_forward_points
from drivetrace.operators.repeats import count_distinct_rows, deduplicate_rows
from drivetrace.operators.timeline import (
    SLICE_COLUMN,
    SUM,
    TICK_TIMELINE,
    Timeline,
    fill_missing_steps,
    running,
)
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, BacklogSettings, FusionSettings
from drivetrace.sources.workspace import checkpoint

_TICK_KEYS = ["run_id", "tick"]
_QUEUE_KEYS = ["run_id", "capacity"]
_STEP_COLUMNS = ["shift", "low", "high"]


def backlog_reports(
    points: DataFrame,
    backlog: BacklogSettings,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Report published, dropped and dropped forward points and queue depths per run, capacity and interval."""
    tick_points = flag_forward_points(points, fusion.sector).withColumn(
        "tick", period_index(fusion.tick_ns)
    )
    arrivals = checkpoint(
        count_distinct_rows(tick_points, _TICK_KEYS, {"arrivals": "true"})
    )
    queue = checkpoint(
        _simulate_queue(
            arrivals, backlog.capacities, fusion.max_points or max(backlog.capacities)
        )
    )
    first_ticks = arrivals.groupBy("run_id").agg(F.min("tick").alias("first_tick"))
    interval_no = (
        f"(tick - first_tick) div {backlog.report_interval_s * fusion.output_hz}"
    )
    return (
        join_per_run(queue, first_ticks, clock=f"tick * {fusion.tick_ns}")
        .join(
            _count_dropped_forward_points(tick_points, queue, fusion),
            [*_TICK_KEYS, "capacity"],
            "left",
        )
        .groupBy(
            *_QUEUE_KEYS,
            F.expr(f"({interval_no} + 1) * {backlog.report_interval_s} AS uptime_s"),
        )
        .agg(
            F.expr("sum(published) AS published"),
            F.expr("sum(arrivals - published) AS dropped"),
            F.expr("coalesce(sum(dropped_forward), 0) AS dropped_forward"),
            F.expr("max(depth) AS peak_depth"),
            F.expr("max_by(left_over, tick) AS end_depth"),
        )
    )


def _simulate_queue(
    arrivals: DataFrame, capacities: tuple[int, ...], service_rate: int
) -> DataFrame:
    """Compute `arrivals`, `published`, queue `depth` and remaining backlog (`left_over`) per run, capacity and tick."""
    steps = (
        TICK_TIMELINE.sliced(fill_missing_steps(arrivals, TICK_TIMELINE).fillna(0))
        .withColumn(
            "capacity", F.explode(F.lit(sorted(set(capacities))).cast("array<long>"))
        )
        .selectExpr(
            "*",
            f"arrivals - {service_rate} AS shift",
            "0L AS low",
            f"greatest(capacity - {service_rate}, 0) AS high",
        )
    )
    slice_keys = [*_QUEUE_KEYS, SLICE_COLUMN]
    scanned = checkpoint(_exclusive_prefix_scan(steps, slice_keys, "tick"))

    def advance_backlog(backlog: str) -> str:
        return f"greatest(least({backlog} + arrivals, capacity) - {service_rate}, 0)"

    inclusive_exprs = {
        "shift": f"shift + arrivals - {service_rate}",
        "low": advance_backlog("low"),
        "high": advance_backlog("high"),
    }
    slices = scanned.groupBy(*slice_keys).agg(
        *[
            F.expr(f"max_by({sql}, tick) AS {name}")
            for name, sql in inclusive_exprs.items()
        ]
    )
    initial_backlogs = _exclusive_prefix_scan(
        slices, _QUEUE_KEYS, SLICE_COLUMN
    ).selectExpr(*slice_keys, "least(greatest(shift, low), high) AS carried")
    return (
        scanned.join(initial_backlogs, slice_keys)
        .selectExpr("*", "least(greatest(carried + shift, low), high) AS waiting")
        .selectExpr(
            *_QUEUE_KEYS,
            "tick",
            "arrivals",
            "least(arrivals, capacity - waiting) AS published",
            "least(waiting + arrivals, capacity) AS depth",
            f"{advance_backlog('waiting')} AS left_over",
        )
    )


def _exclusive_prefix_scan(
    steps: DataFrame, group_keys: list[str], order_col: str
) -> DataFrame:
    """Replace `_STEP_COLUMNS` with the composition of all earlier steps in the group, using recursive doubling."""

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by(order_col)
        identity = [[0], [0], [table["capacity"][0].as_py()]]
        composed = np.hstack(
            (identity, [table[name].to_numpy()[:-1] for name in _STEP_COLUMNS])
        )
        for stride in (
            1 << level for level in range((table.num_rows - 1).bit_length())
        ):
            shift, low, high = composed[:, stride:]
            shifted = composed[:, :-stride] + shift
            composed[:, stride:] = shifted[0], *shifted[1:].clip(low, high)
        return pa.table(
            {name: table[name] for name in table.column_names}
            | dict(zip(_STEP_COLUMNS, composed))
        )

    return steps.groupBy(*group_keys).applyInArrow(
        scan, ", ".join(map(" ".join, steps.dtypes))
    )


def _count_dropped_forward_points(
    tick_points: DataFrame, queue: DataFrame, fusion: FusionSettings
) -> DataFrame:
    """Count the forward points among each tick's tail-dropped arrivals. Only ticks that overflow are sorted."""
    overflows = queue.where("published < arrivals")
    tick_counts = checkpoint(
        overflows.selectExpr(*_TICK_KEYS, "arrivals AS count").distinct()
    )
    candidates = checkpoint(
        deduplicate_rows(
            salted_join(
                tick_points,
                tick_counts,
                _TICK_KEYS,
                ["seq"],
                "semi",
                counts=tick_counts,
            )
        )
    )
    arrival_timeline = Timeline(
        ("timestamp_ns", "seq"), fusion.tick_ns, tuple(_TICK_KEYS)
    )
    ranked = running(
        arrival_timeline.balanced(candidates.withColumn("rank", F.lit(1))),
        arrival_timeline,
        {"rank": SUM},
    )
    dropped = salted_join(
        ranked.where("is_forward"), overflows, _TICK_KEYS, ["seq"], counts=tick_counts
    ).where("rank > published")
    return dropped.groupBy(*_TICK_KEYS, "capacity").agg(
        F.count("*").alias("dropped_forward")
    )
