"""Health metrics from the on-board program's trace: periodic reports, drops per stage and run summaries.

A null item_count is treated as 0 and a null `dropped` as false. A negative latency means "not measured".
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import MICROSECOND_NS, SECOND_NS
from drivetrace.operators.joins import join_per_run, union_all
from drivetrace.operators.repeats import deduplicate_by_range, deduplicate_rows
from drivetrace.operators.timeline import MAX, SUM, Timeline, fill_missing_steps
from drivetrace.operators.uploads import count_exports_per_run
from drivetrace.settings import QUEUE_CAPACITIES, REPORT_INTERVAL_S, STAGE_QUEUES
from drivetrace.sources.workspace import checkpoint

_FUSION_LATENCY = "IF(stage = 'fused' AND latency_ns >= 0, latency_ns, NULL)"


def _items(condition: str) -> str:
    return f"sum(IF({condition}, coalesce(item_count, 0), 0))"


def _published_items_sql(stage: str) -> str:
    return _items(f"stage = '{stage}' AND dropped IS NOT TRUE")


def _dropped_items_sql(stage: str) -> str:
    return _items(f"stage = '{stage}' AND dropped")


# Per-interval aggregates, which reports accumulate from the start of the run as running sums or running maxima.
# A queue's latest depth sample is also a running maximum, because the struct is compared by timestamp first.
_SUM_AGGREGATES = {
    **{f"{stage}_items": _published_items_sql(stage) for stage in STAGE_QUEUES},
    "drops": _dropped_items_sql("fused"),
    "latency_count": f"count({_FUSION_LATENCY})",
    "latency_sum_ns": f"sum(double({_FUSION_LATENCY}))",
}
_LATEST_DEPTH_AGGREGATES = {
    f"newest_{queue}": f"max((timestamp_ns, seq, depth)) FILTER (WHERE queue_name = '{queue}')"
    for queue in QUEUE_CAPACITIES
}
_MAX_COLUMNS = ("latency_max_ns", *_LATEST_DEPTH_AGGREGATES)


def health_reports(
    events: DataFrame, depths: DataFrame, interval_s: int = REPORT_INTERVAL_S
) -> DataFrame:
    """Build a cumulative report every `interval_s` seconds from each run's first event until all events are covered."""
    spans = checkpoint(get_event_time_ranges(events))
    return build_cumulative_reports(
        aggregate_by_interval(events, depths, spans, interval_s), spans, interval_s
    )


def get_event_time_ranges(events: DataFrame) -> DataFrame:
    """Return the first and last event timestamps for each run."""
    return events.groupBy("run_id").agg(
        F.min("timestamp_ns").alias("start_ns"), F.max("timestamp_ns").alias("end_ns")
    )


def aggregate_by_interval(
    events: DataFrame,
    depths: DataFrame,
    spans: DataFrame,
    interval_s: int,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Compute partial aggregates per run, interval and `split_by`, with separate rows for events and queue depths."""

    def aggregate_rows(rows: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        # Assign depth samples that precede the first event to the first interval.
        interval_no = F.expr(
            f"greatest(0, timestamp_ns - start_ns) div {interval_s * SECOND_NS} AS interval_no"
        )
        grouped = join_per_run(rows, spans.select("run_id", "start_ns")).groupBy(
            interval_no, "run_id", *split_by
        )
        return grouped.agg(
            *[
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            ]
        )

    # Deduplicating by range keeps an interval's events in one task, which pre-aggregates them before the next shuffle.
    stage_events = deduplicate_by_range(
        events.where("stage IS NOT NULL").drop("frame_no", "queue_name", "depth")
    )
    return union_all(
        [
            aggregate_rows(
                stage_events,
                {**_SUM_AGGREGATES, "latency_max_ns": f"max({_FUSION_LATENCY})"},
            ),
            aggregate_rows(
                depths.where("queue_name IS NOT NULL AND depth IS NOT NULL"),
                _LATEST_DEPTH_AGGREGATES,
            ),
        ]
    )


def build_cumulative_reports(
    partial_aggregates: DataFrame, spans: DataFrame, interval_s: int
) -> DataFrame:
    """Build each run's cumulative reports from its complete `aggregate_by_interval` output."""
    elapsed_ns = f"interval_no * {interval_s * SECOND_NS}"
    intervals = (
        join_per_run(partial_aggregates, spans, clock=elapsed_ns)
        .where(f"{elapsed_ns} <= end_ns - start_ns")
        .groupBy("interval_no", "run_id")
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in _SUM_AGGREGATES],
            *[F.expr(f"max({name}) AS {name}") for name in _MAX_COLUMNS],
        )
    )
    running_aggregates = {
        **dict.fromkeys(_SUM_AGGREGATES, SUM),
        **dict.fromkeys(_MAX_COLUMNS, MAX),
    }
    return (
        fill_missing_steps(
            checkpoint(intervals), Timeline(("interval_no",), 4096), running_aggregates
        )
        .selectExpr("*", f"(interval_no + 1) * {interval_s} AS uptime_s")
        .selectExpr(
            "run_id",
            "uptime_s",
            *[f"{stage}_items / uptime_s AS {stage}_per_s" for stage in STAGE_QUEUES],
            "drops",
            f"coalesce(try_divide(latency_sum_ns, latency_count), 0) / {MICROSECOND_NS} AS latency_avg_us",
            f"coalesce(latency_max_ns, 0) / {MICROSECOND_NS} AS latency_max_us",
            *[f"newest_{queue}.depth AS depth_{queue}" for queue in QUEUE_CAPACITIES],
        )
    )


def count_drops_by_stage(events: DataFrame) -> DataFrame:
    """Count events, drops, and published and dropped items per run and stage, with the first and last drop times."""
    return (
        deduplicate_rows(events.drop("frame_no", "latency_ns"))
        .groupBy("run_id", "stage")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(dropped) AS dropped_events"),
            F.expr(f"{_items('dropped IS NOT TRUE')} AS published_items"),
            F.expr(f"{_items('dropped')} AS dropped_items"),
            F.expr(f"try_divide({_items('dropped')}, sum(item_count)) AS drop_share"),
            F.expr("min(timestamp_ns) FILTER (WHERE dropped) AS first_drop_ns"),
            F.expr("max(timestamp_ns) FILTER (WHERE dropped) AS last_drop_ns"),
        )
    )


def summarise_runs(events: DataFrame, exports: DataFrame) -> DataFrame:
    """Summarise each run in either table: published and dropped items per stage, max fusion latency and export counts."""
    event_totals = (
        deduplicate_rows(events.drop("frame_no", "timestamp_ns"))
        .groupBy("run_id")
        .agg(
            *[
                F.expr(f"{build_sum_sql(stage)} AS {stage}_{status}")
                for stage in STAGE_QUEUES
                for status, build_sum_sql in (
                    ("published", _published_items_sql),
                    ("dropped", _dropped_items_sql),
                )
            ],
            F.expr(f"max({_FUSION_LATENCY}) / {MICROSECOND_NS} AS max_latency_us"),
        )
    )
    return event_totals.join(count_exports_per_run(exports), "run_id", "full").fillna(0)
