"""Metrics for the queues between on-board stages: depth, backpressure, and drops and latency by utilization."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import MICROSECOND_NS, MINUTE_NS, SECOND_NS
from drivetrace.functions.numeric import map_values
from drivetrace.operators.asof import asof_forward_fill
from drivetrace.operators.joins import join_per_run
from drivetrace.operators.percentiles import compute_distribution
from drivetrace.operators.repeats import deduplicate_rows, get_latest_by_key
from drivetrace.operators.timeline import (
    SLICE_COLUMN,
    EpisodeMergeRule,
    Timeline,
    with_previous,
)
from drivetrace.settings import QUEUE_CAPACITIES, STAGE_QUEUES
from drivetrace.sources.workspace import checkpoint

# Utilization (depth / capacity) at or above this threshold counts as high.
HIGH_UTILIZATION_THRESHOLD = 0.8

_QUEUE_KEYS = ("run_id", "queue_name")
_QUEUE_TIMELINE = Timeline(("timestamp_ns",), 30 * MINUTE_NS, _QUEUE_KEYS)


def get_latest_depths(depths: DataFrame) -> DataFrame:
    """Return the latest non-null depth, maximum depth and sample count per run and queue."""
    return merge_gauges(
        samples_to_gauges(deduplicate_rows(depths.where("depth IS NOT NULL")))
    ).drop("latest_seq")


def samples_to_gauges(samples: DataFrame) -> DataFrame:
    """Convert each depth sample to a single-sample gauge."""
    return samples.selectExpr(
        *_QUEUE_KEYS,
        "timestamp_ns AS latest_ns",
        "seq AS latest_seq",
        "depth AS latest_depth",
        "depth AS max_depth",
        "1L AS sample_count",
    )


def merge_gauges(gauges: DataFrame) -> DataFrame:
    """Merge gauges of distinct samples into one per run and queue. Late-arriving samples never overwrite newer ones."""
    return (
        gauges.groupBy(*_QUEUE_KEYS)
        .agg(
            F.expr("max((latest_ns, latest_seq, latest_depth)) AS latest"),
            F.expr("max(max_depth) AS max_depth"),
            F.expr("sum(sample_count) AS sample_count"),
        )
        .select(*_QUEUE_KEYS, "latest.*", "max_depth", "sample_count")
    )


def backpressure_episodes(
    depths: DataFrame,
    capacities: Mapping[str, int] = QUEUE_CAPACITIES,
    utilization_threshold: float = HIGH_UTILIZATION_THRESHOLD,
) -> DataFrame:
    """Group consecutive samples at or above `utilization_threshold` into episodes, each with its recovery time."""
    valid_depths = _with_capacity(depths, capacities).selectExpr(
        "*", f"depth >= {utilization_threshold}D * capacity AS high"
    )
    samples = _QUEUE_TIMELINE.balanced(
        get_latest_by_key(
            valid_depths, [*_QUEUE_KEYS, "timestamp_ns"], "seq", ["depth", "high"]
        ),
        like=depths,
    )
    # The first below-threshold sample after an episode is included only to provide the recovery time.
    episode_samples = with_previous(
        samples, _QUEUE_TIMELINE, ["high"], keep="high OR previous.high"
    ).selectExpr(
        SLICE_COLUMN,
        *_QUEUE_KEYS,
        "timestamp_ns",
        "previous.high IS TRUE AS follows_high",
        "IF(high, timestamp_ns, NULL) AS start_ns",
        "IF(high, timestamp_ns, NULL) AS end_ns",
        "bigint(high) AS sample_count",
        "IF(high, depth, NULL) AS peak_depth",
        "IF(high, NULL, timestamp_ns) AS recovered_ns",
    )
    merge_rule = EpisodeMergeRule(
        _QUEUE_TIMELINE,
        continues="follows_high",
        measures={
            "timestamp_ns": "min(timestamp_ns)",
            "follows_high": "bool_and(follows_high)",
            "start_ns": "min(start_ns)",
            "end_ns": "max(end_ns)",
            "sample_count": "sum(sample_count)",
            "peak_depth": "max(peak_depth)",
            "recovered_ns": "max(recovered_ns)",
        },
    )
    return merge_rule.episodes(episode_samples).drop("timestamp_ns", "follows_high")


def compute_headroom(
    depths: DataFrame, capacities: Mapping[str, int], interval_s: int
) -> DataFrame:
    """Return peak utilization, growth rate and time to full per run, queue and interval since the run's first sample."""
    valid_depths = _with_capacity(depths, capacities).withColumn(
        "capacity", F.col("capacity").cast("long")
    )
    samples = get_latest_by_key(
        valid_depths, [*_QUEUE_KEYS, "capacity", "timestamp_ns"], "seq", ["depth"]
    )
    run_starts = checkpoint(
        valid_depths.groupBy("run_id").agg(F.min("timestamp_ns").alias("start_ns"))
    )
    uptime_s = f"((timestamp_ns - start_ns) div {interval_s * SECOND_NS} + 1) * {interval_s} AS uptime_s"
    return (
        join_per_run(samples, run_starts)
        .groupBy(*_QUEUE_KEYS, F.expr(uptime_s), "capacity")
        .agg(
            F.expr("max(depth) / capacity AS peak_fill"),
            F.expr(
                f"count_if(depth >= {HIGH_UTILIZATION_THRESHOLD}D * capacity) AS high_samples"
            ),
            F.expr("double(min_by(depth, timestamp_ns)) AS earliest"),
            F.expr("double(max_by(depth, timestamp_ns)) AS latest"),
            F.expr(f"(max(timestamp_ns) - min(timestamp_ns)) / {SECOND_NS} AS seconds"),
        )
        .selectExpr("*", "try_divide(latest - earliest, seconds) AS growth_per_s")
        .selectExpr(
            "*",
            "IF(growth_per_s > 0, greatest(capacity - latest, 0) / growth_per_s, NULL) AS seconds_to_full",
        )
        .drop("earliest", "latest", "seconds")
    )


def aggregate_drops_by_utilization(
    events: DataFrame,
    depths: DataFrame,
    capacities: Mapping[str, int] = QUEUE_CAPACITIES,
) -> DataFrame:
    """Aggregate drops and mean latency by stage and last known queue utilization, in 10% buckets (-1 if unknown)."""
    utilization = _with_capacity(depths, capacities).selectExpr(
        *_QUEUE_KEYS,
        "timestamp_ns",
        "seq",
        "int(10 * least(greatest(depth, 0), capacity - 1) div capacity) AS fill_tenth",
    )
    queue_events = events.where(F.col("stage").isin(*STAGE_QUEUES)).drop(
        "frame_no", "item_count"
    )
    queue_events = queue_events.withColumn(
        "queue_name", map_values("stage", STAGE_QUEUES)
    )
    return (
        asof_forward_fill(
            queue_events,
            utilization,
            ["fill_tenth"],
            _QUEUE_TIMELINE._replace(order=("timestamp_ns", "seq"), has_copies=True),
        )
        .groupBy("stage", F.expr("coalesce(fill_tenth, -1) AS fill_tenth"))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(dropped) AS dropped_events"),
            F.expr("count_if(dropped) / count(*) AS drop_share"),
            F.expr(
                f"avg(latency_ns) FILTER (WHERE latency_ns >= 0) / {MICROSECOND_NS} AS avg_latency_us"
            ),
        )
    )


def recommend_capacities(
    depths: DataFrame, runs: DataFrame, capacities: Mapping[str, int] = QUEUE_CAPACITIES
) -> DataFrame:
    """Suggest the smallest power-of-two capacity per board and queue that keeps p99.9 depth below high utilization.

    If utilization is often high, depth was probably capped by the current capacity, so the result is a lower bound.
    """
    valid_depths = _with_capacity(depths, capacities).where("depth >= 0")
    depths_with_board = join_per_run(
        valid_depths, runs.select("run_id", "board"), "left"
    )
    samples = deduplicate_rows(
        depths_with_board.drop("timestamp_ns").fillna("unknown", "board")
    )
    keys = ["board", "queue_name", "capacity"]
    return compute_distribution(
        samples,
        keys,
        "depth",
        {"p999_depth": 0.999},
        f"depth >= {HIGH_UTILIZATION_THRESHOLD}D * capacity",
    ).selectExpr(
        *keys,
        "value_count AS sample_count",
        "p999_depth",
        "max_value AS max_depth",
        "flagged_count / value_count AS high_share",
        f"shiftleft(1L, least(62, length(bin(floor(p999_depth / {HIGH_UTILIZATION_THRESHOLD}D))))) AS suggested_capacity",
    )


def _with_capacity(depths: DataFrame, capacities: Mapping[str, int]) -> DataFrame:
    valid_depths = depths.where(
        F.col("queue_name").isin(*capacities) & F.isnotnull("depth")
    )
    return valid_depths.withColumn("capacity", map_values("queue_name", capacities))
