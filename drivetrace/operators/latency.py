"""Latency metrics for the on-board stages. Dropped events are included; those with no measured latency are not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import MICROSECOND_NS, MILLISECOND_NS
from drivetrace.operators.joins import join_per_run
from drivetrace.operators.percentiles import compute_distribution
from drivetrace.operators.repeats import count_distinct_rows, deduplicate_rows
from drivetrace.settings import LATENCY_LIMIT_MS

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _filter_valid_latencies(events: DataFrame, *columns: str) -> DataFrame:
    return events.where("latency_ns >= 0").select(
        "run_id", "seq", "stage", "latency_ns", *columns
    )


def _to_microseconds_sql(ns_expr: str, name: str) -> str:
    return f"{ns_expr} / {MICROSECOND_NS} AS {name}_us"


def compute_stage_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact fleet-wide min, mean, `PERCENTILES` and max latency per stage, in microseconds."""
    return compute_distribution(
        deduplicate_rows(_filter_valid_latencies(events)),
        ["stage"],
        "latency_ns",
        PERCENTILES,
    ).selectExpr(
        "stage",
        "value_count AS event_count",
        _to_microseconds_sql("min_value", "min"),
        _to_microseconds_sql("value_sum / value_count", "avg"),
        *[_to_microseconds_sql(name, name) for name in PERCENTILES],
        _to_microseconds_sql("max_value", "max"),
    )


def compute_board_percentiles(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate `PERCENTILES` (0.01% rank error), per board and stage."""
    board_events = join_per_run(
        _filter_valid_latencies(events, "timestamp_ns"),
        runs.select("run_id", "board"),
        "left",
    )
    quantiles = ", ".join(f"{quantile}D" for quantile in PERCENTILES.values())
    percentiles_sql = (
        f"percentile_approx(latency_ns, array({quantiles}), {_PERCENTILE_ACCURACY})"
    )
    return (
        deduplicate_rows(board_events.drop("timestamp_ns"))
        .groupBy(F.expr("coalesce(board, 'unknown') AS board"), "stage")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr(_to_microseconds_sql("min(latency_ns)", "min")),
            *[
                F.expr(_to_microseconds_sql(f"{percentiles_sql}[{index}]", name))
                for index, name in enumerate(PERCENTILES)
            ],
            F.expr(_to_microseconds_sql("max(latency_ns)", "max")),
        )
    )


def compute_stage_histogram(events: DataFrame) -> DataFrame:
    """Count events per stage in latency bins of [0, 1), [1, 2), [2, 4), ... microseconds, filling gaps with empty bins."""
    # The bin index is the bit length of the latency in whole microseconds, so each stage aggregates to at most 55 rows.
    binned_events = _filter_valid_latencies(events).selectExpr(
        "*", f"length(ltrim('0', bin(latency_ns div {MICROSECOND_NS}))) AS bin"
    )
    return (
        count_distinct_rows(binned_events, ["stage", "bin"], {"events": "true"})
        .selectExpr(
            "*",
            "lead(bin) OVER (PARTITION BY stage ORDER BY bin) AS next_bin",
            "sum(events) OVER (PARTITION BY stage ORDER BY bin) / sum(events) OVER (PARTITION BY stage) AS share",
        )
        .selectExpr("*", "explode(sequence(bin, coalesce(next_bin - 1, bin))) AS shown")
        .selectExpr(
            "stage",
            "shiftleft(1L, shown) div 2 AS low_us",
            "shiftleft(1L, shown) AS high_us",
            "IF(shown = bin, events, 0) AS event_count",
            "share AS cumulative_share",
        )
    )


def compute_end_to_end_latency(
    events: DataFrame, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Summarise frame latency (first sensor read to last fused event) per run, and check that p99 is below the limit."""
    sensor_read_ns = "IF(stage IN ('lidar', 'imu', 'can') AND latency_ns >= 0, timestamp_ns - latency_ns, NULL)"
    frame_latencies = (
        events.where("frame_no IS NOT NULL")
        .groupBy("run_id", "frame_no")
        .agg(
            F.expr(
                f"max(IF(stage = 'fused', timestamp_ns, NULL)) - min({sensor_read_ns}) AS taken_ns"
            )
        )
        .where("taken_ns >= 0")
    )
    is_slow = f"taken_ns >= {limit_ms * MILLISECOND_NS}"
    return compute_distribution(
        frame_latencies, ["run_id"], "taken_ns", {"p50": 0.5, "p99": 0.99}, is_slow
    ).selectExpr(
        "run_id",
        "value_count AS frame_count",
        "flagged_count AS slow_frames",
        f"p50 / {MILLISECOND_NS} AS p50_ms",
        f"p99 / {MILLISECOND_NS} AS p99_ms",
        f"max_value / {MILLISECOND_NS} AS max_ms",
        f"p99 / {MILLISECOND_NS} < {limit_ms} AS meets_target",
    )


def compare_firmware(
    events: DataFrame, runs: DataFrame, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Compute fusion latency per board and firmware release, and its ratio to the board's mean across all releases.

    Names are trimmed and lowercased before grouping; null or empty names become 'unknown'.
    """
    release_keys = ["board", "firmware"]
    normalised_names = {
        name: F.expr(f"coalesce(nullif(lower(trim({name})), ''), 'unknown')")
        for name in release_keys
    }
    fused_events = _filter_valid_latencies(events, "timestamp_ns").where(
        "stage = 'fused'"
    )
    release_events = join_per_run(
        fused_events, runs.select("run_id", *release_keys), "left"
    ).withColumns(normalised_names)
    unique_events = deduplicate_rows(release_events.drop("stage", "timestamp_ns"))
    board_window = "OVER (PARTITION BY board)"
    return (
        compute_distribution(
            unique_events,
            release_keys,
            "latency_ns",
            {"p99": 0.99},
            f"latency_ns >= {limit_ms * MILLISECOND_NS}",
        )
        .join(
            release_events.groupBy(*release_keys).agg(
                F.count_distinct("run_id").alias("run_count")
            ),
            release_keys,
        )
        .selectExpr(
            *release_keys,
            "run_count",
            "value_count AS event_count",
            _to_microseconds_sql("value_sum / value_count", "avg"),
            _to_microseconds_sql("p99", "p99"),
            "flagged_count / value_count AS slow_share",
            f"try_divide(value_sum / value_count, sum(value_sum) {board_window} / sum(value_count) {board_window})"
            " AS ratio_to_board",
        )
    )
