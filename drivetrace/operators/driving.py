"""Driving behaviour metrics from uploaded fused rows, deduplicated to the latest upload of each row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import (
    MILLISECOND_NS,
    MINUTE_NS,
    SECOND_NS,
    period_index,
    to_utc_time,
)
from drivetrace.functions.numeric import finite_or_null, is_finite
from drivetrace.operators.joins import interval_join, join_per_run
from drivetrace.operators.repeats import get_latest_by_key, get_latest_uploads
from drivetrace.operators.runs import get_boot_times, get_run_vehicles
from drivetrace.operators.timeline import EpisodeMergeRule, Timeline
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, SUDDEN_ACCEL_THRESHOLD_MPS2
from drivetrace.sources.workspace import checkpoint

# Maximum gaps allowed within a trip and within a harsh driving event.
TRIP_GAP_NS = SECOND_NS
EPISODE_GAP_NS = 100 * MILLISECOND_NS


def _build_session_rule(
    keys: tuple[str, ...], max_gap_ns: int, **measures: str
) -> EpisodeMergeRule:
    return EpisodeMergeRule(
        Timeline(("start_ns", "end_ns"), 10 * MINUTE_NS, keys),
        continues=f"start_ns - previous.end_ns <= {max_gap_ns}",
        measures={
            "start_ns": "min(start_ns)",
            "end_ns": "max(end_ns)",
            "row_count": "sum(row_count)",
            **measures,
        },
    )


def _preaggregate_spans(
    df: DataFrame, merge_rule: EpisodeMergeRule, max_gap_ns: int
) -> DataFrame:
    """Pre-aggregate rows into buckets of `max_gap_ns`. A bucket cannot contain a session break, so no sort is needed."""
    return (
        df.selectExpr(
            "*", "timestamp_ns AS start_ns", "timestamp_ns AS end_ns", "1L AS row_count"
        )
        .groupBy(*merge_rule.line.keys, period_index(max_gap_ns).alias("period"))
        .agg(*merge_rule.aggregates())
        .drop("period")
    )


def build_trip_rule(max_gap_ns: int = TRIP_GAP_NS) -> EpisodeMergeRule:
    return _build_session_rule(
        ("run_id",),
        max_gap_ns,
        distance_m="sum(distance_m)",
        max_speed_mps="max(max_speed_mps)",
    )


def trip_pieces(exports: DataFrame, max_gap_ns: int = TRIP_GAP_NS) -> DataFrame:
    trip_rows = (
        get_latest_uploads(exports, ["speed_mps"])
        .withColumn("max_speed_mps", finite_or_null("speed_mps"))
        .selectExpr(
            "*",
            f"{ONBOARD_FUSION_SETTINGS.tick_s}D * coalesce(max_speed_mps, 0) AS distance_m",
        )
    )
    return _preaggregate_spans(trip_rows, build_trip_rule(max_gap_ns), max_gap_ns)


def sessionise_trips(exports: DataFrame, max_gap_ns: int = TRIP_GAP_NS) -> DataFrame:
    """Split runs into trips at gaps longer than `max_gap_ns`, with each trip's row count, distance and maximum speed."""
    return build_trip_rule(max_gap_ns).episodes(trip_pieces(exports, max_gap_ns))


def build_harsh_event_rule(max_gap_ns: int = EPISODE_GAP_NS) -> EpisodeMergeRule:
    return _build_session_rule(
        ("run_id", "kind"),
        max_gap_ns,
        peak_mps2="max_by(peak_mps2, abs(peak_mps2))",
        start_speed_mps="min_by(start_speed_mps, start_ns)",
        end_speed_mps="max_by(end_speed_mps, end_ns)",
    )


def sudden_pieces(
    exports: DataFrame,
    limit_mps2: float = SUDDEN_ACCEL_THRESHOLD_MPS2,
    max_gap_ns: int = EPISODE_GAP_NS,
) -> DataFrame:
    harsh_rows = (
        get_latest_uploads(exports, ["lin_accel_x", "speed_mps"])
        .where(F.abs(finite_or_null("lin_accel_x")) > limit_mps2)
        .selectExpr(
            "*",
            "IF(lin_accel_x > 0, 'accelerate', 'brake') AS kind",
            "lin_accel_x AS peak_mps2",
        )
        .withColumns(
            dict.fromkeys(
                ["start_speed_mps", "end_speed_mps"], finite_or_null("speed_mps")
            )
        )
    )
    return _preaggregate_spans(
        harsh_rows, build_harsh_event_rule(max_gap_ns), max_gap_ns
    )


def detect_harsh_events(
    exports: DataFrame,
    limit_mps2: float = SUDDEN_ACCEL_THRESHOLD_MPS2,
    max_gap_ns: int = EPISODE_GAP_NS,
) -> DataFrame:
    """Detect acceleration and braking events exceeding `limit_mps2`, with their peak and their start and end speeds."""
    return build_harsh_event_rule(max_gap_ns).episodes(
        sudden_pieces(exports, limit_mps2, max_gap_ns)
    )


def compute_window_averages(
    exports: DataFrame, runs: DataFrame, window_ns: int = SECOND_NS
) -> DataFrame:
    """Compute mean speed and RPM per run and tumbling window, with the window's wall-clock start time where known."""
    return (
        get_latest_uploads(exports, ["speed_mps", "rpm"])
        .groupBy(
            "run_id", (period_index(window_ns) * window_ns).alias("window_start_ns")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(finite_or_null("speed_mps")).alias("avg_speed_mps"),
            F.avg(finite_or_null("rpm")).alias("avg_rpm"),
        )
        .join(get_boot_times(runs), "run_id", "left")
        .withColumn("window_start_time", to_utc_time("window_start_ns"))
        .select(
            "run_id",
            "window_start_ns",
            "window_start_time",
            "row_count",
            "avg_speed_mps",
            "avg_rpm",
        )
    )


def compute_fleet_averages(
    exports: DataFrame, runs: DataFrame, window_duration: str = "1 second"
) -> DataFrame:
    """Compute mean speed and RPM across all active runs per wall-clock window."""
    rows_with_boot_time = join_per_run(
        get_latest_uploads(exports, ["speed_mps", "rpm"]), get_boot_times(runs)
    )
    return (
        rows_with_boot_time.groupBy(F.window(to_utc_time(), window_duration))
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count("*").alias("row_count"),
            F.avg(finite_or_null("speed_mps")).alias("avg_speed_mps"),
            F.avg(finite_or_null("rpm")).alias("avg_rpm"),
        )
        .selectExpr(
            "window.start AS window_start_time",
            "run_count",
            "row_count",
            "avg_speed_mps",
            "avg_rpm",
        )
    )


def compute_daily_summaries(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise driving per vehicle and UTC day.

    Includes run count, recorded time, distance, maximum speed, mean RPM and throttle, and harsh driving row count.
    """
    value_columns = ["speed_mps", "rpm", "throttle_pct", "lin_accel_x"]
    enriched = join_per_run(
        exports, runs.select("run_id", "vehicle_id", "boot_time").dropna()
    ).withColumns(
        {
            "drive_date": to_utc_time().cast("date"),
            **{name: finite_or_null(name) for name in value_columns},
        }
    )
    return (
        get_latest_by_key(
            enriched,
            ["run_id", "timestamp_ns", "vehicle_id", "drive_date"],
            "uploaded_at",
            value_columns,
        )
        .groupBy("vehicle_id", "drive_date")
        .agg(
            F.expr("count(DISTINCT run_id) AS run_count"),
            F.expr(f"{ONBOARD_FUSION_SETTINGS.tick_s}D * count(*) AS recorded_s"),
            F.expr(
                f"{ONBOARD_FUSION_SETTINGS.tick_s}D * coalesce(sum(speed_mps), 0) AS distance_m"
            ),
            F.expr("max(speed_mps) AS max_speed_mps"),
            F.expr("avg(rpm) AS avg_rpm"),
            F.expr("avg(throttle_pct) AS avg_throttle_pct"),
            F.expr(
                f"count_if(abs(lin_accel_x) > {SUDDEN_ACCEL_THRESHOLD_MPS2}D) AS sudden_rows"
            ),
        )
    )


def extract_braking_clips(
    exports: DataFrame, runs: DataFrame, max_clips: int = 3, margin_ns: int = SECOND_NS
) -> DataFrame:
    """Return the rows within `margin_ns` of each vehicle's hardest braking peaks, using at most one peak per run."""
    braking_peaks = (
        get_latest_uploads(exports, ["lin_accel_x"])
        .where(
            is_finite("lin_accel_x")
            & (F.col("lin_accel_x") < -SUDDEN_ACCEL_THRESHOLD_MPS2)
        )
        .groupBy("run_id")
        .agg(F.expr("min((lin_accel_x, timestamp_ns)) AS hardest"))
        .join(get_run_vehicles(runs), "run_id")
        .selectExpr(
            "vehicle_id",
            "run_id",
            "hardest.timestamp_ns AS moment_ns",
            "row_number() OVER (PARTITION BY vehicle_id ORDER BY hardest.lin_accel_x, run_id) AS brake_rank",
        )
        .where(f"brake_rank <= {max_clips}")
    )
    start_expr = f"moment_ns - {margin_ns}"
    end_expr = f"moment_ns + {margin_ns + 1}"
    return get_latest_by_key(
        interval_join(
            checkpoint(braking_peaks),
            exports,
            start_expr,
            end_expr,
            2 * margin_ns + SECOND_NS,
        ).selectExpr("*", "timestamp_ns - moment_ns AS offset_ns"),
        ["vehicle_id", "brake_rank", "run_id", "timestamp_ns", "offset_ns"],
        "uploaded_at",
        ["lin_accel_x", "speed_mps", "throttle_pct", "lidar_density_fwd"],
    )
