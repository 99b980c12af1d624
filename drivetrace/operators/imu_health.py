"""IMU health checks: drift, stuck values, sampling jitter, calibration, and consistency with wheel speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.can import SIGNAL_NAMES
from drivetrace.functions.clock import (
    MILLISECOND_NS,
    SECOND_NS,
    floor_div,
    period_index,
)
from drivetrace.functions.numeric import finite_or_null, is_finite
from drivetrace.operators.asof import asof_backward, asof_forward_fill
from drivetrace.operators.can import readings, get_speed_readings
from drivetrace.operators.imu import filter_valid_samples
from drivetrace.operators.joins import broadcast_if_small, join_per_run
from drivetrace.operators.percentiles import compute_distribution
from drivetrace.operators.repeats import deduplicate_rows, get_latest_by_key
from drivetrace.operators.runs import get_run_vehicles
from drivetrace.operators.timeline import (
    MAX,
    SAMPLE_TIMELINE,
    SLICE_COLUMN,
    EpisodeMergeRule,
    running,
    with_previous,
)
from drivetrace.settings import ONBOARD_FUSION_SETTINGS
from drivetrace.sources.schemas import GYRO_COLUMNS, IMU_CHANNELS, MOTION_COLUMNS
from drivetrace.sources.workspace import checkpoint

# Reference temperature for gyroscope bias, and the maximum age of a zero speed reading that still indicates standstill.
CALIBRATION_TEMP_C = 25
STANDSTILL_NS = 100 * MILLISECOND_NS

_RECORD_KEYS = ("run_id", "seq", "timestamp_ns")


def compute_drift_per_second(imu: DataFrame) -> DataFrame:
    """Compute the mean and slope of each gyroscope axis, and the mean temperature, per run and second."""
    samples = deduplicate_rows(
        filter_valid_samples(imu, (*GYRO_COLUMNS, "temperature_c"))
    )
    # Measure time from the start of each second, so the slope does not lose precision late in a run.
    slope_template = (
        "IF(min(time_s) < max(time_s), regr_slope(gyro_{0}, time_s), NULL) AS drift_{0}"
    )
    return (
        samples.selectExpr(
            "*", f"pmod(timestamp_ns, {SECOND_NS}) / {SECOND_NS} AS time_s"
        )
        .groupBy("run_id", period_index(SECOND_NS).alias("second_no"))
        .agg(
            F.count("*").alias("sample_count"),
            *[F.expr(f"avg(gyro_{axis}) AS offset_{axis}") for axis in "xyz"],
            *[F.expr(slope_template.format(axis)) for axis in "xyz"],
            F.avg(finite_or_null("temperature_c")).alias("mean_temperature_c"),
        )
    )


def find_stuck_intervals(imu: DataFrame, min_samples: int = 10) -> DataFrame:
    """Find intervals of at least `min_samples` (>= 2) consecutive valid samples with all six motion values unchanged."""
    is_unchanged = " AND ".join(f"{name} = previous.{name}" for name in MOTION_COLUMNS)
    samples = SAMPLE_TIMELINE.balanced(filter_valid_samples(imu), like=imu)
    unchanged_samples = with_previous(
        samples, SAMPLE_TIMELINE, ["timestamp_ns", "seq", *MOTION_COLUMNS], is_unchanged
    )
    sample_pairs = unchanged_samples.selectExpr(
        SLICE_COLUMN,
        "run_id",
        "previous.seq AS first_seq",
        "seq AS last_seq",
        "previous.timestamp_ns AS start_ns",
        "timestamp_ns AS end_ns",
        "1L AS links",
        " AND ".join(f"{name} = 0" for name in MOTION_COLUMNS) + " AS all_zero",
    )
    merge_rule = EpisodeMergeRule(
        SAMPLE_TIMELINE._replace(order=("end_ns", "last_seq")),
        continues="first_seq = previous.last_seq",
        measures={
            "first_seq": "min_by(first_seq, (start_ns, first_seq))",
            "last_seq": "max_by(last_seq, (end_ns, last_seq))",
            "start_ns": "min(start_ns)",
            "end_ns": "max(end_ns)",
            "links": "sum(links)",
            "all_zero": "bool_and(all_zero)",
        },
    )
    return (
        merge_rule.episodes(sample_pairs)
        .selectExpr(
            "run_id",
            "first_seq",
            "start_ns",
            "end_ns",
            "links + 1 AS sample_count",
            "all_zero",
        )
        .where(f"sample_count >= {min_samples}")
    )


def compute_sampling_jitter(
    imu: DataFrame, rate_hz: int = ONBOARD_FUSION_SETTINGS.imu_rate_hz
) -> DataFrame:
    """Compute the distribution of sampling intervals per run, and count those over 10% off the nominal period."""
    period_ns = SECOND_NS // rate_hz
    timestamps = SAMPLE_TIMELINE.balanced(
        imu.selectExpr(*_RECORD_KEYS, "timestamp_ns AS previous_ns")
    )
    intervals = (
        running(timestamps, SAMPLE_TIMELINE, {"previous_ns": MAX}, exclusive=True)
        .where("previous_ns IS NOT NULL")
        .selectExpr("run_id", "timestamp_ns - previous_ns AS interval_ns")
    )
    is_off_period = f"abs(interval_ns - {period_ns}) > {period_ns // 10}"
    return compute_distribution(
        intervals,
        ["run_id"],
        "interval_ns",
        {"p50_ns": 0.5, "p99_ns": 0.99},
        is_off_period,
    ).selectExpr(
        "run_id",
        "value_count AS interval_count",
        "min_value AS min_ns",
        "p50_ns",
        "p99_ns",
        "max_value AS max_ns",
        "flagged_count AS off_period_count",
    )


def compute_plot_envelope(
    imu: DataFrame, bucket_ns: int = 100 * MILLISECOND_NS
) -> DataFrame:
    """Compute the count, min, mean, max, first and last of the finite values per channel and time bucket."""
    aggregates = {
        "value_count": "count({0})",
        "min_value": "min({0})",
        "mean_value": "avg({0})",
        "max_value": "max({0})",
        "start_value": "min_by({0}, IF({0} IS NULL, NULL, place))",
        "end_value": "max_by({0}, IF({0} IS NULL, NULL, place))",
    }
    summary_template = (
        "struct("
        + ", ".join(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        + ") AS {0}"
    )
    timeline = SAMPLE_TIMELINE._replace(width=bucket_ns)
    samples = imu.select(
        *_RECORD_KEYS, *[finite_or_null(name).alias(name) for name in IMU_CHANNELS]
    )
    # `place` is a scalar sort key for (timestamp_ns, seq). Unlike the pair, it can be aggregated without another sort.
    if timeline.is_overfull(imu):
        sorted_samples = deduplicate_rows(samples).orderBy("run_id", *timeline.order)
        indexed_samples = timeline.sliced(
            checkpoint(
                sorted_samples.withColumn("place", F.monotonically_increasing_id())
            )
        )
    else:
        row_number = F.row_number().over(timeline.within_slice())
        indexed_samples = (
            timeline.sliced(samples)
            .withColumns({"place": row_number, "counts": timeline.counts()})
            .where("counts")
        )
    return (
        indexed_samples.groupBy(SLICE_COLUMN, "run_id")
        .agg(*[F.expr(summary_template.format(name)) for name in IMU_CHANNELS])
        .withColumn("bucket_start_ns", F.col(SLICE_COLUMN) * bucket_ns)
        .unpivot(
            ["run_id", "bucket_start_ns"], list(IMU_CHANNELS), "channel", "summary"
        )
        .where("summary.value_count > 0")
        .select("run_id", "channel", "bucket_start_ns", "summary.*")
    )


def with_latest_obd(imu: DataFrame, can: DataFrame) -> DataFrame:
    """Forward-fill each OBD-II signal, including zeros, onto the samples and add the age of the speed reading."""
    obd_readings = readings(can).selectExpr(
        "*", "IF(speed_mps IS NULL, NULL, timestamp_ns) AS speed_ns"
    )
    return asof_forward_fill(
        imu.select(*_RECORD_KEYS), obd_readings, [*SIGNAL_NAMES, "speed_ns"]
    ).selectExpr(
        *_RECORD_KEYS, *SIGNAL_NAMES, "timestamp_ns - speed_ns AS speed_age_ns"
    )


def compare_wheel_acceleration(imu: DataFrame, can: DataFrame) -> DataFrame:
    """Compute acceleration per second from wheel speed and from the accelerometer, and the residual between them."""
    second_no = period_index(SECOND_NS).alias("second_no")
    wheel_stats = (
        get_latest_by_key(
            get_speed_readings(can), ["run_id", "timestamp_ns"], "seq", ["speed_mps"]
        )
        .groupBy("run_id", second_no)
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr(
                "max_by(speed_mps, timestamp_ns) - min_by(speed_mps, timestamp_ns) AS gained_mps"
            ),
            F.expr(
                f"(max(timestamp_ns) - min(timestamp_ns)) / {SECOND_NS} AS elapsed_s"
            ),
        )
        .where("reading_count >= 2")
    )
    imu_stats = (
        deduplicate_rows(filter_valid_samples(imu, ("accel_x",)))
        .groupBy("run_id", second_no)
        .agg(
            F.count("*").alias("sample_count"), F.avg("accel_x").alias("imu_accel_mps2")
        )
    )
    return wheel_stats.join(imu_stats, ["run_id", "second_no"]).selectExpr(
        "run_id",
        "second_no",
        "reading_count",
        "sample_count",
        "gained_mps / elapsed_s AS wheel_accel_mps2",
        "imu_accel_mps2",
        "imu_accel_mps2 - gained_mps / elapsed_s AS residual_mps2",
    )


def fit_gyro_bias(imu: DataFrame, can: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares line of angular rate at standstill against temperature, per vehicle and axis."""

    def build_fit_sql(axis: str) -> str:
        slope = f"IF(min(warmth) < max(warmth), regr_slope(gyro_{axis}, warmth), 0)"
        return f"""struct(
            '{axis}' AS axis,
            count(*) AS sample_count,
            avg(gyro_{axis}) - {slope} * avg(warmth) AS bias_at_{CALIBRATION_TEMP_C}c,
            {slope} AS slope_per_c,
            sqrt(greatest(0, var_pop(gyro_{axis}) - pow({slope}, 2) * var_pop(warmth))) AS rmse)"""

    return (
        _filter_standstill_samples(imu, can, runs)
        .selectExpr("*", f"double(temperature_c) - {CALIBRATION_TEMP_C} AS warmth")
        .groupBy("vehicle_id")
        .agg(
            F.expr(f"array({', '.join(build_fit_sql(axis) for axis in 'xyz')}) AS fits")
        )
        .selectExpr("vehicle_id", "inline(fits)")
    )


def _filter_standstill_samples(
    imu: DataFrame, can: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return valid samples, with their vehicle_id, whose latest speed reading is 0 and within `STANDSTILL_NS`.

    Seconds not covered by such a reading are filtered out first, so their samples are never sorted.
    """
    speeds = checkpoint(join_per_run(get_speed_readings(can), get_run_vehicles(runs)))
    covered_seconds = F.sequence(
        period_index(SECOND_NS), floor_div(f"timestamp_ns + {STANDSTILL_NS}", SECOND_NS)
    )
    standstill_seconds = (
        speeds.where("speed_mps = 0")
        .select("run_id", F.explode(covered_seconds).alias("second_no"))
        .distinct()
    )
    candidates = (
        imu.where(is_finite(*GYRO_COLUMNS, "temperature_c"))
        .withColumn("second_no", period_index(SECOND_NS))
        .join(
            broadcast_if_small(standstill_seconds), ["second_no", "run_id"], "left_semi"
        )
        .select(*_RECORD_KEYS, *GYRO_COLUMNS, "temperature_c")
    )
    samples_with_speed = asof_backward(
        candidates, speeds, ["speed_mps", "vehicle_id"], STANDSTILL_NS
    )
    return samples_with_speed.where("speed_mps = 0")
