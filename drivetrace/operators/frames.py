"""Assemble one frame per LiDAR sweep from raw sensor rows, and analyse logged frames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.can import RPM, SPEED, THROTTLE, decode_last_signal_value
from drivetrace.functions.clock import FRAME_NS, MINUTE_NS, SECOND_NS, period_index
from drivetrace.functions.lidar import COORDINATES, count_forward_points, is_forward
from drivetrace.functions.numeric import finite_or_null, is_finite, norm
from drivetrace.operators.asof import TOLERANCE_NS, asof_interpolate
from drivetrace.operators.can import mask_identifiers
from drivetrace.operators.imu import filter_valid_samples
from drivetrace.operators.joins import (
    interval_join,
    join_per_run,
    outer_join_by_aggregation,
)
from drivetrace.operators.repeats import deduplicate_rows
from drivetrace.operators.timeline import (
    FRAME_TIMELINE,
    MAX,
    Timeline,
    running,
    with_previous,
)
from drivetrace.settings import (
    ONBOARD_FUSION_SETTINGS,
    SUDDEN_ACCEL_THRESHOLD_MPS2,
    ForwardSector,
)
from drivetrace.sources.schemas import MAG_COLUMNS, MOTION_COLUMNS
from drivetrace.sources.tables import Sensors
from drivetrace.sources.workspace import checkpoint

# A longer gap between consecutive logged frames indicates a missing frame.
MAX_FRAME_GAP_NS = FRAME_NS * 3 // 2

_FRAME_KEYS = ["frame_no", "run_id"]
_POINT_FIELDS = (*COORDINATES, "intensity")
_SAMPLE_FIELDS = ("timestamp_ns", *MOTION_COLUMNS, *MAG_COLUMNS)
_MESSAGE_FIELDS = ("timestamp_ns", "can_id", "dlc", "data")


def compute_frame_anchors(points: DataFrame) -> DataFrame:
    """Return one checkpointed row per run and non-empty sweep, with its earliest point timestamp as `anchor_ns`."""
    points_by_frame = points.groupBy("run_id", period_index(FRAME_NS).alias("frame_no"))
    return checkpoint(points_by_frame.agg(F.min("timestamp_ns").alias("anchor_ns")))


def join_nearest_samples(
    points: DataFrame, imu: DataFrame, tolerance_ns: int = TOLERANCE_NS
) -> DataFrame:
    """Join each frame to the valid IMU sample nearest its anchor, with nulls if none is within the tolerance."""
    anchors = compute_frame_anchors(points)
    nearest_samples = _find_nearest_to_anchors(
        anchors, filter_valid_samples(imu), f"anchor_ns - {tolerance_ns}", tolerance_ns
    )
    return anchors.join(nearest_samples, _FRAME_KEYS, "left").selectExpr(
        "run_id",
        "frame_no",
        "anchor_ns",
        "nearest.seq AS imu_seq",
        "nearest.timestamp_ns - anchor_ns AS offset_ns",
        *[f"nearest.{name}" for name in MOTION_COLUMNS],
    )


def interpolate_at_points(
    points: DataFrame, imu: DataFrame, tolerance_ns: int = TOLERANCE_NS
) -> DataFrame:
    """Interpolate acceleration and angular velocity at each point's timestamp, for motion compensation within a sweep."""
    return asof_interpolate(
        points.select("run_id", "seq", "timestamp_ns"),
        filter_valid_samples(imu),
        MOTION_COLUMNS,
        tolerance_ns,
    )


def join_frame_messages(points: DataFrame, can: DataFrame) -> DataFrame:
    """Return one row per frame and CAN message sent in the sweep period starting at its anchor. Windows may overlap."""
    return _join_messages_to_windows(
        compute_frame_anchors(points), deduplicate_rows(can)
    ).selectExpr(
        "run_id",
        "frame_no",
        "seq AS can_seq",
        "anchor_ns",
        "timestamp_ns - anchor_ns AS offset_ns",
        "can_id",
        "dlc",
        "data",
    )


def assemble_frames(sensors: Sensors) -> DataFrame:
    """Build one nested row per sweep, with its points and CAN messages in time order and the nearest IMU sample.

    If no valid sample is within the tolerance, set `imu_stale` and fall back to the latest earlier sample, if any.
    """
    anchors = compute_frame_anchors(sensors.lidar)
    point_clouds = _lists(
        sensors.lidar.withColumn("frame_no", period_index(FRAME_NS)),
        _POINT_FIELDS,
        "points",
    )
    messages = _lists(
        _join_messages_to_windows(anchors, sensors.can), _MESSAGE_FIELDS, "messages"
    )
    return (
        point_clouds.join(
            _select_frame_samples(anchors, sensors.imu), _FRAME_KEYS, "left"
        )
        .join(messages, _FRAME_KEYS, "left")
        .selectExpr(
            "run_id",
            "frame_no",
            "anchor_ns",
            "bigint(size(points)) AS num_points",
            "points",
            "imu",
            "imu_stale",
            "coalesce(messages, array()) AS can_messages",
        )
    )


def flatten_frames(frames: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested frames into scalar and array columns, with the last value of each OBD-II signal per frame.

    `keep` lists extra passthrough columns. No shuffle is needed if the frames are already partitioned by them.
    """
    return deduplicate_rows(frames.drop("num_points")).select(
        *keep,
        "run_id",
        "seq",
        "timestamp_ns",
        *[F.expr(f"points.{name} AS lidar_{name}") for name in _POINT_FIELDS],
        *[F.expr(f"imu.{name} AS imu_{name}") for name in _SAMPLE_FIELDS],
        F.expr("bigint(coalesce(array_size(can_messages), 0)) AS can_count"),
        decode_last_signal_value(SPEED, "can_messages").alias("can_speed"),
        decode_last_signal_value(RPM, "can_messages").alias("can_rpm"),
        decode_last_signal_value(THROTTLE, "can_messages").alias("can_throttle"),
    )


def explode_points(
    frames: DataFrame, sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector
) -> DataFrame:
    """Explode logged frames into one row per point, adding its range and a forward-sector flag."""
    return (
        deduplicate_rows(frames.select("run_id", "seq", "timestamp_ns", "points"))
        .selectExpr(
            "run_id",
            "seq",
            "timestamp_ns",
            "posexplode(points) AS (point_index, point)",
        )
        .select("run_id", "seq", "point_index", "timestamp_ns", "point.*")
        .withColumns(
            {
                "range_m": F.when(is_finite(*COORDINATES), norm(*COORDINATES)),
                "is_forward": is_forward(sector),
            }
        )
    )


def diagnose_frames(
    frames: DataFrame, sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector
) -> DataFrame:
    """Compute point density, CAN message rate and yaw rate drift since the run's start for each logged frame.

    Also adds alarm flags for sudden acceleration, LiDAR dropout and IMU dropout.
    """
    metrics = frames.select(
        "run_id",
        "seq",
        "timestamp_ns",
        F.expr("bigint(coalesce(array_size(points.x), 0)) AS point_count"),
        (count_forward_points("points", sector) / sector.volume_m3).alias(
            "forward_density"
        ),
        F.expr(
            f"{SECOND_NS / FRAME_NS}D * coalesce(array_size(can_messages.dlc), 0) AS can_per_s"
        ),
        finite_or_null("imu.gyro_z").alias("gyro_z"),
        finite_or_null("imu.accel_x").alias("accel_x"),
        F.expr(
            f"(abs(try_subtract(imu.timestamp_ns, timestamp_ns)) <= {TOLERANCE_NS}) IS NOT TRUE AS imu_dropout"
        ),
    )
    metrics = checkpoint(deduplicate_rows(metrics))
    baselines = (
        metrics.where("gyro_z IS NOT NULL")
        .groupBy("run_id")
        .agg(F.expr("min_by(gyro_z, (timestamp_ns, seq)) AS first_gyro_z"))
    )
    timeline = Timeline(("timestamp_ns", "seq"), 10 * MINUTE_NS)
    metrics_with_baseline = join_per_run(timeline.balanced(metrics), baselines, "left")
    return with_previous(metrics_with_baseline, timeline, ["timestamp_ns"]).selectExpr(
        "run_id",
        "seq",
        "timestamp_ns",
        "point_count",
        "forward_density",
        "can_per_s",
        "double(gyro_z) - first_gyro_z AS gyro_z_drift",
        f"(abs(accel_x) > {SUDDEN_ACCEL_THRESHOLD_MPS2}D) IS TRUE AS sudden_acceleration",
        "timestamp_ns - previous.timestamp_ns AS gap_ns",
        f"(timestamp_ns - previous.timestamp_ns > {MAX_FRAME_GAP_NS}) IS TRUE AS lidar_dropout",
        "imu_dropout",
    )


def filter_flagged_frames(diagnostics: DataFrame) -> DataFrame:
    """Return the diagnosed frames with at least one alarm flag set."""
    return diagnostics.where("sudden_acceleration OR lidar_dropout OR imu_dropout")


def _lists(df: DataFrame, fields: tuple[str, ...], output_column: str) -> DataFrame:
    """Collect each frame's distinct rows into an array of structs, sorted by timestamp and then `seq`."""
    entry_expr = f"struct(timestamp_ns, seq, struct({', '.join(fields)}) AS entry)"
    return df.groupBy(*_FRAME_KEYS).agg(
        F.expr(f"sort_array(collect_set({entry_expr})).entry AS {output_column}")
    )


def _join_messages_to_windows(anchors: DataFrame, can: DataFrame) -> DataFrame:
    messages = mask_identifiers(can.select("run_id", "seq", *_MESSAGE_FIELDS))
    return interval_join(
        anchors, messages, "anchor_ns", f"anchor_ns + {FRAME_NS}", FRAME_NS
    )


def _sample_struct(samples: DataFrame) -> Column:
    """Build a sample struct that sorts by timestamp and then `seq`."""
    return F.struct(
        "timestamp_ns", "seq", *samples.drop("run_id", "timestamp_ns", "seq").columns
    )


def _find_nearest_to_anchors(
    anchors: DataFrame, samples: DataFrame, start_expr: str, tolerance_ns: int
) -> DataFrame:
    """Find each frame's `nearest` sample between `start_expr` and `tolerance_ns` after its anchor.

    Anchors are one sweep apart, so this interval join discards most samples and is cheaper than a general as-of join.
    """
    proximity_key = F.expr("(-abs(timestamp_ns - anchor_ns), -timestamp_ns, seq)")
    candidates = interval_join(
        anchors, samples, start_expr, f"anchor_ns + {tolerance_ns + 1}", FRAME_NS
    )
    return candidates.groupBy(*_FRAME_KEYS).agg(
        F.max_by(_sample_struct(samples), proximity_key).alias("nearest")
    )


def _select_frame_samples(anchors: DataFrame, imu: DataFrame) -> DataFrame:
    """Select each frame's `imu` sample and compute `imu_stale`.

    A fallback sample either comes from the frame's own sweep or is the last sample of an earlier sweep.
    """
    samples = filter_valid_samples(imu, (*MOTION_COLUMNS, *MAG_COLUMNS))
    start_expr = f"least(frame_no * {FRAME_NS}, anchor_ns - {TOLERANCE_NS})"
    latest_per_sweep = samples.groupBy(
        period_index(FRAME_NS).alias("frame_no"), "run_id"
    ).agg(F.max(_sample_struct(samples)).alias("latest"))
    sweeps = outer_join_by_aggregation(
        _FRAME_KEYS,
        [
            anchors,
            _find_nearest_to_anchors(anchors, samples, start_expr, TOLERANCE_NS),
            latest_per_sweep,
        ],
    )
    return (
        running(checkpoint(sweeps), FRAME_TIMELINE, {"latest": MAX}, exclusive=True)
        .where("anchor_ns IS NOT NULL")
        .select(
            *_FRAME_KEYS,
            "anchor_ns",
            F.coalesce("nearest", "latest").dropFields("seq").alias("imu"),
        )
        .selectExpr(
            "*",
            f"(anchor_ns - imu.timestamp_ns <= {TOLERANCE_NS}) IS NOT TRUE AS imu_stale",
        )
    )
