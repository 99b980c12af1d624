"""Jobs that assemble and process frames anchored to LiDAR sweeps."""

import logging

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import frames
from drivetrace.operators.repeats import deduplicate_if_skewed
from drivetrace.settings import (
    FRAME_LOG_EXPORT_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    ExportSettings,
    StreamSettings,
)
from drivetrace.sources.schemas import ValidationError
from drivetrace.sources.sinks import (
    ROTATION_PARTITION_COLUMNS,
    repartition_by_rotation,
    read_rotated,
    write_rotated,
    write_table,
)
from drivetrace.sources.tables import Location, read_sensors, read_table, stream_sensors
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.sensors import StreamingFrameJob

log = logging.getLogger(__name__)


def frame_assembly(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Build and write one nested frame per LiDAR sweep, with its points, nearest IMU sample and CAN messages."""
    output_df = write_table(
        frames.assemble_frames(read_sensors(spark, data)),
        job_dir(spark, output_dir),
        "frames",
    )
    counts = output_df.selectExpr("count(*)", "count_if(imu_stale)").first()
    log.info("%d frames assembled, %d with a stale inertial sample", *counts)
    return output_df


def frame_assembly_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Assemble nested frames as IMU, CAN and LiDAR files arrive."""
    return StreamingFrameJob(spark, output_dir).run(
        stream_sensors(spark, data, pace).tagged(), pace
    )


def frame_imu_nearest(spark: SparkSession, data: Location) -> DataFrame:
    """Join each LiDAR sweep to the nearest IMU sample within 5 ms."""
    return frames.join_nearest_samples(
        read_table(spark, data, "lidar_points"), read_table(spark, data, "imu_samples")
    )


def point_imu_interpolation(spark: SparkSession, data: Location) -> DataFrame:
    """Interpolate acceleration and angular velocity at each LiDAR point's timestamp."""
    return frames.interpolate_at_points(
        read_table(spark, data, "lidar_points"), read_table(spark, data, "imu_samples")
    )


def frame_can_messages(spark: SparkSession, data: Location) -> DataFrame:
    """Join each LiDAR sweep to the CAN messages sent during it."""
    return frames.join_frame_messages(
        read_table(spark, data, "lidar_points"), read_table(spark, data, "can_frames")
    )


def frame_log_flatten(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    export: ExportSettings = FRAME_LOG_EXPORT_SETTINGS,
) -> DataFrame:
    """Flatten logged frames into columns and write them to files rotated by time and frame count."""
    path = f"{job_dir(spark, output_dir)}/flat_frames"
    logged_df = read_table(spark, data, "logged_frames")
    flat_df = frames.flatten_frames(
        repartition_by_rotation(deduplicate_if_skewed(logged_df), export),
        keep=ROTATION_PARTITION_COLUMNS,
    )
    write_rotated(flat_df, path, export)
    output_df = read_rotated(
        spark, path, flat_df.drop(*ROTATION_PARTITION_COLUMNS).schema
    )

    join_keys = ["run_id", "seq"]
    write_counts = (
        logged_df.select(*join_keys)
        .distinct()
        .join(output_df.groupBy(*join_keys).count(), join_keys, "left")
    )
    expected, written_once = write_counts.selectExpr(
        "count(*)", "count_if(count = 1)"
    ).first()
    if written_once != expected:
        raise ValidationError(
            f"only {written_once} of {expected} frames were written exactly once"
        )
    return output_df.drop(*ROTATION_PARTITION_COLUMNS)


def frame_points_unnest(spark: SparkSession, data: Location) -> DataFrame:
    """Explode logged frames into one row per point."""
    return frames.explode_points(read_table(spark, data, "logged_frames"))


def frame_diagnostics(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Write per-frame statistics, plus a separate table of frames with sudden acceleration or a sensor dropout."""
    output_dir = job_dir(spark, output_dir)
    diagnostics = frames.diagnose_frames(read_table(spark, data, "logged_frames"))
    statistics = write_table(diagnostics, output_dir, "frame_statistics")
    write_table(frames.filter_flagged_frames(statistics), output_dir, "frame_anomalies")
    return statistics
