"""Sensor fusion jobs for IMU, CAN and LiDAR data."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import coverage
from drivetrace.operators.audit import audit_fusion
from drivetrace.operators.fusion import (
    compute_frame_poses,
    fuse,
    build_occupancy_grid,
    dead_reckon,
)
from drivetrace.settings import (
    CORRECTED_FUSION_SETTINGS,
    ONBOARD_FUSION_SETTINGS,
    ROTATED_EXPORT_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    ExportSettings,
    FusionSettings,
    StreamSettings,
)
from drivetrace.sources.schemas import FUSED_SCHEMA
from drivetrace.sources.sinks import (
    read_rotated,
    verify_export,
    write_rotated,
    write_table,
)
from drivetrace.sources.tables import Location, read_sensors, read_table, stream_sensors
from drivetrace.sources.workspace import job_dir, scratch_dir
from drivetrace.streaming.fusion import StreamingFusionJob


def fuse_and_export(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
    export: ExportSettings = ROTATED_EXPORT_SETTINGS,
) -> DataFrame:
    """Fuse recorded IMU, CAN and LiDAR rows into one row per tick and export them as rotated Parquet files."""
    path = f"{job_dir(spark, output_dir)}/fused"
    write_rotated(fuse(read_sensors(spark, data), fusion), path, export)
    output_df = read_rotated(spark, path)
    verify_export(output_df)
    return output_df.select(*FUSED_SCHEMA.names)


def fuse_and_export_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
    export: ExportSettings = ROTATED_EXPORT_SETTINGS,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Fuse and export sensor rows as files arrive, preserving per-run state across micro-batches and restarts."""
    return StreamingFusionJob(spark, output_dir, fusion, export).run(
        stream_sensors(spark, data, pace).tagged(), pace
    )


def fusion_corrected(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = CORRECTED_FUSION_SETTINGS,
) -> DataFrame:
    """Fuse sensor rows without the three on-board errors: gravity bias, ignored zero readings and the LiDAR point cap."""
    return fuse(read_sensors(spark, data), fusion)


def fusion_late_backfill(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
    export: ExportSettings = ROTATED_EXPORT_SETTINGS,
) -> DataFrame:
    """Fuse and write the on-time rows, then backfill late-arriving rows and count them per tick."""
    sensors = read_sensors(spark, data)
    job = StreamingFusionJob(
        spark, output_dir, fusion, export, tallies={"late_rows": "is_late"}
    )
    flagged_df = coverage.flag_late_rows(job.prepare(sensors.tagged()), sensors)
    with scratch_dir(spark) as staging_dir:
        flagged_df.write.parquet(staging_dir, partitionBy="is_late")
        for partition_filter in ("NOT is_late", "is_late"):
            job.deliver(
                spark.read.schema(flagged_df.schema)
                .parquet(staging_dir)
                .where(partition_filter)
            )
    return job.result()


def dead_reckoning(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Estimate each run's heading, velocity and trajectory from IMU samples and wheel speed."""
    return dead_reckon(
        read_table(spark, data, "imu_samples"),
        read_table(spark, data, "can_frames"),
        fusion,
    )


def lidar_frame_poses(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Return one fused pose per LiDAR sweep instead of one per tick."""
    return compute_frame_poses(read_sensors(spark, data), fusion)


def world_occupancy_grid(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Build each run's occupancy grid, using dead-reckoned poses to transform LiDAR points to world coordinates."""
    return build_occupancy_grid(read_sensors(spark, data), fusion)


def onboard_fusion_audit(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Compare on-board and offline fusion output to find devices that drop or delay samples."""
    onboard = read_table(spark, data, "onboard_exports")
    runs = read_table(spark, data, "runs")
    audit = audit_fusion(
        onboard, fuse(read_sensors(spark, data), fusion), runs, fusion.tick_ns
    )
    return write_table(audit, job_dir(spark, output_dir), "fusion_audit")
