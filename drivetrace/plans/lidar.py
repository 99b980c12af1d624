"""LiDAR point cloud jobs."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import backlog, clouds, lidar
from drivetrace.settings import (
    DEFAULT_BACKLOG_SETTINGS,
    ONBOARD_FUSION_SETTINGS,
    BacklogSettings,
    FusionSettings,
)
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import Location, read_table
from drivetrace.sources.workspace import job_dir


def _read_lidar_points(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "lidar_points")


def lidar_tick_head(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Return the points that fusion uses in each tick, flagging those in the forward sector."""
    return lidar.limit_points_per_tick(_read_lidar_points(spark, data), fusion)


def lidar_forward_density(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Compute the point density in the forward sector for every tick."""
    return lidar.forward_density(_read_lidar_points(spark, data), fusion)


def lidar_cap_loss(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Count the points in each run that the per-tick limit excludes from fusion."""
    return lidar.count_truncated_points(_read_lidar_points(spark, data), fusion)


def lidar_backlog_report(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    queue: BacklogSettings = DEFAULT_BACKLOG_SETTINGS,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Simulate the backlog and drops for each LiDAR queue capacity, consuming 500 points per tick by default."""
    reports_df = backlog.backlog_reports(_read_lidar_points(spark, data), queue, fusion)
    return write_table(reports_df, job_dir(spark, output_dir), "backlog_reports")


def frame_density(spark: SparkSession, data: Location) -> DataFrame:
    """Compute point counts, forward density and range per frame (one sensor rotation)."""
    return lidar.frame_statistics(_read_lidar_points(spark, data))


def forward_clearance(spark: SparkSession, data: Location) -> DataFrame:
    """Compute the distance and time headway to the nearest forward point in each frame."""
    return lidar.compute_clearances(
        _read_lidar_points(spark, data), read_table(spark, data, "can_frames")
    )


def lidar_ring_health(spark: SparkSession, data: Location) -> DataFrame:
    """Find failing lasers by comparing each ring's echo rate with that of the sensor's other rings."""
    return lidar.compute_ring_health(
        _read_lidar_points(spark, data), read_table(spark, data, "runs")
    )


def point_cloud_voxels(spark: SparkSession, data: Location) -> DataFrame:
    """Downsample each frame to one point per 0.5 m voxel, for 3D plots."""
    return clouds.voxelise(_read_lidar_points(spark, data))


def point_cloud_sample(spark: SparkSession, data: Location) -> DataFrame:
    """Draw a deterministic uniform sample of 1,000 echoes from each run, for scatter plots."""
    return clouds.sample_points(_read_lidar_points(spark, data))


def obstacle_clusters(spark: SparkSession, data: Location) -> DataFrame:
    """Cluster each frame's points at vehicle height into obstacles."""
    return clouds.find_obstacles(_read_lidar_points(spark, data))
