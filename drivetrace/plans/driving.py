"""Driving analytics jobs over the uploaded fused rows."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import driving, models, track
from drivetrace.settings import DEFAULT_STREAM_SETTINGS, StreamSettings
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import (
    Location,
    read_optional_table,
    read_table,
    stream_table,
)
from drivetrace.sources.workspace import checkpoint, job_dir
from drivetrace.streaming.uploads import LiveAverages, LiveSuddenDriving, LiveTrips


def _exports(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "fused_exports")


def speed_rpm_per_second(spark: SparkSession, data: Location) -> DataFrame:
    """Compute average speed and RPM per second, ordered by run and time.

    The `runs` table is optional; it is only used to add a wall-clock start time to each window.
    """
    averages = driving.compute_window_averages(
        _exports(spark, data), read_optional_table(spark, data, "runs")
    )
    return averages.orderBy("run_id", "window_start_ns")


def speed_rpm_per_second_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Incrementally update the per-second averages as files arrive, including late and re-uploaded files."""
    job = LiveAverages(spark, read_table(spark, data, "runs"), output_dir)
    return job.run(stream_table(spark, data, "fused_exports", pace), pace)


def fleet_speed_rpm_timeline(spark: SparkSession, data: Location) -> DataFrame:
    """Compute fleet-wide average speed and RPM per wall-clock second, ordered by time."""
    return driving.compute_fleet_averages(
        _exports(spark, data), read_table(spark, data, "runs")
    ).orderBy("window_start_time")


def sudden_acceleration(spark: SparkSession, data: Location) -> DataFrame:
    """Detect episodes of sudden acceleration and hard braking."""
    return driving.detect_harsh_events(_exports(spark, data))


def sudden_acceleration_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Incrementally update sudden acceleration and hard braking episodes as files are uploaded."""
    return LiveSuddenDriving(spark, output_dir).run(
        stream_table(spark, data, "fused_exports", pace), pace
    )


def drive_segments(spark: SparkSession, data: Location) -> DataFrame:
    """Sessionise each run into continuous trips, with distance and maximum speed."""
    return driving.sessionise_trips(_exports(spark, data))


def drive_segments_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Incrementally update trips as files are uploaded, merging trips when a late file fills the gap between them."""
    return LiveTrips(spark, output_dir).run(
        stream_table(spark, data, "fused_exports", pace), pace
    )


def vehicle_daily_summary(spark: SparkSession, data: Location) -> DataFrame:
    """Summarise each vehicle's driving per calendar day."""
    return driving.compute_daily_summaries(
        _exports(spark, data), read_table(spark, data, "runs")
    )


def hardest_braking_clips(spark: SparkSession, data: Location) -> DataFrame:
    """Extract two-second clips centred on each vehicle's three hardest braking events."""
    return driving.extract_braking_clips(
        _exports(spark, data), read_table(spark, data, "runs")
    )


def track_simplification(spark: SparkSession, data: Location) -> DataFrame:
    """Simplify each run's trajectory with a 5 cm tolerance."""
    return track.simplify_tracks(_exports(spark, data))


def motion_anomaly_scores(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline motion model for the fleet, then compute an anomaly score for every fused row."""
    features = checkpoint(models.extract_motion_features(_exports(spark, data)))
    model = models.MotionModel.fit(features)
    write_table(model.to_frame(spark), job_dir(spark, output_dir), "motion_model")
    return model.score(features)


def driving_state_clusters(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Fit and save four driving state clusters, then assign every recorded second to a cluster."""
    features = checkpoint(models.aggregate_features_per_second(_exports(spark, data)))
    model = models.DrivingStateModel.fit(features)
    write_table(model.to_frame(spark), job_dir(spark, output_dir), "driving_states")
    return model.label(features)
