"""IMU jobs: orientation estimation and sensor health."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import imu, imu_health, orientation
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, FusionSettings
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import Location, read_table
from drivetrace.sources.workspace import job_dir

SWEEP_PERMILLES = (900, 950, 980, 990, 995)


def _read_imu_samples(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "imu_samples")


def imu_tick_mean(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Compute the mean angular velocity and gravity-compensated acceleration per tick."""
    return imu.compute_tick_means(_read_imu_samples(spark, data), fusion)


def accel_tilt(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Estimate each tick's pitch and roll from the direction of gravity."""
    return imu.compute_tick_tilts(_read_imu_samples(spark, data), fusion)


def gyro_integration(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Estimate orientation by gyroscope integration alone, to show the drift that the filter has to correct."""
    return orientation.integrate_gyro(_read_imu_samples(spark, data), fusion)


def orientation_filter(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Estimate each run's orientation with a complementary filter over gyroscope and accelerometer data."""
    return orientation.filter_orientation(_read_imu_samples(spark, data), fusion)


def orientation_filter_approx(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Estimate orientation with a tolerance of 1e-4, which needs shorter warm-ups and fewer replays."""
    orientation_df = orientation.filter_orientation(
        _read_imu_samples(spark, data), fusion, orientation.APPROX_TOLERANCE
    )
    return orientation_df.drop("yaw_rad", "blended")


def filter_weight_sweep(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Replay every run with five gyroscope weights, to tune the orientation filter."""
    return orientation.sweep_weights(
        _read_imu_samples(spark, data), SWEEP_PERMILLES, fusion
    )


def tick_imu_fallback(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Forward-fill IMU dropouts with the last valid sample and flag stale values."""
    return imu.get_latest_sample_per_tick(_read_imu_samples(spark, data), fusion)


def imu_drift(spark: SparkSession, data: Location) -> DataFrame:
    """Compute the gyroscope's offset, drift and mean temperature per second."""
    return imu_health.compute_drift_per_second(_read_imu_samples(spark, data))


def imu_stuck_readings(spark: SparkSession, data: Location) -> DataFrame:
    """Find stuck-sensor intervals, in which samples keep arriving with identical values."""
    return imu_health.find_stuck_intervals(_read_imu_samples(spark, data))


def imu_sampling_jitter(spark: SparkSession, data: Location) -> DataFrame:
    """Measure each run's sampling jitter against the period that the orientation filter assumes."""
    return imu_health.compute_sampling_jitter(_read_imu_samples(spark, data))


def imu_plot_envelope(spark: SparkSession, data: Location) -> DataFrame:
    """Downsample the IMU channels to 10 Hz for plotting, preserving their peaks."""
    return imu_health.compute_plot_envelope(_read_imu_samples(spark, data))


def imu_latest_obd(spark: SparkSession, data: Location) -> DataFrame:
    """As-of join each IMU sample to the latest speed, RPM and throttle readings."""
    return imu_health.with_latest_obd(
        _read_imu_samples(spark, data), read_table(spark, data, "can_frames")
    )


def speed_imu_consistency(spark: SparkSession, data: Location) -> DataFrame:
    """Compare the accelerometer with the change in wheel speed, to find tilted or faulty sensors."""
    return imu_health.compare_wheel_acceleration(
        _read_imu_samples(spark, data), read_table(spark, data, "can_frames")
    )


def gyro_temperature_model(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Fit each vehicle's gyroscope bias against temperature on stationary samples and write a calibration table."""
    can_df = read_table(spark, data, "can_frames")
    runs_df = read_table(spark, data, "runs")
    calibration_df = imu_health.fit_gyro_bias(
        _read_imu_samples(spark, data), can_df, runs_df
    )
    return write_table(calibration_df, job_dir(spark, output_dir), "gyro_calibration")
