"""Settings for the fusion, export and streaming jobs. The defaults match the on-board units."""

from collections.abc import Iterable
from dataclasses import dataclass

from drivetrace.functions.clock import SECOND_NS

# Standard gravity in m/s^2.
GRAVITY = 9.80665

# Supported Parquet compression codecs for exports.
COMPRESSIONS = ("snappy", "zstd", "gzip", "none")

# Capacity of each on-board queue, and the output queue of each stage.
QUEUE_CAPACITIES = {
    "lidar": 65536,
    "imu": 8192,
    "can_raw": 4096,
    "obd": 4096,
    "fused": 4096,
}
STAGE_QUEUES = {"lidar": "lidar", "imu": "imu", "can": "obd", "fused": "fused"}

# Interval between health reports, and the latency limit for fusing a frame.
REPORT_INTERVAL_S = 5
LATENCY_LIMIT_MS = 10

# Longitudinal acceleration threshold, in m/s^2, for sudden acceleration or braking.
SUDDEN_ACCEL_THRESHOLD_MPS2 = 3.0


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if value is not None and value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class ForwardSector:
    """The region ahead of the sensor. Its bounds are exclusive and it has no maximum range."""

    half_width_m: float = 2.0
    min_z_m: float = -1.0
    max_z_m: float = 2.0
    volume_m3: float = 12.0

    def __post_init__(self) -> None:
        _require_positive(self, "half_width_m", "volume_m3")


@dataclass(frozen=True)
class FusionSettings:
    """Sensor fusion settings.

    Attributes:
        output_hz: Fused rows per second. One period is called a tick.
        imu_rate_hz: Nominal IMU sample rate. Every sample is integrated over one period, regardless of its timestamp.
        gyro_weight: Gyroscope weight in the complementary filter; the accelerometer tilt gets the remainder.
        seed_gravity: Add one g to each tick's acceleration sum, as the units do. It biases z by g/n.
        keep_zero: Let an OBD-II reading of 0 replace the forward-filled value. The units ignore such readings.
        max_points: Maximum LiDAR points used per tick, oldest first. None sets no limit.
        sector: The region in which LiDAR points count towards the forward density.
    """

    output_hz: int = 100
    imu_rate_hz: int = 1000
    gyro_weight: float = 0.98
    seed_gravity: bool = True
    keep_zero: bool = False
    max_points: int | None = 500
    sector: ForwardSector = ForwardSector()

    def __post_init__(self) -> None:
        _require_positive(self, "output_hz", "imu_rate_hz", "max_points")
        if SECOND_NS % self.output_hz:
            raise ValueError(
                f"output_hz must give a whole number of nanoseconds per tick, not {self.output_hz}"
            )
        if not 0 <= self.gyro_weight <= 1:
            raise ValueError(
                f"gyro_weight must lie between 0 and 1, not {self.gyro_weight}"
            )

    @property
    def tick_ns(self) -> int:
        return SECOND_NS // self.output_hz

    @property
    def tick_s(self) -> float:
        return 1 / self.output_hz


ONBOARD_FUSION_SETTINGS = FusionSettings()
CORRECTED_FUSION_SETTINGS = FusionSettings(
    seed_gravity=False, keep_zero=True, max_points=None
)


@dataclass(frozen=True)
class ExportSettings:
    """File layout and compression settings for Parquet exports.

    Attributes:
        rotation_s: File rotation interval in seconds, measured on the run's clock.
        rows_per_group: Rows per row group. None uses the Parquet default.
        max_rows_per_file: Maximum rows per file within one rotation interval. None sets no limit.
        compression: One of `COMPRESSIONS`.
    """

    rotation_s: int = 60
    rows_per_group: int | None = 1000
    max_rows_per_file: int | None = None
    compression: str = "snappy"

    def __post_init__(self) -> None:
        _require_positive(self, "rotation_s", "rows_per_group", "max_rows_per_file")
        if self.compression not in COMPRESSIONS:
            raise ValueError(
                f"compression must be one of {', '.join(COMPRESSIONS)}, not {self.compression!r}"
            )

    @property
    def rotation_ns(self) -> int:
        return self.rotation_s * SECOND_NS


ROTATED_EXPORT_SETTINGS = ExportSettings()
FRAME_LOG_EXPORT_SETTINGS = ExportSettings(
    rotation_s=600, rows_per_group=None, max_rows_per_file=3000
)
ARCHIVE_EXPORT_SETTINGS = ExportSettings(
    rows_per_group=None, max_rows_per_file=1_000_000, compression="zstd"
)


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        trigger_s: Trigger interval in seconds; the job runs until stopped. None processes available files and stops.
        max_files_per_batch: Maximum files read from each source per micro-batch. None reads all available files.
    """

    trigger_s: int | None = None
    max_files_per_batch: int | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "trigger_s", "max_files_per_batch")


DEFAULT_STREAM_SETTINGS = StreamSettings()


@dataclass(frozen=True)
class DecodeSettings:
    """OBD-II decoding settings. `strict_dlc` rejects responses whose value extends past the frame's declared length."""

    strict_dlc: bool = False


LENIENT_DECODE_SETTINGS = DecodeSettings()


def _require_powers_of_two(capacities: Iterable[int]) -> None:
    for capacity in capacities:
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError(
                f"a queue's capacity must be a power of two, not {capacity}"
            )


@dataclass(frozen=True)
class QueueSettings:
    """The capacity of each on-board queue."""

    lidar_capacity: int = QUEUE_CAPACITIES["lidar"]
    imu_capacity: int = QUEUE_CAPACITIES["imu"]
    can_raw_capacity: int = QUEUE_CAPACITIES["can_raw"]
    obd_capacity: int = QUEUE_CAPACITIES["obd"]
    fused_capacity: int = QUEUE_CAPACITIES["fused"]

    def __post_init__(self) -> None:
        _require_powers_of_two(self.capacities.values())

    @property
    def capacities(self) -> dict[str, int]:
        return {queue: getattr(self, f"{queue}_capacity") for queue in QUEUE_CAPACITIES}


DEFAULT_QUEUE_SETTINGS = QueueSettings()
RESIZED_QUEUE_SETTINGS = QueueSettings(lidar_capacity=131072, imu_capacity=4096)


@dataclass(frozen=True)
class ReportSettings:
    """The interval between health reports, in seconds."""

    report_interval_s: int = REPORT_INTERVAL_S

    def __post_init__(self) -> None:
        _require_positive(self, "report_interval_s")


DEFAULT_REPORT_SETTINGS = ReportSettings()
LONG_INTERVAL_REPORT_SETTINGS = ReportSettings(report_interval_s=10)


@dataclass(frozen=True)
class BacklogSettings:
    """The LiDAR queue capacities to compare, and the report interval in seconds."""

    capacities: tuple[int, ...] = (1024, 2048, 4096, 65536)
    report_interval_s: int = REPORT_INTERVAL_S

    def __post_init__(self) -> None:
        _require_positive(self, "report_interval_s")
        _require_powers_of_two(self.capacities or [0])


DEFAULT_BACKLOG_SETTINGS = BacklogSettings()
