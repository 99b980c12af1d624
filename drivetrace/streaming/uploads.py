"""Streaming jobs over uploaded fused rows: export, per-second averages, trips and harsh driving events."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from drivetrace.functions.clock import MINUTE_NS, floor_div, period_index
from drivetrace.operators import driving
from drivetrace.operators.timeline import EpisodeMergeRule
from drivetrace.session import create_empty_df
from drivetrace.settings import ROTATED_EXPORT_SETTINGS, ExportSettings
from drivetrace.sources import files
from drivetrace.sources.schemas import FUSED_FIELDS, TABLE_SCHEMAS
from drivetrace.sources.sinks import (
    ROTATION_PARTITION_COLUMNS,
    ExportReport,
    ensure_rotation_matches,
    count_written,
    parquet_options,
    read_rotated,
    with_rotation,
)
from drivetrace.streaming.job import VersionedStreamJob, StreamJob


class LiveExport(StreamJob):
    """Append every row to rotated files in `fused/`. Spark's file sink commits each batch atomically, exactly once.

    Each task writes the rows that it read, without a shuffle, so a rotation may get several files from one batch.
    """

    SCHEMA = StructType(
        [field for field in TABLE_SCHEMAS["fused_exports"] if field.name != "file_name"]
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        export: ExportSettings = ROTATED_EXPORT_SETTINGS,
    ) -> None:
        super().__init__(spark, output_dir)
        self.export = export
        self.path = f"{self.output_dir}/fused"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ensure_rotation_matches(self.spark, self.path, self.export)
        writer = with_rotation(
            stream_df.select(*self.SCHEMA.names), self.export
        ).writeStream.format("parquet")
        return writer.partitionBy(*ROTATION_PARTITION_COLUMNS).options(
            path=self.path, **parquet_options(self.export)
        )

    def result(self) -> DataFrame:
        columns = ["run_id", "rotation", "uploaded_at", *FUSED_FIELDS.names]
        if not files.exists(self.spark, self.path):
            return with_rotation(
                create_empty_df(self.spark, self.SCHEMA), self.export
            ).select(*columns)
        return self._stored().select(*columns)

    def report(self) -> ExportReport:
        return count_written(self._stored())

    def _stored(self) -> DataFrame:
        return read_rotated(self.spark, self.path, self.SCHEMA)


class _UploadHistoryJob(VersionedStreamJob):
    """A job that retains selected columns of every upload, since a later upload may supersede any row."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, value_columns: Sequence[str]
    ) -> None:
        super().__init__(spark, output_dir)
        self.values = value_columns
        self.uploads = self.journal("uploads", "run_id", "minute")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        versions = stream_df.select(
            "run_id", "timestamp_ns", "uploaded_at", *self.values
        )
        return versions.withColumn("minute", period_index(MINUTE_NS))


class LiveAverages(_UploadHistoryJob):
    """Maintain per-second averages of vehicle speed and engine RPM."""

    COLUMNS = """run_id bigint, window_start_ns bigint, window_start_time timestamp_ntz, row_count bigint,
        avg_speed_mps double, avg_rpm double"""

    def __init__(
        self, spark: SparkSession, runs: DataFrame, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, ["speed_mps", "rpm"])
        self.runs = runs
        self.windows = self.table("windows", "run_id", "minute")

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.uploads.publish(revision, batch_df)
        averages = driving.compute_window_averages(
            self.uploads.read_touched(revision), self.runs
        )
        with_minute = averages.withColumn(
            "minute", floor_div("window_start_ns", MINUTE_NS)
        )
        self.windows.publish(revision, with_minute, self.uploads.touched(revision))

    def result(self) -> DataFrame:
        return self.current(self.windows, self.COLUMNS)


class _LiveEpisodes(_UploadHistoryJob):
    """Maintain episodes that new rows may extend, merge, split or retract. Open episodes are stored as is.

    Each affected minute is aggregated into partial episodes. A run's episodes are then rebuilt from those partials,
    typically one per minute, and never from its raw rows.
    """

    COLUMNS: str

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        value_columns: Sequence[str],
        extract_segments: Callable[[DataFrame], DataFrame],
        merge_rule: EpisodeMergeRule,
    ) -> None:
        super().__init__(spark, output_dir, value_columns)
        self.cut, self.rule = extract_segments, merge_rule
        self.parts = self.table("parts", "run_id", "minute")
        self.episodes = self.table("episodes", "run_id")

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.uploads.publish(revision, batch_df)
        affected_slices = self.uploads.touched(revision)
        minute_rule = self.rule._replace(line=self.rule.line._replace(width=MINUTE_NS))
        partials = minute_rule.within_slices(
            self.cut(self.uploads.read_touched(revision))
        )
        self.parts.publish(
            revision,
            partials.withColumn("minute", floor_div("start_ns", MINUTE_NS)),
            affected_slices,
        )
        episodes = self.rule.episodes(self.parts.read_touched(revision, ["run_id"]))
        self.episodes.publish(
            revision, episodes, affected_slices.select("run_id").distinct()
        )

    def result(self) -> DataFrame:
        return self.current(self.episodes, self.COLUMNS)


class LiveTrips(_LiveEpisodes):
    """Maintain each run's contiguous trips. A late file that fills a gap merges the two adjacent trips."""

    COLUMNS = "run_id bigint, start_ns bigint, end_ns bigint, row_count bigint, distance_m double, max_speed_mps float"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(
            spark,
            output_dir,
            ["speed_mps"],
            driving.trip_pieces,
            driving.build_trip_rule(),
        )


class LiveSuddenDriving(_LiveEpisodes):
    """Maintain episodes of harsh acceleration and braking."""

    COLUMNS = """run_id bigint, kind string, start_ns bigint, end_ns bigint, row_count bigint, peak_mps2 float,
        start_speed_mps float, end_speed_mps float"""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(
            spark,
            output_dir,
            ["lin_accel_x", "speed_mps"],
            driving.sudden_pieces,
            driving.build_harsh_event_rule(),
        )
