"""Streaming jobs over raw sensor data: decoding, frame assembly and dropout detection."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivetrace.functions.clock import MINUTE_NS, SECOND_NS, floor_div, period_index
from drivetrace.operators import coverage
from drivetrace.operators.can import classify_frames, split_classified
from drivetrace.operators.frames import assemble_frames
from drivetrace.operators.imu import is_valid
from drivetrace.operators.repeats import deduplicate_rows
from drivetrace.sources.tables import Sensors
from drivetrace.sources.workspace import checkpoint
from drivetrace.streaming.job import (
    VersionedStreamJob,
    get_affected_slices_with_lookback,
)

log = logging.getLogger(__name__)


class StreamingDecodeJob(VersionedStreamJob):
    """Deduplicate CAN frames across batches and append each with its decoded value or rejection reason."""

    COLUMNS = """run_id bigint, seq bigint, timestamp_ns bigint, can_id bigint, dlc int, data binary,
        speed_mps double, rpm double, throttle_pct double, reason string"""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        strict_dlc: bool = False,
    ) -> None:
        super().__init__(spark, output_dir)
        self.strict_dlc = strict_dlc
        self.frames = self.journal("decoded_frames", "run_id", "minute")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("minute", period_index(MINUTE_NS))

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        new_frames = self.frames.unseen(deduplicate_rows(batch_df), revision)
        self.frames.publish(revision, classify_frames(new_frames, self.strict_dlc))
        counts = (
            self.frames.written(revision)
            .selectExpr("count_if(reason IS NULL)", "count(reason)")
            .first()
        )
        log.info("batch %d: %d frames decoded, %d rejected", revision, *counts)

    def result(self) -> DataFrame:
        return split_classified(self.current(self.frames, self.COLUMNS))[0]

    def rejects(self) -> DataFrame:
        return split_classified(self.current(self.frames, self.COLUMNS))[1]


class StreamingFrameJob(VersionedStreamJob):
    """Maintain nested frames from tagged sensor rows. Frames are written immediately and updated as rows arrive."""

    COLUMNS = """run_id bigint, frame_no bigint, anchor_ns bigint, num_points bigint,
        points array<struct<x double, y double, z double, intensity float>>,
        imu struct<timestamp_ns bigint, accel_x float, accel_y float, accel_z float,
            gyro_x float, gyro_y float, gyro_z float, mag_x float, mag_y float, mag_z float>,
        imu_stale boolean, can_messages array<struct<timestamp_ns bigint, can_id bigint, dlc int, data binary>>"""

    SLICE_NS = 10 * SECOND_NS

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.rows = self.journal(
            "sensor_rows", "run_id", "sensor", "slice", gather=False
        )
        self.frames = self.table("frames", "run_id", "slice")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.where((F.col("sensor") != "imu") | is_valid()).drop(
            "temperature_c", "ring_id"
        )
        return valid_df.withColumn("slice", period_index(self.SLICE_NS))

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.rows.publish(revision, batch_df)
        sensor_rows = self.rows.read(
            self._needed(revision) if revision else None, before=revision + 1
        )
        frames = assemble_frames(Sensors.from_tagged(sensor_rows))
        self.frames.publish(
            revision, frames.withColumn("slice", floor_div("anchor_ns", self.SLICE_NS))
        )

    def result(self) -> DataFrame:
        return self.current(self.frames, self.COLUMNS)

    def _needed(self, revision: int) -> DataFrame:
        """Return the journal slices required to rebuild the frames that this revision can affect.

        A slice's frames depend on its own rows, the next slice's CAN and IMU rows, and, as a fallback, the most
        recent preceding slice that contains IMU rows.
        """
        window = Window.partitionBy("run_id").orderBy("slice")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        slices = (
            self.rows.index(before=revision + 1)
            .join(self.rows.touched(revision), "run_id", "left_semi")
            .groupBy("run_id", "slice")
            .agg(
                F.expr(f"max(revision) = {revision} AS changed"),
                F.expr("bool_or(sensor = 'imu') AS has_imu"),
            )
            .withColumn("this", F.struct("slice", "changed"))
            .withColumn("next", F.lead("this").over(window))
            .withColumn(
                "fallback",
                F.last(F.expr("IF(has_imu, this, NULL)"), ignorenulls=True).over(
                    preceding
                ),
            )
        )
        stale_slices = slices.where(
            "changed OR fallback.changed OR (next.changed AND next.slice = slice + 1)"
        )
        stack_args = """'lidar', slice,
                     'can', slice, 'can', slice + 1,
                     'imu', fallback.slice, 'imu', slice, 'imu', slice + 1"""
        return checkpoint(
            stale_slices.selectExpr(
                "run_id", f"stack(6, {stack_args}) AS (sensor, slice)"
            )
        )


class StreamingDropoutJob(VersionedStreamJob):
    """Maintain sensor dropouts from tagged sensor rows. Late rows can shorten or retract a dropout."""

    COLUMNS = "run_id bigint, sensor string, start_ns bigint, end_ns bigint, duration_ns bigint"

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.bursts = self.journal("bursts", "run_id", "sensor", "minute")
        self.dropouts = self.table("dropouts", "run_id", "sensor", "minute")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("run_id", "sensor", "timestamp_ns")

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.bursts.publish(
            revision,
            coverage.bursts(batch_df).withColumn(
                "minute", floor_div("first_ns", MINUTE_NS)
            ),
        )
        stale_slices, bursts = get_affected_slices_with_lookback(self.bursts, revision)
        dropouts = coverage.find_dropouts_between_bursts(coverage.merge_bursts(bursts))
        with_minute = dropouts.withColumn("minute", floor_div("end_ns", MINUTE_NS))
        self.dropouts.publish(
            revision,
            with_minute.join(stale_slices, stale_slices.columns, "left_semi"),
            stale_slices,
        )

    def result(self) -> DataFrame:
        return self.current(self.dropouts, self.COLUMNS)
