"""Jobs that process CAN bus traffic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import can
from drivetrace.operators.repeats import count_distinct_rows, deduplicate_rows
from drivetrace.session import run_concurrently
from drivetrace.settings import (
    LENIENT_DECODE_SETTINGS,
    ONBOARD_FUSION_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    DecodeSettings,
    FusionSettings,
    StreamSettings,
)
from drivetrace.sources.schemas import ValidationError
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import Location, read_table, stream_table
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.sensors import StreamingDecodeJob


def _read_can_frames(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "can_frames")


def obd_decode(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    decode: DecodeSettings = LENIENT_DECODE_SETTINGS,
) -> DataFrame:
    """Decode speed, engine speed and throttle, write rejected frames separately with a reason, and reconcile row counts."""
    output_dir = job_dir(spark, output_dir)
    frames = _read_can_frames(spark, data)
    readings, rejects = can.split_classified(
        can.classify_frames(frames, decode.strict_dlc)
    )
    readings, rejects, expected_count = run_concurrently(
        spark,
        partial(write_table, deduplicate_rows(readings), output_dir, "readings"),
        partial(write_table, deduplicate_rows(rejects), output_dir, "rejects"),
        lambda: count_distinct_rows(frames, [], {"frames": "true"}).first().frames or 0,
    )
    written_count = readings.select("seq").union(rejects.select("seq")).count()
    if written_count != expected_count:
        raise ValidationError(
            f"{expected_count} distinct frames became {written_count} readings and rejects"
        )
    return readings


def obd_decode_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
    decode: DecodeSettings = LENIENT_DECODE_SETTINGS,
) -> DataFrame:
    """Decode OBD-II readings from a stream of CAN frames, dropping duplicate frames."""
    return StreamingDecodeJob(spark, output_dir, decode.strict_dlc).run(
        stream_table(spark, data, "can_frames", pace), pace
    )


def obd_carry_forward(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Forward-fill the last positive speed, engine speed and throttle to every tick, as fusion does."""
    return can.forward_fill_signals(_read_can_frames(spark, data), fusion)


def standstill_false_distance(spark: SparkSession, data: Location) -> DataFrame:
    """Measure the false distance that a stationary vehicle accumulates because the units ignore zero speed readings."""
    return can.compute_standstill_distance(_read_can_frames(spark, data))


def can_reject_reasons(spark: SparkSession, data: Location) -> DataFrame:
    """Count each run's frames by outcome, including reject reasons and frames that decode only by reading past their DLC."""
    return can.count_decode_outcomes(_read_can_frames(spark, data))


def can_whitelist_filter(spark: SparkSession, data: Location) -> DataFrame:
    """Keep the frames whose CAN ID is on the whitelist."""
    return can.filter_whitelisted(
        _read_can_frames(spark, data), read_table(spark, data, "can_whitelist")
    )


def can_message_rate(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each CAN ID's message rate and share of bus traffic per second."""
    return can.compute_message_rates(_read_can_frames(spark, data))


def can_id_inventory_approx(spark: SparkSession, data: Location) -> DataFrame:
    """List the fleet's CAN IDs with approximate distinct run and payload counts, for whitelist maintenance."""
    return can.summarise_identifiers(
        _read_can_frames(spark, data), read_table(spark, data, "can_whitelist")
    )
