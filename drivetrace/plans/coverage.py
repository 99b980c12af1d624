"""Jobs that ingest raw sensor recordings and report on their completeness and timeliness."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.operators import coverage, ingest
from drivetrace.operators.repeats import deduplicate_by_range
from drivetrace.session import run_concurrently
from drivetrace.settings import (
    ONBOARD_FUSION_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    FusionSettings,
    StreamSettings,
)
from drivetrace.sources.schemas import SENSOR_TABLES
from drivetrace.sources.sinks import append_new_rows
from drivetrace.sources.tables import (
    Location,
    Sensors,
    read_validated_table,
    read_sensors,
    read_table,
    stream_sensors,
)
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.sensors import StreamingDropoutJob


def sensor_ingest(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Load raw recordings into clean tables, quarantine invalid rows with a reason, and return a summary of all rows.

    Each sensor's rows are appended to TABLE/status=accepted or TABLE/status=quarantined, skipping existing rows.
    """
    output_dir = job_dir(spark, output_dir)
    classified = ingest.with_reject_reasons(
        Sensors(
            *(
                read_validated_table(spark, data, name)
                for name in SENSOR_TABLES.values()
            )
        )
    )
    status = F.expr("IF(reason IS NULL, 'accepted', 'quarantined')")

    def append_to_table(rows: DataFrame, table_name: str) -> None:
        append_new_rows(
            deduplicate_by_range(rows).withColumn("status", status),
            f"{output_dir}/{table_name}",
            folder="status",
        )

    run_concurrently(
        spark,
        *[
            partial(append_to_table, rows, name)
            for rows, name in zip(classified, SENSOR_TABLES.values())
        ],
    )
    return ingest.summarise_ingest(classified)


def tick_alignment(
    spark: SparkSession,
    data: Location,
    fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
) -> DataFrame:
    """Align the three sensors to the shared tick clock and report the data received in each tick."""
    return coverage.align_ticks(read_sensors(spark, data), fusion)


def sensor_throughput(spark: SparkSession, data: Location) -> DataFrame:
    """Report each sensor's throughput every five seconds, both per interval and cumulatively since the run started."""
    return coverage.compute_throughput(read_sensors(spark, data))


def sensor_dropouts(spark: SparkSession, data: Location) -> DataFrame:
    """List the intervals in which a sensor produced no data."""
    return coverage.dropouts(read_sensors(spark, data))


def sensor_dropouts_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Detect dropouts as files arrive, and retract those filled by late-arriving rows."""
    return StreamingDropoutJob(spark, output_dir).run(
        stream_sensors(spark, data, pace).tagged(), pace
    )


def late_arrivals(spark: SparkSession, data: Location) -> DataFrame:
    """Measure how many rows arrive out of order and how late they are, to help tune how long fusion waits for them."""
    return coverage.summarise_lateness(read_sensors(spark, data))


def vehicle_sensor_availability(spark: SparkSession, data: Location) -> DataFrame:
    """Report the availability of each sensor, and of all three together, over each vehicle's recorded time."""
    return coverage.compute_availability(
        read_sensors(spark, data), read_table(spark, data, "runs")
    )
