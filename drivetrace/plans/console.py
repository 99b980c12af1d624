"""Jobs that process the units' console logs."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import console
from drivetrace.session import run_concurrently
from drivetrace.settings import DEFAULT_STREAM_SETTINGS, StreamSettings
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import (
    Location,
    read_validated_table,
    read_table,
    stream_table,
)
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.health import StreamingAlertJob


def _read_console_lines(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "console_lines")


def console_metrics_parse(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Parse the five-second metrics reports into a typed table, and write malformed lines to a separate table."""
    output_dir, lines = job_dir(spark, output_dir), _read_console_lines(spark, data)
    reports, _ = run_concurrently(
        spark,
        lambda: write_table(console.parse_reports(lines), output_dir, "logged_reports"),
        lambda: write_table(
            console.damaged_reports(lines), output_dir, "damaged_reports"
        ),
    )
    return reports


def console_queue_depths(spark: SparkSession, data: Location) -> DataFrame:
    """Extract queue depths over time by matching each depth line to the preceding report line."""
    return console.parse_queue_depths(_read_console_lines(spark, data))


def console_shutdown_totals(spark: SparkSession, data: Location) -> DataFrame:
    """Parse each run's shutdown totals from its log, and identify the runs that ended without them."""
    return console.parse_shutdown_totals(_read_console_lines(spark, data))


def console_alerts_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Monitor the log stream and alert when a unit's drop count increases or its mean fusion latency reaches 10 ms."""
    return StreamingAlertJob(spark, output_dir).run(
        stream_table(spark, data, "console_lines", pace), pace
    )


def acceptance_check(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Write a pass/fail result for each run. A run passes if it exported rows, dropped none, and met the latency limit."""
    results = console.evaluate_acceptance(
        _read_console_lines(spark, data),
        read_validated_table(spark, data, "fused_exports"),
    )
    return write_table(results, job_dir(spark, output_dir), "run_verdicts")


def export_reconciliation(spark: SparkSession, data: Location) -> DataFrame:
    """Find files that were logged as closed but never uploaded, and uploads with no matching log entry."""
    return console.reconcile_files(
        _read_console_lines(spark, data), read_table(spark, data, "fused_exports")
    )
