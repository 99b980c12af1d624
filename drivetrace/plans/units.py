"""Ingestion jobs for files written by the on-board units. See `drivetrace.sources.units` for the layout.

They write fused_exports and console_lines to their output directory, which other jobs can use as their data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import console, driving, uploads
from drivetrace.session import run_concurrently
from drivetrace.sources.schemas import TABLE_SCHEMAS
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import read_optional_table
from drivetrace.sources.units import read_unit_exports, read_unit_logs
from drivetrace.sources.workspace import job_dir


def unit_folder_import(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load the units' Parquet files into a fleet table, list invalid files separately, and average speeds per second.

    Rows are deduplicated by run and timestamp, keeping the latest readable upload. Returns a per-file report. All
    outputs reflect the folder's current contents and overwrite those of any previous import.
    """
    output_dir, (files_df, loaded_df) = job_dir(spark, output_dir), read_unit_exports(
        spark, folder
    )
    latest_df = uploads.get_latest_versions(loaded_df).select(
        *TABLE_SCHEMAS["fused_exports"].names
    )
    fleet_df = write_table(latest_df, output_dir, "fused_exports.parquet")
    averages_df = driving.compute_window_averages(
        fleet_df, read_optional_table(spark, output_dir, "runs")
    )
    invalid_files_df = files_df.where("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )
    report_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            uploads.import_report(files_df, loaded_df, fleet_df),
            output_dir,
            "import_report",
        ),
        lambda: write_table(averages_df, output_dir, "second_averages"),
        lambda: write_table(invalid_files_df, output_dir, "unfit_files"),
    )
    return report_df


def unit_log_check(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Store the units' text logs with line numbers, and check each run's drops, latency and shutdown.

    All outputs reflect the folder's current contents and overwrite those of any previous check.
    """
    output_dir = job_dir(spark, output_dir)
    lines_df = write_table(
        read_unit_logs(spark, folder), output_dir, "console_lines.parquet"
    )
    return write_table(console.log_verdicts(lines_df), output_dir, "log_verdicts")
