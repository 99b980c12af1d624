"""Jobs that write, validate, merge and archive fused files."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.operators import uploads
from drivetrace.operators.repeats import get_latest_by_key
from drivetrace.operators.timeline import Timeline
from drivetrace.plans.fleet_table import FleetTable
from drivetrace.settings import (
    ARCHIVE_EXPORT_SETTINGS,
    ROTATED_EXPORT_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    ExportSettings,
    StreamSettings,
)
from drivetrace.sources.schemas import FUSED_VALUE_COLUMNS, ValidationError
from drivetrace.sources.sinks import (
    ROTATION_PARTITION_COLUMNS,
    repartition_by_rotation,
    describe_rotated,
    write_archive,
    write_rotated,
    write_table,
)
from drivetrace.sources.tables import (
    Location,
    read_validated_table,
    read_table,
    stream_table,
)
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.uploads import LiveExport


def _get_latest_rows_by_rotation(
    exports: DataFrame, export: ExportSettings
) -> DataFrame:
    """Return the latest upload of each row, partitioned by run and rotation.

    Deduplicate in the write task, unless duplicates would overload it; in that case, deduplicate before repartitioning.
    """
    if Timeline(("timestamp_ns",), export.rotation_ns).is_overfull(exports):
        return repartition_by_rotation(uploads.get_latest_fused_rows(exports), export)
    keys = [*ROTATION_PARTITION_COLUMNS, "run_id", "timestamp_ns"]
    return get_latest_by_key(
        repartition_by_rotation(exports, export),
        keys,
        "uploaded_at",
        FUSED_VALUE_COLUMNS,
    )


def export_rotated_files(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    export: ExportSettings = ROTATED_EXPORT_SETTINGS,
) -> DataFrame:
    """Write fused rows as one file per run and rotation, plus a manifest with a label for each file."""
    output_dir = job_dir(spark, output_dir)
    path = f"{output_dir}/fused"
    write_rotated(
        _get_latest_rows_by_rotation(read_table(spark, data, "fused_exports"), export),
        path,
        export,
    )
    manifest = uploads.label_files(
        describe_rotated(spark, path), read_table(spark, data, "runs")
    )
    return write_table(manifest, output_dir, "manifest").drop("path")


def export_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    export: ExportSettings = ROTATED_EXPORT_SETTINGS,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Append incoming fused rows to rotated files, with exactly-once semantics across restarts."""
    job = LiveExport(spark, output_dir, export)
    output_df = job.run(stream_table(spark, data, "fused_exports", pace), pace)
    job.report()
    return output_df


def export_validation(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Validate the values in every uploaded file and write the results. Fail on a schema mismatch or empty input."""
    exports = read_validated_table(spark, data, "fused_exports")
    if exports.isEmpty():
        raise ValidationError("fused_exports has no rows")
    return write_table(
        uploads.validate_uploads(exports), job_dir(spark, output_dir), "upload_verdicts"
    )


def export_file_report(spark: SparkSession, data: Location) -> DataFrame:
    """Report the row count, time range, fill ratio and upload delay of each uploaded file."""
    return uploads.build_file_report(
        read_table(spark, data, "fused_exports"), read_table(spark, data, "runs")
    )


def export_upload_merge(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads into the fleet table in daily batches, returning the latest version of each row."""
    fleet_table = FleetTable(spark, f"{job_dir(spark, output_dir)}/fleet")
    fleet_table.merge(read_table(spark, data, "fused_exports"))
    return fleet_table.read()


def export_compaction(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    export: ExportSettings = ARCHIVE_EXPORT_SETTINGS,
) -> DataFrame:
    """Compact small uploaded files into an archive partitioned by day, and return a summary of each partition."""
    latest_df = uploads.get_latest_fused_rows(read_table(spark, data, "fused_exports"))
    archive_df = uploads.with_archive_day(latest_df, read_table(spark, data, "runs"))
    return uploads.describe_archive(
        write_archive(archive_df, f"{job_dir(spark, output_dir)}/archive", export)
    )
