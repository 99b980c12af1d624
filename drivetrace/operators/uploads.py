"""Validation, completeness and delay reporting, and deduplication for the fused files that units upload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.functions.clock import format_export_file_name, to_utc_time
from drivetrace.functions.numeric import finite_or_null, is_finite, norm
from drivetrace.functions.quaternion import ORIENTATION_COLUMNS
from drivetrace.operators.joins import join_per_run
from drivetrace.operators.repeats import get_latest_uploads
from drivetrace.operators.runs import get_boot_times
from drivetrace.settings import ONBOARD_FUSION_SETTINGS
from drivetrace.sources.schemas import FUSED_VALUE_COLUMNS

# Maximum deviation of a stored orientation quaternion's norm from 1.
QUATERNION_TOLERANCE = 0.001

_ROW_KEYS = ["run_id", "timestamp_ns"]
_VERSIONED_COLUMNS = (*FUSED_VALUE_COLUMNS, "file_name", "uploaded_at")


def count_exports_per_run(exports: DataFrame) -> DataFrame:
    """Count each run's distinct files and rows across all uploads."""
    return exports.groupBy("run_id").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count_distinct("timestamp_ns").alias("row_count"),
    )


def validate_uploads(exports: DataFrame) -> DataFrame:
    """Validate each file upload, counting its rows, duplicates, and rows with invalid values or a non-unit quaternion."""
    upload_keys = ["run_id", "file_name", "uploaded_at"]
    is_malformed = is_finite(*ORIENTATION_COLUMNS) & (
        F.abs(norm(*ORIENTATION_COLUMNS) - 1) > QUATERNION_TOLERANCE
    )
    return (
        exports.groupBy(
            *upload_keys,
            "timestamp_ns",
            is_finite(*FUSED_VALUE_COLUMNS).alias("sound"),
            is_malformed.alias("malformed"),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(*upload_keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(copies - 1) AS repeat_rows"),
            F.expr("count_if(NOT sound) AS bad_value_rows"),
            F.expr("count_if(malformed) AS bad_quaternion_rows"),
            F.expr("bool_and(sound AND NOT malformed) AS is_valid"),
        )
    )


def build_file_report(
    exports: DataFrame,
    runs: DataFrame,
    output_hz: int = ONBOARD_FUSION_SETTINGS.output_hz,
) -> DataFrame:
    """Summarise each file across its uploads: row count, time range, fraction of a full rotation, and delay in seconds."""
    # Unlike `timestamp_diff`, subtraction is not affected by daylight saving time in the session time zone.
    delay_s = (
        (F.col("first_upload") - to_utc_time("last_ns"))
        .cast("decimal(20, 6)")
        .cast("double")
    )
    return (
        exports.groupBy("run_id", "file_name")
        .agg(
            F.expr("count(DISTINCT uploaded_at) AS upload_count"),
            F.expr("count(DISTINCT timestamp_ns) AS row_count"),
            F.expr("min(timestamp_ns) AS first_ns"),
            F.expr("max(timestamp_ns) AS last_ns"),
            F.expr("min(uploaded_at) AS first_upload"),
        )
        .join(runs, "run_id", "left")
        .select(
            "run_id",
            "file_name",
            "upload_count",
            "row_count",
            "first_ns",
            "last_ns",
            F.expr(
                f"IF(rotation_sec > 0, row_count / ({output_hz}L * rotation_sec), NULL) AS fill_share"
            ),
            delay_s.alias("upload_delay_s"),
        )
    )


def label_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Number each run's output files in time order and label them in the units' naming format. Sorts only one row per file."""
    return (
        files.join(get_boot_times(runs), "run_id", "left")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY run_id ORDER BY first_ns) - 1L AS file_seq",
        )
        .withColumn("opened_at", to_utc_time("first_ns"))
        .withColumn("label", format_export_file_name("opened_at", "file_seq"))
        .select(
            "run_id",
            "rotation",
            "file_seq",
            "label",
            "row_count",
            "row_groups",
            "first_ns",
            "last_ns",
            "path",
        )
    )


def with_archive_day(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `archive_day`: the UTC date on which each row was recorded, or 'unknown'."""
    day = F.coalesce(to_utc_time().cast("date").cast("string"), F.lit("unknown"))
    return join_per_run(rows, get_boot_times(runs), "left").select(
        *rows.columns, day.alias("archive_day")
    )


def describe_archive(archive: DataFrame) -> DataFrame:
    """Return daily row, run and file counts and the largest file's row count. `archive` must be read from its files."""
    return (
        archive.groupBy("archive_day", "_metadata.file_path", "run_id")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY file_path) AS file_rows")
        .groupBy("archive_day")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(DISTINCT run_id) AS run_count"),
            F.expr("count(DISTINCT file_path) AS file_count"),
            F.expr("max(file_rows) AS max_file_rows"),
        )
    )


def get_latest_fused_rows(exports: DataFrame) -> DataFrame:
    """Return the run ID and the 18 fused fields from the latest upload of each row."""
    return get_latest_uploads(exports, FUSED_VALUE_COLUMNS)


def get_latest_versions(exports: DataFrame) -> DataFrame:
    """Return all columns of each row's latest upload, with the number of input rows for its key as `upload_count`."""
    latest = F.expr(
        f"max_by(struct({', '.join(_VERSIONED_COLUMNS)}), (uploaded_at, file_name)) AS latest"
    )
    merged = exports.groupBy("timestamp_ns", "run_id").agg(
        latest, F.count("*").alias("upload_count")
    )
    return merged.select(*_ROW_KEYS, "latest.*", "upload_count")


def merge_versions(exports: DataFrame) -> DataFrame:
    """Return `get_latest_versions` of the distinct uploads, plus a placeholder (key and upload time) per older version.

    The result can be merged again with new rows. The placeholders keep `upload_count` correct if uploads are replayed.
    """
    latest_first_window = Window.partitionBy("timestamp_ns", "run_id").orderBy(
        F.desc("uploaded_at")
    )
    upload_count = F.count("*").over(
        latest_first_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    versions = exports.dropDuplicates([*_ROW_KEYS, "uploaded_at"]).withColumn(
        "upload_count",
        F.when(F.row_number().over(latest_first_window) == 1, upload_count),
    )
    value_exprs = [
        (
            name
            if name == "uploaded_at"
            else f"IF(upload_count > 0, {name}, NULL) AS {name}"
        )
        for name in _VERSIONED_COLUMNS
    ]
    return versions.selectExpr(*_ROW_KEYS, *value_exprs, "upload_count")


def filter_current_versions(merged: DataFrame) -> DataFrame:
    """Drop the placeholder rows from the output of `merge_versions`."""
    return merged.where("upload_count IS NOT NULL")


def import_report(files: DataFrame, loaded: DataFrame, fleet: DataFrame) -> DataFrame:
    """Report each imported file's load status, summary statistics, and number of rows retained in the fleet table."""
    upload_keys = ["run_id", "uploaded_at", "file_name"]
    file_stats = (
        loaded.dropDuplicates([*upload_keys, "timestamp_ns"])
        .groupBy(*upload_keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(timestamp_ns) AS first_ns"),
            F.expr("max(timestamp_ns) AS last_ns"),
            *[
                F.avg(finite_or_null(name)).alias(f"avg_{name}")
                for name in ("speed_mps", "rpm")
            ],
        )
    )
    return (
        files.join(file_stats, upload_keys, "left")
        .join(fleet.groupBy(*upload_keys).count(), upload_keys, "left")
        .selectExpr(
            *upload_keys,
            "IF(fault IS NULL, 'loaded', 'unreadable') AS status",
            "IF(fault IS NULL, coalesce(row_count, 0), NULL) AS row_count",
            "first_ns",
            "last_ns",
            "avg_speed_mps",
            "avg_rpm",
            "IF(fault IS NULL, coalesce(count, 0), NULL) AS kept_rows",
        )
    )
