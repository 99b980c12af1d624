"""Parquet sinks for report tables, rotated exports and the daily archive. Repeating a write never duplicates rows."""

import logging
import secrets
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from drivetrace.functions.clock import MINUTE_NS, floor_div, period_index
from drivetrace.session import repartition_by_keys
from drivetrace.settings import (
    ARCHIVE_EXPORT_SETTINGS,
    ROTATED_EXPORT_SETTINGS,
    ExportSettings,
)
from drivetrace.sources.files import count_glob_matches, exists, publish_text, read_text
from drivetrace.sources.footers import describe_files
from drivetrace.sources.schemas import (
    FUSED_SCHEMA,
    ValidationError,
    describe_schema_differences,
)

log = logging.getLogger(__name__)

# The partition layout is run=ID/rotation=N. Partitioning by `run` rather than `run_id` keeps run_id in the data files.
ROTATION_PARTITION_COLUMNS = ("run", "rotation")

# Runs with adjacent IDs start, and are therefore loaded, at about the same time. Group numbers wrap modulo RUN_GROUPS,
# so runs with sparse IDs share a few partitions instead of getting one each.
RUNS_PER_GROUP = 256
RUN_GROUPS = 32


class ExportReport(NamedTuple):
    rows: int
    files: int
    some_file: str | None


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Create or overwrite the table `name` in `output_dir` and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = f"{output_dir}/{name}"
    if count_glob_matches(spark, f"{path}/*") > count_glob_matches(
        spark, f"{path}/{{part-*.parquet,_*,.*}}"
    ):
        raise FileExistsError(
            f"{path} holds files that are no part of a table, so it is not replaced"
        )
    rows.write.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def append_new_rows(rows: DataFrame, path: str, folder: str) -> None:
    """Append the rows whose (run_id, seq) key is not already in the table.

    The table is partitioned by the column `folder`, then by run group. Only the incoming run groups are scanned.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(
        "run_group", F.pmod(floor_div("run_id", RUNS_PER_GROUP), RUN_GROUPS)
    )
    if exists(spark, path):
        run_groups = (
            ", ".join(
                str(group) for (group,) in rows.select("run_group").distinct().collect()
            )
            or "NULL"
        )
        # Older tables use a multiple of RUN_GROUPS partitions; pmod maps them onto the current groups.
        existing_df = (
            spark.read.schema(rows.schema)
            .parquet(path)
            .where(f"pmod(run_group, {RUN_GROUPS}) IN ({run_groups})")
        )
        rows = rows.join(existing_df, ["run_id", "seq"], "left_anti")
    # With the default attempt ID, the job commit would also pick up task output left behind by a crashed write.
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    writer.parquet(path, mode="append", partitionBy=[folder, "run_group"])


def parquet_options(settings: ExportSettings) -> dict[str, str]:
    options = {
        "compression": settings.compression,
        "parquet.block.row.count.limit": settings.rows_per_group,
        "maxRecordsPerFile": settings.max_rows_per_file or 0,
    }
    return {name: str(value) for name, value in options.items() if value is not None}


def with_rotation(rows: DataFrame, settings: ExportSettings) -> DataFrame:
    """Add the `ROTATION_PARTITION_COLUMNS`."""
    return rows.withColumns(
        {"run": F.col("run_id"), "rotation": period_index(settings.rotation_ns)}
    )


def repartition_by_rotation(rows: DataFrame, settings: ExportSettings) -> DataFrame:
    """Add the `ROTATION_PARTITION_COLUMNS` and repartition by them, so grouping by them needs no further shuffle."""
    return repartition_by_keys(
        with_rotation(rows, settings), *ROTATION_PARTITION_COLUMNS
    )


def ensure_setting_matches(spark: SparkSession, note: str, setting: str) -> None:
    """Record an output's `setting` in the marker file `note`, or raise if a different one is already recorded."""
    if not exists(spark, note):
        publish_text(spark, note, setting)
    elif (recorded := read_text(spark, note)) != setting:
        raise ValueError(
            f"{note} says that this output {recorded}; keep that or use a new folder"
        )


def ensure_rotation_matches(
    spark: SparkSession, path: str, settings: ExportSettings
) -> None:
    """Pin an export's rotation interval, since files written with a different interval would overlap existing ones."""
    ensure_setting_matches(
        spark, f"{path}.rotation", f"rotates every {settings.rotation_s} s"
    )


def write_rotated(
    rows: DataFrame, path: str, settings: ExportSettings = ROTATED_EXPORT_SETTINGS
) -> None:
    """Write one file per run and rotation, sorted by time. Only the partitions present in `rows` are overwritten.

    Output of `repartition_by_rotation` is not shuffled again.
    """
    ensure_rotation_matches(rows.sparkSession, path, settings)
    partitioned_df = (
        rows
        if set(ROTATION_PARTITION_COLUMNS) <= set(rows.columns)
        else repartition_by_rotation(rows, settings)
    )
    sort_columns = [name for name in ("timestamp_ns", "seq") if name in rows.columns]
    _overwrite_partitions(
        partitioned_df, path, ROTATION_PARTITION_COLUMNS, sort_columns, settings
    )


def read_rotated(
    spark: SparkSession, path: str, schema: StructType = FUSED_SCHEMA
) -> DataFrame:
    """Read a rotated export, including the `ROTATION_PARTITION_COLUMNS` for partition pruning."""
    partition_fields = [
        StructField(name, LongType()) for name in ROTATION_PARTITION_COLUMNS
    ]
    return spark.read.schema(StructType([*schema, *partition_fields])).parquet(path)


def count_written(stored: DataFrame) -> ExportReport:
    """Log and return the number of rows and non-empty files in an export."""
    report = ExportReport(
        *stored.selectExpr(
            "count(*)",
            "count_if(_metadata.row_index = 0)",
            "first(_metadata.file_path)",
        ).first()
    )
    log.info("the export holds %d rows in %d files", report.rows, report.files)
    return report


def verify_export(stored: DataFrame, schema: StructType = FUSED_SCHEMA) -> ExportReport:
    """Check that an export read back from storage is non-empty and that a sample file matches `schema`."""
    report = count_written(stored)
    if not report.rows:
        raise ValidationError("the export has no rows")
    sample_df = stored.sparkSession.read.parquet(unquote(report.some_file))
    if differences := describe_schema_differences(
        dict(sample_df.dtypes), schema, schema
    ):
        raise ValidationError(f"the export has the wrong schema: {differences}")
    return report


def describe_rotated(spark: SparkSession, path: str) -> DataFrame:
    """Summarize each file of a rotated export using its footer: run, rotation, row and row group counts, time range."""
    columns = (
        "run_id long, row_count long, row_groups long, first_ns long, last_ns long"
    )
    assert_readable = "assert_true(fault IS NULL, concat(path, ': ', fault)) IS NULL"
    metadata_df = (
        describe_files(spark, path, columns, _describe_rotation)
        .where(assert_readable)
        .drop("modified", "fault")
    )
    return metadata_df.withColumn(
        "rotation", F.regexp_extract("path", r"rotation=(-?\d+)/[^/]*$", 1).cast("long")
    )


def write_archive(
    rows: DataFrame, path: str, settings: ExportSettings = ARCHIVE_EXPORT_SETTINGS
) -> DataFrame:
    """Write a few large files per `archive_day` partition and return a DataFrame that reads those partitions back.

    Each day gets one shard per file it needs, so a large day is not written by a single task. `rows` is evaluated twice.
    """
    max_rows = settings.max_rows_per_file or ARCHIVE_EXPORT_SETTINGS.max_rows_per_file
    # Safe to collect: there is only one row per calendar day.
    shards_by_day = dict(
        rows.groupBy("archive_day").agg(F.ceil(F.count("*") / max_rows)).collect()
    )
    shard_counts = F.create_map(
        *[F.lit(item) for pair in shards_by_day.items() for item in pair]
    ).cast("map<string, long>")
    shard_id = F.pmod(
        F.xxhash64("run_id", period_index(MINUTE_NS)),
        shard_counts[F.col("archive_day")],
    )
    sharded_df = rows.repartition(
        max(2 * sum(shards_by_day.values()), 1), "archive_day", shard_id
    )
    _overwrite_partitions(
        sharded_df, path, ("archive_day",), ["run_id", "timestamp_ns"], settings
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .where(F.col("archive_day").isin(*shards_by_day))
    )


def _overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: tuple[str, ...],
    order: list[str],
    settings: ExportSettings,
) -> None:
    writer = rows.sortWithinPartitions(*partition_columns, *order).write.options(
        **parquet_options(settings)
    )
    # Dynamic partition overwrite costs an extra rename per partition at commit time, so skip it on the first write.
    if exists(rows.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_columns))


def _describe_rotation(path: str, footer: pq.FileMetaData) -> dict[str, int]:
    first_group = footer.row_group(0)
    last_group = footer.row_group(footer.num_row_groups - 1)
    run_id_index, timestamp_index = (
        footer.schema.names.index(name) for name in ("run_id", "timestamp_ns")
    )
    return {
        "run_id": first_group.column(run_id_index).statistics.min,
        "row_count": footer.num_rows,
        "row_groups": footer.num_row_groups,
        "first_ns": first_group.column(timestamp_index).statistics.min,
        "last_ns": last_group.column(timestamp_index).statistics.max,
    }
