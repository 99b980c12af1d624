"""Readers that convert the raw files written by the units into fleet tables.

Each run's files are stored at any depth under a run_id=ID directory. A Parquet file's upload time is its modification
time, unless a directory such as uploaded_at=20250309T073100 (UTC) in its path overrides it. Likewise, file_name=NAME
gives the original name of a file stored under a different one. Values in directory names are percent-encoded.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.session import configured, get_shuffle_partitions
from drivetrace.sources.footers import find_schema_errors, list_files
from drivetrace.sources.schemas import FUSED_FIELDS
from drivetrace.sources.workspace import checkpoint, materialize

UPLOAD_KEYS = ["run_id", "file_name", "uploaded_at"]

# Most logs are only a few KB. Spark's default file open cost of 4 MB would create a task for every few logs.
LOG_OPEN_COST_BYTES = 16 * 1024


class UnitExports(NamedTuple):
    """Metadata for every file (`UPLOAD_KEYS`, `path`, `fault`) and the valid files' rows in the fused_exports schema."""

    files: DataFrame
    rows: DataFrame


def read_unit_exports(spark: SparkSession, input_dir: str) -> UnitExports:
    """Read the units' Parquet files, excluding all rows of files that are truncated, corrupt or have the wrong schema."""
    # Spark lists empty files but never assigns them to a task, so take the paths from the file listing.
    paths = [
        uri.replace(":///", ":/", 1)
        for uri in list_files(spark, input_dir).inputFiles()
    ]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    file_name = F.coalesce(
        _extract_partition_value("path", "file_name"),
        _percent_decode(F.substring_index("path", "/", -1)),
    )
    uploaded_at = F.coalesce(
        F.to_timestamp_ntz(
            _extract_partition_value("path", "uploaded_at"),
            F.lit("yyyyMMdd'T'HHmmss[.SSSSSS]"),
        ),
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(modified), TIMESTAMP_NTZ '1970-01-01')"
        ),
    )
    metadata_df = checkpoint(
        paths_df.join(
            find_schema_errors(spark, input_dir, FUSED_FIELDS, FUSED_FIELDS),
            "path",
            "left",
        ).select(
            _extract_run_id("path"),
            file_name.alias("file_name"),
            uploaded_at.alias("uploaded_at"),
            "path",
            "stored_rows",
            F.expr("IF(modified IS NULL, 'it is empty', fault) AS fault"),
        )
    )
    invalid_hashes = [
        f"{key}L"
        for (key,) in metadata_df.where("fault IS NOT NULL")
        .select(F.xxhash64("path"))
        .collect()
    ]
    reader = spark.read.schema(FUSED_FIELDS).options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    df = reader.parquet(input_dir).withColumn("path", F.col("_metadata.file_path"))
    df = materialize(
        df.where(f"xxhash64(path) NOT IN ({', '.join(invalid_hashes)})")
        if invalid_hashes
        else df
    )

    fault = "coalesce(fault, IF(coalesce(count, 0) < stored_rows, 'some of its rows cannot be read', NULL)) AS fault"
    files_df = checkpoint(
        metadata_df.join(df.groupBy("path").count(), "path", "left").selectExpr(
            *UPLOAD_KEYS, "path", fault
        )
    )
    return UnitExports(
        files_df,
        df.join(files_df.where("fault IS NULL"), "path").select(
            *UPLOAD_KEYS, *FUSED_FIELDS.names
        ),
    )


def read_unit_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the units' text logs as console_lines rows, concatenating each run's files in path order.

    Large files are split into blocks and read in parallel. Lines are numbered within each block, then offset by the
    line count of the preceding blocks. Small files are batched so that one task lists and reads thousands of them.
    """
    block_keys = ["run_id", "file_path", "file_block_start"]
    small_files_config = {
        "spark.sql.files.openCostInBytes": str(LOG_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
    with configured(spark, small_files_config):
        raw_df = spark.read.text(
            input_dir, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("value").alias("message"),
            _extract_run_id("_metadata.file_path"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("id"),
        )
        lines_df = materialize(raw_df)
    cumulative_lines = (
        "sum(lines) OVER (PARTITION BY run_id ORDER BY file_path, file_block_start)"
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .selectExpr(*block_keys, f"{cumulative_lines} - last_id AS shift")
    )
    return lines_df.join(offsets_df, block_keys).selectExpr(
        "run_id", "id + shift AS line_no", "message"
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _extract_partition_value(uri_column: str, name: str) -> Column:
    """Extract the innermost NAME=VALUE partition value, or null. Decode twice, since the URI adds its own encoding."""
    pattern = f"^.*/{name}=([^/]*)/"
    return F.when(
        F.col(uri_column).rlike(pattern),
        _percent_decode(_percent_decode(F.regexp_extract(uri_column, pattern, 1))),
    )


def _extract_run_id(uri_column: str) -> Column:
    error_expr = F.raise_error(
        F.concat(F.col(uri_column), F.lit(" lies in no folder run_id=ID"))
    )
    return F.coalesce(
        F.regexp_extract(uri_column, r"^.*/run_id=(-?\d+)/", 1).try_cast("long"),
        error_expr,
    ).alias("run_id")
