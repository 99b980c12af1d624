"""Read Parquet footer metadata on the executors, producing one row per file."""

from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from drivetrace.session import get_shuffle_partitions
from drivetrace.sources import files
from drivetrace.sources.schemas import ValidationError, describe_schema_differences

# A Parquet file ends with the footer, its length as a 4-byte little-endian integer, and the magic bytes "PAR1".
_FOOTER_LENGTH_EXPR = f"conv(hex(concat({', '.join(f'substring(content, -{offset}, 1)' for offset in range(5, 9))})), 16, 10)"
_FOOTER_BYTES_EXPR = (
    f"substring(content, -int(least(bigint({_FOOTER_LENGTH_EXPR}) + 8, length)))"
)


def describe_files(
    spark: SparkSession,
    path: str,
    columns: str,
    describe: Callable[[str, pq.FileMetaData], dict],
) -> DataFrame:
    """Return one row per file under a path, with its `path`, `modified` time and the `columns` computed by `describe`.

    If a footer is unreadable, `fault` is set and `columns` are null. When PyArrow can access the file system, tasks
    fetch only the footers. Otherwise Spark reads each whole file, which must be under 2 GB, and extracts the footer.
    """
    schema = StructType.fromDDL(
        f"path string, modified timestamp, fault string, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def describe_file(
        path: str, tail: bytes | None = None, **extra_fields: object
    ) -> dict:
        fs, source = (
            (None, pa.BufferReader(tail))
            if tail is not None
            else pyarrow.fs.FileSystem.from_uri(path)
        )
        try:
            footer = pq.read_metadata(source, filesystem=fs)
        except (pa.ArrowInvalid, OSError) as error:
            # Re-raise storage errors so that Spark retries the task instead of marking the file as corrupt.
            if isinstance(error, OSError) and "thrift" not in str(error).lower():
                raise
            return {
                "path": path,
                "fault": "it has no readable Parquet footer",
                **extra_fields,
            }
        return {"path": path, **extra_fields, **describe(path, footer)}

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [describe_file(**row) for row in batch.to_pylist()], arrow_schema
            )

    files_df = list_files(spark, path).selectExpr(
        "_metadata.file_path AS path",
        "modificationTime AS modified",
        f"{_FOOTER_BYTES_EXPR} AS tail",
    )
    if _arrow_reaches(files.qualify_path(spark, path)):
        files_df = files_df.drop("tail")
    return files_df.coalesce(get_shuffle_partitions(spark)).mapInArrow(
        describe_batches, schema
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def find_schema_errors(
    spark: SparkSession, path: str, expected: StructType, ordered: StructType | None
) -> DataFrame:
    """Return each file's row count (`stored_rows`) and any mismatches with the expected schema (`fault`).

    The columns of `ordered` must also appear in that order. Partition columns (NAME=VALUE in the path) may be absent.
    """

    def check_schema(file_path: str, footer: pq.FileMetaData) -> dict:
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in expected
            if f"/{field.name}=" in file_path
        }
        dtypes |= {
            field.name: _type_name(field.type)
            for field in footer.schema.to_arrow_schema()
        }
        return {
            "stored_rows": footer.num_rows,
            "fault": describe_schema_differences(dtypes, expected, ordered) or None,
        }

    return describe_files(spark, path, "stored_rows bigint", check_schema)


def validate_file_schemas(
    spark: SparkSession,
    path: str,
    expected: StructType,
    ordered: StructType | None = None,
) -> None:
    """Check every file against the expected schema, raising a `ValidationError` that describes the first invalid file."""
    invalid_df = find_schema_errors(spark, path, expected, ordered).where(
        "fault IS NOT NULL"
    )
    count, first_error = invalid_df.agg(
        F.count("*"), F.min(F.struct("path", "fault"))
    ).first()
    if count:
        raise ValidationError(
            f"{unquote(first_error.path)} has the wrong schema: {first_error.fault} ({count} unfit in all)"
        )


def _arrow_reaches(uri: str) -> bool:
    try:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _type_name(kind: pa.DataType) -> str:
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(kind)
