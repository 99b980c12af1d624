"""Batch and streaming readers for the fleet tables. Schemas are explicit and never inferred."""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drivetrace.session import create_empty_df
from drivetrace.settings import DEFAULT_STREAM_SETTINGS, StreamSettings
from drivetrace.sources.files import count_glob_matches
from drivetrace.sources.footers import validate_file_schemas
from drivetrace.sources.schemas import FUSED_FIELDS, SENSOR_TABLES, TABLE_SCHEMAS

# A directory containing NAME.parquet (a file or directory) for each table, or a mapping of table names to paths.
Location = str | Mapping[str, str]


class Sensors(NamedTuple):
    """The raw IMU, CAN and lidar DataFrames of a fleet."""

    imu: DataFrame
    can: DataFrame
    lidar: DataFrame

    def tagged(self) -> DataFrame:
        """Union the three DataFrames, adding a `sensor` column. Columns specific to other sensors are null."""
        imu_df, can_df, lidar_df = (
            df.withColumn("sensor", F.lit(sensor))
            for sensor, df in self._asdict().items()
        )
        return imu_df.unionByName(can_df, allowMissingColumns=True).unionByName(
            lidar_df, allowMissingColumns=True
        )

    @classmethod
    def from_tagged(cls, df: DataFrame) -> "Sensors":
        """Split a DataFrame by its `sensor` column."""
        return cls(*(df.where(f"sensor = '{sensor}'") for sensor in cls._fields))


def table_path(location: Location, name: str) -> str:
    return (
        location[name]
        if isinstance(location, Mapping)
        else f"{location}/{name}.parquet"
    )


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(location, name))


def read_sensors(spark: SparkSession, location: Location) -> Sensors:
    return Sensors(
        **{
            sensor: read_table(spark, location, name)
            for sensor, name in SENSOR_TABLES.items()
        }
    )


def read_validated_table(
    spark: SparkSession, location: Location, name: str
) -> DataFrame:
    """Validate each file's schema, then read the table. An explicit schema alone would read missing columns as null."""
    validate_file_schemas(
        spark,
        table_path(location, name),
        TABLE_SCHEMAS[name],
        FUSED_FIELDS if name.endswith("_exports") else None,
    )
    return read_table(spark, location, name)


def read_optional_table(
    spark: SparkSession, location: Location, name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    table_exists = count_glob_matches(spark, table_path(location, name))
    return (
        read_table(spark, location, name)
        if table_exists
        else create_empty_df(spark, TABLE_SCHEMAS[name])
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files at a path."""
    reader = spark.readStream.schema(schema)
    if settings.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file or directory.
    pattern = re.sub(r"(\w)/*$", r"[\1]", path)
    # The default maxFileAge skips files more than a week older than the newest, which could drop late uploads.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def stream_table(
    spark: SparkSession,
    location: Location,
    name: str,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    return stream_files(
        spark, table_path(location, name), TABLE_SCHEMAS[name], settings
    )


def stream_sensors(
    spark: SparkSession,
    location: Location,
    settings: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> Sensors:
    return Sensors(
        **{
            sensor: stream_table(spark, location, name, settings)
            for sensor, name in SENSOR_TABLES.items()
        }
    )
