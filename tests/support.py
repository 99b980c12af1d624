"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from drivetrace.cli import JOBS
from drivetrace.session import configured
from drivetrace.sources.schemas import TABLE_SCHEMAS

MS = 1_000_000
SECOND = 1000 * MS
G = 9.80665


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a fleet table in Arrow. run_id defaults to 1, seq to the row index, and other columns to null."""
    records = [{"run_id": 1, "seq": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_integer_df(
    spark: SparkSession, records: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a DataFrame of int64 columns from tuples and space-separated column names."""
    arrays = [pa.array(values, pa.int64()) for values in zip(*records)]
    return spark.createDataFrame(pa.table(arrays, names=columns.split()))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every fleet table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def sample(
    timestamp_ns: int, accel=(0.0, 0.0, G), gyro=(0.0, 0.0, 0.0), **overrides
) -> dict:
    columns = ("accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z")
    return {
        "timestamp_ns": timestamp_ns,
        **dict(zip(columns, (*accel, *gyro))),
        **overrides,
    }


def make_obd_response(timestamp_ns: int, payload_hex: str, **overrides) -> dict:
    data = bytes.fromhex(payload_hex).ljust(8, b"\0")
    return {
        "timestamp_ns": timestamp_ns,
        "can_id": 0x7E8,
        "dlc": 8,
        "data": data,
        **overrides,
    }


def point(timestamp_ns: int, x=5.0, y=0.0, z=0.0, **overrides) -> dict:
    return {
        "timestamp_ns": timestamp_ns,
        "x": x,
        "y": y,
        "z": z,
        "ring_id": 0,
        **overrides,
    }


def make_metrics_line(drops: int, latency_us: float) -> str:
    rates = "lidar=1/s  imu=2/s  can=3/s  fused=4/s"
    return f"[metrics] uptime=5.0s  {rates}  drops={drops}  fusion_lat avg={latency_us:.1f}us max=99999.9us"


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield plans
    plans += [
        status_store.execution(n).get().physicalPlanDescription()
        for n in range(previous_id + 1, get_last_execution_id() + 1)
    ]


def load_spec_sql(job_name: str) -> str | None:
    """Return a job's reference SQL, if any. Streaming jobs fall back to the SQL of their batch equivalent."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    statements = vars(import_module(module_name)) if find_spec(module_name) else {}
    return statements.get(job_name.upper()) or statements.get(
        job_name.removesuffix("_stream").upper()
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(folder) / f"{table_name}.parquet"
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql).to_arrow_table()


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-nested columns, with floats last so that rounding errors do not reorder the rows."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in data.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return data.sort_by([(field.name, "ascending") for field in sort_fields])


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in _sort_table(data).to_pylist()]


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    expected_schema = (
        expected.schema
        if isinstance(expected, DataFrame)
        else from_arrow_schema(expected.schema, True)
    )
    assert (
        actual.schema.simpleString() == expected_schema.simpleString()
    ), f"{actual.schema} is not {expected_schema}"
    actual_table = _sort_table(actual)
    expected_table = _sort_table(expected)
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for column, dtype in actual.dtypes:
        first_mismatch = np.flatnonzero(
            ~_compare_elementwise(
                actual_table[column],
                expected_table[column],
                tolerance=2e-7 if "float" in dtype else 1e-9,
            )
        )[:1]
        assert (
            not first_mismatch.size
        ), f"{column} differs:\n{actual_table.take(first_mismatch).to_pylist()}\n{expected_table.take(first_mismatch).to_pylist()}"


def _compare_elementwise(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if pa.types.is_floating(left.type):
        within_tolerance = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=tolerance, atol=1e-9, equal_nan=True
        )
        return within_tolerance & (
            left.is_null().to_numpy() == right.is_null().to_numpy()
        )
    if left.equals(right):
        return np.ones(len(left), bool)
    return np.array(
        [
            is_close(*pair, tolerance)
            for pair in zip(left.to_pylist(), right.to_pylist())
        ],
        bool,
    )


def is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return is_close(list(left.values()), list(right.values()), tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            is_close(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right
