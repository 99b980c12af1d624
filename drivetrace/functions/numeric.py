"""Helpers for measurement columns, which may contain null, NaN or infinite values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*col_names: str) -> Column:
    """Check whether all columns are finite. Never returns null. Relies on Spark ordering NaN above infinity."""
    return F.expr(
        " AND ".join(
            f"coalesce(abs({col_name}) < double('inf'), false)"
            for col_name in col_names
        )
    )


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.expr(f"CASE WHEN abs({col_name}) < double('inf') THEN {col_name} END")


def norm(*col_names: str) -> Column:
    """Compute the Euclidean norm of a vector in double precision."""
    return F.expr(
        f"sqrt({' + '.join(f'double({col_name}) * {col_name}' for col_name in col_names)})"
    )


def map_values(col_name: str, mapping: Mapping[str, object]) -> Column:
    """Look up the column's value in a small static mapping; null for unmapped values."""
    return F.coalesce(
        *[F.when(F.col(col_name) == key, value) for key, value in mapping.items()]
    )
