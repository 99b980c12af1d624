"""Predicates on LiDAR points. Axes: x forward, y left, z up, in metres from the sensor."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from drivetrace.functions.numeric import is_finite
from drivetrace.settings import ForwardSector

COORDINATES = ("x", "y", "z")
RING_COUNT = 16

# Returns at or beyond this distance are physically implausible.
MAX_RANGE_M = 1000

_NOT_AT_ORIGIN = "(x != 0 OR y != 0 OR z != 0)"


def _in_forward_sector_sql(sector: ForwardSector, prefix: str = "") -> str:
    x, y, z = (prefix + axis for axis in COORDINATES)
    return (
        f"coalesce({x} > 0 AND {x} < double('inf') AND abs({y}) < {sector.half_width_m}D"
        f" AND {z} > {sector.min_z_m}D AND {z} < {sector.max_z_m}D, false)"
    )


def is_forward(sector: ForwardSector) -> Column:
    """Check whether the point is in the forward sector. Never returns null."""
    return F.expr(_in_forward_sector_sql(sector))


def count_forward_points(points_col: str, sector: ForwardSector) -> Column:
    """Count the points of an array that are in the forward sector; 0 for a null array."""
    return F.expr(
        f"coalesce(array_size(filter({points_col}, p -> {_in_forward_sector_sql(sector, 'p.')})), 0)"
    )


def is_echo() -> Column:
    """Check whether the point is a valid laser return. The sensor reports a missing return as (0, 0, 0)."""
    return is_finite(*COORDINATES) & F.expr(_NOT_AT_ORIGIN)


def is_return_in_range() -> Column:
    """Check whether the point is a return within plausible range, so it can be assigned to a grid cell."""
    return F.expr(
        " AND ".join(
            [*(f"abs({axis}) < {MAX_RANGE_M}" for axis in COORDINATES), _NOT_AT_ORIGIN]
        )
    )


def is_at_vehicle_height(sector: ForwardSector) -> Column:
    """Check whether the point is a potential obstacle: an in-range return at vehicle height, in any direction."""
    return is_return_in_range() & F.expr(
        f"z > {sector.min_z_m}D AND z < {sector.max_z_m}D"
    )
