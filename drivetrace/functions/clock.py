"""Arithmetic on the units' monotonic nanosecond clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND_NS = 1_000
MILLISECOND_NS = 1_000_000
SECOND_NS = 1_000_000_000
MINUTE_NS = 60 * SECOND_NS

# Duration of one LiDAR rotation.
FRAME_NS = 100 * MILLISECOND_NS


def floor_div(dividend: str, divisor: int | str) -> Column:
    """Floor-divide SQL expressions using integer arithmetic, since doubles lose precision on large timestamps."""
    return F.expr(f"(({dividend}) - pmod({dividend}, {divisor})) div ({divisor})")


def period_index(period_ns: int) -> Column:
    """Return the index of the time bucket of length `period_ns` that contains the row's timestamp_ns."""
    return floor_div("timestamp_ns", period_ns)


def to_nanoseconds(seconds: str, nanoseconds: str) -> Column:
    """Combine the seconds and nanoseconds fields reported by the operating system into total nanoseconds."""
    return F.expr(f"bigint({seconds}) * {SECOND_NS} + {nanoseconds}")


def to_utc_time(clock_ns: str = "timestamp_ns", boot_time: str = "boot_time") -> Column:
    """Convert a clock reading to UTC, floored to microseconds. The result is independent of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", floor_div(clock_ns, MICROSECOND_NS), boot_time
    )


def ns_to_timestamp(clock_ns: str = "timestamp_ns", epoch_offset_ns: int = 0) -> Column:
    """Convert a clock reading to a TIMESTAMP, as required by `window` and `withWatermark`."""
    return F.timestamp_micros(
        floor_div(f"{clock_ns} + {epoch_offset_ns}", MICROSECOND_NS)
    )


def format_export_file_name(opened_at: str, file_seq: str) -> Column:
    """Format a unit's export file name, telemetry_YYYYMMDD_HHMMSS_NNNN, or return null if `opened_at` is null.

    Fields are extracted individually because `date_format` would shift times in a DST gap of the session time zone.
    """
    datetime_parts = [
        extract(opened_at)
        for extract in (F.year, F.month, F.day, F.hour, F.minute, F.second)
    ]
    file_name = F.format_string(
        "telemetry_%04d%02d%02d_%02d%02d%02d_%04d", *datetime_parts, file_seq
    )
    return F.when(F.isnotnull(opened_at), file_name)
