"""Validation rules that accept or quarantine raw sensor rows, and a summary of the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.lidar import COORDINATES, RING_COUNT
from drivetrace.functions.numeric import is_finite
from drivetrace.operators.repeats import count_distinct_rows
from drivetrace.sources.schemas import ACCEL_COLUMNS, GYRO_COLUMNS
from drivetrace.sources.tables import Sensors

MAX_CAN_BYTES = 8


def with_reject_reasons(sensors: Sensors) -> Sensors:
    """Add a `reason` column naming the first validation rule each row fails, or null for valid rows."""
    imu_rules = {
        "accel_not_finite": ~is_finite(*ACCEL_COLUMNS),
        "gyro_not_finite": ~is_finite(*GYRO_COLUMNS),
    }
    can_rules = {
        "missing_field": F.expr("can_id IS NULL OR dlc IS NULL OR data IS NULL"),
        "impossible_length": F.expr(f"dlc NOT BETWEEN 0 AND {MAX_CAN_BYTES}"),
        "payload_cut": F.expr("length(data) < dlc"),
    }
    lidar_rules = {
        "coordinate_not_finite": ~is_finite(*COORDINATES),
        "unknown_ring": F.expr(
            f"(ring_id >= 0 AND ring_id < {RING_COUNT}) IS NOT TRUE"
        ),
    }
    return Sensors(
        *(
            df.withColumn("reason", _first_reject_reason(rules))
            for df, rules in zip(sensors, (imu_rules, can_rules, lidar_rules))
        )
    )


def summarise_ingest(validated_sensors: Sensors) -> DataFrame:
    """Count duplicate, quarantined and accepted rows per run and sensor, with the time range of the accepted rows."""
    accepted_ns = "IF(reason IS NULL, timestamp_ns, NULL)"
    return count_distinct_rows(
        validated_sensors.tagged(),
        ["run_id", "sensor"],
        {"quarantined_rows": "reason IS NOT NULL", "accepted_rows": "reason IS NULL"},
        rows_read=("sum", "1"),
        first_ns=("min", accepted_ns),
        last_ns=("max", accepted_ns),
    ).selectExpr(
        "run_id",
        "sensor",
        "rows_read",
        "rows_read - quarantined_rows - accepted_rows AS repeat_rows",
        "quarantined_rows",
        "accepted_rows",
        "first_ns",
        "last_ns",
    )


def _first_reject_reason(rules: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in rules.items()]
    )
