"""Compare a unit's on-board fusion output with an offline fusion of the same run to find lost and delayed samples.

Offline rows cover the tick grid without gaps. Each on-board row is assigned to the nearest grid *slot*, and its match
at lag k (`partner`) is the offline row k slots earlier. Offline rows are packed into short blocks that include the
lookback for all lags, so each on-board row is joined once and per-lag errors are pre-aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import floor_div
from drivetrace.functions.numeric import is_finite
from drivetrace.functions.quaternion import ORIENTATION_COLUMNS
from drivetrace.operators.repeats import get_latest_uploads
from drivetrace.settings import ONBOARD_FUSION_SETTINGS
from drivetrace.sources.schemas import (
    FUSED_VALUE_COLUMNS,
    LIN_ACCEL_COLUMNS,
    OMEGA_COLUMNS,
)
from drivetrace.sources.workspace import materialize

MAX_LAG_TICKS = 50

# Signals whose maximum error is reported, and the signal used to estimate each sensor's lag.
ERROR_METRIC_COLUMNS = {
    "max_q_error": ORIENTATION_COLUMNS,
    "max_pos_error_m": ("pos_x", "pos_y", "pos_z"),
    "max_speed_error_mps": ("speed_mps",),
}
LAG_METRIC_COLUMNS = {
    "imu_lag_ticks": LIN_ACCEL_COLUMNS,
    "obd_lag_ticks": ("rpm",),
    "lidar_lag_ticks": ("lidar_density_fwd",),
}

_BLOCK_SLOTS = 128
_DECIMALS = 6
_COUNT_COLUMNS = [
    "onboard_rows",
    "offline_rows",
    "missing_rows",
    "paired_rows",
    "starved_rows",
]


def audit_fusion(
    uploads: DataFrame,
    fused: DataFrame,
    runs: DataFrame,
    tick_ns: int = ONBOARD_FUSION_SETTINGS.tick_ns,
) -> DataFrame:
    """Report missing rows, rows lacking IMU samples, maximum errors and sensor lags for each run with on-board rows."""
    slot = floor_div(f"timestamp_ns + {tick_ns // 2}", tick_ns)
    onboard = materialize(
        get_latest_uploads(uploads, FUSED_VALUE_COLUMNS).withColumn("slot", slot)
    )
    offline = materialize(fused.withColumn("slot", slot))
    return (
        onboard.groupBy("run_id")
        .agg(F.count("*").alias("onboard_rows"))
        .join(runs, "run_id", "left")
        .join(
            _compute_coverage(onboard, offline, tick_ns).join(
                _estimate_lags(onboard, offline), "run_id"
            ),
            "run_id",
            "left",
        )
        .join(_compute_errors(onboard, offline), "run_id", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "run_id",
            "vehicle_id",
            *_COUNT_COLUMNS,
            *ERROR_METRIC_COLUMNS,
            *LAG_METRIC_COLUMNS,
        )
    )


def _distance(columns: Sequence[str]) -> Column:
    """Return the Euclidean distance from a row to its `partner` over `columns`; null unless all values are finite."""
    sum_of_squares = " + ".join(
        f"pow(double({name}) - partner.{name}, 2)" for name in columns
    )
    return F.when(
        is_finite(*columns, *[f"partner.{name}" for name in columns]),
        F.expr(f"sqrt({sum_of_squares})"),
    )


def _compute_coverage(
    onboard: DataFrame, offline: DataFrame, tick_ns: int
) -> DataFrame:
    """Count each run's offline rows, and those with no on-board row within one tick."""
    nearby_slots = F.sequence(
        floor_div("timestamp_ns - 1", tick_ns), floor_div("timestamp_ns", tick_ns) + 1
    )
    covered = onboard.select(
        "run_id", F.explode(nearby_slots).alias("slot"), F.lit(True).alias("covered")
    ).distinct()
    return (
        offline.join(covered, ["run_id", "slot"], "left")
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS offline_rows"),
            F.expr("count_if(covered IS NULL) AS missing_rows"),
        )
    )


def _compute_errors(onboard: DataFrame, offline: DataFrame) -> DataFrame:
    def has_zero_omega(prefix: str) -> str:
        return " AND ".join(f"{prefix}{name} = 0" for name in OMEGA_COLUMNS)

    reference = offline.select(
        "run_id", "slot", F.struct(*FUSED_VALUE_COLUMNS).alias("partner")
    )
    return (
        onboard.join(reference, ["run_id", "slot"])
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS paired_rows"),
            F.expr(
                f"count_if({has_zero_omega('')} AND NOT ({has_zero_omega('partner.')})) AS starved_rows"
            ),
            *[
                F.round(F.max(_distance(columns)), _DECIMALS).alias(name)
                for name, columns in ERROR_METRIC_COLUMNS.items()
            ],
        )
    )


def _estimate_lags(onboard: DataFrame, offline: DataFrame) -> DataFrame:
    """Find the smallest lag that minimises each signal's mean error. Offline values outside the run count as zero."""
    value_columns = [
        name for columns in LAG_METRIC_COLUMNS.values() for name in columns
    ]
    current_block = floor_div("slot", _BLOCK_SLOTS)
    last_block = floor_div(f"slot + {MAX_LAG_TICKS}", _BLOCK_SLOTS)
    blocks = (
        offline.select(
            "run_id",
            "slot",
            F.explode(F.sequence(current_block, last_block)).alias("block"),
            *value_columns,
        )
        .groupBy("run_id", "block")
        .agg(
            F.expr("min(slot) AS first_slot"),
            F.expr(
                f"sort_array(collect_list(struct(slot, struct({', '.join(value_columns)}) AS own))).own AS history"
            ),
        )
    )
    zeros = F.struct(*[F.lit(0).cast("float").alias(name) for name in value_columns])
    return (
        onboard.select("run_id", "slot", current_block.alias("block"), *value_columns)
        .join(blocks, ["run_id", "block"], "left")
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG_TICKS))))
        .withColumn(
            "partner",
            F.coalesce(F.expr("get(history, int(slot - lag - first_slot))"), zeros),
        )
        .groupBy("run_id", "lag")
        .agg(
            *[
                F.round(F.avg(_distance(columns)), _DECIMALS).alias(name)
                for name, columns in LAG_METRIC_COLUMNS.items()
            ]
        )
        .groupBy("run_id")
        .agg(
            *[
                F.min(F.when(F.isnotnull(name), F.struct(name, "lag")))["lag"].alias(
                    name
                )
                for name in LAG_METRIC_COLUMNS
            ]
        )
    )
