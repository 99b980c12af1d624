"""Sensor coverage metrics: row counts per tick, throughput, dropouts, availability and late arrivals.

These metrics use only row keys and timestamps, never the measured values.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import (
    FRAME_NS,
    MILLISECOND_NS,
    MINUTE_NS,
    SECOND_NS,
    floor_div,
    period_index,
)
from drivetrace.functions.numeric import map_values
from drivetrace.operators.joins import broadcast_if_small, join_per_run
from drivetrace.operators.repeats import PACK_ROWS, count_distinct_rows
from drivetrace.operators.runs import get_run_vehicles
from drivetrace.operators.timeline import (
    MAX,
    SUM,
    TICK_TIMELINE,
    Timeline,
    fill_missing_steps,
    running,
    with_previous,
)
from drivetrace.settings import (
    ONBOARD_FUSION_SETTINGS,
    REPORT_INTERVAL_S,
    FusionSettings,
)
from drivetrace.sources.tables import Sensors
from drivetrace.sources.workspace import checkpoint

# Maximum allowed gap between rows of each sensor. A longer gap is a dropout.
DROPOUT_LIMITS_NS = {
    "imu": 10 * MILLISECOND_NS,
    "can": 100 * MILLISECOND_NS,
    "lidar": 100 * MILLISECOND_NS,
}

_SLOTS = 16
_ROW_COUNT_PREDICATES = {
    f"{sensor}_count": f"sensor = '{sensor}'" for sensor in Sensors._fields
}


def stamps(sensors: Sensors) -> DataFrame:
    """Return the key and timestamp of every stored row across the three sensors."""
    return sensors.tagged().select("run_id", "sensor", "seq", "timestamp_ns")


def align_ticks(
    sensors: Sensors, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """For every tick of a run, count each sensor's rows and the ticks since the last non-empty tick."""
    rows_with_tick = stamps(sensors).withColumn("tick", period_index(settings.tick_ns))
    counts = checkpoint(
        count_distinct_rows(rows_with_tick, ["run_id", "tick"], _ROW_COUNT_PREDICATES)
    ).selectExpr("*", "tick AS occupied_tick")
    return fill_missing_steps(counts, TICK_TIMELINE, {"occupied_tick": MAX}).selectExpr(
        "run_id",
        "tick",
        f"(tick + 1) * {settings.tick_ns} AS tick_end_ns",
        *[f"coalesce({name}, 0) AS {name}" for name in _ROW_COUNT_PREDICATES],
        "tick - occupied_tick AS empty_ticks",
    )


def compute_throughput(
    sensors: Sensors, interval_s: int = REPORT_INTERVAL_S
) -> DataFrame:
    """Compute per-interval and cumulative row counts and rates for each sensor, starting at the run's first row."""
    timestamps = stamps(sensors)
    run_starts = checkpoint(
        timestamps.groupBy("run_id").agg(F.min("timestamp_ns").alias("start_ns"))
    )
    rows_with_interval = join_per_run(timestamps, run_starts).selectExpr(
        "*", f"(timestamp_ns - start_ns) div {interval_s * SECOND_NS} AS interval_no"
    )
    total_columns = {
        f"{sensor}_total": F.col(f"{sensor}_count") for sensor in Sensors._fields
    }
    counts = checkpoint(
        count_distinct_rows(
            rows_with_interval, ["run_id", "interval_no"], _ROW_COUNT_PREDICATES
        )
    ).withColumns(total_columns)
    stack_args = ", ".join(
        f"'{sensor}', coalesce({sensor}_count, 0), {sensor}_total"
        for sensor in Sensors._fields
    )
    return (
        fill_missing_steps(
            counts, Timeline(("interval_no",), 4096), dict.fromkeys(total_columns, SUM)
        )
        .selectExpr(
            "run_id",
            f"(interval_no + 1) * {interval_s} AS uptime_s",
            f"stack({len(total_columns)}, {stack_args}) AS (sensor, row_count, total_count)",
        )
        .selectExpr(
            "run_id",
            "sensor",
            "uptime_s",
            "row_count",
            f"row_count / {interval_s} AS interval_per_s",
            "total_count",
            "total_count / uptime_s AS since_start_per_s",
        )
    )


def bursts(
    timestamps: DataFrame, limits_ns: Mapping[str, int] = DROPOUT_LIMITS_NS
) -> DataFrame:
    """Aggregate the output of `stamps` to the first and last timestamp per time bucket.

    Each bucket is as wide as the sensor's dropout limit, so it cannot contain a dropout.
    """
    return (
        timestamps.withColumn("limit_ns", map_values("sensor", limits_ns))
        .groupBy(
            "run_id",
            "sensor",
            "limit_ns",
            floor_div("timestamp_ns", "limit_ns").alias("period"),
        )
        .agg(
            F.min("timestamp_ns").alias("first_ns"),
            F.max("timestamp_ns").alias("last_ns"),
        )
    )


def merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial burst aggregates from multiple batches."""
    grouped = partial_bursts.groupBy("run_id", "sensor", "limit_ns", "period")
    return grouped.agg(
        F.min("first_ns").alias("first_ns"), F.max("last_ns").alias("last_ns")
    )


def find_dropouts_between_bursts(sensor_bursts: DataFrame) -> DataFrame:
    """Find gaps between consecutive bursts that exceed the sensor's dropout limit."""
    timeline = Timeline(("first_ns",), MINUTE_NS, ("run_id", "sensor"))
    return with_previous(
        sensor_bursts,
        timeline,
        ["last_ns"],
        keep="first_ns - previous.last_ns > limit_ns",
    ).selectExpr(
        "run_id",
        "sensor",
        "previous.last_ns AS start_ns",
        "first_ns AS end_ns",
        "first_ns - previous.last_ns AS duration_ns",
    )


def dropouts(
    sensors: Sensors, limits_ns: Mapping[str, int] = DROPOUT_LIMITS_NS
) -> DataFrame:
    """Find gaps between consecutive rows of a sensor that exceed its dropout limit."""
    return find_dropouts_between_bursts(bursts(stamps(sensors), limits_ns))


def compute_availability(
    sensors: Sensors, runs: DataFrame, slot_ns: int = FRAME_NS
) -> DataFrame:
    """Compute the fraction of time slots in each vehicle's runs with data from each sensor, all three or none."""
    sensor_names = Sensors._fields
    return (
        stamps(sensors)
        .groupBy("run_id", period_index(slot_ns).alias("slot"))
        .agg(
            *[F.expr(f"bool_or(sensor = '{name}') AS {name}") for name in sensor_names]
        )
        .groupBy("run_id")
        .agg(
            F.expr("max(slot) - min(slot) + 1 AS spanned"),
            F.expr("count(*) AS with_any"),
            F.expr(f"count_if({' AND '.join(sensor_names)}) AS with_all"),
            *[F.expr(f"count_if({name}) AS with_{name}") for name in sensor_names],
        )
        .join(get_run_vehicles(runs), "run_id")
        .groupBy("vehicle_id")
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("sum(spanned) AS slot_count"),
            *[
                F.expr(f"sum(with_{name}) / sum(spanned) AS {name}_share")
                for name in (*sensor_names, "all")
            ],
            F.expr("sum(spanned - with_any) / sum(spanned) AS none_share"),
        )
    )


def lateness(sensors: Sensors) -> DataFrame:
    """Compute `lateness_ns` for each distinct row: its lag behind the sensor's maximum timestamp on arrival.

    Timestamps of consecutive arrivals are pivoted into one row, which deduplicates them and leaves far fewer rows to sort.
    """
    time_columns = [f"time_{slot}" for slot in range(_SLOTS)]
    pivoted = (
        stamps(sensors)
        # Spark would infer this filter for only one of the two reads below, preventing shuffle exchange reuse.
        .where("run_id IS NOT NULL")
        .withColumn("slot", F.pmod("seq", _SLOTS))
        .groupBy("run_id", "sensor", floor_div("seq", _SLOTS).alias("block"))
        .agg(
            *[
                F.expr(f"max(IF(slot = {slot}, timestamp_ns, NULL)) AS {name}")
                for slot, name in enumerate(time_columns)
            ]
        )
        .withColumn("newest_ns", F.greatest(*time_columns))
    )
    lateness_exprs = [
        f"greatest(newest_ns, {', '.join(time_columns[: slot + 1])}) - {name}"
        for slot, name in enumerate(time_columns)
    ]
    return (
        running(
            pivoted,
            Timeline(("block",), 1 << 14, ("run_id", "sensor")),
            {"newest_ns": MAX},
            exclusive=True,
        )
        .selectExpr(
            "run_id",
            "sensor",
            "block",
            f"posexplode(array({', '.join(lateness_exprs)})) AS (slot, lateness_ns)",
        )
        .where("lateness_ns IS NOT NULL")
        .selectExpr(
            "run_id", "sensor", f"block * {_SLOTS} + slot AS seq", "lateness_ns"
        )
    )


def flag_late_rows(tagged_rows: DataFrame, sensors: Sensors) -> DataFrame:
    """Add an `is_late` column to sensor-tagged rows.

    Late rows are stored as an array of two-byte offsets per pack, so millions of them can be broadcast and
    `tagged_rows` needs no shuffle.
    """
    pack_id = floor_div("seq", PACK_ROWS).alias("_pack")
    offset_expr = f"smallint(pmod(seq, {PACK_ROWS}))"
    late_by_pack = (
        lateness(sensors).where("lateness_ns > 0").groupBy("run_id", "sensor", pack_id)
    )
    late_offsets = broadcast_if_small(
        checkpoint(late_by_pack.agg(F.expr(f"collect_list({offset_expr}) AS _late")))
    )
    joined = tagged_rows.select("*", pack_id).join(
        late_offsets, ["run_id", "sensor", "_pack"], "left"
    )
    return joined.selectExpr(
        *tagged_rows.columns, f"array_contains(_late, {offset_expr}) IS TRUE AS is_late"
    )


def summarise_lateness(sensors: Sensors) -> DataFrame:
    """Count late rows per run and sensor: in total, over 10 ms late and over one second late."""
    return (
        lateness(sensors)
        .groupBy("run_id", "sensor")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(lateness_ns > 0) AS late_rows"),
            F.expr(f"count_if(lateness_ns > {10 * MILLISECOND_NS}) AS over_10ms_rows"),
            F.expr(f"count_if(lateness_ns > {SECOND_NS}) AS over_1s_rows"),
            F.expr("max(lateness_ns) AS max_lateness_ns"),
        )
    )
