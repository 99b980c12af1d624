"""LiDAR metrics per tick and per frame (one sensor rotation): point limit, forward density, clearance and ring health."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.functions.clock import FRAME_NS, period_index
from drivetrace.functions.lidar import COORDINATES, RING_COUNT, is_echo, is_forward
from drivetrace.functions.numeric import finite_or_null, norm
from drivetrace.operators.asof import asof_forward_fill
from drivetrace.operators.can import get_speed_readings
from drivetrace.operators.repeats import (
    FLOOD_ROWS,
    count_distinct_rows,
    deduplicate_rows,
    is_first_occurrence,
    deduplicate_if_skewed,
)
from drivetrace.operators.runs import get_run_vehicles
from drivetrace.operators.timeline import (
    TICK_TIMELINE,
    deduplicate_by_period,
    fill_missing_steps,
)
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, ForwardSector, FusionSettings
from drivetrace.sources.workspace import checkpoint

# Maximum number of ticks (32 MB) to broadcast when filtering points by tick.
FEW_TICKS = 1_000_000

_TICK_KEYS = ["tick", "run_id"]


def flag_forward_points(
    points: DataFrame, sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector
) -> DataFrame:
    """Project raw points to the columns that fusion needs: the key, the timestamp and an `is_forward` flag."""
    return points.select(
        "run_id", "seq", "timestamp_ns", is_forward(sector).alias("is_forward")
    )


def limit_points_per_tick(
    points: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Return the points within fusion's per-tick limit, with `point_rank` (by timestamp, then seq) and `is_forward`."""
    points_with_tick = deduplicate_if_skewed(points).withColumn(
        "tick", period_index(settings.tick_ns)
    )
    return _rank_points_per_tick(points_with_tick, settings.max_points).select(
        "run_id",
        "seq",
        "tick",
        "point_rank",
        "timestamp_ns",
        *COORDINATES,
        "intensity",
        "ring_id",
        is_forward(settings.sector).alias("is_forward"),
    )


def compute_tick_totals(
    flagged_points: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute and checkpoint the order-independent point counts, one row per non-empty tick."""
    count_conditions = {
        "point_count": "true",
        "forward_points": "is_forward",
        "early_points": "is_early",
    }
    return checkpoint(
        count_distinct_rows(
            _assign_ticks(flagged_points, settings),
            _TICK_KEYS,
            count_conditions,
            stored=("sum", "1"),
        )
    )


def count_points_per_tick(
    flagged_points: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Count points per non-empty tick, in total (point_count, forward_points) and capped (points_used, forward_used).

    Order matters only in ticks that exceed the limit, so all ticks are counted first and only those over the limit
    are sorted. Pass the result of `compute_tick_totals` as `totals` to skip the initial count.
    """
    limit = settings.max_points
    points = _assign_ticks(flagged_points, settings)
    count_columns = ["point_count", "forward_points"]
    totals = compute_tick_totals(flagged_points, settings) if totals is None else totals
    uncapped_exprs = [
        *_TICK_KEYS,
        *count_columns,
        "point_count AS points_used",
        "forward_points AS forward_used",
    ]
    if limit is None:
        return totals.selectExpr(*uncapped_exprs)

    over_limit_ticks = totals.where(f"point_count > {limit}")
    capped_counts = (
        _rank_points_per_tick(
            _prune_candidate_points(points, over_limit_ticks, limit), limit
        )
        .groupBy(*_TICK_KEYS)
        .agg(
            F.expr("count(*) AS points_used"),
            F.expr("count_if(is_forward) AS forward_used"),
        )
        .join(over_limit_ticks.select(*_TICK_KEYS, *count_columns), _TICK_KEYS)
    )
    return (
        totals.where(f"point_count <= {limit}")
        .selectExpr(*uncapped_exprs)
        .unionByName(capped_counts)
    )


def forward_density(
    points: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute forward points per cubic metre for every tick of a run, after the point limit. Empty ticks get 0."""
    densities = count_points_per_tick(
        flag_forward_points(points, settings.sector), settings
    ).selectExpr(
        "run_id",
        "tick",
        "points_used",
        "forward_used AS forward_points",
        f"forward_used / {settings.sector.volume_m3}D AS lidar_density_fwd",
    )
    return fill_missing_steps(checkpoint(densities), TICK_TIMELINE).fillna(0)


def count_truncated_points(
    points: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Count the points and forward points in each run that the per-tick limit excludes from fusion."""
    return (
        count_points_per_tick(flag_forward_points(points, settings.sector), settings)
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("count_if(points_used < point_count) AS capped_ticks"),
            F.expr("max(point_count) AS max_tick_points"),
            F.expr("sum(point_count) AS point_count"),
            F.expr("sum(forward_points) AS forward_points"),
            F.expr("sum(point_count - points_used) AS ignored_points"),
            F.expr("sum(forward_points - forward_used) AS ignored_forward_points"),
        )
    )


def frame_statistics(
    points: DataFrame, sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector
) -> DataFrame:
    """Compute point and echo counts, forward density, and mean and max echo range per frame."""
    point_metrics = points.select(
        "run_id",
        "seq",
        period_index(FRAME_NS).alias("frame_no"),
        is_forward(sector).alias("is_forward"),
        F.when(is_echo(), norm(*COORDINATES)).alias("range_m"),
    )
    return (
        deduplicate_by_period(point_metrics, "frame_no", like=points)
        .groupBy("run_id", "frame_no")
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr("count(range_m) AS echo_count"),
            F.expr("count_if(is_forward) AS forward_points"),
            F.expr(f"count_if(is_forward) / {sector.volume_m3}D AS forward_density"),
            F.expr("avg(range_m) AS mean_range_m"),
            F.expr("max(range_m) AS max_range_m"),
        )
    )


def compute_clearances(
    points: DataFrame,
    can: DataFrame,
    sector: ForwardSector = ONBOARD_FUSION_SETTINGS.sector,
) -> DataFrame:
    """Find each frame's nearest forward point, if any, with its earliest timestamp and the headway at that time."""
    nearest_points = (
        deduplicate_rows(
            points.where(is_forward(sector)).select(
                "run_id", "seq", "timestamp_ns", "x"
            )
        )
        .groupBy(period_index(FRAME_NS).alias("frame_no"), "run_id")
        .agg(
            F.count("*").alias("forward_points"),
            F.min(F.struct("x", "timestamp_ns")).alias("nearest"),
        )
        .select("run_id", "frame_no", "forward_points", "nearest.*")
    )
    return asof_forward_fill(
        checkpoint(nearest_points), get_speed_readings(can), ["speed_mps"]
    ).selectExpr(
        "run_id",
        "frame_no",
        "forward_points",
        "x AS clearance_m",
        "timestamp_ns AS seen_ns",
        "speed_mps",
        "try_divide(x, speed_mps) AS headway_s",
    )


def compute_ring_health(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute echo rate and mean echo intensity per vehicle and laser ring, with the other rings' rate as a baseline."""
    point_metrics = points.where(f"ring_id >= 0 AND ring_id < {RING_COUNT}").select(
        "run_id",
        "seq",
        "ring_id",
        is_echo().alias("is_echo"),
        F.when(is_echo(), finite_or_null("intensity")).alias("glow"),
    )
    run_totals = (
        deduplicate_rows(point_metrics)
        .groupBy("run_id", "ring_id")
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr("count_if(is_echo) AS echoes"),
            F.expr("sum(glow) AS intensity_sum"),
            F.expr("count(glow) AS intensity_count"),
        )
    )
    other_rings_sum = "sum({0}) OVER (PARTITION BY vehicle_id) - {0}"
    return (
        run_totals.join(get_run_vehicles(runs), "run_id")
        .groupBy("vehicle_id", "ring_id")
        .agg(
            F.expr("sum(point_count) AS point_count"),
            F.expr("sum(echoes) AS echoes"),
            F.expr(
                "try_divide(sum(intensity_sum), sum(intensity_count)) AS mean_intensity"
            ),
        )
        .selectExpr(
            "vehicle_id",
            "ring_id",
            "point_count",
            "echoes / point_count AS echo_share",
            "mean_intensity",
            f"try_divide({other_rings_sum.format('echoes')}, {other_rings_sum.format('point_count')}) other_rings_echo_share",
        )
    )


def _assign_ticks(flagged_points: DataFrame, settings: FusionSettings) -> DataFrame:
    return flagged_points.select(
        "run_id",
        "seq",
        "timestamp_ns",
        "is_forward",
        period_index(settings.tick_ns).alias("tick"),
        F.expr(
            f"pmod(timestamp_ns, {settings.tick_ns}) < {settings.tick_ns // 4} AS is_early"
        ),
    )


def _prune_candidate_points(
    points: DataFrame, crowded: DataFrame, limit: int
) -> DataFrame:
    """Drop points that cannot rank in the first `limit` of an over-limit tick, where a small broadcast join allows it.

    Downsampled recordings have few over-limit ticks. At the sensor's full rate every tick exceeds the limit, but
    nearly all reach it within their first quarter, so the exceptions are few enough to broadcast.
    """
    needs_late_points = f"early_points < {limit}"
    over_limit_count, late_tick_count, has_excess_duplicates = crowded.selectExpr(
        "count(*)",
        f"count_if({needs_late_points})",
        f"max(stored - point_count) > {FLOOD_ROWS}",
    ).first()
    early_counts = crowded.select(*_TICK_KEYS, "early_points")
    if over_limit_count <= FEW_TICKS:
        points = points.join(F.broadcast(early_counts), _TICK_KEYS).where(
            f"is_early OR {needs_late_points}"
        )
    elif late_tick_count <= FEW_TICKS:
        points = points.join(
            F.broadcast(early_counts.where(needs_late_points)), _TICK_KEYS, "left"
        ).where(f"is_early OR {needs_late_points}")
    return deduplicate_rows(points) if has_excess_duplicates else points


def _rank_points_per_tick(points: DataFrame, limit: int | None) -> DataFrame:
    """Rank and keep the first `limit` distinct points per tick. Spark applies the limit before and after the shuffle."""
    tick_window = Window.partitionBy(*_TICK_KEYS).orderBy("timestamp_ns", "seq")
    ranked_points = points.withColumns(
        {
            "point_rank": F.dense_rank().over(tick_window),
            "counts": is_first_occurrence(tick_window),
        }
    )
    return ranked_points.where(
        "counts" if limit is None else f"counts AND point_rank <= {limit}"
    )
