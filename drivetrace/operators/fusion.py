"""Fuse the three sensors into one state per tick: orientation, forward-filled OBD-II values, position and density.

Each sensor is first aggregated to ticks independently, which handles most of the data volume. All order-dependent
steps then operate on ticks, partitioned into time slices of each run.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.can import SIGNAL_NAMES
from drivetrace.functions.clock import floor_div, period_index
from drivetrace.functions.lidar import is_at_vehicle_height
from drivetrace.functions.quaternion import ORIENTATION_COLUMNS, ROTATION_COLUMNS, yaw
from drivetrace.operators.can import readings, aggregate_readings_per_tick
from drivetrace.operators.frames import compute_frame_anchors
from drivetrace.operators.imu import (
    TILT_COLUMNS,
    motion_output_columns,
    compute_tick_steps,
)
from drivetrace.operators.joins import outer_join_by_aggregation, salted_join, union_all
from drivetrace.operators.lidar import (
    flag_forward_points,
    count_points_per_tick,
    compute_tick_totals,
)
from drivetrace.operators.orientation import estimate_orientation
from drivetrace.operators.repeats import count_distinct_rows
from drivetrace.operators.timeline import (
    FRAME_TIMELINE,
    LATEST,
    SAMPLE_TIMELINE,
    SUM,
    TICK_TIMELINE,
    fill_missing_steps,
    running,
    with_previous,
)
from drivetrace.session import run_concurrently
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, FusionSettings
from drivetrace.sources.schemas import FUSED_SCHEMA, LIN_ACCEL_COLUMNS, OMEGA_COLUMNS
from drivetrace.sources.tables import Sensors
from drivetrace.sources.workspace import checkpoint

# State carried from one tick to the next.
STATE_COLUMNS = (*ORIENTATION_COLUMNS, *SIGNAL_NAMES, "pos_x", "pos_y")

_TICK_KEYS = ["run_id", "tick"]
_STEP_COLUMNS = [*_TICK_KEYS, *ROTATION_COLUMNS, *TILT_COLUMNS]


class TickInputs(NamedTuple):
    """Aggregated sensor inputs for each non-empty tick. Each row depends only on that tick's sensor rows.

    `outline` contains only the OBD-II values and each run's first and last tick, and is much cheaper to compute.
    """

    rows: DataFrame
    outline: DataFrame


def fuse(
    sensors: Sensors, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Return one fused row per tick, from a run's first to its last row of any sensor, cast to the export types."""
    flagged_sensors = sensors._replace(
        lidar=flag_forward_points(sensors.lidar, settings.sector)
    )
    return to_fused_rows(
        propagate_state(build_tick_inputs(flagged_sensors, settings), settings),
        settings,
    )


def build_tick_inputs(
    flagged_sensors: Sensors,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    *extra_dfs: DataFrame,
) -> TickInputs:
    """Aggregate the sensors per tick.

    LiDAR points must come from `flag_forward_points`. `extra_dfs` supply additional columns for some ticks.
    """

    def aggregate_points() -> tuple[DataFrame, DataFrame]:
        totals = compute_tick_totals(flagged_sensors.lidar, settings)
        return count_points_per_tick(flagged_sensors.lidar, settings, totals), totals

    (point_counts, lidar_ticks), (imu_steps, imu_ticks) = run_concurrently(
        flagged_sensors.imu.sparkSession,
        aggregate_points,
        lambda: _reduce_samples(flagged_sensors.imu, settings),
    )
    density = point_counts.selectExpr(
        *_TICK_KEYS, f"forward_used / {settings.sector.volume_m3}D AS lidar_density_fwd"
    )
    tick_dfs = [
        imu_steps.select(*_STEP_COLUMNS, *motion_output_columns()),
        density,
        *extra_dfs,
    ]
    return _join_tick_inputs(
        tick_dfs, flagged_sensors.can, [lidar_ticks, imu_ticks], settings
    )


def propagate_state(
    inputs: TickInputs,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Propagate `STATE_COLUMNS` through every tick of each run, in double precision.

    Position is integrated from the forward-filled wheel speed along the filter's heading, including in empty ticks.
    The result also has yaw_rad, vel_x, vel_y and distance_m, plus the input columns, which are null in empty ticks.

    `resume_from` optionally provides a saved state and its tick for some runs. Their inputs must follow that tick.
    """
    displacement_exprs = {axis: f"{settings.tick_s}D * vel_{axis}" for axis in "xy"}
    if resume_from is not None:
        # Encode the saved state as a regular tick that rotates from the identity to the saved orientation
        # and translates to the saved position.
        rotation_exprs = [
            f"{component} AS {name}"
            for component, name in zip(ORIENTATION_COLUMNS, ROTATION_COLUMNS)
        ]
        seed_rows = resume_from.selectExpr(
            *_TICK_KEYS,
            *rotation_exprs,
            *SIGNAL_NAMES,
            "pos_x AS _jump_x",
            "pos_y AS _jump_y",
        )
        inputs = TickInputs(*(union_all([df, seed_rows]) for df in inputs))
        displacement_exprs = {
            axis: f"coalesce(_jump_{axis}, {displacement_exprs[axis]})" for axis in "xy"
        }

    forward_filled = fill_missing_steps(
        inputs.rows, TICK_TIMELINE, dict.fromkeys(SIGNAL_NAMES, LATEST), inputs.outline
    )
    displacements = (
        estimate_orientation(forward_filled, [settings.gyro_weight])
        .drop(*ROTATION_COLUMNS, *TILT_COLUMNS, "gyro_weight", "correction")
        .withColumns(
            {"yaw_rad": yaw(), **{name: F.zeroifnull(name) for name in SIGNAL_NAMES}}
        )
        .selectExpr(
            "*",
            "speed_mps * cos(yaw_rad) AS vel_x",
            "speed_mps * sin(yaw_rad) AS vel_y",
        )
        .selectExpr(
            "*",
            f"{displacement_exprs['x']} AS pos_x",
            f"{displacement_exprs['y']} AS pos_y",
            f"{settings.tick_s}D * speed_mps distance_m",
        )
    )
    states = running(
        displacements,
        TICK_TIMELINE,
        dict.fromkeys(["pos_x", "pos_y", "distance_m"], SUM),
    )
    return (
        states
        if resume_from is None
        else states.where("_jump_x IS NULL").drop("_jump_x", "_jump_y", "distance_m")
    )


def to_fused_rows(
    states: DataFrame,
    settings: FusionSettings = ONBOARD_FUSION_SETTINGS,
    count_columns: Sequence[str] = (),
) -> DataFrame:
    """Project tick states to run_id, the 18 fused fields and `count_columns`, timestamped at the end of each tick."""
    source_exprs = {
        "timestamp_ns": f"(tick + 1) * {settings.tick_ns}",
        "pos_z": "0",
        **{
            name: f"coalesce({name}, 0)"
            for name in (*OMEGA_COLUMNS, *LIN_ACCEL_COLUMNS, "lidar_density_fwd")
        },
    }
    return states.selectExpr(
        *[
            f"{field.dataType.simpleString()}({source_exprs.get(field.name, field.name)}) AS {field.name}"
            for field in FUSED_SCHEMA
        ],
        *[f"coalesce({name}, 0) AS {name}" for name in count_columns],
    )


def dead_reckon(
    imu: DataFrame, can: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Estimate heading, velocity, position and distance driven for every tick from IMU samples and wheel speed."""
    return _track_vehicle(imu, can, [], settings).select(
        *_TICK_KEYS,
        "yaw_rad",
        "speed_mps",
        "vel_x",
        "vel_y",
        "pos_x",
        "pos_y",
        "distance_m",
    )


def compute_frame_poses(
    sensors: Sensors, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute the fused pose at the start of each LiDAR sweep and the Euclidean distance from the previous pose."""
    anchors = compute_frame_anchors(sensors.lidar).withColumn(
        "tick", floor_div("anchor_ns", settings.tick_ns)
    )
    states = _track_vehicle(sensors.imu, sensors.can, [anchors], settings)
    pose_columns = [
        "run_id",
        "frame_no",
        "anchor_ns",
        *ORIENTATION_COLUMNS,
        "yaw_rad",
        "pos_x",
        "pos_y",
        "speed_mps",
    ]
    poses = anchors.join(states, _TICK_KEYS).select(*pose_columns)
    return with_previous(poses, FRAME_TIMELINE, ["pos_x", "pos_y"]).selectExpr(
        *pose_columns, "hypot(pos_x - previous.pos_x, pos_y - previous.pos_y) AS step_m"
    )


def build_occupancy_grid(
    sensors: Sensors, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Transform points at vehicle height into each run's world coordinates and count them per one-metre grid cell."""
    points = sensors.lidar.withColumn("tick", period_index(settings.tick_ns))
    point_counts = checkpoint(points.groupBy(*_TICK_KEYS).count())
    states = _track_vehicle(sensors.imu, sensors.can, [point_counts], settings)
    poses = states.selectExpr(
        *_TICK_KEYS, "pos_x", "pos_y", "cos(yaw_rad) AS cos", "sin(yaw_rad) AS sin"
    )
    points = points.where(is_at_vehicle_height(settings.sector))
    # Round to micrometres so floating-point error does not move a point on a cell boundary into the adjacent cell.
    points_with_cell = salted_join(
        points, poses, ["tick", "run_id"], ["seq"], counts=point_counts
    ).selectExpr(
        "*",
        "floor(pos_x + x * cos - y * sin + 5e-7) AS cell_x",
        "floor(pos_y + x * sin + y * cos + 5e-7) AS cell_y",
    )
    return count_distinct_rows(
        points_with_cell,
        ["run_id", "cell_x", "cell_y"],
        {"point_count": "true"},
        max_z=("max", "z"),
        first_ns=("min", "timestamp_ns"),
        last_ns=("max", "timestamp_ns"),
    )


def _reduce_samples(
    imu: DataFrame, settings: FusionSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the per-tick steps of valid samples and a set of boundary ticks.

    The boundary ticks include each run's first and last tick with any sample, valid or not.
    """
    sample_stats = checkpoint(SAMPLE_TIMELINE.census(imu))
    time_bounds = sample_stats.select(
        "run_id", F.explode("extent").alias("timestamp_ns")
    )
    return compute_tick_steps(imu, settings, sample_stats), time_bounds.withColumn(
        "tick", period_index(settings.tick_ns)
    )


def _track_vehicle(
    imu: DataFrame,
    can: DataFrame,
    boundary_dfs: Sequence[DataFrame],
    settings: FusionSettings,
) -> DataFrame:
    """Compute the vehicle state per tick, omitting export-only columns."""
    imu_steps, imu_ticks = _reduce_samples(imu, settings)
    return propagate_state(
        _join_tick_inputs(
            [imu_steps.select(*_STEP_COLUMNS)],
            can,
            [imu_ticks, *boundary_dfs],
            settings,
        ),
        settings,
    )


def _join_tick_inputs(
    tick_dfs: Sequence[DataFrame],
    can: DataFrame,
    boundary_dfs: Sequence[DataFrame],
    settings: FusionSettings,
) -> TickInputs:
    """Join per-tick DataFrames with the OBD-II values. CAN frames and `boundary_dfs` extend each run's tick range."""
    ticks = union_all(
        df.select(*_TICK_KEYS)
        for df in (
            can.withColumn("tick", period_index(settings.tick_ns)),
            *boundary_dfs,
        )
    )
    run_bounds = ticks.groupBy("run_id").agg(
        F.expr("explode(array(min(tick), max(tick))) AS tick")
    )
    outline = union_all(
        [
            run_bounds,
            aggregate_readings_per_tick(readings(can), settings).drop("reading_count"),
        ]
    )
    return TickInputs(
        outer_join_by_aggregation(_TICK_KEYS, [outline, *tick_dfs]), outline
    )
