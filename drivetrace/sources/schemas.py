"""Schema definitions for the fleet tables and helpers for validating files against them."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCEL_COLUMNS = ("accel_x", "accel_y", "accel_z")
GYRO_COLUMNS = ("gyro_x", "gyro_y", "gyro_z")
MAG_COLUMNS = ("mag_x", "mag_y", "mag_z")
MOTION_COLUMNS = (*ACCEL_COLUMNS, *GYRO_COLUMNS)
IMU_CHANNELS = (*MOTION_COLUMNS, *MAG_COLUMNS, "temperature_c")
OMEGA_COLUMNS = ("omega_x", "omega_y", "omega_z")
LIN_ACCEL_COLUMNS = ("lin_accel_x", "lin_accel_y", "lin_accel_z")


def _build_schema(*field_groups: tuple[Sequence[str], DataType]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in field_groups
            for name in names
        ]
    )


# The 18 fields of a fused row, matching the column order and types exported by the units.
FUSED_FIELDS = _build_schema(
    (["timestamp_ns"], LongType()),
    (["qw", "qx", "qy", "qz", *OMEGA_COLUMNS, *LIN_ACCEL_COLUMNS], FloatType()),
    (["pos_x", "pos_y", "pos_z"], DoubleType()),
    (["speed_mps", "rpm", "throttle_pct", "lidar_density_fwd"], FloatType()),
)
FUSED_VALUE_COLUMNS = tuple(FUSED_FIELDS.names[1:])
FUSED_SCHEMA = StructType([StructField("run_id", LongType()), *FUSED_FIELDS])

_RECORD_FIELDS = (["run_id", "seq", "timestamp_ns"], LongType())
_TIMESTAMP_FIELD = (["timestamp_ns"], LongType())
_CAN_FRAME_FIELDS = (
    (["can_id"], LongType()),
    (["dlc"], IntegerType()),
    (["data"], BinaryType()),
)
_UPLOAD_FIELDS = _build_schema(
    (["run_id"], LongType()),
    (["file_name"], StringType()),
    (["uploaded_at"], TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "runs": _build_schema(
        (["run_id", "vehicle_id"], LongType()),
        (["boot_time"], TimestampNTZType()),
        (["board", "firmware"], StringType()),
        (["rotation_sec"], IntegerType()),
    ),
    "lidar_points": _build_schema(
        _RECORD_FIELDS,
        (["x", "y", "z"], DoubleType()),
        (["intensity"], FloatType()),
        (["ring_id"], IntegerType()),
    ),
    "imu_samples": _build_schema(_RECORD_FIELDS, (IMU_CHANNELS, FloatType())),
    "can_frames": _build_schema(_RECORD_FIELDS, *_CAN_FRAME_FIELDS),
    "can_whitelist": _build_schema(
        (["can_id"], LongType()), (["remark"], StringType())
    ),
    "fused_exports": StructType([*_UPLOAD_FIELDS, *FUSED_FIELDS]),
    "onboard_exports": StructType([*_UPLOAD_FIELDS, *FUSED_FIELDS]),
    "logged_frames": _build_schema(
        _RECORD_FIELDS,
        (["num_points"], IntegerType()),
        (
            ["points"],
            ArrayType(_build_schema((["x", "y", "z", "intensity"], FloatType()))),
        ),
        (
            ["imu"],
            _build_schema(
                _TIMESTAMP_FIELD, ([*MOTION_COLUMNS, *MAG_COLUMNS], FloatType())
            ),
        ),
        (
            ["can_messages"],
            ArrayType(_build_schema(_TIMESTAMP_FIELD, *_CAN_FRAME_FIELDS)),
        ),
    ),
    "stage_events": _build_schema(
        _RECORD_FIELDS,
        (["stage"], StringType()),
        (["frame_no", "item_count", "latency_ns"], LongType()),
        (["dropped"], BooleanType()),
    ),
    "queue_depths": _build_schema(
        _RECORD_FIELDS, (["queue_name"], StringType()), (["depth"], LongType())
    ),
    "console_lines": _build_schema(
        (["run_id", "line_no"], LongType()), (["message"], StringType())
    ),
}

SENSOR_TABLES = {"imu": "imu_samples", "can": "can_frames", "lidar": "lidar_points"}


class ValidationError(ValueError):
    """Raised when a job's input or written output fails validation."""


def describe_schema_differences(
    actual: Mapping[str, str], expected: StructType, ordered: StructType | None = None
) -> str:
    """Describe missing columns and type mismatches in `actual`, a mapping of column names to type names.

    Extra columns are allowed. The columns of `ordered` must also appear in that order.
    """
    differences = []
    for field in expected:
        if field.name not in actual:
            differences.append(f"{field.name} is missing")
        elif actual[field.name] != field.dataType.simpleString():
            differences.append(
                f"{field.name} is {actual[field.name]}, not {field.dataType.simpleString()}"
            )
    expected_order = [
        name for name in (ordered.names if ordered else []) if name in actual
    ]
    if expected_order != (
        actual_order := [name for name in actual if name in expected_order]
    ):
        differences.append(f"the columns are in the order {', '.join(actual_order)}")
    return "; ".join(differences)
