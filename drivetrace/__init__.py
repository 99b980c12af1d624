"""Sensor fusion and telemetry analytics for vehicle fleets on Apache Spark."""

import sys

from pyspark import cloudpickle

from drivetrace.settings import (
    BacklogSettings,
    DecodeSettings,
    ExportSettings,
    ForwardSector,
    FusionSettings,
    QueueSettings,
    ReportSettings,
    StreamSettings,
)

# Pickle the few executor-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BacklogSettings",
    "DecodeSettings",
    "ExportSettings",
    "ForwardSector",
    "FusionSettings",
    "QueueSettings",
    "ReportSettings",
    "StreamSettings",
]
