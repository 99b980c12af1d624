"""Projections of the runs table, used as lookups in joins with measurements."""

from pyspark.sql import DataFrame


def get_run_vehicles(runs: DataFrame) -> DataFrame:
    """Return the vehicle ID of each run, excluding nulls."""
    return runs.select("run_id", "vehicle_id").where("vehicle_id IS NOT NULL")


def get_boot_times(runs: DataFrame) -> DataFrame:
    """Return the boot time of each run (the UTC time at which its clock read 0), excluding nulls."""
    return runs.select("run_id", "boot_time").where("boot_time IS NOT NULL")
