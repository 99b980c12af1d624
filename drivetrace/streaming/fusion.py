"""Incremental sensor fusion that handles arbitrarily late data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from drivetrace.functions.clock import floor_div, period_index
from drivetrace.operators.fusion import (
    STATE_COLUMNS,
    TickInputs,
    to_fused_rows,
    build_tick_inputs,
    propagate_state,
)
from drivetrace.operators.lidar import flag_forward_points
from drivetrace.operators.repeats import count_distinct_rows
from drivetrace.session import create_empty_df
from drivetrace.settings import (
    ONBOARD_FUSION_SETTINGS,
    ROTATED_EXPORT_SETTINGS,
    ExportSettings,
    FusionSettings,
)
from drivetrace.sources import files
from drivetrace.sources.schemas import FUSED_SCHEMA, MOTION_COLUMNS
from drivetrace.sources.sinks import (
    ensure_rotation_matches,
    read_rotated,
    write_rotated,
)
from drivetrace.sources.tables import Sensors
from drivetrace.sources.workspace import checkpoint, materialize
from drivetrace.streaming.job import VersionedStreamJob

_SLICE_KEYS = ("run_id", "rotation")


class StreamingFusionJob(VersionedStreamJob):
    """Maintain rotated fused files in `fused/` from tagged sensor rows, in streaming or batch mode.

    Raw rows are re-aggregated into ticks only for the rotations that a batch affects. From the earliest of those
    onward, a run's state is recomputed from the previous rotation's final state, and its files are overwritten.
    In-order data therefore recomputes only the open rotation, and other runs' files are never opened.

    `tallies` maps extra output columns to SQL conditions. Each column counts the matching sensor rows per tick.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        fusion: FusionSettings = ONBOARD_FUSION_SETTINGS,
        export: ExportSettings = ROTATED_EXPORT_SETTINGS,
        tallies: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.fusion = fusion
        self.export = export
        self.tallies = dict(tallies or {})
        self.path = f"{self.output_dir}/fused"
        self.rows = self.journal("sensor_rows", *_SLICE_KEYS, gather=False)
        self.ticks = self.table("ticks", *_SLICE_KEYS)
        self.states = self.table("states", *_SLICE_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        imu, can, lidar = Sensors.from_tagged(stream_df)
        common_columns = ("run_id", "seq", "timestamp_ns")
        return Sensors(
            imu.select(*common_columns, *MOTION_COLUMNS),
            can.select(*common_columns, "can_id", "dlc", "data"),
            flag_forward_points(lidar, self.fusion.sector),
        ).tagged()

    def deliver(self, prepared_df: DataFrame) -> None:
        """Merge a batch of prepared rows without a streaming query, completing any interrupted batch first.

        Previously ingested rows are skipped, so repeating a batch modifies no files.
        """
        if files.exists(self.spark, self.progress_dir):
            raise FileExistsError(
                f"{self.output_dir} belongs to a stream; give the rows to that stream instead"
            )
        ensure_rotation_matches(self.spark, self.path, self.export)
        revision = self.rows.next_revision()
        if self.states.next_revision() < revision:
            self._refresh(revision - 1)
        if revision:
            new_rows = self.rows.unseen(
                self._sliced(prepared_df), revision, ["sensor", "seq"]
            )
            prepared_df = materialize(new_rows.hint("rebalance", *_SLICE_KEYS))
        if not prepared_df.isEmpty():
            self.apply(prepared_df, revision)

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        ensure_rotation_matches(self.spark, self.path, self.export)
        self.rows.publish(revision, self._sliced(batch_df))
        self._refresh(revision)

    def result(self) -> DataFrame:
        schema = StructType(
            [*FUSED_SCHEMA, *(StructField(name, LongType()) for name in self.tallies)]
        )
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return read_rotated(self.spark, self.path, schema).select(*schema.names)

    def _sliced(self, df: DataFrame) -> DataFrame:
        with_tick = df.withColumn("tick", period_index(self.fusion.tick_ns))
        return with_tick.withColumn("rotation", self._rotation()).drop("tick")

    def _rotation(self) -> Column:
        """Return the rotation index of a tick's fused row, which is timestamped at the end of the tick."""
        return floor_div("tick + 1", self.export.rotation_s * self.fusion.output_hz)

    def _refresh(self, revision: int) -> None:
        self.ticks.publish(
            revision,
            self._reduce(self.rows.read_touched(revision)),
            self.rows.touched(revision),
        )
        ticks, initial_states = (
            self._resume(revision) if revision else (self.ticks.written(0), None)
        )
        states = checkpoint(
            propagate_state(
                TickInputs(ticks.drop("rotation"), ticks), self.fusion, initial_states
            )
        )
        write_rotated(
            to_fused_rows(states, self.fusion, list(self.tallies)),
            self.path,
            self.export,
        )
        final_states = states.groupBy("run_id", self._rotation().alias("rotation")).agg(
            F.max("tick").alias("tick"),
            *[F.expr(f"max_by({name}, tick) AS {name}") for name in STATE_COLUMNS],
        )
        self.states.publish(revision, final_states)

    def _reduce(self, df: DataFrame) -> DataFrame:
        count_dfs = []
        if self.tallies:
            matched = df.where(" OR ".join(self.tallies.values())).withColumn(
                "tick", period_index(self.fusion.tick_ns)
            )
            per_sensor = count_distinct_rows(
                matched, ["run_id", "tick", "sensor"], self.tallies
            )
            count_dfs = [
                per_sensor.groupBy("run_id", "tick").agg(
                    *[F.sum(name).alias(name) for name in self.tallies]
                )
            ]
        inputs = build_tick_inputs(Sensors.from_tagged(df), self.fusion, *count_dfs)
        return inputs.rows.withColumn("rotation", self._rotation())

    def _resume(self, revision: int) -> tuple[DataFrame, DataFrame]:
        """Return the ticks to reprocess and their initial states.

        A run's latest rotation is always recomputed, because later rows append empty ticks to it.
        """
        first_affected = (
            self.rows.touched(revision)
            .groupBy("run_id")
            .agg(F.min("rotation").alias("touched"))
        )
        last_processed = (
            self.states.index(before=revision)
            .groupBy("run_id")
            .agg(F.max("rotation").alias("tracked"))
        )
        progress = first_affected.join(last_processed, "run_id", "left")
        restarts = checkpoint(
            progress.selectExpr("run_id", "least(touched, tracked) AS restart")
        )
        stale_slices = (
            self.ticks.index(before=revision + 1)
            .join(restarts, "run_id")
            .where("rotation >= restart")
        )
        return (
            self.ticks.read(stale_slices.select(*_SLICE_KEYS), before=revision + 1),
            self.states.read(
                restarts.selectExpr("run_id", "restart - 1 AS rotation"),
                before=revision,
            ),
        )
