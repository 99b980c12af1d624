"""Fleet-wide table of fused rows, maintained by upserting uploads in daily batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.functions.clock import MINUTE_NS, period_index
from drivetrace.operators.uploads import filter_current_versions, merge_versions
from drivetrace.session import create_empty_df
from drivetrace.sources.revisions import VersionedTable
from drivetrace.sources.schemas import TABLE_SCHEMAS
from drivetrace.sources.workspace import scratch_dir


class FleetTable:
    """Versioned table that exposes the latest uploaded row for each run and timestamp.

    Each batch (one day's uploads) rewrites only the affected minute partitions and is committed atomically.
    The commit record is what makes a batch visible, so the table is always consistent with the applied batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, path, ["run_id", "minute"])

    def applied(self) -> set[tuple[date, str]]:
        """Return the upload date and order-independent fingerprint of each batch merged so far."""
        return {
            (date.fromisoformat(commit["day"]), commit["fingerprint"])
            for commit in self.table.notes()
        }

    def merge(self, exports: DataFrame) -> None:
        """Upsert daily batches in date order, skipping those already applied with the same fingerprint."""
        dated_df = exports.withColumn("day", F.col("uploaded_at").cast("date"))
        row_hash = F.xxhash64("run_id", "timestamp_ns", "uploaded_at").cast(
            "decimal(28)"
        )
        fingerprints = dated_df.groupBy("day").agg(
            F.concat_ws(":", F.count("*"), F.sum(row_hash))
        )
        # Safe to collect: there is only one fingerprint per calendar day.
        pending_batches = dict(
            sorted(set(map(tuple, fingerprints.collect())) - self.applied())
        )
        if not pending_batches:
            return
        with scratch_dir(self.spark) as staging_dir:
            # Stage the input partitioned by day to avoid a full scan for every batch.
            dated_df.where(F.col("day").isin(*pending_batches)).write.parquet(
                staging_dir, partitionBy="day"
            )
            for day, fingerprint in pending_batches.items():
                batch_df = self.spark.read.schema(exports.schema).parquet(
                    f"{staging_dir}/day={day}"
                )
                if revision := self.table.next_revision():
                    existing_df = self.table.read(
                        _with_minute(batch_df).select(*self.table.keys).distinct()
                    )
                    batch_df = batch_df.union(existing_df.select(*batch_df.columns))
                self.table.publish(
                    revision,
                    _with_minute(merge_versions(batch_df)),
                    day=str(day),
                    fingerprint=fingerprint,
                )

    def read(self) -> DataFrame:
        """Return the current version of each row with its upload count."""
        if self.table.next_revision():
            return filter_current_versions(self.table.read().drop("minute"))
        return filter_current_versions(
            merge_versions(create_empty_df(self.spark, TABLE_SCHEMAS["fused_exports"]))
        )


def _with_minute(df: DataFrame) -> DataFrame:
    return df.withColumn("minute", period_index(MINUTE_NS))
