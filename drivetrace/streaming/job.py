"""Base classes for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from drivetrace.session import create_empty_df
from drivetrace.settings import DEFAULT_STREAM_SETTINGS, StreamSettings
from drivetrace.sources import files
from drivetrace.sources.revisions import Journal, VersionedTable
from drivetrace.sources.workspace import checkpoint, job_dir


class StreamJob(ABC):
    """A streaming query that checkpoints to its output directory and resumes from that checkpoint on restart."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = job_dir(spark, output_dir)
        self.progress_dir = f"{self.output_dir}/checkpoint"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output, which is empty before the first batch."""

    def start(
        self, stream_df: DataFrame, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{settings.trigger_s} seconds"}
            if settings.trigger_s
            else {"availableNow": True}
        )
        writer = self.writer(stream_df).option("checkpointLocation", self.progress_dir)
        return writer.trigger(**trigger).start()

    def run(
        self, stream_df: DataFrame, settings: StreamSettings = DEFAULT_STREAM_SETTINGS
    ) -> DataFrame:
        """Process the stream until it ends or is stopped, and return the output."""
        query = self.start(stream_df, settings)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class VersionedStreamJob(StreamJob):
    """A job that commits each micro-batch as one revision of its tables. Batch replays are idempotent."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level filters and projections so that the scan reads only what the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, revision: int) -> None:
        """Update the tables with a batch of prepared rows."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # A new query's batch IDs start at 0, so its batches would be mistaken for replays of existing revisions.
        has_revisions = files.count_glob_matches(
            self.spark, f"{self.output_dir}/*/published/0.json"
        )
        if has_revisions and not files.exists(self.spark, self.progress_dir):
            raise FileExistsError(
                f"{self.output_dir} holds tables, but not the progress of a stream that wrote them"
            )
        return self.prepare(stream_df).writeStream.foreachBatch(self.apply)

    def journal(self, name: str, *keys: str, gather: bool = True) -> Journal:
        return Journal(self.spark, f"{self.output_dir}/{name}", keys, gather)

    def table(self, name: str, *keys: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output_dir}/{name}", keys)

    def current(self, table: Journal, schema: str) -> DataFrame:
        """Read the columns in a DDL schema, or return an empty DataFrame if the table has no revisions yet."""
        empty_df = create_empty_df(self.spark, schema)
        return (
            table.read().select(*empty_df.columns)
            if table.next_revision()
            else empty_df
        )


def get_affected_slices_with_lookback(
    journal: Journal, revision: int
) -> tuple[DataFrame, DataFrame]:
    """Return the slices to recompute and their input rows, for results that compare each row with the previous one.

    The journal's last key is the slice index. A new row can affect its own slice and the next non-empty one.
    """
    if revision == 0:
        return journal.touched(0), journal.written(0)
    *partition_keys, slice_key = journal.keys
    window = Window.partitionBy(*partition_keys).orderBy(slice_key)
    stale_slices = checkpoint(
        journal.index(before=revision + 1)
        .join(journal.touched(revision), partition_keys, "left_semi")
        .groupBy(*journal.keys)
        .agg(F.expr(f"max(revision) = {revision} AS changed"))
        .withColumns(
            {
                "predecessor": F.lag(slice_key).over(window),
                "follows_change": F.lag("changed").over(window),
            }
        )
        .where("changed OR follows_change")
    )
    input_slices = stale_slices.select(
        *partition_keys, F.explode(F.array(slice_key, "predecessor")).alias(slice_key)
    )
    return stale_slices.select(*journal.keys), journal.read(
        input_slices, before=revision + 1
    )
