"""Versioned Parquet tables that incremental jobs can safely append to and update.

A table is divided into slices, such as one minute of one run. Each change is a numbered revision in new directories:

    rows/N/             the revision's rows, sorted by slice, in files of bounded size
    folded/N/           periodic compaction of the live rows from preceding revisions
    slices/N/           manifest of the slices covered by this revision and those it compacts, including empty slices
    published/N.json    commit marker, written last: makes the revision visible and holds its schema and optional metadata

Published data is immutable, so readers never see a partial change and a job that fails at any point can retry the
revision. Rows are partitioned by run group and time bucket, so Spark opens only the partitions of the requested
slices. Both values wrap around, which bounds the directory count per revision regardless of run IDs and timestamps.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from drivetrace.functions.clock import floor_div
from drivetrace.operators.joins import is_broadcastable, salted_join, union_all
from drivetrace.session import create_empty_df
from drivetrace.sources import files
from drivetrace.sources.sinks import RUN_GROUPS, RUNS_PER_GROUP

# Every 8th revision compacts the previous 7, every 64th the previous 63, and so on. A million revisions can then be
# read from about 50 directories. Revision 0, usually a large backfill, is never compacted.
FOLD = 8

FILE_ROWS = 2_000_000
SLICES_PER_BUCKET = 4
TIME_BUCKETS = 32


def _compaction_span(revision: int) -> int:
    """Return the number of revisions that a revision spans: itself plus those it compacts."""
    return (
        FOLD * _compaction_span(revision // FOLD)
        if revision and revision % FOLD == 0
        else 1
    )


def _get_active_revisions(before: int) -> list[int]:
    """Return the revisions whose compaction spans together cover every revision earlier than `before`."""
    revisions = [before - 1]
    while revisions[-1] > 0:
        revisions.append(revisions[-1] - _compaction_span(revisions[-1]))
    return revisions


def _partition_value(column_name: str, index: Column) -> Column:
    """Map a run group or time bucket index to its partition value using modulo. This is idempotent."""
    return (
        F.pmod(index, RUN_GROUPS)
        if column_name == "run_group"
        else index % TIME_BUCKETS
    )


class Journal:
    """An append-only table in which each revision adds rows to slices.

    `keys` identify a slice. They start with run_id and may end with an integer time index. The table supports a
    single writer, which numbers revisions from 0.

    By default, rows are rebalanced by partition before writing, so that every task does not write a small file to
    every directory. `gather=False` skips that shuffle for large datasets where each task can fill its own files.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], gather: bool = True
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.gather = gather
        self._schema: StructType | None = None
        self._known = 0

    def next_revision(self) -> int:
        """Return the next revision number, which equals the number of published revisions."""
        if not self._known:
            published_count = files.count_glob_matches(
                self.spark, f"{self.path}/published/*.json"
            )
            if published_count and "schema" not in self._record(0):
                raise ValueError(
                    f"{self.path} was written without partitions; build it again in a new folder"
                )
            self._known = published_count
        while files.exists(self.spark, self._marker(self._known)):
            self._known += 1
        return self._known

    def notes(self) -> list[dict]:
        """Return the `note` metadata of each published revision, oldest first."""
        return [self._record(n)["note"] for n in range(self.next_revision())]

    def publish(
        self,
        revision: int,
        rows: DataFrame,
        slices_df: DataFrame | None = None,
        **note: object,
    ) -> None:
        """Commit a revision covering the slices in `rows` and `slices_df`. Do nothing if it is already published."""
        expected_revision = self.next_revision()
        if revision < expected_revision:
            return
        if revision > expected_revision:
            raise ValueError(
                f"{self.path} lacks revision {expected_revision}, which has to come before {revision}"
            )
        self._schema = rows.schema
        self._write(
            rows.withColumn("revision", F.lit(revision).cast("long")),
            f"rows/{revision}",
            self.gather,
        )
        if revision == 1:
            # Revision 0's manifest is deferred until now because a single-revision table does not need one.
            self._list(0).write.parquet(f"{self.path}/slices/0", mode="overwrite")
        if revision:
            manifest_df = self._list(revision, slices_df)
            if _compaction_span(revision) > 1:
                manifest_df = manifest_df.unionByName(self._fold(revision))
            manifest_df.write.parquet(
                f"{self.path}/slices/{revision}", mode="overwrite"
            )
        commit_metadata = {"schema": rows.schema.jsonValue(), "note": note}
        files.publish_text(
            self.spark, self._marker(revision), json.dumps(commit_metadata)
        )

    def written(self, revision: int) -> DataFrame:
        """Return the rows written by a revision."""
        return self._scan(f"rows/{revision}").select(*self.schema.names)

    def touched(self, revision: int) -> DataFrame:
        """Return the keys of the slices covered by a revision."""
        if revision == 0:
            return self.written(0).select(*self.keys).distinct()
        return (
            self._lists([revision]).where(f"revision = {revision}").select(*self.keys)
        )

    def index(self, before: int | None = None) -> DataFrame:
        """Return the live (slice, revision) manifest entries, optionally as they were before a given revision."""
        return self._entries(self.next_revision() if before is None else before)

    def read(
        self, filter_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before a given revision.

        If `filter_df` is given, read only the slices that match it on all of its columns.
        """
        before = self.next_revision() if before is None else before
        if filter_df is None and before == 1:
            return self.written(0)
        return self._fetch(self._entries(before, filter_df), before).drop("revision")

    def read_touched(
        self, revision: int, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the existing and new rows of the slices a revision touched, or of all slices sharing `keys` with them."""
        if revision == 0:
            return self.written(0)
        return self.read(
            self.touched(revision).select(*(keys or self.keys)), before=revision + 1
        )

    def unseen(
        self, rows: DataFrame, revision: int, dedup_keys: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Deduplicate `rows` against earlier revisions on `dedup_keys`, per slice. The last key must be an integer.

        Existing values of that key are packed into 64-bit bitmaps before the shuffle, as they may far outnumber `rows`.
        """
        if revision == 0:
            return rows
        existing_df = self.read(rows.select(*self.keys).distinct(), before=revision)
        *join_keys, seq_column = *self.keys, *dedup_keys
        word_index = F.shiftright(seq_column, 6).alias("_word")
        bit_mask = f"shiftleft(1L, int({seq_column} & 63))"
        bitmaps_df = existing_df.groupBy(*join_keys, word_index).agg(
            F.expr(f"bit_or({bit_mask}) AS _seen")
        )
        joined_df = rows.select("*", word_index).join(
            bitmaps_df, [*join_keys, "_word"], "left"
        )
        return joined_df.where(f"(coalesce(_seen, 0) & {bit_mask}) = 0").select(
            *rows.columns
        )

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            if not self.next_revision():
                raise FileNotFoundError(f"nothing has been written to {self.path} yet")
            self._schema = StructType.fromJson(
                self._record(self.next_revision() - 1)["schema"]
            )
        return self._schema

    def _marker(self, revision: int) -> str:
        return f"{self.path}/published/{revision}.json"

    def _record(self, revision: int) -> dict:
        return json.loads(files.read_text(self.spark, self._marker(revision)))

    def _partitions(self) -> dict[str, Column]:
        """Return the partition column expressions, derived from the slice keys."""
        partition_exprs = {"run_group": floor_div("run_id", RUNS_PER_GROUP)}
        if len(self.keys) > 1 and isinstance(
            self.schema[self.keys[-1]].dataType, IntegralType
        ):
            partition_exprs["time_bucket"] = floor_div(self.keys[-1], SLICES_PER_BUCKET)
        return {
            name: _partition_value(name, expr) for name, expr in partition_exprs.items()
        }

    def _write(self, rows: DataFrame, folder: str, gather: bool = True) -> None:
        partition_exprs = self._partitions()
        rows = rows.withColumns(partition_exprs)
        if gather:
            rows = rows.hint("rebalance", *partition_exprs)
        sorted_df = rows.sortWithinPartitions(*partition_exprs, *reversed(self.keys))
        writer = sorted_df.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy(
            *partition_exprs
        )
        writer.parquet(f"{self.path}/{folder}", mode="overwrite")

    def _scan(self, folder: str) -> DataFrame:
        extra_fields = [
            StructField(name, LongType()) for name in ("revision", *self._partitions())
        ]
        return self.spark.read.schema(
            StructType([*self.schema, *extra_fields])
        ).parquet(f"{self.path}/{folder}")

    def _list(self, revision: int, slices_df: DataFrame | None = None) -> DataFrame:
        """Build a manifest with one entry per slice covered by a revision."""
        keys_df = self.written(revision).select(*self.keys)
        if slices_df is not None:
            keys_df = keys_df.union(slices_df.select(*self.keys))
        return keys_df.distinct().selectExpr("*", f"{revision}L AS revision")

    def _lists(self, revisions: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([self.schema[key] for key in self.keys]).add("revision", "long")
        )
        return reader.parquet(
            *[f"{self.path}/slices/{revision}" for revision in revisions]
        )

    def _entries(self, before: int, filter_df: DataFrame | None = None) -> DataFrame:
        manifest_df = (
            self._lists(_get_active_revisions(before))
            if self.next_revision() > 1
            else self._list(0)
        )
        return (
            manifest_df
            if filter_df is None
            else manifest_df.join(filter_df, filter_df.columns, "left_semi")
        )

    def _fetch(self, manifest_df: DataFrame, before: int) -> DataFrame:
        """Read the rows for the given manifest entries, pruning files by partition and Parquet pages by key range."""
        dir_filters = {}
        for revision in _get_active_revisions(before):
            dir_filters[f"rows/{revision}"] = F.col("revision") == revision
            if _compaction_span(revision) > 1:
                dir_filters[f"folded/{revision}"] = F.col("revision").between(
                    revision - _compaction_span(revision) + 1, revision - 1
                )
        partition_exprs = self._partitions()
        # Older revisions may have larger partition values, so apply the modulo to stored values too.
        partition_key = F.concat_ws(
            "/",
            *[
                _partition_value(name, F.col(name)).cast("string")
                for name in partition_exprs
            ],
        )
        partition_aggs = [
            F.collect_set(F.when(condition, partition_key))
            for condition in dir_filters.values()
        ]
        range_aggs = [F.array(F.min(key), F.max(key)) for key in self.keys]
        dir_partitions, *bounds = (
            manifest_df.withColumns(partition_exprs)
            .agg(F.array(*partition_aggs), *range_aggs)
            .first()
        )
        if not any(dir_partitions):
            return create_empty_df(
                self.spark, StructType([*self.schema]).add("revision", "long")
            )
        rows = union_all(
            self._scan(folder)
            .withColumn("_partition", partition_key)
            .where(f"_partition IN ({', '.join(map(repr, values))})")
            .selectExpr("*", "_metadata.row_index AS _row_index")
            for folder, values in zip(dir_filters, dir_partitions)
            if values
        )
        for key, (low, high) in zip(self.keys, bounds):
            rows = rows.where(F.col(key).between(low, high))
        if is_broadcastable(manifest_df):
            rows = rows.join(F.broadcast(manifest_df), [*self.keys, "revision"], "semi")
        else:
            rows = salted_join(
                rows, manifest_df, [*self.keys, "revision"], ["_row_index"], "semi"
            )
        return rows.select(*self.schema.names, "revision")

    def _fold(self, revision: int) -> DataFrame:
        """Compact the live rows of the earlier revisions in this revision's span and return their manifest entries."""
        manifest_df = self._entries(revision).where(
            f"revision > {revision - _compaction_span(revision)}"
        )
        self._write(self._fetch(manifest_df, revision), f"folded/{revision}")
        return manifest_df


class VersionedTable(Journal):
    """A table in which each revision overwrites the slices it covers. A slice published without rows becomes empty."""

    def _entries(self, before: int, filter_df: DataFrame | None = None) -> DataFrame:
        latest = F.max("revision").over(Window.partitionBy(*self.keys))
        return (
            super()
            ._entries(before, filter_df)
            .withColumn("latest", latest)
            .where("revision = latest")
            .drop("latest")
        )
