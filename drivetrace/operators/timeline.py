"""Ordered operations that scale to runs of any length.

A window partitioned by run would send an entire endurance run to a single task. These operators split each run into
time slices, process the slices in parallel, and combine the results using one or two rows per slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from drivetrace.functions.clock import SECOND_NS, floor_div
from drivetrace.operators.repeats import (
    ROWS_PER_TASK,
    deduplicate_by_range,
    deduplicate_rows,
    is_first_occurrence,
)
from drivetrace.session import get_shuffle_partitions, repartition_by_keys
from drivetrace.sources.workspace import checkpoint

SLICE_COLUMN = "_slice"

# Maximum rows, including duplicates, that a time slice may send to one task. The fastest LiDAR emits half this per second.
SLICE_ROWS = 2_000_000


class Timeline(NamedTuple):
    """An ordering of rows: grouped by `keys`, sorted by `order`, and sliced by `width` on the first order column.

    If `has_copies` is set, rows that tie on `order` are duplicates, and `running` and `with_previous` keep only one.
    """

    order: tuple[str, ...]
    width: int
    keys: tuple[str, ...] = ("run_id",)
    has_copies: bool = False

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN` unless it is already present."""
        return (
            rows
            if SLICE_COLUMN in rows.columns
            else rows.withColumn(SLICE_COLUMN, floor_div(self.order[0], self.width))
        )

    def census(self, rows: DataFrame) -> DataFrame:
        """Return each slice's row `count` and `extent` (min and max of the first order column), using a column-pruned scan."""
        extent = F.array(F.min(self.order[0]), F.max(self.order[0])).alias("extent")
        return (
            self.sliced(rows)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(F.count("*").alias("count"), extent)
        )

    def is_overfull(
        self, rows: DataFrame, slice_stats: DataFrame | None = None
    ) -> bool:
        """Check for slices skewed by a stuck clock or heavy duplication, reusing `slice_stats` from `census` if given."""
        return (
            not (self.census(rows) if slice_stats is None else slice_stats)
            .where(f"count > {SLICE_ROWS}")
            .isEmpty()
        )

    def cut_evenly(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows into slices of equal size rather than equal duration. Costs a full sort and a checkpoint."""
        sort_columns = [*self.keys, *self.order]
        partitioned = (
            rows.dropDuplicates(sort_columns) if self.has_copies else rows
        ).repartitionByRange(*sort_columns)
        return checkpoint(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id().cast("long"))
        )

    def balanced(self, rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Slice rows by time, or by size if the data is skewed. `like` is a superset that is cheaper to scan for skew."""
        return (
            self.cut_evenly(rows)
            if self.is_overfull(rows if like is None else like)
            else self.sliced(rows)
        )

    def within_slice(self) -> WindowSpec:
        # Put the slice first: Spark compares the first sort column fastest, and the keys are constant within a long run.
        return Window.partitionBy(SLICE_COLUMN, *self.keys).orderBy(*self.order)

    def counts(self) -> Column:
        """Return a condition that is true unless the row duplicates an earlier one in its slice."""
        return (
            is_first_occurrence(self.within_slice()) if self.has_copies else F.lit(True)
        )

    def across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)


TICK_TIMELINE = Timeline(("tick",), 6000)
FRAME_TIMELINE = Timeline(("frame_no",), 6000)
SAMPLE_TIMELINE = Timeline(("timestamp_ns", "seq"), 10 * SECOND_NS, has_copies=True)


def deduplicate_by_period(rows: DataFrame, period: str, like: DataFrame) -> DataFrame:
    """Deduplicate rows so that a later aggregation by run and `period` (one second or less) can reuse the shuffle.

    `like` is the source table of the rows. If any one-second slice of it is oversized, the shuffle is not reused.
    In both cases the partition count grows with the table, which keeps task size bounded.
    """
    slice_stats = SAMPLE_TIMELINE._replace(width=SECOND_NS).census(like)
    total, max_slice_rows = slice_stats.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_slice_rows > SLICE_ROWS:
        return deduplicate_by_range(rows)
    if total <= ROWS_PER_TASK:
        return deduplicate_rows(rows.repartition("run_id", period))
    return deduplicate_rows(_repartition_by_row_count(rows, total, "run_id", period))


def _repartition_by_row_count(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Repartition like `repartition_by_keys`, adding partitions if `total` rows would exceed `ROWS_PER_TASK` per task."""
    return rows.repartition(
        max(
            math.ceil(total / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)
        ),
        *keys,
    )


class ScanAggregate(NamedTuple):
    """An associative aggregate for a sliced prefix scan: its slice total, window function and combine function."""

    total: Callable[[str, str], Column]
    over_window: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = ScanAggregate(
    total=lambda name, sort_key: F.sum(name),
    over_window=F.sum,
    combine=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
)
MAX = ScanAggregate(
    total=lambda name, sort_key: F.max(name), over_window=F.max, combine=F.greatest
)
LATEST = ScanAggregate(
    total=lambda name, sort_key: F.expr(
        f"max_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL)"
    ),
    over_window=lambda name: F.last(name, ignorenulls=True),
    combine=lambda earlier, later: F.coalesce(later, earlier),
)


def _compute_slice_prefixes(
    rows: DataFrame, line: Timeline, aggregates: Mapping[str, ScanAggregate]
) -> DataFrame:
    """Return one row per non-empty slice, with its first and last position and each aggregate over all earlier slices."""
    sort_key = f"({', '.join(line.order)})"
    totals = rows.groupBy(*line.keys, SLICE_COLUMN).agg(
        F.min(line.order[0]).alias("_first"),
        F.max(line.order[0]).alias("_last"),
        *[agg.total(name, sort_key).alias(name) for name, agg in aggregates.items()],
    )
    preceding_window = line.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumns(
        {
            name: agg.over_window(name).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


def running(
    rows: DataFrame,
    line: Timeline,
    aggregates: Mapping[str, ScanAggregate],
    exclusive: bool = False,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Replace columns with their cumulative aggregate from the start of the timeline to each row, ignoring nulls.

    Args:
        rows: Input rows. They are read twice, so checkpoint them if they are expensive to compute, or pass `outline`.
        line: Timeline that orders the rows.
        aggregates: Aggregate to apply to each column.
        exclusive: Whether to exclude the current row from its aggregate.
        outline: A cheaper DataFrame with the same non-empty slices and the same totals per slice.
    """
    if line.has_copies and SUM in aggregates.values():
        raise ValueError(
            "a running sum needs distinct rows, because copies would enter the totals of their slices"
        )
    prefixes = _compute_slice_prefixes(
        line.sliced(rows if outline is None else outline), line, aggregates
    )
    prefixes = prefixes.selectExpr(
        *line.keys, SLICE_COLUMN, *[f"{name} AS _carried_{name}" for name in aggregates]
    )
    running_window = line.within_slice().rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    slice_aggregates = {
        name: agg.over_window(name).over(running_window)
        for name, agg in aggregates.items()
    }
    return (
        line.sliced(rows)
        .withColumns({**slice_aggregates, "_counts": line.counts()})
        .where("_counts")
        .join(prefixes, [SLICE_COLUMN, *line.keys], "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
        )
        .select(*rows.columns)
    )


def fill_missing_steps(
    rows: DataFrame,
    line: Timeline,
    aggregates: Mapping[str, ScanAggregate] | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Fill gaps so that each timeline has one row for every step from its first to its last.

    `line` must be ordered by a single integer column, the step, and `rows` must contain each step at most once.
    Columns in `aggregates` become cumulative values as in `running`; the others are null in generated rows. Each
    slice's task generates its own missing rows, so a long gap is distributed across tasks and never shuffled.

    The input is read twice, and also counted to scale the number of partitions. Given an `outline` with the same first
    and last steps and totals per slice, it is read only once and the session's shuffle partition count is used.
    """
    (step,) = line.order
    aggregates = aggregates or {}
    start_rows = _build_slice_start_rows(
        line.sliced(rows if outline is None else outline), line, aggregates
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *line.keys).orderBy(
        step, F.desc("_stop")
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    combined = line.sliced(rows).unionByName(start_rows, allowMissingColumns=True)
    slice_keys = (SLICE_COLUMN, *line.keys)
    partitioned = (
        _repartition_by_row_count(combined, rows.count(), *slice_keys)
        if outline is None
        else repartition_by_keys(combined, *slice_keys)
    )
    spans = partitioned.withColumns(
        {
            "_next": F.coalesce(
                F.lead(step).over(slice_window), F.max("_stop").over(running_window)
            ),
            **{
                name: agg.over_window(name).over(running_window)
                for name, agg in aggregates.items()
            },
        }
    )
    fill_exprs = {
        **{name: name for name in (*line.keys, *aggregates)},
        step: f"_step AS {step}",
    }
    return (
        spans.where(f"_next > {step}")
        .selectExpr("*", f"explode(sequence({step}, _next - 1)) AS _step")
        .selectExpr(
            *[
                fill_exprs.get(name, f"IF(_step = {step}, {name}, NULL) AS {name}")
                for name in rows.columns
            ]
        )
    )


def _build_slice_start_rows(
    sliced: DataFrame, line: Timeline, aggregates: Mapping[str, ScanAggregate]
) -> DataFrame:
    """Build a start row for every slice, including empty ones, with its prefix aggregates and exclusive end step."""
    cross_slice_window = line.across_slices()
    return (
        _compute_slice_prefixes(sliced, line, aggregates)
        .withColumns(
            {
                "_before": F.lag(SLICE_COLUMN).over(cross_slice_window),
                "_after": F.lead(SLICE_COLUMN).over(cross_slice_window),
            }
        )
        .selectExpr(
            "*",
            f"explode(sequence(coalesce(_before + 1, {SLICE_COLUMN}), {SLICE_COLUMN})) AS _opened",
        )
        .selectExpr(
            *line.keys,
            *aggregates,
            f"_opened AS {SLICE_COLUMN}",
            f"IF(_before IS NULL, _first, _opened * {line.width}) AS {line.order[0]}",
            f"least((_opened + 1) * {line.width}, IF(_after IS NULL, _last + 1, NULL)) AS _stop",
        )
    )


def _group_boundary_rows(
    sliced: DataFrame, line: Timeline, **columns: Column
) -> DataFrame:
    """Add window columns, and move the first and last row of each slice into a shared slice with a null ID."""
    slice_window = line.within_slice()
    is_interior = F.lag(F.lit(True)).over(slice_window) & F.lead(F.lit(True)).over(
        slice_window
    )
    return sliced.withColumns(
        {**columns, SLICE_COLUMN: F.when(is_interior, F.col(SLICE_COLUMN))}
    )


def with_previous(
    rows: DataFrame, line: Timeline, columns: Sequence[str], keep: str = "true"
) -> DataFrame:
    """Add a `previous` struct with the given columns of the preceding row, or null for the first row.

    `keep` is a SQL filter on the result. It is applied early to each slice's interior rows to reduce the second shuffle.
    """
    previous_row = F.lag(F.struct(*columns))
    sliced = line.sliced(rows).withColumn("_own_slice", F.col(SLICE_COLUMN))
    regrouped = _group_boundary_rows(
        sliced,
        line,
        previous=previous_row.over(line.within_slice()),
        _counts=line.counts(),
    )
    duplicates_last_window = line.within_slice().orderBy(*line.order, F.desc("_counts"))
    return (
        regrouped.where(f"{SLICE_COLUMN} IS NULL OR (_counts AND ({keep}))")
        .withColumn(
            "previous",
            F.coalesce("previous", previous_row.over(duplicates_last_window)),
        )
        .where(f"_counts AND ({keep})")
        .withColumn(SLICE_COLUMN, F.col("_own_slice"))
        .select(*rows.columns, "previous")
    )


class EpisodeMergeRule(NamedTuple):
    """A rule for merging adjacent intervals of a timeline into episodes (gaps and islands).

    Attributes:
        line: Timeline that orders the intervals.
        continues: SQL condition that is true when an interval continues the preceding one, whose order columns are in
            the `previous` struct. It must not hold for any two intervals with an episode break between them.
        measures: SQL aggregate used to merge each column, including the order columns.
    """

    line: Timeline
    continues: str
    measures: Mapping[str, str]

    def aggregates(self) -> list[Column]:
        return [
            F.expr(f"{measure} AS {name}") for name, measure in self.measures.items()
        ]

    def within_slices(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals within each slice only. The result is valid input for another merge."""
        return self._merge(self.line.sliced(intervals)).drop(SLICE_COLUMN)

    def episodes(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into complete episodes. Only a slice's first and last interval can merge across slices."""
        return self._merge(
            _group_boundary_rows(self._merge(self.line.sliced(intervals)), self.line)
        ).drop(SLICE_COLUMN)

    def _merge(self, sliced: DataFrame) -> DataFrame:
        slice_window = self.line.within_slice()
        break_count = F.count_if(F.expr(f"({self.continues}) IS NOT TRUE"))
        return (
            sliced.withColumn(
                "previous", F.lag(F.struct(*self.line.order)).over(slice_window)
            )
            .withColumn(
                "_episode",
                break_count.over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(SLICE_COLUMN, *self.line.keys, "_episode")
            .agg(*self.aggregates())
            .drop("_episode")
        )
