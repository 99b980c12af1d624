"""As-of joins: enrich each row of one stream with another stream's values as of that row's timestamp.

Both sides are unioned into one timeline and scanned with a window function, so the join costs one sort regardless
of either side's density. Among right rows with the same timestamp, the highest seq wins. All left rows are kept,
but they are deduplicated if they have a seq column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import (
    MILLISECOND_NS,
    SECOND_NS,
    floor_div,
    period_index,
)
from drivetrace.operators.joins import union_all
from drivetrace.operators.timeline import LATEST, SAMPLE_TIMELINE, Timeline, running
from drivetrace.sources.workspace import checkpoint

# Maximum difference between two sensors' timestamps for them to count as simultaneous.
TOLERANCE_NS = 5 * MILLISECOND_NS


def asof_forward_fill(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    timeline: Timeline = SAMPLE_TIMELINE,
) -> DataFrame:
    """Add the latest non-null value of each right column at or before each left row, with no age limit.

    Columns are filled independently. `timeline` defines the ordering of both sides. Left rows may lack its
    tie-breaking columns; if they have them, the timeline determines whether they are deduplicated.
    """
    time_col, *tiebreakers = timeline.order
    has_duplicates = timeline.has_copies and set(tiebreakers) <= set(left.columns)
    merged_timeline = timeline._replace(
        order=(time_col, "_side", *tiebreakers), has_copies=has_duplicates
    )
    tagged_left = left.withColumn("_side", F.lit(1))
    updates = right.selectExpr(*timeline.keys, *timeline.order, "0 AS _side", *columns)
    merged = union_all([tagged_left, updates])
    if merged_timeline.is_overfull(merged):
        distinct_updates = updates.dropDuplicates([*timeline.keys, *timeline.order])
        merged = merged_timeline.cut_evenly(union_all([tagged_left, distinct_updates]))
        outline = None
    else:
        left_slices = left.select(
            *timeline.keys,
            (floor_div(time_col, timeline.width) * timeline.width).alias(time_col),
        ).distinct()
        outline = union_all([updates, left_slices])
    filled = running(
        merged, merged_timeline, dict.fromkeys(columns, LATEST), outline=outline
    )
    return filled.where("_side = 1").select(*left.columns, *columns)


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    tolerance_ns: int | None = None,
    stale_after_ns: int | None = None,
) -> DataFrame:
    """Add the columns of the latest right row at or before each left row, and that row's `age_ns`.

    Matches older than `tolerance_ns` are set to null. If `stale_after_ns` is given, a `stale` column flags rows
    whose match is missing or older than that threshold.
    """
    packed = right.select(
        "run_id",
        "timestamp_ns",
        "seq",
        F.struct("timestamp_ns", *columns).alias("_match"),
    )
    matched = asof_forward_fill(left, packed, ["_match"])
    age = "timestamp_ns - _match.timestamp_ns"
    if tolerance_ns is not None:
        matched = matched.withColumn(
            "_match", F.expr(f"IF({age} <= {tolerance_ns}, _match, NULL)")
        )
    flags = (
        []
        if stale_after_ns is None
        else [f"({age} <= {stale_after_ns}) IS NOT TRUE AS stale"]
    )
    return matched.selectExpr(
        *left.columns,
        *[f"_match.{name}" for name in columns],
        f"{age} AS age_ns",
        *flags,
    )


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    tolerance_ns: int = TOLERANCE_NS,
) -> DataFrame:
    """Add the columns and `offset_ns` of the nearest right row within the tolerance. Ties go to the earlier row."""
    later_is_nearer = (
        "_after.timestamp_ns - timestamp_ns < timestamp_ns - _before.timestamp_ns"
    )
    return (
        _with_neighbours(left, right, columns, tolerance_ns)
        .selectExpr(
            "*", f"IF(_before IS NULL OR {later_is_nearer}, _after, _before) AS _match"
        )
        .selectExpr(
            *left.columns,
            *[f"_match.{name}" for name in columns],
            "_match.timestamp_ns - timestamp_ns AS offset_ns",
        )
    )


def asof_interpolate(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    tolerance_ns: int = TOLERANCE_NS,
) -> DataFrame:
    """Add numeric right columns, linearly interpolated between the neighbours within the tolerance.

    `match_kind` is 'between' if both neighbours exist, 'single' if only one does (its values are used as is), and
    'none' otherwise.
    """
    weight_expr = "(timestamp_ns - _before.timestamp_ns) / (_after.timestamp_ns - _before.timestamp_ns) AS _share"
    interpolation_template = "_before.{0} + (double(_after.{0}) - _before.{0}) * _share"
    return (
        _with_neighbours(left, right, columns, tolerance_ns)
        .selectExpr("*", weight_expr)
        .selectExpr(
            *left.columns,
            """CASE WHEN _share IS NOT NULL THEN 'between'
                    WHEN _before IS NULL AND _after IS NULL THEN 'none'
                    ELSE 'single' END AS match_kind""",
            *[
                f"coalesce({interpolation_template.format(name)}, _before.{name}, _after.{name}) AS {name}"
                for name in columns
            ],
        )
    )


def _with_neighbours(
    left: DataFrame, right: DataFrame, columns: Sequence[str], tolerance_ns: int
) -> DataFrame:
    """Add the nearest right rows `_before` (or at) and `_after` each left row, if they are within the tolerance."""
    timeline = SAMPLE_TIMELINE._replace(width=max(SECOND_NS, 20 * tolerance_ns))
    packed = right.select(
        "run_id",
        "timestamp_ns",
        "seq",
        F.struct("timestamp_ns", *columns).alias("_row"),
    )
    if timeline.is_overfull(union_all([left, packed])):
        paired = _find_neighbours_bidirectional(left, packed, timeline)
    else:
        paired = _find_neighbours_bucketed(left, packed, timeline.width, tolerance_ns)
    return paired.selectExpr(
        *left.columns,
        f"IF(timestamp_ns - _before.timestamp_ns <= {tolerance_ns}, _before, NULL) AS _before",
        f"IF(_after.timestamp_ns - timestamp_ns <= {tolerance_ns}, _after, NULL) AS _after",
    )


def _find_neighbours_bucketed(
    left: DataFrame, packed: DataFrame, width_ns: int, tolerance_ns: int
) -> DataFrame:
    """Find both neighbours with one sort. Right rows near a slice boundary are replicated to both slices."""
    slice_ids = F.sequence(
        *[
            floor_div(f"timestamp_ns + {shift}", width_ns)
            for shift in (-tolerance_ns, tolerance_ns)
        ]
    )
    over_clause = (
        "OVER (PARTITION BY _slice, run_id ORDER BY timestamp_ns, _is_left, seq)"
    )
    lead_exprs = {
        name: f"lead({name}) {over_clause}"
        for name in ("timestamp_ns", "_is_left", "seq")
    }
    is_superseded = "timestamp_ns = {timestamp_ns} AND IF(_is_left, seq = {seq}, NOT {_is_left})".format(
        **lead_exprs
    )
    return (
        union_all(
            [
                left.withColumn("_slice", period_index(width_ns)),
                packed.withColumn("_slice", F.explode(slice_ids)),
            ]
        )
        .selectExpr("*", "_row IS NULL AS _is_left")
        .selectExpr("*", f"{is_superseded} AS _superseded")
        .where("_superseded IS NOT TRUE")
        .selectExpr(
            "*",
            f"lag(_row) IGNORE NULLS {over_clause} AS _before",
            f"lead(_row) IGNORE NULLS {over_clause} AS _after",
        )
        .where("_is_left")
    )


def _find_neighbours_bidirectional(
    left: DataFrame, packed: DataFrame, timeline: Timeline
) -> DataFrame:
    """Find both neighbours in skewed data by forward-filling twice, the second time on negated timestamps."""
    negated_timestamp = -F.col("timestamp_ns")
    with_before = checkpoint(
        asof_forward_fill(
            left, packed.withColumnRenamed("_row", "_before"), ["_before"], timeline
        )
    )
    reversed_right = packed.withColumnRenamed("_row", "_after").withColumn(
        "timestamp_ns", negated_timestamp + 1
    )
    with_both = asof_forward_fill(
        with_before.withColumn("timestamp_ns", negated_timestamp),
        reversed_right,
        ["_after"],
        timeline,
    )
    return with_both.withColumn("timestamp_ns", negated_timestamp)
