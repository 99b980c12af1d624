"""Deduplication of rows and repeated uploads.

Map-side aggregation removes duplicates in the task that reads them, so even a row written a billion times
contributes at most one row per task to the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from drivetrace.functions.clock import floor_div
from drivetrace.operators.joins import broadcast_if_small
from drivetrace.sources.workspace import checkpoint

# Number of consecutive seq values per bucket, used for skew detection.
PACK_ROWS = 4096

# A bucket with more stored rows than this is considered skewed by duplicates.
FLOOD_ROWS = 16 * PACK_ROWS

# Target row count per task for hash-based deduplication.
ROWS_PER_TASK = 250_000


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return one row per run_id and seq. Rows that share both are exact duplicates from a retried write."""
    # Include string and binary columns in the key: aggregating them would force a sort instead of a hash aggregate.
    # Exclude floats, because grouping keys normalise -0.0 to 0.0.
    return rows.dropDuplicates(
        [
            name
            for name, dtype in rows.dtypes
            if dtype in ("bigint", "int", "boolean", "string", "binary")
        ]
    )


def deduplicate_by_range(rows: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_rows`, but partition by run and contiguous seq range.

    The partition count scales with the input to keep task size stable, and each task writes to few partition
    directories. Skewed buckets are deduplicated first, using map-side aggregation.
    """
    bucketed_df = rows.withColumn("_pack", floor_div("seq", PACK_ROWS))
    bucket_keys = ["run_id", "_pack"]
    bucket_counts = bucketed_df.groupBy(*bucket_keys).count()
    remaining_rows_sql = f"IF(count > {FLOOD_ROWS}, {PACK_ROWS}, count)"
    estimated_rows, max_bucket_rows = bucket_counts.selectExpr(
        f"coalesce(sum({remaining_rows_sql}), 0)", "coalesce(max(count), 0)"
    ).first()
    if max_bucket_rows > FLOOD_ROWS:
        skewed_buckets = broadcast_if_small(
            checkpoint(
                bucket_counts.where(f"count > {FLOOD_ROWS}").select(*bucket_keys)
            )
        )
        deduplicated_df = deduplicate_rows(
            bucketed_df.join(skewed_buckets, bucket_keys, "semi")
        )
        rows = (
            bucketed_df.join(skewed_buckets, bucket_keys, "anti")
            .unionByName(deduplicated_df)
            .select(*rows.columns)
        )
    rows_with_range = rows.withColumn("_stretch", floor_div("seq", ROWS_PER_TASK))
    return deduplicate_rows(
        rows_with_range.repartition(
            estimated_rows // ROWS_PER_TASK + 1, "run_id", "_stretch"
        )
    ).drop("_stretch")


def deduplicate_if_skewed(rows: DataFrame) -> DataFrame:
    """Deduplicate only if a scan of the key columns finds enough duplicates to overload a task.

    This saves a full shuffle for operators that already sort and can skip the few remaining duplicates for free.
    """
    skewed_buckets = (
        rows.groupBy("run_id", floor_div("seq", PACK_ROWS))
        .count()
        .where(f"count > {FLOOD_ROWS}")
    )
    return rows if skewed_buckets.isEmpty() else deduplicate_rows(rows)


def is_first_occurrence(window: WindowSpec) -> Column:
    """Return whether a row is the first among its ties in `window`, whose ordering must end with seq."""
    return F.rank().over(window) == F.row_number().over(window)


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    version_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return `value_columns`, including nulls, from the row with the highest `version_column` for each key."""
    return rows.groupBy(*keys).agg(
        *[
            F.expr(f"max_by({name}, {version_column}) AS {name}")
            for name in value_columns
        ]
    )


def get_latest_uploads(exports: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return `value_columns` from the most recently uploaded fused row for each run and timestamp."""
    return get_latest_by_key(
        exports, ["run_id", "timestamp_ns"], "uploaded_at", value_columns
    )


def count_distinct_rows(
    rows: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, str],
    **extra_aggs: tuple[str, str],
) -> DataFrame:
    """Count distinct rows per group using bitmaps, without shuffling the rows themselves.

    Each row sets the bit for its seq in a 64-bit bitmap. Duplicates set the same bit, and rows stored in arrival
    order share a bitmap, so up to 64 distinct rows are combined into one before the shuffle.

    Args:
        rows: Rows with run_id and seq.
        keys: The columns to group by.
        counts: Mapping of output column name to the SQL condition a row must meet to be counted.
        extra_aggs: Additional aggregates, each as ("min", "max" or "sum", SQL expression). These include duplicates.
    """
    bitmaps = rows.groupBy(
        *dict.fromkeys(["run_id", *keys]), F.shiftright("seq", 6)
    ).agg(
        *[
            F.expr(
                f"bit_or(IF({condition}, shiftleft(1L, int(seq & 63)), 0L)) AS {name}"
            )
            for name, condition in counts.items()
        ],
        *[
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in extra_aggs.items()
        ],
    )
    return bitmaps.groupBy(*keys).agg(
        *[F.expr(f"sum(bit_count({name})) AS {name}") for name in counts],
        *[
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, (agg_fn, _) in extra_aggs.items()
        ],
    )
