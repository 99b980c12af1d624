"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.sources.workspace import checkpoint

_GROUP_AGGREGATES = {
    "value_count": F.sum,
    "flagged_count": F.sum,
    "value_sum": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
    flag_condition: str = "false",
) -> DataFrame:
    """Compute summary statistics per group. Values must be non-negative, and keys and values must not be null.

    Spark's built-in `percentile` holds all of a group's distinct values in one task. This function instead counts
    values in buckets, uses the counts to find the buckets containing the target ranks, and sorts only those.
    Bucketing by square root keeps both the bucket count and the distinct integers per bucket near sqrt(maximum).

    Returns:
        The keys, value_count, value_sum, min_value, max_value, flagged_count (values matching the SQL predicate
        `flag_condition`), and one column per named percentile, linearly interpolated at position p * (n - 1).
    """
    counts = checkpoint(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("_copies"))
    )
    counts = counts.withColumn("_band", F.floor(F.sqrt(value_column)))
    positions = {
        name: f"{fraction}D * (value_count - 1)"
        for name, fraction in percentiles.items()
    }
    contains_target_rank = " OR ".join(
        f"(ceil({position}) >= _below AND floor({position}) < _through)"
        for position in positions.values()
    )
    target_buckets = _compute_cumulative_band_counts(
        counts, keys, value_column, flag_condition
    ).where(contains_target_rank)

    cumulative_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = counts.join(target_buckets, [*keys, "_band"]).withColumn(
        "_rank", F.col("_below") + F.sum("_copies").over(cumulative_window)
    )

    def build_interpolation_sql(position: str) -> str:
        lower, upper = (
            f"min(IF(_rank > {round_fn}({position}), {value_column}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return ranked_df.groupBy(*keys, *_GROUP_AGGREGATES).agg(
        *[
            F.expr(f"{build_interpolation_sql(position)} AS {name}")
            for name, position in positions.items()
        ]
    )


def _compute_cumulative_band_counts(
    counts: DataFrame, keys: Sequence[str], value_column: str, flag_condition: str
) -> DataFrame:
    """Return the exclusive and inclusive cumulative counts per bucket (`_band`), with the group-level aggregates."""
    bucket_stats = counts.groupBy(*keys, "_band").agg(
        F.expr("sum(_copies) AS value_count"),
        F.expr(f"sum(IF({flag_condition}, _copies, 0)) AS flagged_count"),
        F.expr(f"sum(double({value_column}) * _copies) AS value_sum"),
        F.expr(f"min({value_column}) AS min_value"),
        F.expr(f"max({value_column}) AS max_value"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    cumulative_count = F.sum("value_count").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_stats.select(
        *keys,
        "_band",
        (cumulative_count - F.col("value_count")).alias("_below"),
        cumulative_count.alias("_through"),
        *[
            agg_fn(name).over(group_window).alias(name)
            for name, agg_fn in _GROUP_AGGREGATES.items()
        ],
    )
