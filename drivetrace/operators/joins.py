"""Joins that handle skew when one run holds most of the rows, and broadcast only after a size check."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.clock import SECOND_NS, floor_div, period_index
from drivetrace.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
SALT_NS = 10 * SECOND_NS

# Split the work into this many buckets per shuffle partition, so that hashing balances the load.
NUM_SKEW_SPLITS = 8
MIN_PORTION_ROWS = 32


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def outer_join_by_aggregation(
    keys: Sequence[str], tables: Iterable[DataFrame]
) -> DataFrame:
    """Full outer join tables using a single aggregation. Each must have at most one value per key and column."""
    combined = union_all(tables)
    return combined.groupBy(*keys).agg(
        *[
            F.expr(f"max({name}) AS {name}")
            for name in combined.columns
            if name not in keys
        ]
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Run one job to check whether a table fits the broadcast limit. The only supported nested type is array<smallint>."""
    size_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    size_exprs += [
        f"coalesce(16 + 2 * array_size({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "array<smallint>"
    ]
    row_bytes = " + ".join([f"{8 * (len(table.columns) + 1)}L", *size_exprs])
    (total_bytes,) = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return total_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast limit; otherwise leave it for a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def join_per_run(
    rows: DataFrame,
    run_lookup: DataFrame,
    how: str = "inner",
    clock: str = "timestamp_ns",
) -> DataFrame:
    """Join `rows` many-to-one with `run_lookup` on run_id (`how` is inner or left).

    A small lookup table is broadcast. Otherwise the join is salted by time bucket of `clock`, and each lookup row is
    replicated for every bucket in which its run has rows. This spreads a run over tasks in proportion to its length.
    """
    if is_broadcastable(run_lookup):
        return rows.join(F.broadcast(run_lookup), "run_id", how)
    salted_rows = rows.withColumn("_salt", floor_div(clock, SALT_NS))
    replicated_lookup = (
        salted_rows.select("run_id", "_salt").distinct().join(run_lookup, "run_id")
    )
    return salted_rows.join(replicated_lookup, ["run_id", "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` with `lookup`, which has few rows per key (`how` is inner, left, semi or anti).

    Rows of a skewed key are split into salt buckets by a hash of `salt_columns`, and its lookup rows are replicated
    to each bucket. Pass precomputed `counts` (one row per key, with a `count` column) to avoid an extra scan of
    `rows`.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"{', '.join(keys)} must be of the same types on both sides, or they would hash differently"
        )
    num_buckets = _salt_buckets_per_key(
        rows.groupBy(*keys).count() if counts is None else counts, keys
    )
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _salt_buckets_per_key(counts: DataFrame, keys: Sequence[str]) -> Column:
    """Compute the number of salt buckets per key. The target bucket count bounds how many keys need more than one."""
    total_rows, max_key_rows = counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    bucket_size = max(
        total_rows // (NUM_SKEW_SPLITS * get_shuffle_partitions(counts.sparkSession)),
        MIN_PORTION_ROWS,
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    skewed_keys = counts.where(f"count > {bucket_size}").selectExpr(
        key_hash, f"ceil(count / {bucket_size})"
    )
    # The no-op first entry keeps the SQL lists non-empty.
    buckets_by_hash = {0: 1} | dict(
        skewed_keys.collect() if max_key_rows > bucket_size else ()
    )
    hashes, bucket_counts = (
        ", ".join(f"{value}L" for value in values)
        for values in (buckets_by_hash, buckets_by_hash.values())
    )
    return F.expr(
        f"IF({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({bucket_counts}))[{key_hash}], 1L)"
    )


def interval_join(
    windows: DataFrame, rows: DataFrame, start: str, end: str, bucket_ns: int
) -> DataFrame:
    """Join each window to the rows of the same run where start <= timestamp_ns < end.

    `start` and `end` are SQL expressions over `windows`, which is read twice. Each window is exploded into the time
    buckets it covers, turning the range join into an equi-join. Choose `bucket_ns` close to the window length.
    """
    covered_buckets = F.sequence(
        floor_div(start, bucket_ns), floor_div(f"({end}) - 1", bucket_ns)
    )
    bucketed_windows = windows.where(f"({start}) < ({end})").withColumn(
        "_bucket", F.explode(covered_buckets)
    )
    return (
        rows.withColumn("_bucket", period_index(bucket_ns))
        .join(broadcast_if_small(bucketed_windows), ["_bucket", "run_id"])
        .where(f"timestamp_ns >= ({start}) AND timestamp_ns < ({end})")
        .drop("_bucket")
    )
