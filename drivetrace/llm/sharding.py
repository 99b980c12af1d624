"""Shard a corpus by proportional stratified interleaving, so that each shard preserves the overall source mixture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.llm.columns import null_safe_key, uniform
from drivetrace.operators.joins import NUM_SKEW_SPLITS
from drivetrace.session import get_shuffle_partitions
from drivetrace.sources.workspace import materialize


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` per group, ordered by `order_col` then `tiebreakers`, and the group size as `total`.

    `order_col` should be uniform over [0, 1]. That range is split into bands that are sorted in parallel, so each
    group's task handles only one row per band. The result does not depend on the banding. `df` is read twice.
    """
    keys = [*group_cols, "_band"]
    banded = df.withColumn(
        "_band",
        F.floor(
            F.col(order_col) * NUM_SKEW_SPLITS * get_shuffle_partitions(df.sparkSession)
        ),
    )
    group_window = Window.partitionBy(*group_cols)
    band_offsets = (
        banded.groupBy(*keys)
        .count()
        .select(
            *keys,
            (F.sum("count").over(group_window.orderBy("_band")) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(order_col, *tiebreakers)
    )
    return (
        banded.join(band_offsets, keys)
        .withColumn("rank", F.col("_before") + local_rank - 1)
        .drop("_band", "_before")
    )


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row (doc_id, source) a `shard` and a contiguous, zero-based `slot` within it.

    Each source is put in seeded random order, and its row of rank r out of n gets position (r + phase) / n. The phase
    is random per source so that small sources do not cluster in the middle. All rows are then sorted by position and
    split into shards whose row counts differ by at most one. Every shard, and any long run within one, thus preserves
    the overall source proportions. The result is deterministic for the same rows and seed, regardless of partitioning.

    All columns go through two shuffles, so pass only those that are needed. Existing `shard` or `slot` columns are
    replaced. Null is treated as a separate source. Rows with a duplicate or null doc_id each get their own slot.
    With fewer rows than shards, some shards are empty. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be positive, not {n_shards}")
    row_struct = F.struct("*")
    keyed = df.drop("shard", "slot").select(
        row_struct.alias("row"),
        null_safe_key("source").alias("stratum"),
        F.xxhash64(F.to_json(row_struct)).alias("content"),
        "doc_id",
    )
    keyed = materialize(
        keyed.withColumn("draw", uniform(F.lit(seed), F.coalesce("doc_id", "content")))
    )
    position = (F.col("rank") + uniform(F.lit(seed), "stratum")) / F.col("total")
    positioned = with_rank(keyed, ["stratum"], "draw", ["doc_id", "content"]).select(
        "row", "stratum", position.alias("place")
    )
    return (
        with_rank(materialize(positioned), [], "place", ["stratum"])
        .withColumn("shard", F.expr(f"int(rank * {n_shards} div total)"))
        .selectExpr(
            "row.*",
            "shard",
            f"rank - (shard * total + {n_shards - 1}) div {n_shards} AS slot",
        )
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows with `shard` and `slot` to a new directory, one file per `shard=S/shard_part=P`, sorted by slot."""
    keys = ["shard", "shard_part"]
    output_df = sharded.withColumn("shard_part", F.expr(f"slot div {rows_per_file}"))
    output_df.repartition(*keys).sortWithinPartitions(*keys, "slot").write.partitionBy(
        *keys
    ).parquet(path)
