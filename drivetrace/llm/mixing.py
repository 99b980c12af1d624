"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

Each document in a source with target T and size S gets T / S copies in expectation. Fractional copies are rounded
pairwise: two documents make an unbiased random transfer of mass, measured in words, until one has a full copy or
none. The other moves on to the next pair. Transfers preserve the total word count, so only the last document of a
source is rounded independently. Rounding runs over a tree of bounded-size groups, each of which passes at most one
unresolved document to its parent.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.llm.columns import (
    ROW_KEY,
    null_safe_key,
    null_to_empty,
    row_key,
    uniform,
)
from drivetrace.operators.joins import salted_join
from drivetrace.session import repartition_by_keys
from drivetrace.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed-point units per word. Masses are integers so that transfers have no floating-point error.
_PARTS = 1 << 30

# Builds the weight column for a DataFrame with one row per `source`.
Weights = Callable[[], Column]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    return lambda: F.coalesce(
        *[F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()],
        F.lit(0),
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def build_weight_column() -> Column:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return F.array(*map(F.lit, cycle))[source_index % len(cycle)]

    return build_weight_column


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Add a `target` word count to each (source, source_size) row by splitting `share` of all words by weight.

    Targets are capped at `max_copies` times the source size, and the excess is redistributed by weight among the
    other sources. The water-filling level has a closed form: the maximum over k of the level obtained by fixing the
    first k sources, in saturation order, at their caps. This sorts one row per source in a single task.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.coalesce(
        F.sum("cap").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        sources.withColumns(
            {
                "weight": weights().cast("double"),
                "cap": F.col("source_size") * max_copies,
            }
        )
        .withColumn(
            "level",
            F.try_divide(
                share * F.sum("source_size").over(global_window) - capped_words,
                remaining_weight,
            ),
        )
        .select(
            *sources.columns, F.least("cap", level * F.col("weight")).alias("target")
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute how many whole `copies` of each document (doc_id, text, source) to include in the mix.

    Returns doc_id, source, `size` in words, source_size, target (see `compute_source_targets`), copies and the join
    key for `apply_mix`. A document's expected copy count is target / source_size, and each source's sampled word
    count differs from its target by less than its longest document. The plan is deterministic for the same rows and
    seed, regardless of partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Rows are
    deduplicated on all three columns, and a null doc_id is allowed. Empty input gives empty output.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share must not be negative, max_copies at least 1 and fan_in at least 2"
        )
    word_count = F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        *_document_key(),
        "doc_id",
        "source",
        null_safe_key("source").alias("stratum"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())
    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    sources = materialize(
        compute_source_targets(sources, weights, share, max_copies).drop("source")
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0.0)
    num_leaves = F.ceil(F.col("count") / fan_in)
    initial_columns = {
        "copies": F.floor(sampling_rate),
        "mass": F.round(sampling_rate % 1 * _PARTS).cast("long") * F.col("size"),
        "node": F.pmod(F.xxhash64(F.lit(seed), *ROW_KEY), num_leaves),
        "last_node": num_leaves - 1,
    }
    unresolved = salted_join(
        doc_sizes, sources, ["stratum"], ROW_KEY, counts=sources
    ).withColumns(initial_columns)
    resolved = []
    for level in count():
        draws = {
            name: uniform(F.lit(f"{seed} {level} {name}"), *ROW_KEY)
            for name in ("duel_draw", "last_draw")
        }
        candidates = repartition_by_keys(
            unresolved.withColumns(draws), "stratum", "node"
        )
        sampled = materialize(
            candidates.groupBy("stratum", "node").applyInArrow(
                _sample_tree_node, candidates.schema
            )
        )
        resolved.append(sampled.where("mass = 0"))
        parent_columns = {
            name: F.expr(f"{name} div {fan_in}") for name in ("node", "last_node")
        }
        unresolved = sampled.where("mass > 0").withColumns(parent_columns)
        if unresolved.isEmpty():
            break
    plan = reduce(DataFrame.unionByName, resolved)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", *ROW_KEY
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned number of copies of each document, with all its columns."""
    distinct_docs = docs.select(
        *_document_key(), F.struct("*").alias("row")
    ).dropDuplicates(ROW_KEY)
    sampled_docs = distinct_docs.join(
        plan.where("copies > 0").select(*ROW_KEY, "copies"), ROW_KEY
    )
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _document_key() -> list[Column]:
    return row_key("doc_id", "text", "source")


def pivotal_sample(
    masses: Sequence[int], capacities: Sequence[int], draws: Sequence[float]
) -> list[int]:
    """Round all but at most one mass to 0 or its capacity, preserving the total and each expected value."""
    masses, pivot = list(masses), None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < capacities[current]:
            continue
        if pivot is not None:
            gain = min(capacities[pivot] - masses[pivot], masses[current])
            loss = min(masses[pivot], capacities[current] - masses[current])
            transfer = gain if draw * (gain + loss) < loss else -loss
            masses[pivot] += transfer
            masses[current] -= transfer
        pivot = next(
            (
                i
                for i in (current, pivot)
                if i is not None and 0 < masses[i] < capacities[i]
            ),
            None,
        )
    return masses


def _sample_tree_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node. At the root, the last unresolved document is rounded independently."""
    node = node.sort_by(
        [("size", "descending"), ("row_hash", "ascending"), ("row_id", "ascending")]
    )
    capacities = np.maximum(node["size"].to_numpy(), 1) * _PARTS
    masses = np.array(
        pivotal_sample(
            node["mass"].to_pylist(), capacities.tolist(), node["duel_draw"].to_pylist()
        )
    )
    if node["last_node"][0].as_py() == 0:
        masses = np.where(
            node["last_draw"].to_numpy() < masses / capacities, capacities, 0
        )
    updated_columns = {
        "copies": node["copies"].to_numpy() + masses // capacities,
        "mass": masses % capacities,
    }
    return pa.table(
        {name: updated_columns.get(name, node[name]) for name in node.column_names}
    )
