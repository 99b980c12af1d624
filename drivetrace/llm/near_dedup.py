"""Near-duplicate clustering using LSH on BagMinHash signatures, with exact verification of each edge.

Two documents share an edge if the weighted Jaccard similarity of their bags of word shingles meets the threshold.
Clusters are the connected components. LSH buckets are neither capped in size nor expanded into all their pairs:

1. Documents with identical bags are collapsed into one node.
2. Each node in a bucket is compared with the bucket's most central node. This resolves duplicate groups of any size.
3. If a bucket's other nodes still belong to different clusters, prefix filtering (Xiao et al., WWW 2008) finds
   all candidate pairs among them. Documents that only share a passage are pruned here without being paired.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivetrace.llm.bagminhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from drivetrace.llm.batches import iter_chunk_slices, segment_offsets
from drivetrace.llm.components import connected_components
from drivetrace.operators.joins import broadcast_if_small, salted_join
from drivetrace.sources.workspace import materialize

# Prevents rounding error from filtering out a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH banding settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the defaults, this
    is 6e-5 at the threshold and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "counts must be positive, and threshold above 0 and at most 1"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each document (doc_id, text) a `class_id`, the smallest doc_id in its cluster, and a `kept` flag.

    Words are compared without normalisation. A text shorter than one shingle only matches texts with the same words,
    so null and empty texts form one cluster. Rows that share a doc_id are treated as one document with the edges of
    all its texts. Rows with a null doc_id cannot be referenced and are excluded. Empty input gives empty output.
    `docs` is read twice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sketches = materialize(
        docs.select("doc_id", _compute_sketch(settings).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    aggregates = (
        F.min("doc_id").alias("node"),
        F.count("*").alias("count"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize(sketches.groupBy("bag").agg(*aggregates))
    members = _get_bucket_members(nodes)
    candidates = broadcast_if_small(members.select("node").distinct())
    texts = materialize(
        docs.withColumnRenamed("doc_id", "node").join(candidates, "node", "semi")
    )

    non_centre_members = members.where("node != centre")
    edges = _linked(
        non_centre_members.selectExpr("node", "centre AS other"), texts, settings
    )
    roots = connected_components(_add_shared_id_edges(edges, sketches, nodes))
    unresolved = materialize(_find_unresolved_nodes(non_centre_members, roots))
    if not unresolved.isEmpty():
        extra_edges = materialize(
            _linked(
                _find_candidate_pairs(texts.join(unresolved, "node"), settings),
                texts,
                settings,
            )
        )
        if not extra_edges.isEmpty():
            roots = connected_components(roots.union(extra_edges))

    bag_clusters = nodes.join(roots, "node", "left").selectExpr(
        "bag", "coalesce(root, node) AS class_id"
    )
    row_clusters = salted_join(
        sketches.select("doc_id", "bag"),
        bag_clusters,
        ["bag"],
        ["doc_id"],
        counts=nodes,
    )
    doc_clusters = row_clusters.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id")
    )
    return doc_clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the row with the smallest (doc_id, text) in each cluster, with all its columns.

    Rows with a null doc_id are always kept.
    """
    kept_ids = cluster_near_duplicates(docs, settings).where("kept").select("doc_id")
    kept_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "semi"
    )
    survivors = kept_rows.groupBy("doc_id").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return survivors.select("row.*").union(docs.where("doc_id IS NULL"))


def _compute_sketch(settings: NearDedupSettings) -> Column:
    """Compute the digest of each text's shingle `bag` and its LSH `buckets`, one per signature band."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, settings.shingle_words)
        digests = [
            blake2b(bag, digest_size=16).digest() for bag in bags.split(bags.shingles)
        ]
        band_keys = compute_band_keys(
            compute_signatures(bags, settings.bands * settings.band_size),
            settings.bands,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * settings.bands, band_keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), buckets], ["bag", "buckets"]
        )

    @F.arrow_udf("bag binary, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_chunk(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts)
            ]
        )

    return sketch("text")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket and its `centre`, the node with the largest sum of bucket sizes."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().where("count > 1")
    )
    members = salted_join(
        node_buckets, shared_buckets, ["bucket"], ["node"], counts=shared_buckets
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(members.select("bucket", "node", centrality.alias("company")))
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("centre")
    )
    return materialize(
        salted_join(
            members.drop("company"),
            centres,
            ["bucket"],
            ["node"],
            counts=shared_buckets,
        )
    )


def _linked(
    pairs: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the distinct pairs (node, other) whose weighted Jaccard similarity meets the threshold."""

    def build_token_sets(chunk: pa.Array) -> list[np.ndarray]:
        bags = build_shingle_bags(chunk, settings.shingle_words)
        return bags.split(bags.tokens())

    @F.arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for chunk_slice in iter_chunk_slices(left, right):
            for left_tokens, right_tokens in zip(
                build_token_sets(left[chunk_slice]),
                build_token_sets(right[chunk_slice]),
            ):
                overlap = len(
                    np.intersect1d(left_tokens, right_tokens, assume_unique=True)
                )
                scores.append(
                    overlap / (len(left_tokens) + len(right_tokens) - overlap)
                )
        return pa.array(scores, pa.float64())

    pairs = materialize(pairs.distinct())
    pairs_with_left_text = salted_join(pairs, texts, ["node"], ["other"])
    right_texts = texts.selectExpr("node AS other", "text AS other_text")
    text_pairs = salted_join(
        pairs_with_left_text,
        right_texts,
        ["other"],
        ["node"],
        counts=pairs.groupBy("other").count(),
    )
    return text_pairs.where(
        compute_similarity("text", "other_text") >= settings.threshold
    ).select("node", "other")


def _add_shared_id_edges(
    links: DataFrame, sketches: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add edges from each duplicated doc_id to the nodes of all its bags."""
    duplicate_ids = materialize(sketches.groupBy("doc_id").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return links
    bags = (
        sketches.select("doc_id", "bag")
        .distinct()
        .join(duplicate_ids, "doc_id", "semi")
    )
    return links.union(
        salted_join(bags, nodes, ["bag"], ["doc_id"], counts=nodes).select(
            "doc_id", "node"
        )
    )


def _find_unresolved_nodes(
    non_centre_members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each (node, root) that shares a bucket with a not-yet-compared node from another cluster."""
    member_roots = non_centre_members.join(roots, "node", "left").selectExpr(
        "bucket", "node", "coalesce(root, node) AS root"
    )
    aggregates = F.count("*").alias("count"), (F.min("root") < F.max("root")).alias(
        "mixed"
    )
    cross_cluster_buckets = materialize(
        member_roots.groupBy("bucket").agg(*aggregates).where("mixed")
    )
    return (
        salted_join(
            member_roots,
            cross_cluster_buckets,
            ["bucket"],
            ["node"],
            "semi",
            counts=cross_cluster_buckets,
        )
        .select("node", "root")
        .distinct()
    )


def _get_prefix_tokens(nodes: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the prefix tokens of each (node, root, text) row.

    A prefix token could be the rarest token the node shares with a match in another cluster. `reach` is the size of
    the largest bag that could still match if only that token and the more frequent ones were shared.
    """

    @F.arrow_udf("array<bigint>")
    def extract_tokens(texts: pa.Array) -> pa.Array:
        bag_chunks = (
            build_shingle_bags(texts[chunk_slice], settings.shingle_words)
            for chunk_slice in iter_chunk_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(segment_offsets(bags.sizes), bags.tokens())
                for bags in bag_chunks
            ]
        )

    tokenised_nodes = nodes.select(
        "node", "root", extract_tokens("text").alias("tokens")
    )
    tokenised_nodes = materialize(tokenised_nodes.withColumn("size", F.size("tokens")))
    tokens = tokenised_nodes.select(
        "node", "root", "size", F.explode("tokens").alias("token")
    )
    aggregates = F.count("*").alias("count"), (F.min("root") < F.max("root")).alias(
        "mixed"
    )
    cross_cluster_tokens = materialize(
        tokens.groupBy("token").agg(*aggregates).where("mixed").drop("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "token")
    max_match_size = (
        F.col("overlap") * (1 + 1 / settings.threshold)
        - F.col("size")
        + _FLOAT_TOLERANCE
    )
    return (
        salted_join(
            tokens,
            cross_cluster_tokens,
            ["token"],
            ["node"],
            counts=cross_cluster_tokens,
        )
        .withColumn("overlap", F.row_number().over(frequency_window))
        .where(
            F.col("overlap") + _FLOAT_TOLERANCE >= settings.threshold * F.col("size")
        )
        .select("token", "node", "root", "size", max_match_size.alias("reach"))
    )


def _find_candidate_pairs(nodes: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return cross-cluster candidate pairs (node, other), a superset of those that meet the threshold.

    For each token, the cluster with the most nodes is joined only to other clusters, which avoids a self-join on it.
    """
    prefixes = materialize(_get_prefix_tokens(nodes, settings))
    largest_cluster = F.max(F.struct("count", "root"))["root"].alias("largest")
    by_token = prefixes.groupBy("token", "root").count().groupBy("token")
    token_stats = materialize(
        by_token.agg(
            largest_cluster,
            F.sum("count").alias("count"),
            F.count("*").alias("classes"),
        )
    )
    shared_prefixes = salted_join(
        prefixes,
        token_stats.where("classes > 1"),
        ["token"],
        ["node"],
        counts=token_stats,
    )
    shared_prefixes = materialize(
        shared_prefixes.selectExpr(*prefixes.columns, "root = largest AS in_largest")
    )

    smaller_bags = shared_prefixes.where("reach >= size")
    larger_bags = shared_prefixes.selectExpr(
        "token",
        "explode(if(in_largest, array(false), array(false, true))) AS in_largest",
        "struct(node, root, size, reach) AS other",
    )
    return (
        salted_join(smaller_bags, larger_bags, ["token", "in_largest"], ["node"])
        .where(
            "root != other.root AND size <= other.size AND other.size <= reach AND size <= other.reach"
        )
        .selectExpr(
            "greatest(node, other.node) AS node", "least(node, other.node) AS other"
        )
    )
