"""Exact substring deduplication: remove long repeated passages using suffix arrays over many small shards.

A *window* is any substring of the minimum length within one text. Identical windows must be co-located in one shard,
so windows are partitioned by their *anchor* (minimizer): the k-gram in the window with the smallest hash. Adjacent
windows usually share an anchor and are grouped into one *chunk*, identified by its digest in the `piece` column. Then:

1. Chunks whose anchor occurs only once in the corpus cannot repeat and are filtered out.
2. Identical chunks are deduplicated and counted, so a passage with a million copies is sorted once.
3. Anchors that are still skewed are lengthened, which splits their chunks while keeping identical windows together.
4. Each shard is suffix-sorted. Adjacent suffixes that share a window-length prefix are occurrences of the same window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.llm.batches import (
    GOLDEN_RATIO_64,
    byte_lengths,
    concat_bytes,
    segment_offsets,
    mix64,
)
from drivetrace.llm.columns import ROW_KEY, null_to_empty, row_key
from drivetrace.llm.suffix_array import permuted_lcp, build_suffix_array
from drivetrace.operators.joins import salted_join
from drivetrace.session import repartition_by_keys
from drivetrace.sources.workspace import materialize

# Number of windows anchored per vectorised step. Positions within a step must fit in `_POSITION_MASK`.
_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SPLIT_FANOUT = 8
_SPAN_REMOVAL_SCHEMA = "spans array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Duplicate detection and partitioning settings. Only `window` affects the result.

    Attributes:
        window: Minimum length of a repeated passage, in bytes.
        shard_bytes: Target shard size. Sorting needs about 80 times as much memory.
        max_anchor_pieces: Maximum number of distinct chunks per anchor before it is treated as skewed and split.
    """

    window: int = 400
    shard_bytes: int = 1 << 20
    max_anchor_pieces: int = 1024

    def __post_init__(self) -> None:
        if (
            not 1 <= self.window <= 1 << 19
            or self.shard_bytes < 1
            or self.max_anchor_pieces < 2
        ):
            raise ValueError(
                "window must be 1 to 524,288, shard_bytes positive and max_anchor_pieces at least 2"
            )


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove from each document (doc_id, text) all bytes covered by a window that occurs more than once in the corpus.

    Returns doc_id, n_bytes, the maximal removed `spans` (start, end) and the `kept` bytes for each input row. All
    occurrences are removed, including overlapping ones and those within one text. Texts are treated as UTF-8 bytes, so
    a span may split a character. Null texts are treated as empty, and texts shorter than a window are unchanged.
    A duplicate row counts as another occurrence of its text, and null doc_ids are allowed. Empty input gives empty
    output. `docs` is read three times.
    """
    texts = docs.select(
        *row_key("doc_id", "text"),
        "doc_id",
        null_to_empty().cast("binary").alias("data"),
    )
    chunks = materialize(_split_into_chunks(texts.drop("doc_id"), settings.window))
    dup_anchors = materialize(chunks.groupBy("anchor").count().where("count > 1"))
    candidates = materialize(
        salted_join(
            chunks,
            dup_anchors,
            ["anchor"],
            [*ROW_KEY, "start"],
            "semi",
            counts=dup_anchors,
        )
    )
    distinct_chunks = materialize(
        candidates.groupBy("piece", "anchor", "lead", "length")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct(*ROW_KEY, "start")).alias("origin"),
        )
        .select("*", "origin.*")
        .drop("origin")
    )
    repeated_ranges = _find_repeated_ranges(
        materialize(_fetch(_flag_skewed_anchors(distinct_chunks, settings), texts)),
        settings,
        settings.window,
    )

    occurrences = salted_join(
        candidates,
        repeated_ranges,
        ["piece"],
        [*ROW_KEY, "start"],
        counts=distinct_chunks,
    )
    # Ranges starting less than a window apart overlap. Merge them first to bound list size, even for periodic texts.
    ranges_by_doc = (
        occurrences.groupBy(*ROW_KEY, F.expr(f"(start + low) div {settings.window}"))
        .agg(F.expr("min(start + low) AS low"), F.expr("max(start + high) AS high"))
        .groupBy(*ROW_KEY)
        .agg(F.expr("collect_list(array(low, high)) AS covered"))
    )
    affected_text = F.when(F.isnotnull("covered"), F.col("data"))
    return (
        texts.join(ranges_by_doc, ROW_KEY, "left")
        .withColumn("cut", _remove_spans(affected_text, F.col("covered")))
        .selectExpr(
            "doc_id",
            "bigint(length(data)) AS n_bytes",
            "cut.spans",
            "coalesce(cut.kept, data) AS kept",
        )
    )


def _find_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the k-gram hash at each position."""
    hashes = data.astype(np.uint64) + 1
    width = 1
    multiplier = np.array([GOLDEN_RATIO_64])
    while 2 * width <= window // 4:
        multiplier = mix64(multiplier) | 1
        hashes = hashes[:-width] * multiplier + hashes[width:]
        width = 2 * width
    rolling_min = hashes * GOLDEN_RATIO_64 & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered, n_candidates = 1, window - width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered = n_covered + step
    return (rolling_min & _POSITION_MASK).view(np.int64), hashes


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return each chunk's location in its text, its `anchor`, the anchor's offset (`lead`) and its digest (`piece`)."""

    def find_chunks(data: np.ndarray, doc_ends: np.ndarray, start: int) -> np.ndarray:
        anchor_pos, hashes = _find_anchors(
            data[start : start + _WINDOWS_PER_STEP + window - 1], window
        )
        ends = (
            doc_ends[
                doc_ends.searchsorted(start) : doc_ends.searchsorted(
                    start + len(anchor_pos) + window
                )
            ]
            - start
        )
        boundaries = np.concatenate(
            (
                [0, len(anchor_pos)],
                np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1]) + 1,
                ends,
                ends - window + 1,
            )
        )
        boundaries = np.unique(boundaries.clip(0, len(anchor_pos)))
        offsets = boundaries[:-1]
        anchors = mix64(hashes[anchor_pos[offsets]]).view(np.int64)
        return np.array(
            [
                start + offsets,
                np.diff(boundaries) + window - 1,
                anchor_pos[offsets] - offsets,
                anchors,
            ]
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = concat_bytes(batch["data"]), segment_offsets(
                byte_lengths(batch["data"])
            )
            step_starts, view = range(
                0, len(data) - window + 1, _WINDOWS_PER_STEP
            ), memoryview(data)
            for i in range(0, len(step_starts), 16):
                chunks = np.hstack(
                    [
                        find_chunks(data, offsets[1:], start)
                        for start in step_starts[i : i + 16]
                    ]
                )
                rows = offsets.searchsorted(chunks[0], "right") - 1
                within_doc = chunks[0] + chunks[1] <= offsets[rows + 1]
                (starts, lengths, anchor_offsets, anchors), rows = (
                    chunks[:, within_doc],
                    rows[within_doc],
                )
                bounds = zip(starts.tolist(), (starts + lengths).tolist())
                digests = pa.array(
                    [blake2b(view[a:b], digest_size=16).digest() for a, b in bounds],
                    pa.binary(),
                )
                columns = {
                    "start": starts - offsets[rows],
                    "length": lengths,
                    "lead": anchor_offsets,
                    "anchor": anchors,
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ROW_KEY}
                    | columns
                    | {"piece": digests}
                )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*ROW_KEY, "start", "length", "lead", "anchor")
    )
    return texts.mapInArrow(chunk_partition, f"{bigint_fields}, piece binary")


def _flag_skewed_anchors(
    chunks: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    skewed_anchors = materialize(
        chunks.groupBy("anchor")
        .count()
        .where(F.col("count") > settings.max_anchor_pieces)
    )
    flags = skewed_anchors.select("anchor", F.lit(True).alias("crowded"))
    return salted_join(
        chunks, flags, ["anchor"], ["piece"], "left", counts=skewed_anchors
    ).fillna({"crowded": False})


def _fetch(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each chunk's bytes as `data`. Each text is processed once, regardless of how many chunks it has."""

    @F.arrow_udf("array<binary>")
    def extract_slices(data: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (data, starts, lengths)
            )
        )
        slices = [
            [text[a : a + n] for a, n in zip(offsets.tolist(), sizes.tolist())]
            for text, offsets, sizes in rows
        ]
        return pa.array(slices, pa.list_(pa.binary()))

    chunk_metadata = F.struct(
        "piece", "anchor", "lead", "count", "crowded", "start", "length"
    )
    joined = texts.join(
        chunks.groupBy(*ROW_KEY).agg(F.collect_list(chunk_metadata).alias("wanted")),
        ROW_KEY,
    )
    extracted = joined.select(
        "wanted", extract_slices("data", "wanted.start", "wanted.length").alias("data")
    )
    return (
        extracted.select(F.inline_outer(F.arrays_zip("wanted", "data")))
        .select("wanted.*", "data")
        .drop("start")
    )


def _find_repeated_ranges(
    chunks: DataFrame, settings: SubstringDedupSettings, block_size: int
) -> DataFrame:
    """Return the byte ranges [low, high) covered by repeated windows in each distinct chunk (`piece`)."""
    bytes_by_skew = dict(chunks.groupBy("crowded").sum("length").collect())
    n_shards = bytes_by_skew.get(False, 0) // settings.shard_bytes + 1
    sharded = chunks.where("NOT crowded").select(
        F.pmod("anchor", F.lit(n_shards)).alias("shard"), "piece", "count", "data"
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, settings.window)

    by_shard = repartition_by_keys(sharded, "shard").groupBy("shard")
    ranges = materialize(
        by_shard.applyInArrow(search, "piece binary, low bigint, high bigint")
    )
    if True not in bytes_by_skew:
        return ranges
    block_size = -(-block_size // _SPLIT_FANOUT)
    subchunks = materialize(
        _subdivide_chunks(chunks.where("crowded"), settings.window, block_size)
    )
    deduped = materialize(
        subchunks.groupBy("piece", "anchor", "lead", "length", "data").agg(
            F.sum("count").alias("count")
        )
    )
    subchunk_ranges = _find_repeated_ranges(
        materialize(_flag_skewed_anchors(deduped, settings)), settings, block_size
    )
    with_parent = salted_join(subchunks, subchunk_ranges, ["piece"], ["parent"])
    return ranges.unionByName(
        with_parent.selectExpr(
            "parent AS piece", "shift + low AS low", "shift + high AS high"
        )
    )


def _subdivide_chunks(chunks: DataFrame, window: int, block_size: int) -> DataFrame:
    """Split chunks into subchunks of at most `block_size` windows, each with a longer anchor.

    Windows are grouped by anchor offset into blocks of `block_size`. Windows in a block have all but `block_size - 1`
    bytes at the same positions relative to the anchor, and those bytes become the new anchor. It depends only on the
    window's own content. At a block size of 1 the anchor is the whole window, so the recursion terminates.
    """
    last_lead = f"(lead - length + {window})"
    return (
        chunks.withColumn(
            "block",
            F.expr(
                f"explode(sequence({last_lead} div {block_size}, lead div {block_size}))"
            ),
        )
        .withColumn(
            "shift", F.expr(f"greatest(lead - (block + 1) * {block_size} + 1, 0)")
        )
        .withColumn(
            "size",
            F.expr(
                f"lead - shift - greatest({last_lead}, block * {block_size}) + {window}"
            ),
        )
        .selectExpr(
            "piece AS parent",
            "shift",
            "count",
            f"xxhash64(block, substring(data, lead - block * {block_size} + 1, {window - block_size + 1})) AS anchor",
            "lead - shift AS lead",
            "size AS length",
            "substring(data, shift + 1, size) AS data",
        )
        .withColumn("piece", F.unhex(F.sha2("data", 256)))
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Build a suffix array over a shard's concatenated chunks and find the windows that occur at least twice."""
    chunks = shard["data"].combine_chunks()
    lengths = byte_lengths(chunks)
    data = np.insert(concat_bytes(chunks), np.cumsum(lengths), 0xFF)
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        (permuted_lcp(data, suffix_array) < window).take(suffix_array)
    )

    # No full window starts in the last `window - 1` bytes of a chunk or at the separator after it.
    counts = np.column_stack(
        (np.minimum(shard["count"].to_numpy(), 2), np.zeros(len(lengths)))
    ).astype(np.uint8)
    run_lengths = np.column_stack((lengths - window + 1, np.full(len(lengths), window)))
    occurrences = np.repeat(counts, run_lengths.ravel()).take(suffix_array)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (occurrences > 0) & (
        np.bincount(group_ids, occurrences) > 1
    ).take(group_ids)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    offsets = segment_offsets(lengths + 1)
    chunk_indices = offsets.searchsorted(run_starts, "right") - 1
    low = run_starts - offsets[chunk_indices]
    high = run_ends - 1 + window - offsets[chunk_indices]
    return pa.table(
        {"piece": shard["piece"].take(chunk_indices), "low": low, "high": high}
    )


def _remove_spans(data: Column, repeated_ranges: Column) -> Column:
    """Merge a text's repeated ranges into spans and return them with the remaining bytes. A null text has no spans."""

    def remove_from_text(text: bytes | None, bounds: np.ndarray) -> dict:
        if text is None:
            return {"spans": [], "kept": None}
        lows, highs = np.sort(bounds, axis=0).T
        has_gap = lows[1:] > highs[:-1]
        starts = lows[np.append(True, has_gap)].tolist()
        ends = highs[np.append(has_gap, True)].tolist()
        remaining = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        return {"spans": list(zip(starts, ends)), "kept": remaining}

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_from_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        bounds = ranges.flatten().flatten().to_numpy().reshape(-1, 2)
        bounds_per_text = np.split(
            bounds, np.cumsum(ranges.value_lengths().fill_null(0).to_numpy())[:-1]
        )
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        results = [
            remove_from_text(text.as_py(), text_bounds)
            for text, text_bounds in zip(texts, bounds_per_text)
        ]
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    return remove_from_batch(data, repeated_ranges)
