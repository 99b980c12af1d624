"""Suffix array construction for one shard using SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array."""

from typing import NamedTuple

import numpy as np

_PENDING = -1


class _Buckets(NamedTuple):
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type suffixes.

    Attributes:
        starts, ends: The slot range of each bucket.
        holds_smaller: Whether each slot is reserved for an S-type suffix.
        upwards, downwards: For each suffix, its predecessor's bucket if the forward (L-type) or backward (S-type)
            pass, respectively, induces the predecessor; otherwise 0.
    """

    starts: np.ndarray
    ends: np.ndarray
    holds_smaller: np.ndarray
    upwards: np.ndarray
    downwards: np.ndarray


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    ranks = _downcast_symbols(np.cumsum(np.bincount(data, minlength=256) > 0))
    return _sort_suffixes(np.pad(ranks.take(data), (0, 1)))[1:]


def _downcast_symbols(symbols: np.ndarray) -> np.ndarray:
    """Cast symbols to the smallest dtype that fits, since NumPy uses radix sort for types of up to 16 bits."""
    return symbols.astype(np.min_scalar_type(symbols.max()))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    buckets = _build_buckets(symbols, is_s_type)
    lms_index = np.empty(len(symbols), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    suffix_array = _induced_sort(symbols, buckets, lms_positions)
    lms_order = lms_index.take(suffix_array.compress(is_lms.take(suffix_array)))
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(_downcast_symbols(names))
    return _induced_sort(symbols, buckets, lms_positions.take(lms_order))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(symbols[ends] < symbols[ends + 1], np.diff(ends, prepend=-1)), True
    )


def _build_buckets(symbols: np.ndarray, is_s_type: np.ndarray) -> _Buckets:
    type_counts = np.bincount(
        2 * symbols.astype(np.intp) + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    ends = np.cumsum(type_counts)[1::2]
    prev_symbols = np.roll(symbols, 1)
    is_s_slot = np.repeat(np.tile([False, True], len(ends)), type_counts)
    s_targets = prev_symbols * np.roll(is_s_type, 1)
    return _Buckets(
        np.append(0, ends[:-1]), ends, is_s_slot, prev_symbols - s_targets, s_targets
    )


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS (leftmost S-type) substring by its dense rank in `lms_order`; equal substrings share a name."""
    starts = lms_positions.take(lms_order) * symbols.itemsize
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(
        lms_order
    ) * symbols.itemsize
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    sizes = sizes.take(same_size)
    is_new_name = np.ones(len(lms_positions), bool)
    is_new_name[same_size + 1] = (
        _common_prefix_lengths(
            symbols.view(np.uint8),
            starts.take(same_size),
            starts.take(same_size + 1),
            sizes,
        )
        < sizes
    )
    names = np.empty(len(lms_positions), np.int32)
    names[lms_order] = np.cumsum(is_new_name, dtype=np.int32) - 1
    return names


def _induced_sort(
    symbols: np.ndarray, buckets: _Buckets, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket ends, then induce L-type suffixes forwards and S-type suffixes backwards."""
    # Slots left unused in the first pass hold suffix 0, which has no predecessor to induce.
    suffix_array = np.where(buckets.holds_smaller, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(
        suffix_array[::-1],
        len(suffix_array) - buckets.ends,
        symbols.take(lms_positions)[::-1],
        lms_positions[::-1],
    )
    _induce_pass(suffix_array, buckets.starts.copy(), buckets.upwards)
    suffix_array[buckets.holds_smaller] = _PENDING
    suffix_array[0] = len(suffix_array) - 1
    _induce_pass(
        suffix_array[::-1], len(suffix_array) - buckets.ends, buckets.downwards
    )
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, cursors: np.ndarray, target_buckets: np.ndarray
) -> None:
    """Scan the suffix array and append each suffix's predecessor to its target bucket, if it has one.

    All slots before the next pending slot are already filled, so they are processed as one vectorised batch.
    """
    position, batch_size = 0, 1024
    while position < len(suffix_array):
        batch = suffix_array[position : position + batch_size]
        if batch[min_index := batch.argmin()] == _PENDING:
            batch = batch[:min_index]
        position = position + len(batch)
        batch_size = 2 * len(batch) + 1024
        buckets = target_buckets.take(batch)
        if len(inducing := buckets.astype(bool).nonzero()[0]):
            _append_to_buckets(
                suffix_array, cursors, buckets.take(inducing), batch.take(inducing) - 1
            )


def _append_to_buckets(
    suffix_array: np.ndarray,
    cursors: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Write suffixes to the next free slots of their buckets, preserving input order."""
    by_bucket = buckets.argsort(kind="stable")
    offsets = np.arange(len(buckets))
    buckets = buckets.take(by_bucket).astype(np.intp)
    # With repeated indices the last write wins: each bucket's first suffix here (reversed), and its last suffix below.
    cursors[buckets[::-1].copy()] -= offsets[::-1]
    slots = cursors.take(buckets) + offsets
    suffix_array[slots] = suffixes.take(by_bucket)
    cursors[buckets] = slots + 1


def _common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes of each offset pair, up to its limit. Compares 8 bytes at a time."""
    words = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = words[left] ^ words[right]
        return np.bitwise_count(~difference & (difference - 1)) >> 3

    lengths = count_matching_bytes(left_starts, right_starts).astype(np.intp)
    offset = 8
    active = np.flatnonzero((lengths == offset) & (limits > offset))
    while len(active):
        matched_bytes = count_matching_bytes(
            left_starts.take(active) + offset, right_starts.take(active) + offset
        )
        lengths[active] += matched_bytes
        offset += 8
        active = active.compress((matched_bytes == 8) & (limits.take(active) > offset))
    return np.minimum(lengths, limits)


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prev_bytes = np.append(np.int16(-1), data.astype(np.int16))
    predecessors = np.empty(len(data), np.int32)
    predecessors[suffix_array] = np.append(np.int32(len(data)), suffix_array)[:-1]
    starts = np.flatnonzero(
        (prev_bytes[:-1] != prev_bytes.take(predecessors)) | (predecessors == len(data))
    )
    predecessor_starts = predecessors.take(starts)
    match_ends = np.zeros(len(data), np.int32)
    match_ends[starts] = starts + _common_prefix_lengths(
        data,
        starts,
        predecessor_starts,
        len(data) - np.maximum(starts, predecessor_starts),
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data), dtype=np.int32)
