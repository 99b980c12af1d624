"""Batch computation of word shingle bags (multisets) and their BagMinHash signatures (Ertl, KDD 2018)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from drivetrace.llm.batches import (
    GOLDEN_RATIO_64,
    hash_strings,
    segment_offsets,
    segment_ids,
    segment_positions,
    mix64,
    split_words,
)


class ShingleBags(NamedTuple):
    """The sorted 64-bit shingle hashes of each text, including duplicates, and the shingle count per text."""

    shingles: np.ndarray
    sizes: np.ndarray

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-shingle values into one view per text."""
        return [
            values[start:end]
            for start, end in pairwise(segment_offsets(self.sizes).tolist())
        ]

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and occurrence count of each distinct shingle in each text."""
        text_ids = segment_ids(self.sizes)
        is_first = np.ones(len(self.shingles), bool)
        is_first[1:] = (self.shingles[1:] != self.shingles[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
        run_starts = np.flatnonzero(is_first)
        return (
            text_ids[run_starts],
            self.shingles[run_starts],
            np.diff(run_starts, append=len(is_first)),
        )

    def tokens(self) -> np.ndarray:
        """Encode each (shingle, occurrence index) pair as a token, so that set overlap equals multiset overlap."""
        return (
            self.shingles
            + segment_positions(self.weighted()[2]).view(np.uint64) * GOLDEN_RATIO_64
        ).view(np.int64)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash each text's word shingles. Texts under `shingle_size` words yield a single shingle, so no bag is empty."""
    words = split_words(texts)
    padded_counts = np.maximum(words.counts, shingle_size)
    word_hashes = np.zeros(padded_counts.sum() + shingle_size - 1, np.uint64)
    word_positions = np.repeat(
        segment_offsets(padded_counts)[:-1], words.counts
    ) + segment_positions(words.counts)
    word_hashes[word_positions] = mix64(hash_strings(words.vocabulary))[words.ids]
    rolling_hashes = np.zeros(padded_counts.sum(), np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + word_hashes[offset : offset + len(rolling_hashes)]
        )
    sizes = padded_counts - shingle_size + 1
    bags = ShingleBags(
        mix64(
            rolling_hashes[
                segment_positions(padded_counts) < np.repeat(sizes, padded_counts)
            ]
        ),
        sizes,
    )
    for bag in bags.split(bags.shingles):
        bag.sort()
    return bags


class _Processes(NamedTuple):
    """Poisson processes, each covering `width` consecutive weight levels of one shingle at a rate of 1 per level.

    Attributes:
        text: Index of the text that contains the shingle.
        relevant: Number of levels, counted from the process's first, within the shingle's weight in that text.
        time: Next arrival time of the process.
        state: RNG state, which depends on the shingle and the levels but never on the text.
    """

    text: np.ndarray
    relevant: np.ndarray
    width: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column.take(indices) for column in self))

    def plus(self, other: "_Processes") -> "_Processes":
        return _Processes(*map(np.concatenate, zip(self, other)))


def _sample_exponential(states: np.ndarray) -> np.ndarray:
    return -np.log(((mix64(states) >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _init_root_processes(bags: ShingleBags) -> _Processes:
    """Create root processes for the level ranges 1, 2, 3-4, 5-8 and so on. Each weight level is one occurrence."""
    text_ids, shingles, weights = bags.weighted()
    range_counts = np.frexp(weights - 1)[1] + 1
    shingle_ids = segment_ids(range_counts)
    range_ids = segment_positions(range_counts)
    levels_below = (1 << range_ids) >> 1
    width = np.maximum(levels_below, 1)
    state = mix64(shingles[shingle_ids] + range_ids.view(np.uint64))
    return _Processes(
        text_ids[shingle_ids],
        weights[shingle_ids] - levels_below,
        width,
        _sample_exponential(state) / width,
        state,
    )


def _split_processes(parents: _Processes) -> _Processes:
    """Halve each level range. A random child inherits the parent's arrival; the other restarts from that time."""
    width = parents.width >> 1
    inheriting_side = parents.state & 1
    children = []
    for side in (0, 1):
        state = mix64(parents.state + np.uint64(side + 1))
        time = parents.time + np.where(
            inheriting_side == side, 0, _sample_exponential(state) / width
        )
        children.append(
            _Processes(
                parents.text, parents.relevant - side * width, width, time, state
            )
        )
    return children[0].plus(children[1].where(children[1].relevant > 0))


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute a signature with `num_hashes` slots for each bag.

    The probability that two signatures match in a slot equals the weighted Jaccard similarity of their bags.
    Each arrival of a single-level process is assigned to a random slot, and each slot keeps its minimum arrival time.
    A process is pruned once it reaches the maximum of its text's slots, so a long text costs about one arrival per
    distinct shingle.
    """
    min_times = np.full((len(bags.sizes), num_hashes), np.inf)
    active = _init_root_processes(bags)
    while len(active.time):
        leaves = active.where(active.width == 1)
        splittable = active.where(active.width > 1)
        # When few processes remain, generate several arrivals each per iteration. This does not change the arrivals.
        num_arrivals = int(
            np.clip(min_times.size // (8 * len(active.time)), 1, num_hashes)
        )
        states = (
            leaves.state
            + np.arange(1, num_arrivals + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        times = np.vstack((leaves.time, _sample_exponential(states))).cumsum(axis=0)
        slots = ((mix64(~states) >> 32) * np.uint64(num_hashes) >> 32).view(np.int64)
        np.minimum.at(
            min_times.ravel(),
            (leaves.text * num_hashes + slots).ravel(),
            times[:-1].ravel(),
        )
        active = leaves._replace(time=times[-1], state=states[-1]).plus(
            _split_processes(splittable)
        )
        active = active.where(active.time < min_times.max(axis=1)[active.text])
    return min_times.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band to a key, salted by position."""
    slot_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return (
        slot_hashes.reshape(
            len(signatures), num_bands, signatures.shape[1] // num_bands
        )
        .sum(axis=2)
        .view(np.int64)
    )
