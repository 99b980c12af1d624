"""NumPy and Arrow helpers for processing batches of texts on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of contiguous segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment. Empty segments sum to 0."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(values, segment_offsets(lengths)[:-1][is_nonempty])
    sums = np.zeros(len(lengths), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of all texts. The input must not contain nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    if not len(binary_array) or data is None:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(offsets, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def iter_chunk_slices(*texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about `size` bytes, to bound memory usage per chunk."""
    row_sizes = sum(map(byte_lengths, texts)) + 256
    boundaries = np.flatnonzero(np.diff(segment_offsets(row_sizes)[:-1] // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    lengths = byte_lengths(strings)
    indexed_bytes = (segment_positions(lengths) + 1 << 8 | concat_bytes(strings)).view(
        np.uint64
    )
    return segment_sums(mix64(indexed_bytes), lengths)


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words on ASCII whitespace and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word, flattened in text order.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.ids], self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. Null text counts as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_tokens = tokens.flatten()
    is_nonempty = byte_lengths(flat_tokens) > 0
    encoded = (
        flat_tokens if is_nonempty.all() else flat_tokens.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_sums(is_nonempty, tokens.value_lengths().to_numpy()),
    )
