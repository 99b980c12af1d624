"""Training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is cut along the binary digits of its length, and pieces of equal length form a bucket from which batches
are drawn. Every piece is a sequence of its own, so no sequence crosses documents and none needs padding.
"""

import os
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivetrace.llm.batches import (
    byte_lengths,
    iter_chunk_slices,
    concat_bytes,
    segment_offsets,
    segment_ids,
    split_words,
)
from drivetrace.llm.columns import null_to_empty

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# A worker forgets its words when it knows this many, which take about 200 MB.
WORD_CACHE_SIZE = 1_300_000
_WORDS_PER_CALL = 100
_CHUNK_BYTES = 1 << 21

# A sequence id holds, from the top: the exponent of its length, a shuffled cell, and its number within that cell.
_CELL_BITS, _NUMBER_BITS = 26, 31


class Vocabulary(NamedTuple):
    """The content of a tokenizer file of the `tokenizers` library, which is sent to the executors with the job.

    With `by_word`, each distinct word is encoded once and remembered, which is several times faster. That is exact
    for tokenizers that drop white space and never merge across it, and wrong for others.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), by_word)


class TextEncoder:
    """Turns batches of texts into token ids, inside a task."""

    def __init__(self, definition: str, by_word: bool) -> None:
        # A task owns one core, so the library must not start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        if not self._by_word:
            ids = [
                own.ids
                for own in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
                map(len, ids), np.int64
            )
        words = split_words(texts)
        entries = self._look_up(words.vocabulary.to_numpy(zero_copy_only=False))
        return (
            concat_bytes(entries.take(words.ids)).view(np.uint32),
            words.totals(byte_lengths(entries)) // 4,
        )

    def _look_up(self, words: np.ndarray) -> pa.Array:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        found = np.fromiter(map(self._known.get, words), object)
        new = np.flatnonzero(np.equal(found, None))
        for first in range(0, len(new), _WORDS_PER_CALL):
            places = new[first : first + _WORDS_PER_CALL]
            found[places] = self._encode_words(words[places].tolist())
        self._known.update(zip(words[new], found[new]))
        return pa.array(found, pa.large_binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one text, which costs far less than a call for each, and part the ids by their offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = list(accumulate(len(word) + 1 for word in words))
        cuts = 4 * np.searchsorted([start for start, _ in encoding.offsets], ends)
        ids = array("I", encoding.ids).tobytes()
        return [ids[start:end] for start, end in pairwise([0, *cuts.tolist()])]


def tokenise_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenise documents (doc_id, text), close each with `end_id`, and cut it into pieces, longest first.

    A document gives as many pieces of `max_length` as fit, and one for each binary digit of the rest. Returns
    `PIECES`, where `ids` holds little-endian unsigned 32-bit numbers. A null or empty text gives the closing id
    alone. Every row is packed, also one without doc_id or one that repeats, as after mixing. No rows give no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # A worker keeps a broadcast value between tasks, and with it its encoder and the words which that remembers.
    shared = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(vocabulary=tuple(vocabulary), encoder=None)
    )
    powers = max_length >> np.arange(max_length.bit_length())

    def cut(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        worker = shared.value
        worker.encoder = worker.encoder or TextEncoder(*worker.vocabulary)
        ids, counts = worker.encoder(texts)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
        counts = counts + 1
        digits = counts[:, None] // powers
        digits[:, 1:] &= 1
        lengths = np.repeat(np.tile(powers, len(counts)), digits.ravel())
        owners = segment_ids(digits.sum(axis=1))
        offsets = segment_offsets(lengths)
        buffers = [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)]
        columns = {
            "doc_id": doc_ids.take(owners),
            "start": offsets[:-1] - segment_offsets(counts)[owners],
            "length": lengths,
            "doc_tokens": counts[owners],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
        return pa.record_batch(columns)

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            yield from (
                cut(doc_ids[rows], texts[rows])
                for rows in iter_chunk_slices(texts, size=_CHUNK_BYTES)
            )

    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(null_to_empty())
    ).mapInArrow(cut_all, CHUNK_SCHEMA)


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Give each piece (doc_id, start, length) its own `sequence_id`, and `offset` 0; other columns are carried.

    In the order of their ids, the sequences come bucket by bucket, shuffled by the seed within each. Ids have gaps,
    which lets them be dealt in one even shuffle, however large a bucket is.
    """
    cell = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *pieces.columns), 64 - _CELL_BITS
    )
    exponent = F.bit_count(F.col("length") - 1).cast("long")
    number = (
        F.row_number().over(Window.partitionBy("_cell").orderBy(*pieces.columns)) - 1
    )
    return (
        pieces.withColumn("_cell", F.shiftleft(exponent, _CELL_BITS) + cell)
        .withColumns(
            {
                "sequence_id": F.shiftleft("_cell", _NUMBER_BITS) + number,
                "offset": F.lit(0).cast("long"),
            }
        )
        .drop("_cell")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new folder, as one `length=N` folder per bucket."""
    sequences.write.partitionBy("length").parquet(path)
