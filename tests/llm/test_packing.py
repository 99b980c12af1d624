import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from drivetrace.llm import jobs
from drivetrace.llm.packing import (
    TextEncoder,
    Vocabulary,
    bucket_sequences,
    tokenise_and_chunk,
    write_buckets,
)
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    "it's",
    " ",
    "\n",
    "'ll",
    "ΟΔΟΣ",
    "́",
    "e",
    "İ",
    " ",
    "\x1c",
    "42",
    "<|endoftext|>",
    "😀",
    "日本",
    "!?",
]


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(*vocabulary)


def reference_chunks(doc_id, ids):
    ids, start = [*ids, 1], 0
    while start < len(ids):
        length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
        yield doc_id, start, length, len(ids), np.array(
            ids[start : start + length], "<u4"
        ).tobytes()
        start += length


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\tand a tab é"
    ids, _ = TextEncoder(*Vocabulary.from_file(path))(pa.array([text]))
    assert Tokenizer.from_file(path).decode(ids.tolist()) == text


def test_chunk_lengths_follow_binary_decomposition(spark, vocabulary):
    docs = documents(
        spark,
        ["a " * (num_tokens - 1) for num_tokens in (1, 13, 2047, 2048, 2049, 6150)],
    )
    lengths = defaultdict(list)
    for chunk in (
        tokenise_and_chunk(docs, vocabulary, 1).orderBy("doc_id", "start").collect()
    ):
        lengths[chunk.doc_tokens].append(chunk.length)
    assert lengths == {
        1: [1],
        13: [8, 4, 1],
        2047: [1024, 512, 256, 128, 64, 32, 16, 8, 4, 2, 1],
        2048: [2048],
        2049: [2048, 1],
        6150: [2048, 2048, 2048, 4, 2],
    }
    with pytest.raises(ValueError, match="power of two"):
        tokenise_and_chunk(docs, vocabulary, 1, max_length=1000)


def test_handles_edge_cases_and_empty_input(spark, vocabulary, ids_of):
    sequences = bucket_sequences(
        tokenise_and_chunk(create_edge_case_documents(spark), vocabulary, 1)
    ).collect()
    expected = Counter(
        chunk
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for chunk in reference_chunks(doc_id, ids_of(text))
    )
    assert Counter((*row[:4], bytes(row.ids)) for row in sequences) == expected
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert bucket_sequences(
        tokenise_and_chunk(documents(spark, []), vocabulary, 1)
    ).isEmpty()


def test_sequences_are_ordered_by_length_bucket_regardless_of_partitioning(
    spark, vocabulary, tmp_path
):
    docs = documents(spark, [generate_text(seed, seed) for seed in range(60)])
    sequences = bucket_sequences(tokenise_and_chunk(docs, vocabulary, 1, max_length=32))
    rows = sequences.orderBy("sequence_id").collect()
    assert [row.length for row in rows] == sorted(row.length for row in rows)
    repartitioned_sequences = bucket_sequences(
        tokenise_and_chunk(docs.repartition(3), vocabulary, 1, max_length=32)
    )
    assert repartitioned_sequences.orderBy("sequence_id").collect() == rows

    write_buckets(sequences, f"{tmp_path}/buckets")
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("buckets/length=*")
    } == {f"length={1 << n}" for n in range(6)}
    assert spark.read.parquet(f"{tmp_path}/buckets").where(
        "length(ids) = 4 * length"
    ).count() == len(rows)


def test_job_packs_every_token_exactly_once(spark, corpus, ids_of):
    chunks = [
        chunk
        for doc in read_corpus(spark, corpus).collect()
        for chunk in reference_chunks(doc.doc_id, ids_of(doc.text))
    ]
    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"]
    packed_df = jobs.packed_sequences(spark, corpus).select(columns)
    assert sorted(map(tuple, packed_df.collect())) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4]), 0) for chunk in chunks
    )
