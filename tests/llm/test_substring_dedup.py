import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from drivetrace.llm import jobs, substring_dedup
from drivetrace.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_repeated_passages,
)
from drivetrace.llm.suffix_array import permuted_lcp, build_suffix_array
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)


def reference_substring_dedup(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(data[start : start + window]) for start in range(len(data) - window + 1)]
        for data in encoded
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, hashes):
        mask = bytearray(len(data))
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield tuple(match.span() for match in re.finditer(b"x+", mask)), remaining


def run_substring_dedup(docs, dedup_settings):
    rows = remove_repeated_passages(docs, dedup_settings).orderBy("doc_id").collect()
    return [(tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"a", b"ab", b"aab", b"\x00", b"\xff"])).map(b"".join)
)
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_array_and_lcp_match_reference(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    previous, text = b"a", b"ab"
    while len(text) < 5000:
        previous, text = text, text + previous
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_suffix_array_handles_all_byte_values_and_ranks_exceeding_16_bits():
    random_bytes = random.Random(0).randbytes(220_000)
    text = random_bytes + random_bytes[:37]
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 40]
    )
    assert permuted_lcp(data, suffix_array)[:30].tolist() == list(range(37, 7, -1))


def test_match_requires_full_window_within_document_boundaries(spark):
    long, short, split = (
        hashlib.shake_128(bytes([seed])).hexdigest(200) for seed in range(3)
    )
    texts = [
        f"<{long}>",
        f"é{long}",
        f"[{short[1:]}]",
        f"({short[1:]})",
        split[:200],
        split[200:],
        split,
        "z" * 401,
    ]
    assert run_substring_dedup(documents(spark, texts), SubstringDedupSettings()) == [
        (((1, 401),), b"<>"),
        (((2, 402),), "é".encode()),
        *[((), text.encode()) for text in texts[2:7]],
        (((0, 401),), b""),
    ]


@pytest.mark.parametrize("window", [1, 9, 30])
def test_matches_reference_for_repetitive_texts_in_small_shards(
    spark, side_by_side, window
):
    def check(window):
        rng = random.Random(window)
        fragments = [
            "a",
            "b",
            "ab" * 9,
            "é",
            "😀",
            *(generate_text(seed, 4) for seed in range(6)),
        ]
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(150)
        ]
        dedup_settings = SubstringDedupSettings(
            window, shard_bytes=3000, max_anchor_pieces=3
        )
        assert run_substring_dedup(documents(spark, texts), dedup_settings) == list(
            reference_substring_dedup(texts, window)
        )

    side_by_side(check)


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch):
    original_search = substring_dedup._search_shard

    def search_with_size_check(shard, window):
        assert shard.num_rows < 150
        return original_search(shard, window)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_with_size_check)
    texts = [
        f"{generate_text(seed, 20)} {generate_text(0, 25) * (seed % 3 == 0)} {generate_text(seed + 1000, 20)}"
        for seed in range(1, 901)
    ]
    dedup_settings = SubstringDedupSettings(
        window=100, shard_bytes=4000, max_anchor_pieces=16
    )
    assert run_substring_dedup(documents(spark, texts), dedup_settings) == list(
        reference_substring_dedup(texts, 100)
    )


def test_handles_edge_cases_and_empty_input(spark):
    actual = Counter(
        run_substring_dedup(create_edge_case_documents(spark), SubstringDedupSettings())
    )
    assert actual == Counter(
        reference_substring_dedup([row[1] for row in EDGE_CASE_ROWS], 400)
    )
    assert run_substring_dedup(documents(spark, []), SubstringDedupSettings()) == []


def test_job_matches_reference(spark, corpus):
    docs = read_corpus(spark, corpus).collect()
    expected = {
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_substring_dedup([doc.text for doc in docs], 400)
        )
    }
    assert set(map(tuple, jobs.repeated_passages(spark, corpus).collect())) == expected
