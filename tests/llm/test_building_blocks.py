import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from drivetrace.llm.batches import iter_chunk_slices, hash_strings, split_words
from drivetrace.llm.components import connected_components
from drivetrace.llm.sharding import with_rank
from tests.llm.corpus import words_of


@given(
    st.lists(
        st.none() | st.text("ab é😀\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12),
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


def test_chunks_cover_every_row_once_and_stay_near_target_size():
    texts = pa.array(["x" * length for length in (10, 5000, 0, 700, 700, 700)] + [None])
    chunks = list(iter_chunk_slices(texts, size=2000))
    assert [
        index for chunk in chunks for index in range(chunk.start, chunk.stop)
    ] == list(range(7))
    assert len(chunks) >= 3


def test_hashes_are_sensitive_to_order_and_length():
    assert len(set(hash_strings(pa.array(["ab", "ba", "a", "a\x00", "\x00", ""])))) == 6


def test_with_rank_matches_row_number_window(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 3 AS part", "pmod(xxhash64(id), 101) / 100 AS place"
    )
    expected_df = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY part ORDER BY place, id) - 1",
        "count(*) OVER (PARTITION BY part)",
    )
    ranked_df = with_rank(df, ["part"], "place", ["id"]).select("id", "rank", "total")
    assert sorted(ranked_df.collect()) == sorted(expected_df.collect())


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(501, 600), 999], 500
    ) | {2: 1, 3: 1}
