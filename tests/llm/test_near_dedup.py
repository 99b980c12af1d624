import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from drivetrace.llm import jobs, near_dedup
from drivetrace.llm.bagminhash import build_shingle_bags, compute_signatures
from drivetrace.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
    words_of,
)


def bag(text, shingle_size=5):
    words = words_of(text)
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def reference_near_dedup(texts, shingle_size=5):
    """Return the cluster ID of each text by comparing all pairs that share a shingle."""
    bags, inverted_index, cluster_ids = (
        [bag(text, shingle_size) for text in texts],
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_id, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if (
            cluster_ids[left] != cluster_ids[right]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def compute_class_ids(spark, texts, settings=NearDedupSettings()):
    return [
        row.class_id
        for row in cluster_near_duplicates(documents(spark, texts), settings)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize(
    "weights",
    [
        ((1,), (2,)),
        ((3,), (4,)),
        ((5, 0), (7, 1)),
        ((100, 1, 9), (37, 20, 9)),
        ([1] * 50, [1] * 40),
        ((700,), (999,)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(weights):
    texts = [
        " ".join(f"w{trial}x{i} " * n for i, n in enumerate(counts))
        for trial in range(150)
        for counts in weights
    ]
    signatures = compute_signatures(build_shingle_bags(pa.array(texts), 1), 128)
    match_rates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    expected = jaccard_similarity(bag(texts[0], 1), bag(texts[1], 1))
    assert match_rates.mean() == pytest.approx(expected, abs=0.012)
    assert match_rates.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.4)


def test_signatures_are_independent_of_batching():
    texts = ["one", "so " * 500, None, generate_text(1, 3000), generate_text(2, 30) * 3]
    batched = compute_signatures(build_shingle_bags(pa.array(texts), 5), 192)
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 192)
        for text in texts
    ]
    assert np.array_equal(batched, np.vstack(unbatched))


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    texts = [
        " ".join(words)
        for words in (
            words_a,
            words_a[:84],
            words_b,
            words_b[:83],
            ["ha"] * 104,
            ["ha"] * 84,
            ["ha"] * 40,
        )
    ]
    assert compute_class_ids(spark, texts) == [0, 0, 2, 3, 4, 4, 6]


def test_clusters_match_reference_for_random_edits_near_threshold(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 120) for seed in range(4)]
    for seed in range(300):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randint(1, 4)))
    rng.shuffle(texts)
    expected = reference_near_dedup(texts)
    assert 30 < len(set(expected)) < 250
    assert compute_class_ids(spark, texts) == expected


def test_prefix_filtering_has_no_false_negatives(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(4, 14))) for _ in range(250)
    ]
    nodes = documents(spark, texts).selectExpr(
        "doc_id AS node", "IF(doc_id < 90, 0, doc_id div 2) AS root", "text"
    )
    candidate_pairs = set(
        map(
            tuple,
            near_dedup._find_candidate_pairs(
                nodes, NearDedupSettings(shingle_words=1)
            ).collect(),
        )
    )
    cross_cluster_pairs = {
        (high, low)
        for low, high in combinations(range(250), 2)
        if high >= 90 and low // 2 != high // 2
    }
    similar_pairs = {
        pair
        for pair in cross_cluster_pairs
        if jaccard_similarity(*(bag(texts[doc_id], 1) for doc_id in pair)) >= 0.8
    }
    assert len(similar_pairs) > 20
    assert similar_pairs <= candidate_pairs <= cross_cluster_pairs


def test_comparison_count_is_bounded_for_large_clusters_and_shared_passage(
    spark, monkeypatch
):
    original_linked = near_dedup._linked
    comparison_counts = []

    def linked_spy(pairs, texts, settings):
        comparison_counts.append(pairs.distinct().count())
        return original_linked(pairs, texts, settings)

    monkeypatch.setattr(near_dedup, "_linked", linked_spy)
    exact_duplicates = [generate_text(1, 100)] * 700
    near_duplicates = [
        replace_random_words(generate_text(2, 200), seed, 1) for seed in range(700)
    ]
    overlapping_texts = [
        f"{generate_text(3, 70)} {generate_text(seed, 25)}" for seed in range(10, 710)
    ]
    assert compute_class_ids(
        spark, exact_duplicates + near_duplicates + overlapping_texts
    ) == [0] * 700 + [700] * 700 + list(range(1400, 2100))
    assert sum(comparison_counts) < 5 * 2100


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    clusters = cluster_near_duplicates(docs).select("doc_id", "class_id").collect()
    assert sorted(clusters) == [
        (-6, -6),
        (1, -6),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 3),
        (2**62, 2**62),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-6, 2, 3, 2**62, None]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_duplicate_doc_ids_merge_clusters(spark):
    seeds = [
        (3, 1),
        (5, 1),
        (5, 2),
        (7, 2),
        (10, 3),
        (11, 4),
        (12, 3),
        (12, 4),
        (20, 5),
        (20, 6),
    ]
    docs = spark.createDataFrame(
        [(doc_id, generate_text(seed, 60)) for doc_id, seed in seeds],
        "doc_id bigint, text string",
    )
    clusters = dict(
        cluster_near_duplicates(docs).select("doc_id", "class_id").collect()
    )
    assert clusters == {3: 3, 5: 3, 7: 3, 10: 10, 11: 10, 12: 10, 20: 20}
    expected = [
        (3, generate_text(1, 60)),
        (10, generate_text(3, 60)),
        (20, min(generate_text(5, 60), generate_text(6, 60))),
    ]
    assert sorted(drop_near_duplicates(docs).collect()) == expected


def test_job_matches_reference(spark, corpus):
    docs = read_corpus(spark, corpus).orderBy("doc_id").collect()
    expected = {
        doc.doc_id: docs[root_index].doc_id
        for doc, root_index in zip(
            docs, reference_near_dedup([doc.text for doc in docs])
        )
    }
    assert (
        dict(jobs.near_duplicates(spark, corpus).select("doc_id", "class_id").collect())
        == expected
    )
