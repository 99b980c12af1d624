import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from drivetrace.llm import jobs
from drivetrace.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    pivotal_sample,
    plan_mix,
    compute_source_targets,
)
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    words_of,
)


def compute_targets(spark, sizes, weights, **settings):
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    return dict(
        compute_source_targets(sources, weights, **settings)
        .select("source", "target")
        .collect()
    )


def assert_on_target(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        if row.size:
            assert (
                math.floor(row.target / row.source_size)
                <= row.copies
                <= math.ceil(row.target / row.source_size)
            )
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys([None, "😀", "a", "～", "Z"], 90)
    assert compute_targets(spark, sizes, cyclic_weights((1, 2, 3))) == {
        "Z": 50,
        "a": 100,
        "～": 150,
        "😀": 50,
        None: 100,
    }


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    # Out of 1,200 words, c is capped at 30 instead of 600. That raises b from 400 to 780, above its own cap of 450.
    sizes = {"a": 1040, "b": 150, "c": 10, "d": 0}
    assert compute_targets(spark, sizes, cyclic_weights((1, 2, 3))) == {
        "a": 720,
        "b": 450,
        "c": 30,
        "d": 0,
    }
    assert compute_targets(spark, sizes, named_weights({"b": 1, "c": 0.5})) == {
        "a": 0,
        "b": 450,
        "c": 30,
        "d": 0,
    }
    assert compute_targets(
        spark, sizes, named_weights({"a": 3, "b": 1}), share=0.5
    ) == {"a": 450, "b": 150, "c": 0, "d": 0}


def test_pivotal_sampling_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = [100, 1000, 10, 400, 70, 50]
    masses = [30, 300, 9, 40, 0, 50]
    samples = np.array(
        [pivotal_sample(masses, sizes, rng.random(6)) for _ in range(20_000)]
    )
    assert (samples.sum(axis=1) == sum(masses)).all()
    assert ((samples % sizes > 0).sum(axis=1) <= 1).all()
    assert samples.mean(axis=0) / sizes == pytest.approx(
        np.divide(masses, sizes), abs=0.012
    )


def test_multilevel_sampling_meets_targets_and_is_unbiased_and_deterministic(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "rare", None], [30, 10, 0.2, 5], k=2000)
    docs = documents(spark, ["w " * rng.choice((2, 40)) for _ in sources], sources)
    plan = plan_mix(docs, cyclic_weights((1, 2, 3)), fan_in=8).collect()
    assert len(plan) == 2000
    assert_on_target(plan)
    for size in (2, 40):
        rows = [row for row in plan if row.source == "big" and row.size == size]
        assert np.mean([row.copies for row in rows]) == pytest.approx(
            rows[0].target / rows[0].source_size, abs=0.05
        )
    assert set(
        plan_mix(docs.repartition(3), cyclic_weights((1, 2, 3)), fan_in=8).collect()
    ) == set(plan)
    assert set(
        plan_mix(docs, cyclic_weights((1, 2, 3)), seed=1, fan_in=8).collect()
    ) != set(plan)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    plan = plan_mix(docs, cyclic_weights((1, 2, 3)))
    rows = plan.collect()
    assert_on_target(rows)
    assert Counter((row.doc_id, row.size) for row in rows) == {
        (row[0], len(words_of(row[1]))): 1 for row in EDGE_CASE_ROWS
    }
    assert not any(row.copies for row in rows if not row.size)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )
    assert plan_mix(documents(spark, []), cyclic_weights((1,))).isEmpty()


def test_job_allocates_full_word_budget(spark, corpus):
    rows = jobs.source_mix(spark, corpus).collect()
    sizes = {
        doc.doc_id: len(words_of(doc.text))
        for doc in read_corpus(spark, corpus).collect()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in rows)
    assert_on_target(rows)
