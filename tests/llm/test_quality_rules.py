import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pytest

from drivetrace.llm import jobs
from drivetrace.llm.quality_rules import (
    RULES,
    MAX_LEVEL,
    max_tolerance_blocks,
    apply_rules,
    choose_cutoffs,
)
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    words_of,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def direct(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "a ",
        "b ",
        "é😀#\t",
        "\n",
        "\r\n",
        "a\n",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 8)], k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    result = (
        apply_rules(documents(spark, texts), create_labels_df(spark, []))
        .orderBy("doc_id")
        .select(*BASE_COLUMNS)
    )
    assert [tuple(row) for row in result.collect()] == list(map(direct, texts))


def test_handles_edge_cases_and_empty_input(spark):
    labels = create_labels_df(
        spark, [(1, 1), (2, 1), (2, 1), (3, 0), (None, 1), (4, None)]
    )
    rows = (
        apply_rules(create_edge_case_documents(spark), labels)
        .select("doc_id", *BASE_COLUMNS, "kept")
        .collect()
    )
    expected = [
        (doc_id, *direct(text), not direct(text)[-1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, rows)) == Counter(expected)
    assert apply_rules(documents(spark, []), labels).isEmpty()


@pytest.mark.parametrize("good", [0, 1, 58, 59, 200, 1500])
def test_max_tolerance_blocks_matches_exact_binomial_tail(good):
    rate = Fraction(1, 20)
    tails = accumulate(
        comb(good, k) * rate**k * (1 - rate) ** (good - k) for k in range(good + 1)
    )
    assert max_tolerance_blocks(good, 0.05, 0.05) == sum(tail <= rate for tail in tails)


def test_false_rejection_bound_holds_when_bad_documents_favour_strictest_cutoffs():
    rng = np.random.default_rng(0)
    violations = 0
    rejection_rates = []
    bad_counts = np.full((len(RULES), MAX_LEVEL + 1), 100)
    for _ in range(600):
        good_counts = rng.multinomial(
            800, np.full(MAX_LEVEL + 1, 1 / (MAX_LEVEL + 1)), len(RULES)
        )
        pass_rate = np.prod(
            (np.array(choose_cutoffs(good_counts, bad_counts, 0.1, 0.1)) + 1)
            / (MAX_LEVEL + 1)
        )
        violations += 1 - pass_rate > 0.1
        rejection_rates.append(1 - pass_rate)
    assert violations / 600 <= 0.1
    assert np.mean(rejection_rates) > 0.07


def test_more_strata_require_more_labels_per_stratum(spark):
    # The last text is deliberately corrupted. 70 good labels certify a cutoff at 95% confidence, but not at 97.5%.
    texts = [
        *(generate_text(seed, 40) for seed in range(71)),
        generate_text(99, 40).replace(" ", "## "),
    ]
    labels = create_labels_df(spark, [*((doc_id, 1) for doc_id in range(71)), (71, 0)])

    def get_rejections(first_source):
        result = apply_rules(
            documents(spark, texts, [first_source, *["web"] * 71]),
            labels,
            stratum="source",
        )
        return dict(result.where("NOT kept").select("doc_id", "failed_rules").collect())

    assert get_rejections("web") == {71: ["symbols"]}
    assert get_rejections(None) == {}


def test_cutoffs_generalise_to_held_out_documents(spark, corpus):
    docs = read_corpus(spark, corpus)
    labels = read_corpus(spark, corpus, "labels")
    result = apply_rules(
        docs.selectExpr("*", "1 AS one"), labels.where("doc_id % 3 > 0"), stratum="one"
    )
    held_out_rows = (
        result.where("NOT base_failed AND doc_id % 3 = 0")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in held_out_rows if row.quality == 1]) >= 0.95
    assert np.mean([row.kept for row in held_out_rows if row.quality == 0]) <= 0.2


def test_job_reports_statistics_for_every_document(spark, corpus):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, corpus).collect()
    }
    expected = {
        row.doc_id: direct(row.text) for row in read_corpus(spark, corpus).collect()
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
