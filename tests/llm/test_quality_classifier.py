import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from drivetrace.llm import jobs
from drivetrace.llm.quality_classifier import (
    ClassifierSettings,
    bag_of_features,
    fit,
    filter_accepted_documents,
    score_documents,
    train,
    sample_training_data,
)
from drivetrace.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)

SMALL_SETTINGS = ClassifierSettings(hash_bits=14, min_steps=400)

# Every third text is deliberately corrupted with injected symbols.
TEXTS = [
    generate_text(seed, 60).replace(" ", " " if seed % 3 else "$$ ")
    for seed in range(45)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    return documents(spark, TEXTS), create_labels_df(
        spark, [(i, int(i % 3 > 0)) for i in range(45)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train(*examples, SMALL_SETTINGS)


def test_held_out_recall_meets_minimum_per_class(spark, corpus):
    rows = (
        jobs.quality_scores(spark, corpus)
        .join(read_corpus(spark, corpus, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_corpus(spark, corpus).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_margins(name, flip_held_out):
        quality = [
            int((i % 3 > 0) != (flip_held_out and zlib.crc32(b"%d" % i) % 4 == 2))
            for i in range(45)
        ]
        documents(spark, TEXTS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        create_labels_df(spark, list(enumerate(quality))).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        return jobs.train_quality_model(spark, f"{tmp_path}/{name}").margins

    assert np.array_equal(train_margins("plain", False), train_margins("flipped", True))


def test_features_include_unigrams_bigrams_and_character_ngrams():
    feature_ids, frequencies = bag_of_features(
        pa.array(["né né x"]), ClassifierSettings(char_ngrams=(3, 4))
    )
    # Features occurring twice: "né", " né", "né " and " né ". Once: "x", " x " and both word bigrams.
    assert len(feature_ids) == 8
    assert sorted(np.round(frequencies * 12)) == [1, 1, 1, 1, 2, 2, 2, 2]


def test_scores_match_softmax_of_mean_embedding_on_edge_cases(spark, examples, model):
    sample = sample_training_data(*examples, SMALL_SETTINGS).toArrow().sort_by("draw")
    network = fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), SMALL_SETTINGS
    )

    def reference_score(text):
        feature_ids, frequencies = bag_of_features(
            pa.array([text], pa.string()), SMALL_SETTINGS
        )
        exp_logits = np.exp(
            network.weights @ (frequencies @ network.vectors[feature_ids])
            + network.biases
        )
        return exp_logits[1] / exp_logits.sum()

    scored_rows = score_documents(create_edge_case_documents(spark), model).collect()
    assert [row.doc_id for row in scored_rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(row[1]) for row in EDGE_CASE_ROWS], abs=1e-4
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    docs = documents(
        spark,
        [
            generate_text(100, 20_000),
            generate_text(100, 20_000)
            + " "
            + "$$ ".join(generate_text(101, 60_000).split()),
        ],
    )
    assert [row.doc_id for row in filter_accepted_documents(docs, model).collect()] == [
        0
    ]


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train(*(df.repartition(3) for df in examples), SMALL_SETTINGS)
    assert (
        np.array_equal(retrained_model.margins, model.margins)
        and retrained_model.bias == model.bias
    )


def test_training_sample_respects_document_and_byte_limits(spark):
    docs = documents(spark, TEXTS)
    labels = create_labels_df(spark, [(i, 1) for i in range(45)])
    assert (
        sample_training_data(
            docs, labels, replace(SMALL_SETTINGS, max_documents=7)
        ).count()
        == 7
    )
    sample = [
        row.text
        for row in sample_training_data(
            docs, labels, replace(SMALL_SETTINGS, max_bytes=2000)
        ).collect()
    ]
    assert 1500 < sum(len(text.encode()) for text in sample) <= 2000
    assert set(sample) <= set(TEXTS)


def test_scores_default_to_one_half_without_valid_labels(spark):
    invalid_labels = create_labels_df(
        spark, [(1, None), (None, 1), (2, 0), (2, 1), (4, 7), (404, 1)]
    )
    untrained_model = train(
        create_edge_case_documents(spark), invalid_labels, SMALL_SETTINGS
    )
    assert {
        row.score
        for row in score_documents(
            create_edge_case_documents(spark), untrained_model
        ).collect()
    } == {0.5}


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [])
    assert score_documents(
        empty_df, train(empty_df, create_labels_df(spark, []), SMALL_SETTINGS)
    ).isEmpty()
