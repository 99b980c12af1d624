from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from drivetrace.llm.tables import SCHEMAS, read_corpus
from drivetrace.sources.workspace import materialize
from tests.llm.corpus import replace_random_words, create_edge_case_documents


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    docs = read_corpus(spark, corpus)
    labels = read_corpus(spark, corpus, "labels")
    good_doc = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
    )
    # Synthetic documents: corrupted text, a duplicate with different whitespace, and a near-duplicate.
    injected_texts = {
        9001: good_doc.text.replace(" ", "### "),
        9002: good_doc.text.replace(" ", "\t "),
        9003: replace_random_words(good_doc.text, 0, 2),
    }
    injected_rows = [
        (doc_id, text, good_doc.lang, good_doc.source, len(text))
        for doc_id, text in injected_texts.items()
    ]
    docs.union(
        spark.createDataFrame(injected_rows, SCHEMAS["documents"])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    results = {}
    current_df = read_corpus(spark, str(tmp_path))
    for name, stage in STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        results[name] = current_df.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert [
        sorted(injected_texts.keys() & doc_ids) for doc_ids in ids_by_stage.values()
    ] == [[9002, 9003], [9003], [], [], []]
    assert (
        ids_by_stage["quality_classifier"]
        > ids_by_stage["exact_dedup"]
        > ids_by_stage["near_dedup"]
        > Counter(set(ids_by_stage["mixing"]))
    )
    good_ids = [row.doc_id for row in labels.where("quality = 1").collect()]
    assert sum(
        doc_id in ids_by_stage["quality_classifier"] for doc_id in good_ids
    ) >= 0.98 * len(good_ids)
    assert 1 < max(ids_by_stage["mixing"].values()) <= 3
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == ids_by_stage["mixing"]
    )
    assert sorted(run(spark, str(tmp_path)).collect()) == sorted(results["packing"])


@pytest.mark.parametrize("condition", ["true", "false"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, corpus, side_by_side, name, condition
):
    def check(name, condition):
        regular_docs = read_corpus(spark, corpus).where("doc_id BETWEEN 10 AND 19")
        docs = (
            create_edge_case_documents(spark)
            .unionByName(regular_docs, allowMissingColumns=True)
            .where(condition)
        )
        result = materialize(dict(STAGES)[name](spark, materialize(docs), corpus))
        assert name == "packing" or result.columns == docs.columns
        assert result.isEmpty() == (condition == "false")

    side_by_side(check)
