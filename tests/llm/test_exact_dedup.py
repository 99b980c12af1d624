import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from drivetrace.llm import exact_dedup
from drivetrace.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpus import documents, create_edge_case_documents

TEXTS = [
    "a b",
    "a \t\n b",
    "a\x0bb",
    " a b",
    "\r\na b",
    "a b",
    "A b",
    None,
    "",
    " ",
    "\n\n",
    "c d",
    "a b",
    "é😀",
]


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }


def outcome(deduplicator):
    rows = deduplicator.verdicts().collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows}


def append_documents(spark, path, condition):
    documents(spark, TEXTS).where(condition).coalesce(1).write.parquet(
        str(path), mode="append"
    )


def test_incremental_dedup_matches_reference_across_restarts(spark, tmp_path):
    source_dir = tmp_path / "new documents"
    state_dir = str(tmp_path / "state")
    for condition in ("doc_id >= 10", "doc_id BETWEEN 4 AND 9", "doc_id < 4"):
        append_documents(spark, source_dir, condition)
        deduplicator = ExactDeduplicator(spark, str(source_dir), state_dir).advance()
    assert (
        outcome(deduplicator)
        == outcome(deduplicator.advance())
        == reference_exact_dedup(TEXTS)
    )

    state_by_digest = {bytes(row.digest): row for row in deduplicator.state().collect()}
    entry = state_by_digest[hashlib.sha256(b"a b").digest()]
    assert len(state_by_digest) == 8
    assert (
        entry.keeper.doc_id,
        entry["count"],
        entry.witness.delivery,
        entry.witness.row_no,
    ) == (0, 4, 0, 2)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PASS_WORDS", 1)

    def weak_hash(text):
        return F.length(text).cast("string").cast("binary")

    for condition in ("doc_id % 2 = 1", "doc_id % 2 = 0"):
        append_documents(spark, tmp_path / "in", condition)
        deduplicator = ExactDeduplicator(
            spark, f"{tmp_path}/in", f"{tmp_path}/state", weak_hash
        ).advance()
    assert outcome(deduplicator) == reference_exact_dedup(TEXTS)


def test_recovers_from_crash_before_collision_check(spark, tmp_path, monkeypatch):
    append_documents(spark, tmp_path / "in", "doc_id < 7")
    crashing = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    monkeypatch.setattr(crashing, "_collisions", lambda batch_id: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        crashing.advance()
    assert outcome(crashing) == {}
    append_documents(spark, tmp_path / "in", "doc_id BETWEEN 7 AND 9")
    append_documents(spark, tmp_path / "in", "doc_id > 9")
    resumed = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/state").advance(
        max_files_per_batch=1
    )
    assert outcome(resumed) == reference_exact_dedup(TEXTS)


def test_processed_files_without_digest_match_are_not_reread(spark, tmp_path):
    append_documents(spark, tmp_path / "in", "doc_id = 11")
    deduplicator = ExactDeduplicator(
        spark, f"{tmp_path}/in", f"{tmp_path}/state"
    ).advance()
    next(tmp_path.glob("in/*.parquet")).write_bytes(b"deliberately unreadable")
    append_documents(spark, tmp_path / "in", "doc_id < 2")
    assert outcome(deduplicator.advance()) == {
        11: (11, 1, True),
        0: (0, 2, True),
        1: (0, 2, False),
    }


def test_handles_edge_cases_and_large_duplicate_group(spark):
    duplicates_df = spark.range(100, 3100).selectExpr("id AS doc_id", "'copy' AS text")
    docs = create_edge_case_documents(spark).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-6, 2, 3, 5, 2**62, None, 100]
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert (
        outcome(
            ExactDeduplicator(
                spark, str(tmp_path), schema="doc_id long, text string"
            ).advance()
        )
        == {}
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
