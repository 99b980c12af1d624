import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from drivetrace.llm import jobs
from drivetrace.llm.sharding import assign_shards, write_shards
from drivetrace.llm.tables import read_corpus
from drivetrace.session import configured
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents

SOURCES = ["big"] * 1500 + ["mid"] * 611 + [None] * 97 + ["rare"] * 13


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_and_preserve_source_proportions(spark):
    shards = group_by_shard(
        assign_shards(documents(spark, [""] * len(SOURCES), SOURCES), 7).collect()
    )
    assert sorted(shards) == list(range(7))
    assert {len(shard_rows) for shard_rows in shards.values()} == {317, 318}
    for rows in (*shards.values(), shards[3][100:200]):
        source_counts = Counter(row.source for row in rows)
        for source, total in Counter(SOURCES).items():
            assert abs(source_counts[source] - total * len(rows) / len(SOURCES)) < 2.5


def test_single_row_sources_are_spread_across_shards(spark):
    docs = documents(
        spark, [""] * 1200, ["big"] * 800 + [f"site{i}" for i in range(400)]
    )
    shards = group_by_shard(assign_shards(docs, 4).collect())
    assert all(
        70 < sum(row.source != "big" for row in shard_rows) < 130
        for shard_rows in shards.values()
    )


def test_layout_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [""] * len(SOURCES), SOURCES)
    layout = set(assign_shards(docs, 7).collect())
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(assign_shards(docs.repartition(5), 7).collect()) == layout
    assert len(set(assign_shards(docs, 7, seed=1).collect()) & layout) < 30


def test_handles_edge_cases_and_empty_input(spark):
    rows = assign_shards(create_edge_case_documents(spark), 40).collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert len(group_by_shard(rows)) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.shard < 40 and row["rank"] == "extra" for row in rows)
    assert assign_shards(documents(spark, []), 40).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, [f"text {i}" for i in range(50)]), 2)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=10)
    for shard, rows in group_by_shard(sharded_df.collect()).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/shard_part=*/*.parquet"))
        assert len(files) == 3
        written_texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert written_texts == [row.text for row in rows]


def test_job_reports_layout_for_every_document(spark, corpus):
    rows = jobs.shard_layout(spark, corpus).collect()
    texts = {
        row.doc_id: row.text.encode() for row in read_corpus(spark, corpus).collect()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert [len(shard_rows) for shard_rows in group_by_shard(rows).values()] == [
        len(texts) // 40
    ] * 40
