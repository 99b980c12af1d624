"""Training data pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. All stages but the last preserve the input columns, including any extra ones.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.llm.exact_dedup import drop_exact_duplicates
from drivetrace.llm.jobs import (
    EOD_TOKEN_ID,
    SOURCE_WEIGHTS,
    train_quality_model,
    vocabulary,
)
from drivetrace.llm.mixing import apply_mix, plan_mix
from drivetrace.llm.near_dedup import drop_near_duplicates
from drivetrace.llm.packing import bucket_sequences, tokenise_and_chunk
from drivetrace.llm.quality_classifier import filter_accepted_documents
from drivetrace.llm.tables import read_corpus
from drivetrace.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and keep rows scoring at least 0.7. Null text counts as empty."""
    return filter_accepted_documents(docs, train_quality_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest doc_id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Rows with a null doc_id are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Texts with no words are dropped."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into sequences with power-of-two lengths. Copies of a document are processed independently."""
    return bucket_sequences(
        tokenise_and_chunk(docs, vocabulary(), EOD_TOKEN_ID).selectExpr(
            "*", "crc32(ids) AS ids_crc32"
        )
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
