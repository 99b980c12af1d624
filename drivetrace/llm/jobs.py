"""Jobs that apply each operator, with its production settings, to a full table in a data directory.

The jobs summarise their operator's output with counts and digests instead of returning the texts or tokens.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.llm import quality_classifier, quality_rules, secret_scan
from drivetrace.llm.columns import null_to_empty
from drivetrace.llm.exact_dedup import ExactDeduplicator
from drivetrace.llm.line_dedup import drop_boilerplate
from drivetrace.llm.mixing import cyclic_weights, plan_mix
from drivetrace.llm.near_dedup import cluster_near_duplicates
from drivetrace.llm.packing import Vocabulary, bucket_sequences, tokenise_and_chunk
from drivetrace.llm.sharding import assign_shards
from drivetrace.llm.substring_dedup import remove_repeated_passages
from drivetrace.llm.tables import SCHEMAS, read_corpus
from drivetrace.llm.web import extract_host, extract_visible_text
from drivetrace.sources.tables import Location, table_path

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1

# Sites rotate their ads, menus and footers, so each may appear on as few as 1.5% of their pages. On a small site every
# line exceeds that ratio, and only the minimum page count protects an article that appears twice.
BOILERPLATE_MAX_RATIO = 0.01
BOILERPLATE_MIN_PAGES = 3


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(
    spark: SparkSession, data: Location
) -> quality_classifier.QualityModel:
    """Train a quality classifier on the labelled documents, holding out a quarter for evaluation."""
    return quality_classifier.train(
        read_corpus(spark, data),
        read_corpus(spark, data, "labels").where(~_is_holdout()),
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.from_file(path, by_word=True)


def quality_scores(spark: SparkSession, data: Location) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scored = quality_classifier.score_documents(
        read_corpus(spark, data), train_quality_model(spark, data)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def pages_without_boilerplate(spark: SparkSession, data: Location) -> DataFrame:
    """Extract each web page's visible text, dropping lines found on over 1% (and at least 3) of its host's pages."""
    pages = read_corpus(spark, data, "pages")
    page_texts = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return drop_boilerplate(page_texts, BOILERPLATE_MAX_RATIO, BOILERPLATE_MIN_PAGES)


def quality_verdicts(spark: SparkSession, data: Location) -> DataFrame:
    """Evaluate every document against quality rules calibrated per language to reject few good documents."""
    rule_results = quality_rules.apply_rules(
        read_corpus(spark, data), read_corpus(spark, data, "labels")
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rule_results.select(
        "doc_id", *stat_columns, "base_failed", "kept", "failed_rules"
    )


def shard_layout(spark: SparkSession, data: Location) -> DataFrame:
    """Assign every document to one of 40 shards with equal row counts, stratified by source.

    `law` records that the shards are balanced by row count. Adding a shard requires a full reassignment, so
    `grown_shard` is null.
    """
    doc_sizes = read_corpus(spark, data).select(
        "doc_id",
        (F.octet_length(null_to_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(null_to_empty().cast("binary")).alias("text_crc32"),
        "source",
    )
    return assign_shards(doc_sizes, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def secret_spans(spark: SparkSession, data: Location) -> DataFrame:
    """List the secrets in every document as kind:start:end, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_pattern_spans = F.filter(
        "spans", lambda span: span.kind != secret_scan.RANDOM
    )
    return secret_scan.find_secrets(read_corpus(spark, data)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM),
    )


def exact_duplicates(spark: SparkSession, data: Location) -> DataFrame:
    """Map every document to the surviving document with the same whitespace-normalised text."""
    dedup_results = (
        ExactDeduplicator(
            spark, table_path(data, "documents"), schema=SCHEMAS["documents"]
        )
        .advance()
        .verdicts()
    )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, data: Location) -> DataFrame:
    """Summarise every document after removing 400-byte passages that occur more than once."""
    return remove_repeated_passages(read_corpus(spark, data)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data: Location) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data))


def packed_sequences(
    spark: SparkSession, data: Location, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split the tokens of every document into sequences whose lengths are powers of two up to 2,048."""
    chunks = tokenise_and_chunk(
        read_corpus(spark, data), vocabulary(tokenizer_dir), EOD_TOKEN_ID
    )
    return bucket_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data: Location) -> DataFrame:
    """Report the number of words sampled per document, with cyclic source weights 1, 2, 3 and up to three copies."""
    plan = plan_mix(read_corpus(spark, data), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
