"""Incremental exact deduplication of a document directory using stateful streaming.

Texts are equal if they match after collapsing each run of ASCII whitespace to one space; null is treated as empty.
The state is keyed by digest, stored in RocksDB and never expires. It holds no text, only the ID of the surviving
document, a count, and the locator (file and row) of a reference row: the first row seen with that digest.
A document that matches an existing digest is compared with the reference row byte for byte, so even a hash
collision cannot merge two different texts.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from drivetrace.llm.columns import null_to_empty
from drivetrace.operators.joins import broadcast_if_small, salted_join, union_all
from drivetrace.session import configured, create_empty_df
from drivetrace.settings import StreamSettings
from drivetrace.sources import files
from drivetrace.sources.tables import stream_files
from drivetrace.sources.workspace import job_dir, materialize, scratch_dir

ROW_LOCATOR_COLUMNS = ["file", "row_no"]

_DIGEST_RECORD_SCHEMA = (
    "digest binary, doc_id bigint, file string, row_no bigint, delivery int"
)
_REFERENCE_ROW_TYPE = "struct<delivery: int, file: string, row_no: bigint>"
_SURVIVOR_TYPE = (
    "struct<unnamed: boolean, doc_id: bigint, file: string, row_no: bigint>"
)
_STATE_SCHEMA = f"witness {_REFERENCE_ROW_TYPE}, keeper {_SURVIVOR_TYPE}, count bigint"
_TEXT_VARIANT_SCHEMA = "file string, row_no bigint, variant string"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

# Files are selected by a hash bucket of their path, which bounds the size of the file filter.
_FILE_BUCKETS = 1 << 16

# Number of 64-bit bitmap words per pass over the files: 16 MB, covering at least 32 million documents.
PASS_WORDS = 500_000


def normalise_text() -> Column:
    # Java's \s matches ASCII whitespace. The pattern skips single spaces, which need no replacement.
    return F.regexp_replace(null_to_empty(), r"\s(?:\s+|(?<! ))", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator:
    """Deduplicates the Parquet files (doc_id, text) at `source`, which must not be modified or moved once written.

    Each call to `advance` ingests the files added since the previous call as one *delivery*. The result does not
    depend on how files are split into deliveries. After a crash, a new instance with the same `state_dir` resumes.

    Among equal texts, the row with the smallest doc_id is kept, with nulls sorted last. Fully duplicate rows are all
    counted, but only one is kept. Empty input gives empty output; an empty directory requires an explicit `schema`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        digest: Callable[[Column], Column] = sha256,
        schema: StructType | str | None = None,
    ) -> None:
        self._spark = spark
        self._source = source
        self._digest = digest
        self._dir = job_dir(spark, state_dir)
        self._schema = schema or spark.read.parquet(source).schema

    def advance(self, max_files_per_batch: int | None = None) -> "ExactDeduplicator":
        """Hash the texts in new files, update the state, and verify each digest match against its reference row."""
        delivery = self._deliveries()
        stream_settings = StreamSettings(max_files_per_batch=max_files_per_batch)
        new_docs = stream_files(
            self._spark, self._source, self._schema, stream_settings
        )
        digest_records = new_docs.select(
            self._digest(normalise_text()).alias("digest"),
            F.col("doc_id").cast("long"),
            *_row_locator_columns(new_docs),
            F.lit(delivery).alias("delivery"),
        )
        ledger_writer = digest_records.writeStream.format("parquet").partitionBy(
            "delivery"
        )
        self._drain(ledger_writer.option("path", f"{self._dir}/ledger"), "intake")

        ledger = self._spark.readStream.schema(_DIGEST_RECORD_SCHEMA).parquet(
            f"{self._dir}/ledger"
        )
        state = ledger.groupBy("digest").agg(
            F.min(F.struct("delivery", *ROW_LOCATOR_COLUMNS)).alias("witness"),
            *_duplicate_group_aggregates(),
        )
        with configured(self._spark, _ROCKSDB_CONF):
            self._drain(state.writeStream.outputMode("update").format("noop"), "state")
            self.state().where("count > 1").write.mode("overwrite").parquet(
                f"{self._dir}/groups/{delivery}"
            )

        self._collisions(delivery).write.mode("overwrite").parquet(
            f"{self._dir}/collisions/delivery={delivery}"
        )
        files.publish_text(self._spark, f"{self._dir}/deliveries/{delivery}.done", "")
        return self

    def state(self) -> DataFrame:
        """Return the state for each digest: its reference row (`witness`), survivor (`keeper`) and row `count`."""
        if not files.count_glob_matches(
            self._spark, f"{self._dir}/state/commits/[0-9]*"
        ):
            return create_empty_df(self._spark, f"digest binary, {_STATE_SCHEMA}")
        raw_state = self._spark.read.format("statestore").load(f"{self._dir}/state")
        return raw_state.select(
            "key.digest", F.col("value").cast(f"struct<{_STATE_SCHEMA}>")
        ).select("digest", "value.*")

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and the row locator for each ingested row."""
        latest_delivery = self._deliveries() - 1
        is_committed = F.col("delivery") <= latest_delivery
        records = self._read("ledger", _DIGEST_RECORD_SCHEMA).where(is_committed)
        groups = self._groups(latest_delivery).drop("witness")
        join_keys = ["digest"]
        collisions = (
            self._read("collisions", f"{_TEXT_VARIANT_SCHEMA}, delivery int")
            .where(is_committed)
            .drop("delivery")
        )
        if not collisions.isEmpty():
            # Hash collisions grouped different texts together in the state, so regroup by digest and text variant.
            records = records.join(collisions, ROW_LOCATOR_COLUMNS, "left").withColumn(
                "variant", F.array_compact(F.array("variant"))
            )
            join_keys = ["digest", "variant"]
            groups = records.groupBy(*join_keys).agg(*_duplicate_group_aggregates())
        survivor = F.coalesce("keeper", _survivor_sort_key())
        return salted_join(
            records, groups, join_keys, ROW_LOCATOR_COLUMNS, "left", counts=groups
        ).select(
            "doc_id",
            survivor["doc_id"].alias("keep_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
            (survivor == _survivor_sort_key()).alias("kept"),
            "digest",
            *ROW_LOCATOR_COLUMNS,
        )

    def kept(self) -> DataFrame:
        """Return the deduplicated documents with all their columns."""
        docs = self._documents()
        docs_with_locators = docs.select(
            *_row_locator_columns(docs), F.struct("*").alias("row")
        )
        return docs_with_locators.join(
            self.verdicts().where("kept"), ROW_LOCATOR_COLUMNS, "semi"
        ).select("row.*")

    def _collisions(self, delivery: int) -> DataFrame:
        """Return the rows of a delivery whose text differs from the reference row with the same digest."""
        groups = self._groups(delivery)
        new_records = self._read("ledger", _DIGEST_RECORD_SCHEMA).where(
            F.col("delivery") == delivery
        )
        matches = salted_join(
            new_records, groups, ["digest"], ROW_LOCATOR_COLUMNS, counts=groups
        ).where("witness.file != file OR witness.row_no != row_no")
        unpivot_expr = "stack(2, false, file, row_no, true, witness.file, witness.row_no) AS (is_witness, file, row_no)"
        locators = materialize(matches.selectExpr("digest", unpivot_expr).distinct())
        texts = materialize(
            self._texts_at(locators).join(locators, ROW_LOCATOR_COLUMNS)
        )
        reference_texts = texts.where("is_witness").selectExpr(
            "digest", "variant AS witnessed"
        )
        text_pairs = salted_join(
            texts.where("NOT is_witness"),
            reference_texts,
            ["digest"],
            ROW_LOCATOR_COLUMNS,
            counts=groups,
        )
        return text_pairs.where("variant != witnessed").select(
            *ROW_LOCATOR_COLUMNS, "variant"
        )

    def _texts_at(self, locators: DataFrame) -> DataFrame:
        """Look up the normalised text for each row locator and return it as `variant`.

        The requested rows are marked in a bitmap that is broadcast to the scan, so no other text is shuffled and no
        other file is opened. The files are scanned in as many passes as needed to keep each bitmap small.
        """
        bit_mask = "shiftleft(1L, int(row_no & 63))"
        bucket_expr = f"pmod(file_hash, {_FILE_BUCKETS})"
        bitmap_keys = {
            "file_hash": F.xxhash64("file"),
            "word_no": F.shiftright("row_no", 6),
        }
        bitmap = materialize(
            locators.withColumns(bitmap_keys)
            .groupBy(*bitmap_keys)
            .agg(F.expr(f"bit_or({bit_mask}) AS bits"))
        )
        docs = self._documents()
        docs_with_locators = docs.select(
            *_row_locator_columns(docs), "text"
        ).withColumns(bitmap_keys)
        results = [create_empty_df(self._spark, _TEXT_VARIANT_SCHEMA)]
        for buckets in _pack_buckets_into_passes(
            bitmap.groupBy(F.expr(bucket_expr)).count().collect()
        ):
            bucket_filter = f"{bucket_expr} IN ({', '.join(map(str, buckets))})"
            docs_with_bits = docs_with_locators.where(bucket_filter).join(
                broadcast_if_small(bitmap.where(bucket_filter)), list(bitmap_keys)
            )
            requested_docs = docs_with_bits.where(f"bits & {bit_mask} != 0")
            results.append(
                materialize(
                    requested_docs.select(
                        *ROW_LOCATOR_COLUMNS, normalise_text().alias("variant")
                    )
                )
            )
        return union_all(results)

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        query = (
            writer.option("checkpointLocation", f"{self._dir}/{checkpoint_name}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _deliveries(self) -> int:
        return files.count_glob_matches(self._spark, f"{self._dir}/deliveries/*.done")

    def _documents(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _groups(self, delivery: int) -> DataFrame:
        return self._read(f"groups/{delivery}", f"digest binary, {_STATE_SCHEMA}")

    def _read(self, subdir: str, schema: str) -> DataFrame:
        if not files.exists(self._spark, path := f"{self._dir}/{subdir}"):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per group of equal texts. The input is first staged in the shared directory for streaming."""
    spark = docs.sparkSession
    with scratch_dir(spark, until_exit=True) as staging_dir:
        docs.write.parquet(f"{staging_dir}/documents", compression="zstd")
    return (
        ExactDeduplicator(
            spark, f"{staging_dir}/documents", staging_dir, schema=docs.schema
        )
        .advance()
        .kept()
    )


def _row_locator_columns(docs: DataFrame) -> list[Column]:
    metadata = docs.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row_no")]


def _pack_buckets_into_passes(
    bucket_sizes: Iterable[tuple[int, int]],
) -> Iterable[list[int]]:
    """Pack file buckets, given as (bucket, bitmap word count) pairs, into passes of about `PASS_WORDS` words."""
    passes, total_words = defaultdict(list), 0
    for bucket, word_count in sorted(bucket_sizes):
        passes[total_words // PASS_WORDS].append(bucket)
        total_words += word_count
    return passes.values()


def _survivor_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_LOCATOR_COLUMNS)


def _duplicate_group_aggregates() -> list[Column]:
    return [F.min(_survivor_sort_key()).alias("keeper"), F.count("*").alias("count")]
