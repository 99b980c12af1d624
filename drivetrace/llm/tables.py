"""Corpus tables, each stored as a `NAME.parquet` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from drivetrace.sources.tables import Location, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: Location, table_name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
