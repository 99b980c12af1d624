"""Column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_hash"]


def null_to_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build the two non-null `ROW_KEY` columns. The content hash distinguishes rows with null or duplicate ids."""
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64(
            *[F.isnull(col_name) for col_name in (id_col, *content_cols)], *content_cols
        ).alias("row_hash"),
    ]


def null_safe_key(col_name: str) -> Column:
    """Build a null-safe join key, so that nulls match each other but no other value."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
