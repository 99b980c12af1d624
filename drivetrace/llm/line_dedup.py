"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.llm.columns import ROW_KEY, null_to_empty, row_key
from drivetrace.operators.joins import salted_join
from drivetrace.sources.workspace import materialize


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.5, min_pages: int = 2
) -> DataFrame:
    """Drop from each page (page_id, host, text) the lines found on more than `max_ratio` of its host's pages.

    Returns page_id, host, the remaining text, n_lines and n_dropped for every row. Lines are split on line feeds and
    compared within each host by a 64-bit hash of their trimmed content. A line is counted once per page and must
    appear on at least `min_pages` pages; otherwise a single-page site would lose all its text.

    Blank lines are kept. A null or empty text has no lines and is returned unchanged, but counts as a page. Pages
    with a null host keep all their lines. Duplicate rows count as one page but are all returned, and a null page_id
    is allowed. Empty input gives empty output. `pages` is read once, and the text is shuffled once.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"max_ratio must lie between 0 and 1, not {max_ratio}")
    lines = F.when(null_to_empty() != "", F.split("text", "\n")).otherwise(F.array())
    keyed_pages = pages.select(
        *row_key("page_id", "host", "text"), "page_id", "host", "text"
    )
    keyed_pages = materialize(
        keyed_pages.withColumn("lines", F.transform(lines, _line_hash))
    )
    hashed_pages = materialize(
        keyed_pages.where("host IS NOT NULL")
        .select(*ROW_KEY, "host", "lines")
        .distinct()
    )

    host_page_counts = hashed_pages.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    distinct_page_lines = hashed_pages.select(
        "host", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    frequent_lines = (
        distinct_page_lines.groupBy("host", "line")
        .count()
        .where(F.col("count") >= min_pages)
    )
    line_stats = salted_join(
        materialize(frequent_lines), host_page_counts, ["host"], ["line"]
    )
    boilerplate = materialize(
        line_stats.where(F.col("count") / F.col("host_pages") > max_ratio)
    )

    indexed_lines = hashed_pages.select(
        *ROW_KEY, "host", F.posexplode("lines").alias("line_no", "line")
    )
    matched_lines = salted_join(
        indexed_lines,
        boilerplate,
        ["host", "line"],
        [*ROW_KEY, "line_no"],
        "semi",
        counts=boilerplate,
    )
    positions_to_drop = matched_lines.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("line_no")).alias("dropped")
    )
    return (
        keyed_pages.join(positions_to_drop, ROW_KEY, "left")
        .withColumns({"lines": lines, "dropped": F.coalesce("dropped", F.array())})
        .select(
            "page_id",
            "host",
            F.when(
                F.isnotnull("text"),
                F.array_join(
                    _remove_at_positions(F.col("lines"), F.col("dropped")), "\n"
                ),
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("dropped").cast("long").alias("n_dropped"),
        )
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given sorted, zero-based positions, in time linear in the array length."""
    lower_bounds = F.array_prepend(positions, -1)
    upper_bounds = F.array_append(positions, F.size(items))
    return F.flatten(
        F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda low, high: F.slice(items, low + 2, high - low - 1),
        )
    )
