from collections import Counter

import pytest
from pyspark.sql import functions as F

from drivetrace.llm.line_dedup import drop_boilerplate
from drivetrace.llm.web import extract_host, extract_visible_text
from tests.llm.corpus import CONFLICTING_COLUMNS


def run_line_dedup(spark, rows, **settings):
    pages = spark.createDataFrame(rows, "page_id long, host string, text string")
    result = drop_boilerplate(
        pages.withColumns({name: F.lit(1) for name in CONFLICTING_COLUMNS}), **settings
    )
    return Counter(tuple(row) for row in result.drop("host").collect())


def test_removes_lines_exceeding_max_ratio_per_host(spark):
    rows = [
        (1, "a", "menu\nhalf\none\n\n menu\r"),
        (2, "a", "menu\nhalf\ntwo\n"),
        (3, "a", "menu"),
        (4, "a", "echo\necho\necho\n"),
        (5, "b", "menu\nalone"),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [
            (1, "half\none\n", 5, 2),
            (2, "half\ntwo\n", 4, 1),
            (3, "", 1, 1),
            (4, "echo\necho\necho\n", 4, 0),
            (5, "menu\nalone", 2, 0),
        ]
    )
    assert (2, "two\n", 4, 2) in run_line_dedup(spark, rows, max_ratio=0.49)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "foot\nx"),
        (None, "a", "y\nfoot"),
        (3, "a", "foot"),
        (4, None, "same"),
        (5, None, "same"),
        (6, "b", "twice"),
        (6, "b", "twice"),
    ]
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (None, "x", 2, 1),
        (None, "y", 2, 1),
        (3, "", 1, 1),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [*expected, (4, "same", 1, 0), (5, "same", 1, 0), *[(6, "twice", 1, 0)] * 2]
    )
    assert not run_line_dedup(spark, [])


def test_handles_large_host_and_very_long_page(spark):
    long_page = "\n".join(f"line {i}\nfoot" for i in range(50_000))
    rows = [(i, "big", f"own {i}\nfoot") for i in range(2000)] + [
        (-1, "big", long_page)
    ]
    expected = [(i, f"own {i}", 2, 1) for i in range(2000)]
    assert run_line_dedup(spark, rows) == Counter(
        [*expected, (-1, long_page.replace("\nfoot", ""), 100_000, 50_000)]
    )


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("https://user@WWW.Example.org:8080/a?b#c", "www.example.org"),
        ("http://example.org?x=//y", "example.org"),
        ("//[::1]:80/", "[::1]"),
        ("not a url", None),
        (None, None),
    ],
)
def test_extract_host(spark, url, host):
    assert spark.range(1).select(extract_host(F.lit(url))).first()[0] == host


def test_extract_visible_text(spark):
    html = '<title>T</title><script>t="</p>"</script><!-- <p>x --><P class=a>1 < 2 <b>&amp;lt;</b></p>\n<br>z<style>'
    assert (
        spark.range(1).select(extract_visible_text(F.lit(html))).first()[0]
        == "T\n1 < 2 &lt;\nz"
    )
