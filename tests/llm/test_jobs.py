import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drivetrace.llm import jobs, jobs_sql
from drivetrace.llm.__main__ import main
from drivetrace.llm.tables import SCHEMAS
from tests.support import assert_tables_equal, recorded_plans


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.pages_without_boilerplate, jobs_sql.PAGES_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["exact_duplicates", "pages_without_boilerplate"],
)
def test_job_matches_reference_sql(spark, corpus, job, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
    assert_tables_equal(job(spark, corpus), connection.sql(sql).to_arrow_table())


def test_removes_rotating_boilerplate_and_preserves_page_content(spark, tmp_path):
    # Synthetic sites. On the large site (300 pages), each of the 60 menus, ads and footers appears on 5 pages
    # and the quote on 3.
    pages = []
    for i in range(300):
        variant, content = i % 60, f"story {i}" + "\nquote" * (i < 3)
        html = f'<nav>menu {variant}</nav><div class="ad">ad {variant}</div><p>{content}</p><footer>foot {variant}</footer>'
        pages.append(("large", html, content))
    pages += [
        ("small", f"<nav>menu</nav><p>{content}</p>", content)
        for content in ("reprint", "reprint", "story")
    ]
    pages.append(("single", "<p>ad 0</p>", "ad 0"))
    rows = [
        {"page_id": n, "url": f"//{host}.example/{n}", "html": html}
        for n, (host, html, _) in enumerate(pages)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "pages.parquet")

    result = jobs.pages_without_boilerplate(spark, str(tmp_path))
    assert [row.text for row in result.orderBy("page_id").collect()] == [
        content for *_, content in pages
    ]
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet").create_view("pages")
    assert_tables_equal(
        result, connection.sql(jobs_sql.PAGES_WITHOUT_BOILERPLATE_SQL).to_arrow_table()
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.pages_without_boilerplate, jobs.secret_spans]
)
def test_job_runs_no_python_on_executors(spark, corpus, job):
    with recorded_plans(spark) as plans:
        job(spark, corpus).collect()
    assert plans
    assert not re.search(
        r"^\(\d+\) \w*(Python|Pandas|Arrow|Cartesian|NestedLoop)",
        "\n".join(plans),
        re.MULTILINE,
    )


@pytest.mark.usefixtures("spark")
def test_cli_writes_job_output(corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("drivetrace.session.DEFAULTS", {})
    main(["shard_layout", "--data", corpus, "--output", str(tmp_path)])
    assert (
        pq.read_table(tmp_path / "shard_layout").num_rows
        == pq.read_metadata(f"{corpus}/documents.parquet").num_rows
    )
