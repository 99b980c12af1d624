"""Tests for ingesting and analysing onboard unit exports and logs. All files and log lines are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drivetrace import cli
from drivetrace.plans.units import unit_folder_import, unit_log_check
from drivetrace.session import configured
from drivetrace.sources import footers
from drivetrace.sources.schemas import FUSED_FIELDS
from drivetrace.sources.units import read_unit_exports, read_unit_logs
from tests.support import (
    SECOND,
    create_arrow_table,
    assert_tables_equal,
    make_metrics_line,
    to_sorted_tuples,
)


def fused(speeds: dict[int, float]) -> pa.Table:
    rows = [
        {"timestamp_ns": timestamp_ns, "speed_mps": speed}
        for timestamp_ns, speed in speeds.items()
    ]
    return create_arrow_table("fused_exports", rows).select(FUSED_FIELDS.names)


def write_file(path: Path, content: pa.Table | bytes) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, bytes):
        path.write_bytes(content)
    else:
        pq.write_table(content, path)
    return path


def test_reads_unit_files_as_fused_exports(spark, tmp_path):
    file_name = "telemetry_20250309_023000_0000.parquet"
    modified_at = datetime(2025, 3, 9, 7, 31)
    expected = create_arrow_table(
        "fused_exports",
        [
            {
                "file_name": file_name,
                "uploaded_at": modified_at,
                "timestamp_ns": 5,
                "rpm": 800.0,
            }
        ],
    )
    path = write_file(
        tmp_path / "run_id=1" / file_name, expected.select(FUSED_FIELDS.names)
    )
    os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    assert_tables_equal(read_unit_exports(spark, str(tmp_path)).rows, expected)


@pytest.mark.parametrize("arrow_reaches", [True, False])
def test_invalid_files_are_reported_and_do_not_replace_valid_rows(
    spark, tmp_path, monkeypatch, arrow_reaches
):
    monkeypatch.setattr(footers, "_arrow_reaches", lambda uri: arrow_reaches)
    first_dir, second_dir, third_dir = (
        tmp_path / "in" / "run_id=1" / f"uploaded_at=2025030{day}T023000"
        for day in (7, 8, 9)
    )
    valid_bytes = write_file(
        first_dir / "a b+c.parquet", pa.concat_tables([fused({0: 1.0, 1: 3.0})] * 2)
    ).read_bytes()
    write_file(second_dir / "file_name=x%2Fy" / "copy.parquet", fused({1: 5.0}))
    write_file(third_dir / "cut.parquet", valid_bytes[:-20])
    write_file(third_dir / "empty.parquet", b"")
    write_file(
        third_dir / "garbled.parquet", valid_bytes[:4] + b"\xff" * 60 + valid_bytes[64:]
    )
    write_file(
        third_dir / "scrambled.parquet",
        valid_bytes[:-3000] + b"\xff" * 2992 + valid_bytes[-8:],
    )
    write_file(third_dir / "narrow.parquet", fused({1: 9.0}).drop_columns("rpm"))
    write_file(
        third_dir / "retyped.parquet",
        fused({1: 9.0}).set_column(1, "qw", pa.array(["one"])),
    )

    for _ in range(1 + arrow_reaches):
        report_df = unit_folder_import(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert to_sorted_tuples(report_df.where("status = 'loaded'")) == [
        (
            1,
            datetime(2025, 3, 7, 2, 30),
            "a b+c.parquet",
            "loaded",
            2,
            0,
            1,
            2.0,
            None,
            1,
        ),
        (1, datetime(2025, 3, 8, 2, 30), "x/y", "loaded", 1, 1, 1, 5.0, None, 1),
    ]
    assert {
        row[3:] for row in to_sorted_tuples(report_df.where("status != 'loaded'"))
    } == {("unreadable", *[None] * 6)}
    assert to_sorted_tuples(
        pq.read_table(tmp_path / "out/unfit_files").select(["file_name", "reason"])
    ) == [
        ("cut.parquet", "it has no readable Parquet footer"),
        ("empty.parquet", "it is empty"),
        ("garbled.parquet", "some of its rows cannot be read"),
        ("narrow.parquet", "rpm is missing"),
        ("retyped.parquet", "qw is string, not float"),
        ("scrambled.parquet", "it has no readable Parquet footer"),
    ]
    assert to_sorted_tuples(pq.read_table(tmp_path / "out/second_averages")) == [
        (1, 0, None, 2, 3.0, None)
    ]


def test_unit_logs_preserve_line_numbers_across_splits_and_files(spark, tmp_path):
    lines = [
        f"made-up line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 301)
    ]
    for run_id, file_name, file_lines in (
        (1, "a.log", lines[:200]),
        (1, "b.log", lines[200:]),
        (2, "a.log", lines[:3]),
    ):
        write_file(
            tmp_path / f"run_id={run_id}" / file_name,
            "".join(f"{line}\n" for line in file_lines).encode(),
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = to_sorted_tuples(read_unit_logs(spark, str(tmp_path)))
    assert actual == [
        (run_id, *line)
        for run_id, size in ((1, 300), (2, 3))
        for line in enumerate(lines[:size], 1)
    ]


def test_log_check_validates_and_stores_logs_idempotently(spark, tmp_path):
    shutdown_lines = [
        "unit: shutdown complete",
        "  Fusion published=12",
        "  Parquet files=1  rows=9",
    ]
    logs = {
        1: [
            "",
            make_metrics_line(0, 1),
            make_metrics_line(2, 101),
            make_metrics_line(2, 101),
            *shutdown_lines,
        ],
        2: [make_metrics_line(0, 5)],
    }
    for run_id, lines in logs.items():
        write_file(
            tmp_path / "in" / f"run_id={run_id}" / "console.log",
            "\n".join(lines).encode(),
        )
    for _ in range(2):
        verdicts_df = unit_log_check(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_sorted_tuples(verdicts_df) == [
        (1, 7, 3, 2, 101.0, 3, True, 3, False),
        (2, 1, 1, 0, 5.0, None, False, None, True),
    ]
    assert pq.read_table(tmp_path / "out/console_lines.parquet").num_rows == 8


def test_file_outside_run_partition_raises_error_with_file_name(spark, tmp_path):
    write_file(tmp_path / "stray.log", b"line\n")
    with pytest.raises(Exception, match="stray.log lies in no folder run_id=ID"):
        read_unit_logs(spark, str(tmp_path))


@pytest.mark.usefixtures("spark")
def test_cli_imports_and_analyses_unit_files(tmp_path, monkeypatch):
    monkeypatch.setattr("drivetrace.session.DEFAULTS", {})
    write_file(
        tmp_path / "files/run_id=4/telemetry_20250309_023000_0000.parquet",
        fused({0: 1.0, 1: 2.0, SECOND: 7.0}),
    )
    write_file(
        tmp_path / "logs/run_id=4/console.log", make_metrics_line(0, 250).encode()
    )
    tables_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "out"
    cli.main(
        [
            "unit_folder_import",
            "--folder",
            str(tmp_path / "files"),
            "--output",
            tables_dir,
        ]
    )
    cli.main(
        ["unit_log_check", "--folder", str(tmp_path / "logs"), "--output", tables_dir]
    )
    for job in ("speed_rpm_per_second", "acceptance_check"):
        cli.main([job, "--data", tables_dir, "--output", str(output_dir)])
    averages = pq.read_table(output_dir / "speed_rpm_per_second")
    assert to_sorted_tuples(averages) == [
        (4, 0, None, 2, 1.5, None),
        (4, SECOND, None, 1, 7.0, None),
    ]
    assert to_sorted_tuples(pq.read_table(output_dir / "run_verdicts")) == [
        (4, 3, 1, 0, 250.0, True)
    ]
