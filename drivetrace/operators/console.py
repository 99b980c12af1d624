"""Parse the units' console logs into typed tables and run checks on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.console import (
    QUEUE_DEPTH_FORMAT,
    REPORT_FORMAT,
    REPORT_PREFIX,
    SHUTDOWN_MARKER,
    SHUTDOWN_TOTAL_FORMATS,
    LineFormat,
    extract_closed_file_name,
    extract_uptime,
    trim_message,
)
from drivetrace.operators.asof import asof_forward_fill
from drivetrace.operators.joins import union_all
from drivetrace.operators.percentiles import compute_distribution
from drivetrace.operators.timeline import Timeline, with_previous
from drivetrace.operators.uploads import count_exports_per_run
from drivetrace.settings import LATENCY_LIMIT_MS
from drivetrace.sources.workspace import checkpoint

LOG_ORDER = Timeline(("line_no",), 10_000)


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse the eight numeric fields of each well-formed five-second report line."""
    return _parse_lines(lines, REPORT_FORMAT)


def damaged_reports(lines: DataFrame) -> DataFrame:
    """Return trimmed lines that start with the report prefix but are truncated, concatenated or corrupted."""
    return (
        _trim_messages(lines)
        .where(F.col("message").startswith(REPORT_PREFIX) & ~REPORT_FORMAT.matches())
        .distinct()
    )


def parse_queue_depths(lines: DataFrame) -> DataFrame:
    """Parse queue depth lines, adding the line number and uptime of the preceding report, even if it is malformed."""
    headers = (
        _trim_messages(lines)
        .where(F.col("message").startswith(f"{REPORT_PREFIX}="))
        .select("run_id", "line_no", extract_uptime().alias("uptime_s"))
        .distinct()
        .selectExpr(
            "run_id", "line_no", "struct(line_no AS header_line_no, uptime_s) AS header"
        )
    )
    depths = checkpoint(_parse_lines(lines, QUEUE_DEPTH_FORMAT))
    return asof_forward_fill(depths, headers, ["header"], LOG_ORDER).select(
        *depths.columns, "header.*"
    )


def parse_shutdown_totals(lines: DataFrame) -> DataFrame:
    """Return each run's clean-shutdown flag and the last logged value of each total."""
    last_matches = [
        F.max(
            F.when(
                line_format.matches(),
                F.struct("line_no", line_format.texts().alias("texts")),
            )
        ).alias(name)
        for name, line_format in SHUTDOWN_TOTAL_FORMATS.items()
    ]
    totals = [
        value
        for name, line_format in SHUTDOWN_TOTAL_FORMATS.items()
        for value in line_format.values(f"{name}.texts")
    ]
    return (
        _trim_messages(lines)
        .groupBy("run_id")
        .agg(
            F.expr(
                f"bool_or(endswith(message, '{SHUTDOWN_MARKER}')) IS TRUE AS clean_shutdown"
            ),
            *last_matches,
        )
        .select("run_id", "clean_shutdown", *totals)
    )


def alerts(reports: DataFrame, limit_ms: float = LATENCY_LIMIT_MS) -> DataFrame:
    """Emit a 'drops' alert when a run's drop counter rises and a 'latency' alert when mean latency reaches the limit."""
    new_drops = "drops - coalesce(previous.drops, 0)"
    is_slow = f"latency_avg_us >= {limit_ms * 1000}"
    stack_args = f"'drops', IF({new_drops} > 0, double({new_drops}), NULL), 'latency', IF({is_slow}, latency_avg_us, NULL)"
    return (
        with_previous(
            reports, LOG_ORDER, ["drops"], keep=f"{new_drops} > 0 OR {is_slow}"
        )
        .selectExpr("*", f"stack(2, {stack_args}) AS (alert, amount)")
        .where("amount IS NOT NULL")
        .select("run_id", "line_no", "alert", "uptime_s", "amount")
    )


def evaluate_acceptance(
    lines: DataFrame, exports: DataFrame, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Check that each run in either table exported rows, had no drops and kept p99 report latency below the limit."""
    return (
        lines.select("run_id")
        .distinct()
        .join(_summarise_reports(lines), "run_id", "left")
        .join(count_exports_per_run(exports), "run_id", "full")
        .selectExpr(
            "run_id",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(value_count, 0) AS report_count",
            "max_drops",
            "p99_latency_us",
            f"(row_count > 0 AND max_drops = 0 AND p99_latency_us < {limit_ms * 1000}) IS TRUE AS passed",
        )
    )


def log_verdicts(lines: DataFrame, limit_ms: float = LATENCY_LIMIT_MS) -> DataFrame:
    """Report each run's first drop, fusion latency and rows lost at shutdown, using only its deduplicated log lines."""
    return (
        lines.groupBy("run_id")
        .agg(F.count("*").alias("line_count"))
        .join(parse_shutdown_totals(lines), "run_id")
        .join(_summarise_reports(lines), "run_id", "left")
        .selectExpr(
            "run_id",
            "line_count",
            "coalesce(value_count, 0) AS report_count",
            "max_drops",
            "p99_latency_us",
            "first_drop_line",
            "clean_shutdown",
            "fused_published - row_count AS unexported_rows",
            f"(max_drops = 0 AND p99_latency_us < {limit_ms * 1000}) IS TRUE AS passed",
        )
    )


def reconcile_files(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Reconcile logged files with uploaded files, marking each 'ok', 'unlogged', 'missing' or 'run_not_uploaded'."""
    file_keys = ["run_id", "file_name"]
    logged = _trim_messages(lines).select(
        "run_id", "line_no", extract_closed_file_name().alias("file_name")
    )
    uploaded = exports.groupBy(*file_keys).agg(
        F.count_distinct("timestamp_ns").alias("rows")
    )
    return (
        union_all([logged.where("file_name IS NOT NULL"), uploaded])
        .groupBy(*file_keys)
        .agg(
            F.expr("min(line_no) AS closed_line_no"),
            F.expr("coalesce(max(rows), 0) AS row_count"),
        )
        .join(
            exports.selectExpr("run_id", "true AS run_uploaded").distinct(),
            "run_id",
            "left",
        )
        .selectExpr(
            *file_keys,
            "closed_line_no",
            "row_count",
            """CASE WHEN closed_line_no IS NULL THEN 'unlogged'
                    WHEN row_count > 0 THEN 'ok'
                    WHEN run_uploaded THEN 'missing'
                    ELSE 'run_not_uploaded' END AS status""",
        )
    )


def _summarise_reports(lines: DataFrame) -> DataFrame:
    """Compute `value_count`, `p99_latency_us`, `max_drops` and `first_drop_line` for each run with reports."""
    reports = checkpoint(
        parse_reports(lines).select("run_id", "line_no", "drops", "latency_avg_us")
    )
    drops = reports.groupBy("run_id").agg(
        F.expr("max(drops) AS max_drops"),
        F.expr("min(line_no) FILTER (WHERE drops > 0) AS first_drop_line"),
    )
    return compute_distribution(
        reports, ["run_id"], "latency_avg_us", {"p99_latency_us": 0.99}
    ).join(drops, "run_id")


def _trim_messages(lines: DataFrame) -> DataFrame:
    return lines.withColumn("message", trim_message())


def _parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    matching = (
        _trim_messages(lines)
        .where(line_format.matches())
        .withColumn("texts", line_format.texts())
    )
    return matching.select("run_id", "line_no", *line_format.values("texts")).distinct()
