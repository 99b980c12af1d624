"""Jobs that compute throughput, drop, latency and queue metrics from on-board pipeline traces."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.operators import latency, metrics, queues
from drivetrace.operators.joins import union_all
from drivetrace.session import run_concurrently
from drivetrace.settings import (
    RESIZED_QUEUE_SETTINGS,
    LONG_INTERVAL_REPORT_SETTINGS,
    DEFAULT_QUEUE_SETTINGS,
    DEFAULT_REPORT_SETTINGS,
    DEFAULT_STREAM_SETTINGS,
    QueueSettings,
    ReportSettings,
    StreamSettings,
)
from drivetrace.sources.sinks import write_table
from drivetrace.sources.tables import Location, read_table, stream_table
from drivetrace.sources.workspace import job_dir
from drivetrace.streaming.health import StreamingQueueGaugeJob, StreamingReportJob


def _read_stage_events(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "stage_events")


def _read_queue_depths(spark: SparkSession, data: Location) -> DataFrame:
    return read_table(spark, data, "queue_depths")


def metrics_report(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    reports: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Write each run's five-second health reports: throughput since start, drops, fusion latency and queue depths."""
    report_df = metrics.health_reports(
        _read_stage_events(spark, data),
        _read_queue_depths(spark, data),
        reports.report_interval_s,
    )
    return write_table(report_df, job_dir(spark, output_dir), "health_reports")


def metrics_report_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
    reports: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Incrementally update the five-second health reports as stage events and queue depths arrive."""
    trace = union_all(
        stream_table(spark, data, name, pace)
        for name in ("stage_events", "queue_depths")
    )
    return StreamingReportJob(spark, output_dir, reports.report_interval_s).run(
        trace, pace
    )


def run_summary(
    spark: SparkSession, data: Location, output_dir: str | None = None
) -> DataFrame:
    """Write each run's final summary: items published and dropped, maximum fusion latency, and file and row counts."""
    summaries = metrics.summarise_runs(
        _read_stage_events(spark, data), read_table(spark, data, "fused_exports")
    )
    return write_table(summaries, job_dir(spark, output_dir), "run_summaries")


def stage_drop_counts(spark: SparkSession, data: Location) -> DataFrame:
    """Count published and dropped items per stage, with the first and last drop timestamps."""
    return metrics.count_drops_by_stage(_read_stage_events(spark, data))


def latency_percentiles(spark: SparkSession, data: Location) -> DataFrame:
    """Compute exact fleet-wide latency percentiles per stage."""
    return latency.compute_stage_percentiles(_read_stage_events(spark, data))


def latency_percentiles_approx(spark: SparkSession, data: Location) -> DataFrame:
    """Compute approximate latency percentiles per hardware board and stage, for use in dashboards."""
    return latency.compute_board_percentiles(
        _read_stage_events(spark, data), read_table(spark, data, "runs")
    )


def latency_histogram(spark: SparkSession, data: Location) -> DataFrame:
    """Build each stage's latency histogram with base-2 exponential bins."""
    return latency.compute_stage_histogram(_read_stage_events(spark, data))


def end_to_end_latency_sla(spark: SparkSession, data: Location) -> DataFrame:
    """Check the latency SLA per run: 99% of frames must get from sensor read to the output queue in under 10 ms."""
    return latency.compute_end_to_end_latency(_read_stage_events(spark, data))


def firmware_latency_comparison(spark: SparkSession, data: Location) -> DataFrame:
    """Compare fusion latency between firmware releases on the same hardware to detect regressions."""
    return latency.compare_firmware(
        _read_stage_events(spark, data), read_table(spark, data, "runs")
    )


def latest_queue_depth(spark: SparkSession, data: Location) -> DataFrame:
    """Return the latest and maximum depth per run and queue."""
    return queues.get_latest_depths(_read_queue_depths(spark, data))


def latest_queue_depth_stream(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Incrementally update a table with the latest depth of every queue in the fleet."""
    return StreamingQueueGaugeJob(spark, output_dir).run(
        stream_table(spark, data, "queue_depths", pace), pace
    )


def queue_backpressure_episodes(
    spark: SparkSession, data: Location, sizes: QueueSettings = DEFAULT_QUEUE_SETTINGS
) -> DataFrame:
    """Find the periods in which a queue stayed at least 80% full, and whether it recovered."""
    return queues.backpressure_episodes(
        _read_queue_depths(spark, data), sizes.capacities
    )


def drops_by_queue_fill(
    spark: SparkSession, data: Location, sizes: QueueSettings = DEFAULT_QUEUE_SETTINGS
) -> DataFrame:
    """Aggregate drops and latency by downstream queue utilisation, for capacity planning."""
    return queues.aggregate_drops_by_utilization(
        _read_stage_events(spark, data),
        _read_queue_depths(spark, data),
        sizes.capacities,
    )


def queue_capacity_advice(
    spark: SparkSession, data: Location, sizes: QueueSettings = DEFAULT_QUEUE_SETTINGS
) -> DataFrame:
    """Recommend a capacity per queue and hardware board based on the depths observed across the fleet."""
    return queues.recommend_capacities(
        _read_queue_depths(spark, data),
        read_table(spark, data, "runs"),
        sizes.capacities,
    )


def queue_headroom_report(
    spark: SparkSession,
    data: Location,
    output_dir: str | None = None,
    sizes: QueueSettings = RESIZED_QUEUE_SETTINGS,
    reports: ReportSettings = LONG_INTERVAL_REPORT_SETTINGS,
) -> DataFrame:
    """Report each queue's headroom under the default settings and under a fleet's custom settings.

    The scenarios are named 'default' and 'resized'. Each writes its backpressure episodes and health reports to its
    own subdirectory.
    """
    output_dir = job_dir(spark, output_dir)

    def run_scenario(
        name: str, sizes: QueueSettings, reports: ReportSettings
    ) -> DataFrame:
        metrics_report(spark, data, f"{output_dir}/{name}", reports)
        write_table(
            queue_backpressure_episodes(spark, data, sizes),
            f"{output_dir}/{name}",
            "backpressure_episodes",
        )
        headroom_df = queues.compute_headroom(
            _read_queue_depths(spark, data), sizes.capacities, reports.report_interval_s
        )
        return headroom_df.select(F.lit(name).alias("setting"), "*")

    scenarios = partial(
        run_scenario, "default", DEFAULT_QUEUE_SETTINGS, DEFAULT_REPORT_SETTINGS
    ), partial(run_scenario, "resized", sizes, reports)
    return write_table(
        union_all(run_concurrently(spark, *scenarios)), output_dir, "queue_headroom"
    )
