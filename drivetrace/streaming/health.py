"""Streaming jobs over the units' traces and logs: health reports, queue gauges and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivetrace.functions.clock import MINUTE_NS, floor_div, period_index
from drivetrace.operators import console, metrics, queues
from drivetrace.operators.repeats import deduplicate_rows
from drivetrace.settings import REPORT_INTERVAL_S
from drivetrace.sources.sinks import ensure_setting_matches
from drivetrace.sources.workspace import checkpoint
from drivetrace.streaming.job import (
    VersionedStreamJob,
    get_affected_slices_with_lookback,
)


class StreamingReportJob(VersionedStreamJob):
    """Maintain the periodic health reports from one stream of stage events and queue depths.

    Totals are stored per minute and interval, so a batch reads the trace only for the minutes it affects. The
    exception is an event that precedes all others in its run: it shifts every interval, so the run is recomputed.
    """

    COLUMNS = """run_id bigint, uptime_s bigint, lidar_per_s double, imu_per_s double, can_per_s double,
        fused_per_s double, drops bigint, latency_avg_us double, latency_max_us double,
        depth_lidar bigint, depth_imu bigint, depth_can_raw bigint, depth_obd bigint, depth_fused bigint"""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        interval_s: int = REPORT_INTERVAL_S,
    ) -> None:
        super().__init__(spark, output_dir)
        self.interval_s = interval_s
        self.trace = self.journal("trace", "run_id", "minute")
        self.spans = self.table("spans", "run_id")
        self.totals = self.table("totals", "run_id", "minute")
        self.reports = self.table("reports", "run_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("frame_no").withColumn("minute", period_index(MINUTE_NS))

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        ensure_setting_matches(
            self.spark,
            f"{self.reports.path}.interval",
            f"reports every {self.interval_s} s",
        )
        self.trace.publish(revision, batch_df)
        self.spans.publish(revision, self._widened_spans(revision))
        spans = self.spans.written(revision)
        stale_slices = self._stale_minutes(revision)

        trace = self.trace.read(stale_slices if revision else None, before=revision + 1)
        events = trace.where("stage IS NOT NULL")
        depths = trace.where("queue_name IS NOT NULL")
        totals = metrics.aggregate_by_interval(
            events, depths, spans, self.interval_s, split_by=["minute"]
        )
        self.totals.publish(revision, totals, stale_slices)

        reports = metrics.build_cumulative_reports(
            self.totals.read_touched(revision, ["run_id"]), spans, self.interval_s
        )
        self.reports.publish(revision, reports, spans)

    def result(self) -> DataFrame:
        return self.current(self.reports, self.COLUMNS)

    def _widened_spans(self, revision: int) -> DataFrame:
        """Return each affected run's event time range so far; `moved` is true if this revision changed its start."""
        spans = metrics.get_event_time_ranges(
            self.trace.written(revision).where("stage IS NOT NULL")
        )
        spans = spans.selectExpr("*", "true AS moved")
        if revision:
            previous_spans = self.spans.read(
                self.trace.touched(revision).select("run_id"), before=revision
            )
            spans = spans.unionByName(previous_spans.withColumn("moved", F.lit(False)))
        return spans.groupBy("run_id").agg(
            F.expr("min(start_ns) AS start_ns"),
            F.expr("max(end_ns) AS end_ns"),
            F.expr("min((start_ns, moved)).moved AS moved"),
        )

    def _stale_minutes(self, revision: int) -> DataFrame:
        affected_slices = self.trace.touched(revision)
        if revision == 0:
            return affected_slices
        shifted_runs = self.spans.written(revision).where("moved")
        shifted_slices = (
            self.trace.index(before=revision)
            .join(shifted_runs, "run_id", "left_semi")
            .drop("revision")
        )
        return checkpoint(affected_slices.unionByName(shifted_slices).distinct())


class StreamingQueueGaugeJob(VersionedStreamJob):
    """Maintain the latest and maximum depth of each queue by incrementally merging deduplicated samples."""

    COLUMNS = """run_id bigint, queue_name string, latest_ns bigint, latest_depth bigint, max_depth bigint,
        sample_count bigint"""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.samples = self.journal("samples", "run_id", "minute")
        self.gauges = self.table("gauges", "run_id", "queue_name")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("depth IS NOT NULL").withColumn(
            "minute", period_index(MINUTE_NS)
        )

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        self.samples.publish(
            revision, self.samples.unseen(deduplicate_rows(batch_df), revision)
        )
        gauges = queues.samples_to_gauges(self.samples.written(revision))
        if revision:
            gauges = gauges.unionByName(
                self.gauges.read(
                    gauges.select(*self.gauges.keys).distinct(), before=revision
                )
            )
        self.gauges.publish(revision, queues.merge_gauges(gauges))

    def result(self) -> DataFrame:
        return self.current(self.gauges, self.COLUMNS)


class StreamingAlertJob(VersionedStreamJob):
    """Maintain drop and latency alerts from console lines. A late report corrects the alert that follows it."""

    COLUMNS = (
        "run_id bigint, line_no bigint, alert string, uptime_s double, amount double"
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.reports = self.journal("reports", "run_id", "page")
        self.alerts = self.table("alerts", "run_id", "page")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("message").contains("uptime="))

    def apply(self, batch_df: DataFrame, revision: int) -> None:
        page = floor_div("line_no", console.LOG_ORDER.width)
        self.reports.publish(
            revision, console.parse_reports(batch_df).withColumn("page", page)
        )
        stale, reports = get_affected_slices_with_lookback(self.reports, revision)
        # The first batch, usually a large backlog, is already deduplicated, and all of its pages are new.
        alerts = console.alerts(reports.distinct() if revision else reports).withColumn(
            "page", page
        )
        self.alerts.publish(
            revision,
            alerts.join(stale, stale.columns, "left_semi") if revision else alerts,
            stale,
        )

    def result(self) -> DataFrame:
        return self.current(self.alerts, self.COLUMNS)
