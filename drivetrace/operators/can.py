"""CAN traffic: decode OBD-II readings, forward-fill them onto the tick grid, and compute bus statistics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivetrace.functions.can import (
    IDENTIFIER_MASK,
    SIGNAL_NAMES,
    SIGNALS,
    SPEED,
    Signal,
    mask_can_id,
    has_any_signal,
    outcome,
    decode_signal,
)
from drivetrace.functions.clock import MILLISECOND_NS, SECOND_NS, period_index
from drivetrace.operators.joins import broadcast_if_small
from drivetrace.operators.repeats import count_distinct_rows, deduplicate_rows
from drivetrace.operators.timeline import LATEST, TICK_TIMELINE, fill_missing_steps
from drivetrace.settings import ONBOARD_FUSION_SETTINGS, FusionSettings
from drivetrace.sources.schemas import TABLE_SCHEMAS
from drivetrace.sources.workspace import checkpoint

READING_COLUMNS = ("run_id", "seq", "timestamp_ns", *SIGNAL_NAMES)
REJECT_COLUMNS = (*TABLE_SCHEMAS["can_frames"].names, "reason")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LOG2 = 14


def readings(
    frames: DataFrame, signals: Sequence[Signal] = SIGNALS, strict_dlc: bool = False
) -> DataFrame:
    """Decode each stored frame that contains one of the signals, without deduplicating or shuffling."""
    return frames.where(has_any_signal(*signals, strict_dlc=strict_dlc)).select(
        "run_id",
        "seq",
        "timestamp_ns",
        *[decode_signal(signal).alias(signal.name) for signal in signals],
    )


def get_speed_readings(frames: DataFrame) -> DataFrame:
    return readings(frames, [SPEED])


def decode_obd(frames: DataFrame, strict_dlc: bool = False) -> DataFrame:
    """Return deduplicated readings, each with exactly one of speed_mps, rpm and throttle_pct set. Zeros are kept."""
    return deduplicate_rows(readings(frames, strict_dlc=strict_dlc))


def classify_frames(frames: DataFrame, strict_dlc: bool = False) -> DataFrame:
    """Add the three decoded signals to each frame, and a rejection `reason` for frames that contain none."""
    signals = {signal.name: decode_signal(signal, strict_dlc) for signal in SIGNALS}
    reason = F.when(has_any_signal(*SIGNALS, strict_dlc=strict_dlc), None).otherwise(
        outcome()
    )
    return frames.withColumns({**signals, "reason": reason})


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified frames into valid readings and rejected frames."""
    return (
        classified.where("reason IS NULL").select(*READING_COLUMNS),
        classified.where("reason IS NOT NULL").select(*REJECT_COLUMNS),
    )


def count_decode_outcomes(frames: DataFrame) -> DataFrame:
    """Count frames per run and decoding outcome, along with their share of the run's frames."""
    counts = count_distinct_rows(
        frames.withColumn("outcome", outcome()),
        ["run_id", "outcome"],
        {"frame_count": "true"},
    )
    return counts.selectExpr(
        "*", "frame_count / sum(frame_count) OVER (PARTITION BY run_id) AS frame_share"
    )


def mask_identifiers(frames: DataFrame) -> DataFrame:
    """Strip the flag bits from can_id."""
    return frames.withColumn("can_id", mask_can_id())


def filter_whitelisted(
    frames: DataFrame, whitelist: DataFrame | Iterable[int]
) -> DataFrame:
    """Keep stored frames whose identifier is in the whitelist table or list. Flag bits are stripped from both sides."""
    masked = mask_identifiers(frames)
    if isinstance(whitelist, DataFrame):
        whitelisted_ids = broadcast_if_small(
            mask_identifiers(whitelist).select("can_id")
        )
        return masked.join(whitelisted_ids, "can_id", "left_semi").select(
            *frames.columns
        )
    return masked.where(
        F.col("can_id").isin([can_id & IDENTIFIER_MASK for can_id in whitelist])
    )


def compute_message_rates(frames: DataFrame) -> DataFrame:
    """Compute the frame count, share of bus traffic and mean frame interval per run, identifier and second."""
    messages = mask_identifiers(frames.where("can_id IS NOT NULL")).withColumn(
        "second_no", period_index(SECOND_NS)
    )
    keys = ["run_id", "can_id", "second_no"]
    return count_distinct_rows(
        messages,
        keys,
        {"message_count": "true"},
        first_ns=("min", "timestamp_ns"),
        last_ns=("max", "timestamp_ns"),
    ).selectExpr(
        *keys,
        "message_count",
        "message_count / sum(message_count) OVER (PARTITION BY second_no, run_id) AS bus_share",
        f"try_divide((last_ns - first_ns) / {MILLISECOND_NS}, message_count - 1) AS mean_interval_ms",
    )


def summarise_identifiers(frames: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Report stored rows, whitelist status and approximate distinct run and payload counts per observed identifier."""
    # The HLL sketch ignores empty byte strings, so hash the payloads first.
    payload_hash = F.when(F.isnotnull("data"), F.xxhash64("data"))
    id_stats = (
        mask_identifiers(frames.where("can_id IS NOT NULL"))
        .groupBy("can_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("run_id", _SKETCH_LOG2)).alias(
                "approx_runs"
            ),
            F.hll_sketch_estimate(F.hll_sketch_agg(payload_hash, _SKETCH_LOG2)).alias(
                "approx_payloads"
            ),
        )
    )
    whitelisted_ids = (
        mask_identifiers(whitelist).selectExpr("can_id", "true AS listed").distinct()
    )
    return id_stats.join(whitelisted_ids, "can_id", "left").selectExpr(
        "can_id",
        "stored_rows",
        "listed IS TRUE AS whitelisted",
        "approx_runs",
        "approx_payloads",
    )


def aggregate_readings_per_tick(
    decoded: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """For each tick with readings, return their count and each signal's last value accepted by fusion, or null."""
    accept_condition = ">= 0" if settings.keep_zero else "> 0"
    last_accepted = "max_by({0}, (timestamp_ns, seq)) FILTER (WHERE {0} {1}) AS {0}"
    return decoded.groupBy(period_index(settings.tick_ns).alias("tick"), "run_id").agg(
        F.count("*").alias("reading_count"),
        *[
            F.expr(last_accepted.format(name, accept_condition))
            for name in SIGNAL_NAMES
        ],
    )


def forward_fill_signals(
    frames: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Forward-fill each signal over all ticks from a run's first to last reading, using 0 before its first value."""
    ticks = checkpoint(aggregate_readings_per_tick(decode_obd(frames), settings))
    filled = fill_missing_steps(
        ticks, TICK_TIMELINE, dict.fromkeys(SIGNAL_NAMES, LATEST)
    )
    return filled.select("run_id", "tick", "reading_count", *SIGNAL_NAMES).fillna(0)


def compute_standstill_distance(
    frames: DataFrame, settings: FusionSettings = ONBOARD_FUSION_SETTINGS
) -> DataFrame:
    """Compute per-run distance from true and last non-zero speed, and the latter's false distance at standstill."""
    ticks = (
        get_speed_readings(frames)
        .groupBy(period_index(settings.tick_ns).alias("tick"), "run_id")
        .agg(
            F.expr("max_by(speed_mps, (timestamp_ns, seq)) AS true_mps"),
            F.expr(
                "max_by(speed_mps, (timestamp_ns, seq)) FILTER (WHERE speed_mps > 0) AS held_mps"
            ),
        )
    )
    return (
        fill_missing_steps(
            checkpoint(ticks), TICK_TIMELINE, {"true_mps": LATEST, "held_mps": LATEST}
        )
        .fillna(0, "held_mps")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("tick_count"),
            F.expr("count_if(true_mps = 0) AS standing_ticks"),
            F.expr(f"{settings.tick_s}D * sum(true_mps) AS true_distance_m"),
            F.expr(f"{settings.tick_s}D * sum(held_mps) AS held_distance_m"),
            F.expr(
                f"{settings.tick_s}D * sum(IF(true_mps = 0, held_mps, 0)) AS false_distance_m"
            ),
        )
    )
