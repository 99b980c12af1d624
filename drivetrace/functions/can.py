"""Expressions that decode CAN identifiers and OBD-II (SAE J1979) responses from can_id, dlc and data."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The low 29 bits of a received can_id are the identifier; the upper bits are flags.
IDENTIFIER_MASK = 0x1FFFFFFF

# Engine control unit responses use this identifier and start with a header of length, mode and parameter id (PID).
OBD_RESPONSE_ID = 0x7E8
POSITIVE_RESPONSE_MODE = 0x41
HEADER_BYTES = 3


class Signal(NamedTuple):
    """An OBD-II parameter: a big-endian unsigned integer scaled by `multiplier` / `divisor`."""

    name: str
    pid: int
    value_bytes: int
    multiplier: int
    divisor: float


SPEED = Signal("speed_mps", pid=0x0D, value_bytes=1, multiplier=1, divisor=3.6)
RPM = Signal("rpm", pid=0x0C, value_bytes=2, multiplier=1, divisor=4)
THROTTLE = Signal("throttle_pct", pid=0x11, value_bytes=1, multiplier=100, divisor=255)
SIGNALS = (SPEED, RPM, THROTTLE)
SIGNAL_NAMES = tuple(signal.name for signal in SIGNALS)


def mask_can_id(can_id_col: str = "can_id") -> Column:
    """Return the CAN identifier with its flag bits cleared."""
    return F.expr(f"{can_id_col} & {IDENTIFIER_MASK}")


def has_signal_sql(signal: Signal, prefix: str = "", strict_dlc: bool = False) -> str:
    """Build a SQL predicate matching decodable responses for `signal`. Use `prefix` to qualify struct fields.

    The units read value bytes from the padded buffer even past the declared length; `strict_dlc` rejects such frames.
    """
    required_bytes = HEADER_BYTES + signal.value_bytes
    return (
        f"({prefix}can_id & {IDENTIFIER_MASK}) = {OBD_RESPONSE_ID}"
        f" AND {prefix}dlc >= {required_bytes if strict_dlc else HEADER_BYTES}"
        f" AND length({prefix}data) >= {required_bytes}"
        f" AND substring({prefix}data, 2, 2) = X'{POSITIVE_RESPONSE_MODE:02X}{signal.pid:02X}'"
    )


def decode_value_sql(signal: Signal, payload_sql: str = "data") -> str:
    """Build SQL that decodes the physical value from a payload known to contain `signal`."""
    raw_value_sql = f"int(conv(hex(substring({payload_sql}, {HEADER_BYTES + 1}, {signal.value_bytes})), 16, 10))"
    return f"{raw_value_sql} * {signal.multiplier} / {signal.divisor}D"


def has_any_signal(*signals: Signal, strict_dlc: bool = False) -> Column:
    """Check whether the frame contains any of the given signals."""
    return F.expr(
        " OR ".join(
            f"({has_signal_sql(signal, strict_dlc=strict_dlc)})" for signal in signals
        )
    )


def decode_signal(signal: Signal, strict_dlc: bool = False) -> Column:
    """Decode `signal` from the frame, or return null if the frame does not contain it."""
    return F.expr(
        f"CASE WHEN {has_signal_sql(signal, strict_dlc=strict_dlc)} THEN {decode_value_sql(signal)} END"
    )


def decode_last_signal_value(signal: Signal, frames_col: str) -> Column:
    """Decode the last value of `signal` in an array of frames, or return null if there is none."""
    return F.expr(
        decode_value_sql(
            signal,
            f"try_element_at(filter({frames_col}, m -> {has_signal_sql(signal, 'm.')}), -1).data",
        )
    )


def outcome() -> Column:
    """Return the frame's decode status: 'ok' or 'beyond_dlc' if it decodes, otherwise the first failure reason."""
    when_clauses = " ".join(
        f"WHEN X'{signal.pid:02X}' THEN {HEADER_BYTES + signal.value_bytes}"
        for signal in SIGNALS
    )
    required_bytes_sql = f"CASE substring(data, 3, 1) {when_clauses} END"
    return F.expr(f"""
        CASE WHEN can_id IS NULL OR dlc IS NULL OR data IS NULL THEN 'incomplete'
             WHEN (can_id & {IDENTIFIER_MASK}) != {OBD_RESPONSE_ID} THEN 'other_id'
             WHEN least(dlc, length(data)) < {HEADER_BYTES} THEN 'short'
             WHEN substring(data, 2, 1) != X'{POSITIVE_RESPONSE_MODE:02X}' THEN 'not_positive'
             WHEN {required_bytes_sql} IS NULL THEN 'unsupported_pid'
             WHEN length(data) < {required_bytes_sql} THEN 'cut'
             WHEN dlc < {required_bytes_sql} THEN 'beyond_dlc'
             ELSE 'ok' END""")
