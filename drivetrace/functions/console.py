"""Line formats of the units' console logs, and expressions that parse them from a trimmed `message` column."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most 18 digits, so that every match fits in a bigint.
INTEGER = "[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER + r"\.[0-9]"

_PATTERNS = {"bigint": INTEGER, "double": DECIMAL_PATTERN, "string": "[a-z0-9_]+"}
_PLACEHOLDER = re.compile(r"<(\w+):(\w+)>")


class LineFormat(NamedTuple):
    """A template for a full log line, with <name:type> placeholders. Each space matches one or more spaces."""

    template: str

    @property
    def fields(self) -> dict[str, str]:
        """Mapping of placeholder name to SQL type."""
        return dict(_PLACEHOLDER.findall(self.template))

    @property
    def pattern(self) -> str:
        escaped_template = " +".join(
            re.escape(word) for word in self.template.split(" ")
        )
        return (
            r"\A"
            + _PLACEHOLDER.sub(
                lambda match: f"({_PATTERNS[match[2]]})", escaped_template
            )
            + r"\z"
        )

    def matches(self) -> Column:
        """Check whether the message matches this format. A prefix check short-circuits the regex for most lines."""
        message = F.col("message")
        return message.startswith(self.template.split(" ")[0]) & message.rlike(
            self.pattern
        )

    def texts(self) -> Column:
        """Extract the placeholder values of a matching message as a string array, in a single regex pass."""
        group_refs = ",".join(f"${index + 1}" for index in range(len(self.fields)))
        return F.split(F.regexp_replace("message", self.pattern, group_refs), ",")

    def values(self, captures_col: str) -> list[Column]:
        """Cast the elements of an array produced by `texts` to typed, named columns."""
        fields = enumerate(self.fields.items())
        return [
            F.expr(f"CAST({captures_col}[{index}] AS {sql_type}) AS {name}")
            for index, (name, sql_type) in fields
        ]


# Metrics logged by each unit every five seconds.
REPORT_FORMAT = LineFormat(
    "[metrics] uptime=<uptime_s:double>s lidar=<lidar_per_s:bigint>/s imu=<imu_per_s:bigint>/s"
    " can=<can_per_s:bigint>/s fused=<fused_per_s:bigint>/s drops=<drops:bigint>"
    " fusion_lat avg=<latency_avg_us:double>us max=<latency_max_us:double>us"
)
REPORT_PREFIX = "[metrics] uptime"
QUEUE_DEPTH_FORMAT = LineFormat(
    "[metrics] queue[<queue_name:string>] depth=<depth:bigint>"
)

# Logged when an export file is closed.
FILE_CLOSED_MARKER = "parquet_exporter: closed "

# Logged on graceful shutdown.
SHUTDOWN_MARKER = "shutdown complete"
SHUTDOWN_TOTAL_FORMATS = {
    "lidar": LineFormat(
        "LiDAR published=<lidar_published:bigint> dropped=<lidar_dropped:bigint>"
    ),
    "imu": LineFormat(
        "IMU published=<imu_published:bigint> dropped=<imu_dropped:bigint>"
    ),
    "fusion": LineFormat("Fusion published=<fused_published:bigint>"),
    "export": LineFormat("Parquet files=<file_count:bigint> rows=<row_count:bigint>"),
}


def trim_message() -> Column:
    """Trim the leading and trailing spaces, tabs and carriage returns that serial consoles add."""
    return F.btrim("message", F.lit(" \t\r"))


def extract_uptime() -> Column:
    """Extract the uptime from the start of a report line, even if the rest is malformed; null if there is no match."""
    return F.regexp_extract(
        "message", rf"\A{re.escape(REPORT_PREFIX)}=({DECIMAL_PATTERN})s", 1
    ).try_cast("double")


def extract_closed_file_name() -> Column:
    """Extract the file's base name from a file-closed message; null for any other message."""
    return F.expr(
        f"""
        CASE WHEN startswith(message, '{FILE_CLOSED_MARKER}') AND endswith(message, '.parquet')
             THEN substring_index(substring(message, {len(FILE_CLOSED_MARKER) + 1}), '/', -1) END"""
    )
