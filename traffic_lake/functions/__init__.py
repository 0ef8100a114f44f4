"""Column expressions used by the operators: all built-in, JVM-side Spark functions."""

from traffic_lake.functions.grammar import (
    LINE_PATTERN,
    REQUEST_PATTERN,
    TIME_PATTERN,
    line_fields,
    line_verdict,
    parse_log_time,
    parse_size,
)
from traffic_lake.functions.paths import STATIC_PATTERN, is_static, path_section
from traffic_lake.functions.calendar import weekday_name

__all__ = [
    "LINE_PATTERN",
    "REQUEST_PATTERN",
    "TIME_PATTERN",
    "STATIC_PATTERN",
    "line_fields",
    "line_verdict",
    "parse_log_time",
    "parse_size",
    "is_static",
    "path_section",
    "weekday_name",
]
