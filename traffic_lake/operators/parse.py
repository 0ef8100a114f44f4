"""From raw lines to fields, and from fields to typed requests.

All parsing is one projection of built-in expressions per row; no shuffle.
Rejected rows are never silently dropped: every splitting function returns
the accepted rows and the rejects with a reason, so accepted plus rejected
equals the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.grammar import (
    LINE_PATTERN,
    MONTHS,
    REQUEST_PATTERN,
    TIME_PATTERN,
    line_fields,
    line_verdict,
    parse_log_time,
    parse_size,
)
from traffic_lake.schemas import FIELD_COLUMNS

_TYPED_PASS_THROUGH = ["client_ip", "method", "endpoint", "protocol"]


def _kept_together(df: DataFrame) -> DataFrame:
    """The same rows, behind a generator of one row each.

    Spark moves filters below projections and repeats their expressions there, so a filter on
    parsed fields would parse every line again.  It cannot move them below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _extract(lines: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """The keys, the raw line (``__line``), its seven fields as written, its time (``__time``) and ``__reason``.

    The reason is null for lines that can become requests.  Each line is matched once.
    """
    fields = line_fields(F.col(column))
    parts = lines.select(*keys, F.col(column).alias("__line"), *[expr.alias(name) for name, expr in fields.items()])
    timed = parts.withColumn("__time", parse_log_time(F.col("time_text")))
    return timed.withColumn("__reason", line_verdict(F.col("__line"), {name: F.col(name) for name in FIELD_COLUMNS}, F.col("__time")))


def parse_log_lines(lines: DataFrame, column: str = "value", keep_line_as: str | None = None) -> DataFrame:
    """Split each line into the seven string fields, keeping every row.

    The line column is replaced by ``client_ip, time_text, method, endpoint,
    protocol, status_text, size_text``; other columns are kept in front.  A
    line that does not have the grammar's shape, or names an impossible time,
    gets ``''`` in all seven.  Sizes stay as written, also those beyond
    ``bigint``, which are rejected only when fields are typed.  With
    ``keep_line_as`` the raw text is kept under that name, after the fields.
    """
    keys = [c for c in lines.columns if c != column]
    extracted = _extract(lines, column, keys).withColumn("__ok", F.coalesce(F.col("__reason") == "bad_size", F.lit(True)))
    projected = [F.when(F.col("__ok"), F.col(name)).otherwise(F.lit("")).alias(name) for name in FIELD_COLUMNS]
    extra = [F.col("__line").alias(keep_line_as)] if keep_line_as else []
    return extracted.select(*keys, *projected, *extra)


def _typed_from_extracted(local_time: Column) -> list[Column]:
    return [
        *[F.col(c) for c in _TYPED_PASS_THROUGH],
        F.col("status_text").cast("int").alias("status"),
        parse_size(F.col("size_text")).alias("bytes"),
        local_time.alias("local_time"),
        local_time.cast("date").alias("log_date"),
    ]


def classify_lines(lines: DataFrame, column: str = "value", keys: list[str] | None = None) -> DataFrame:
    """Keys, raw line (``__line``), the seven raw fields, ``__time`` and ``__reason`` (null when accepted)."""
    keys = keys if keys is not None else [c for c in lines.columns if c != column]
    return _kept_together(_extract(lines, column, keys))


def lines_to_requests(
    lines: DataFrame, column: str = "value", keys: list[str] | None = None, store: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse and type lines in one pass.

    Returns ``(requests, rejects)``.  ``requests`` has ``keys`` (default: every
    column but the line) followed by the eight request columns; ``rejects`` has
    the keys, ``line`` (the raw text) and ``reason`` (``unparsed``, ``bad_time``
    or ``bad_size``, the first that applies).  Jobs that use both pass a function that
    stores a DataFrame and reads it back, so that lines are read and parsed only once.
    """
    keys = keys if keys is not None else [c for c in lines.columns if c != column]
    tagged = classify_lines(lines, column, keys)
    if store is not None:
        # Only rejected lines are needed again as text.
        tagged = store(tagged.withColumn("__line", F.when(F.col("__reason").isNotNull(), F.col("__line"))))
    requests = tagged.where(F.col("__reason").isNull()).select(*keys, *_typed_from_extracted(F.col("__time")))
    rejects = tagged.where(F.col("__reason").isNotNull()).select(
        *keys, F.col("__line").alias("line"), F.col("__reason").alias("reason")
    )
    return requests, rejects


def quarantine_bad_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines that cannot become requests: ``source_file, line_no, line, reason``."""
    _, rejects = lines_to_requests(lines, column)
    return rejects


def fields_verdict(local_time: Column) -> Column:
    """Why a row of extracted fields, with its parsed time, cannot be typed, or null when it can."""
    status_text, size_text = F.col("status_text"), F.col("size_text")
    return (
        F.when(local_time.isNull(), F.lit("bad_time"))
        .when(status_text.isNull() | ~status_text.rlike(r"^[0-9]{3}\z"), F.lit("bad_status"))
        .when(size_text.isNull() | parse_size(size_text).isNull(), F.lit("bad_size"))
    )


def split_typed_requests(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type extracted string fields.  Returns ``(requests, rejects)``.

    A row is accepted when ``time_text`` is a real ``dd/MMM/yyyy:HH:mm:ss``
    time (optional offset, dropped), ``status_text`` is three digits and
    ``size_text`` is ``''`` or digits fitting ``bigint``.  Rejects keep all
    input columns and add ``reason``.
    """
    timed = fields.withColumn("__time", parse_log_time(F.col("time_text")))
    tagged = _kept_together(timed.withColumn("__reason", fields_verdict(F.col("__time"))))
    requests = tagged.where(F.col("__reason").isNull()).select(*_typed_from_extracted(F.col("__time")))
    rejects = tagged.where(F.col("__reason").isNotNull()).select(
        *fields.columns, F.col("__reason").alias("reason")
    )
    return requests, rejects


def type_requests(fields: DataFrame) -> DataFrame:
    """Typed requests from extracted fields, keeping only valid rows (see ``split_typed_requests``)."""
    requests, _ = split_typed_requests(fields)
    return requests


__all__ = [
    "FIELD_COLUMNS",
    "parse_log_lines",
    "lines_to_requests",
    "quarantine_bad_lines",
    "split_typed_requests",
    "type_requests",
    "fields_verdict",
]


# Reference SQL (DuckDB, over views ``log_lines`` and ``request_fields``).
# It restates the grammar with the engine's own regular expressions and
# date parser, so it checks the Spark expressions independently.

_LINE_RE, _REQUEST_RE, _TIME_RE = LINE_PATTERN, REQUEST_PATTERN, TIME_PATTERN


def _time_sql(t: str) -> str:
    month = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1))
    return (
        f"CASE WHEN regexp_matches({t}, '{_TIME_RE}') "
        f"AND CAST(substr({t}, 13, 2) AS INTEGER) <= 23 AND CAST(substr({t}, 16, 2) AS INTEGER) <= 59 "
        f"AND CAST(substr({t}, 19, 2) AS INTEGER) <= 59 "
        f"THEN try_strptime(printf('%s-%02d-%s %s', substr({t}, 8, 4), CASE substr({t}, 4, 3) {month} END, "
        f"substr({t}, 1, 2), substr({t}, 13, 8)), '%Y-%m-%d %H:%M:%S') END"
    )


PARSED_LINES_SQL = f"""
WITH m AS (
  SELECT source_file, line_no, value,
         regexp_extract(value, '{_LINE_RE}', 1) AS c, regexp_extract(value, '{_LINE_RE}', 2) AS t,
         regexp_extract(value, '{_LINE_RE}', 3) AS req, regexp_extract(value, '{_LINE_RE}', 4) AS st,
         regexp_extract(value, '{_LINE_RE}', 5) AS sz
  FROM log_lines),
f AS (
  SELECT *, regexp_extract(req, '{_REQUEST_RE}', 1) AS method, regexp_extract(req, '{_REQUEST_RE}', 2) AS endpoint,
         regexp_extract(req, '{_REQUEST_RE}', 3) AS protocol, CASE WHEN sz = '-' THEN '' ELSE sz END AS size_text,
         {_time_sql('t')} AS local_time
  FROM m)
SELECT *, CASE WHEN coalesce(st, '') = '' THEN 'unparsed' WHEN local_time IS NULL THEN 'bad_time'
               WHEN size_text <> '' AND try_cast(size_text AS BIGINT) IS NULL THEN 'bad_size' END AS reason
FROM f
"""

PARSE_LOG_LINES_SQL = f"""
SELECT source_file, line_no,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN c ELSE '' END AS client_ip,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN t ELSE '' END AS time_text,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN method ELSE '' END AS method,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN endpoint ELSE '' END AS endpoint,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN protocol ELSE '' END AS protocol,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN st ELSE '' END AS status_text,
  CASE WHEN reason IS NULL OR reason = 'bad_size' THEN size_text ELSE '' END AS size_text
FROM ({PARSED_LINES_SQL})
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT source_file, line_no, value AS line, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

LINE_REQUESTS_SQL = f"""
SELECT source_file, line_no, c AS client_ip, method, endpoint, protocol, CAST(st AS INTEGER) AS status,
       CASE WHEN size_text = '' THEN 0 ELSE CAST(size_text AS BIGINT) END AS bytes,
       local_time, CAST(local_time AS DATE) AS log_date
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

TYPE_REQUESTS_SQL = f"""
WITH f AS (SELECT *, {_time_sql('time_text')} AS local_time FROM request_fields)
SELECT client_ip, method, endpoint, protocol, CAST(status_text AS INTEGER) AS status,
       CASE WHEN size_text = '' THEN 0 ELSE CAST(size_text AS BIGINT) END AS bytes,
       local_time, CAST(local_time AS DATE) AS log_date
FROM f
WHERE local_time IS NOT NULL AND regexp_matches(status_text, '^[0-9]{{3}}\\z')
  AND (size_text = '' OR (regexp_matches(size_text, '^[0-9]+\\z') AND try_cast(size_text AS BIGINT) IS NOT NULL))
"""

LATE_LINES_SQL = f"""
WITH r AS ({LINE_REQUESTS_SQL}),
d AS (SELECT *, try_strptime(regexp_extract(source_file, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d')::DATE AS file_date FROM r)
SELECT source_file, line_no, local_time, file_date, CAST(file_date - log_date AS INTEGER) AS days_late
FROM d WHERE log_date < file_date
"""

LINES_PER_FILE_AUDIT_SQL = f"""
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(local_time) FILTER (WHERE reason IS NULL) AS first_time,
       max(local_time) FILTER (WHERE reason IS NULL) AS last_time
FROM ({PARSED_LINES_SQL}) GROUP BY source_file
"""
