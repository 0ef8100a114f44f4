"""Declared schemas of the stored tables and a helper that conforms to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per line of a text log file.
LINES = _schema(("source_file", StringType()), ("line_no", LongType()), ("value", StringType()))

# The seven strings extracted from a line; '' where a field did not match.
FIELD_COLUMNS = ["client_ip", "time_text", "method", "endpoint", "protocol", "status_text", "size_text"]
FIELDS = _schema(*[(name, StringType()) for name in FIELD_COLUMNS])

# The stored fields table keeps the line's identity and its raw text.
STORED_FIELDS = _schema(
    ("source_file", StringType()),
    ("line_no", LongType()),
    *[(name, StringType()) for name in FIELD_COLUMNS],
    ("line", StringType()),
)

# One typed request.  Times are server wall-clock times without a zone.
REQUESTS = _schema(
    ("client_ip", StringType()),
    ("method", StringType()),
    ("endpoint", StringType()),
    ("protocol", StringType()),
    ("status", IntegerType()),
    ("bytes", LongType()),
    ("local_time", TimestampNTZType()),
    ("log_date", DateType()),
)
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

# Requests that keep the identity of the line they came from.
LINE_REQUESTS = _schema(("source_file", StringType()), ("line_no", LongType()), *[(f.name, f.dataType) for f in REQUESTS.fields])

# One row per day with traffic.
DAILY = _schema(
    ("log_date", DateType()),
    ("top_client", StringType()),
    ("top_client_hits", LongType()),
    ("top_endpoint", StringType()),
    ("unique_clients", LongType()),
    ("total_bytes", LongType()),
    ("max_bytes", LongType()),
    ("min_bytes", LongType()),
    ("avg_bytes", LongType()),
    ("client_errors", LongType()),
    ("hits", LongType()),
)
DAILY_COLUMNS = [f.name for f in DAILY.fields]

# Lines or rows that could not become requests.
REJECTS = _schema(
    ("source_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)

# A binary-file listing of zip archives (as ``binaryFile`` gives it).
ARCHIVES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

# Rows of the traffic report.
REPORT = _schema(
    ("section", StringType()),
    ("position", IntegerType()),
    ("label", StringType()),
    ("value", DoubleType()),
)

BOOLEAN = BooleanType()


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast ``df``'s columns to ``schema``.

    Extra columns are dropped; values are cast (so an ``int`` column can be
    widened to ``bigint``).  A declared column that ``df`` lacks is an error,
    never a column of nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared column(s): {', '.join(missing)}; input has {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
