"""A copy of requests for analysts, with keyed pseudonyms in place of client addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_lake import schemas
from traffic_lake.sources.tables import read_table, write_table

BLOCK_BYTES = 64


def keyed_digest(message: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a binary column, in lower-case hexadecimal."""
    if len(key) > BLOCK_BYTES:
        raise ValueError(f"the key must have at most {BLOCK_BYTES} bytes")
    padded = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in padded)) for mask in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymise_requests(requests: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``requests`` to ``path``, by date, with ``client_id`` in place of ``client_ip``; return the copy.

    Equal addresses get equal pseudonyms, in every run with the same key.  Without
    the key, nobody can tell whose a pseudonym is, not even by trying all
    addresses.  A missing address has a pseudonym of its own.  The key is not stored with the copy, but
    Spark's event log records query plans: keep that log as secret as the key, or redact it.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    # A leading byte tells a missing address from an empty one.
    message = F.when(F.col("client_ip").isNull(), F.lit(b"\0")).otherwise(F.concat(F.lit(b"\1"), F.col("client_ip").cast("binary")))
    others = [name for name in schemas.REQUEST_COLUMNS if name != "client_ip"]
    copy = requests.select(keyed_digest(message, key.encode()).alias("client_id"), *others)
    write_table(copy, path, mode="overwrite", partition_by="log_date")
    return read_table(requests.sparkSession, path, copy.schema)
