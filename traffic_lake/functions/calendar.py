"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(day: Column) -> Column:
    """Full English weekday name (``'Monday'`` ... ``'Sunday'``) of a date or timestamp.

    Spark formats dates with a fixed US locale, so the name does not depend on
    the JVM locale; a date has no zone, so it does not depend on the session
    time zone either.  (``dayname`` would give ``'Mon'``.)
    """
    return F.date_format(day, "EEEE")


def minute_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its minute (seconds dropped).

    Built from the wall-clock fields rather than ``date_trunc``, which goes
    through the session time zone and would move times in a daylight-saving gap.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``, without any time zone."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
