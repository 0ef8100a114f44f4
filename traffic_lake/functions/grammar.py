"""The access-log line grammar as Spark column expressions.

A line is accepted when it reads::

    client SP any-text "[" time "]" SP '"' request '"' SP status SP size [SP any-text]

* ``client`` is the leading run of non-blank characters;
* ``time`` is ``dd/MMM/yyyy:HH:mm:ss`` with an optional `` +hhmm``/`` -hhmm`` offset,
  which is kept in the text but never applied; it must name a real calendar time;
* ``request`` is ``method [endpoint] [protocol]``: the first token is the method,
  a last token ``HTTP/<digits and dots>`` is the protocol, and everything between
  (blanks included, possibly empty) is the endpoint;
* ``status`` is three digits and ``size`` is digits or ``-`` (no body);
* the optional tail is the referrer and user agent of the Combined format.

Everything here is a built-in expression (``regexp_extract``, ``rlike``,
``try_make_timestamp_ntz``), so parsing stays inside whole-stage code
generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole line: groups are client, time text, request, status, size.  The
# client class spells out the blanks so every regex engine reads it alike.  The
# request is matched lazily so it ends at the first closing quote that is
# followed by a status and a size.  ``\z`` (not ``$``) so that a stray line
# terminator at the end is never accepted.
LINE_PATTERN = (
    r"(?s)^([^ \t\n\x0B\f\r]+) .*?\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}(?: [+-]\d{4})?)\] "
    r'"(.*?)" (\d{3}) (\d+|-)(?: .*)?\z'
)

# Inside the quotes: method, endpoint, protocol.  The endpoint group is
# optional and lazy, so a final ``HTTP/x.y`` token is taken as the protocol.
REQUEST_PATTERN = r"(?s)^([^ ]*)(?: (.*?))??(?: (HTTP/[0-9.]+))?\z"

# A time text: day, month abbreviation, year, hour, minute, second, optional offset.
TIME_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2})(?: [+-]\d{4})?\z"

# English month abbreviations, as written in log times, and their numbers.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _month_number(abbreviation: Column) -> Column:
    """1-12 for an exact-case English abbreviation, else null."""
    pairs = [x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(i))]
    return F.element_at(F.create_map(*pairs), abbreviation)


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def parse_log_time(time_text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a log time text, or null when it is not valid.

    The offset is dropped, never applied, so the result does not depend on
    the session time zone.  Hours above 23, minutes or seconds above 59,
    unknown month names and impossible dates (``31/Feb``) give null.  The
    shape is checked once by pattern; the fields then sit at fixed positions.
    """
    shaped = time_text.rlike(TIME_PATTERN)
    month = _month_number(F.substring(time_text, 4, 3))
    hour, minute, second = _digits(time_text, 13, 2), _digits(time_text, 16, 2), _digits(time_text, 19, 2)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    stamp = F.try_make_timestamp_ntz(_digits(time_text, 8, 4), month, _digits(time_text, 1, 2), hour, minute, second)
    return F.when(shaped & month.isNotNull() & in_range, stamp)


def parse_size(size_text: Column) -> Column:
    """Body size as ``bigint``: ``''`` (a ``-`` in the log) is 0; null when not a bigint."""
    digits = size_text.rlike(r"^[0-9]+\z")
    return F.when(size_text == "", F.lit(0).cast("bigint")).when(digits, size_text.try_cast("bigint"))


def line_fields(value: Column) -> dict[str, Column]:
    """The seven raw fields of a line, as written; ``''`` where the line does not match.

    All parts come from one match of the line and one of its request: each is
    rewritten with its parts in front, apart from the one that may hold anything, and then
    split.  Time, status, size and client hold no line feed, method and protocol no
    blank.  In one projection Spark evaluates the shared expressions once.
    """
    parts = F.split(F.regexp_replace(value, LINE_PATTERN + r"|^.*\z", "$2\n$4\n$5\n$1\n$3"), "\n", 5)
    request = F.split(F.regexp_replace(parts[4], REQUEST_PATTERN, "$1 $3 $2"), " ", 3)
    return {
        "client_ip": parts[3],
        "time_text": parts[0],
        "method": request[0],
        "endpoint": request[2],
        "protocol": request[1],
        "status_text": parts[1],
        "size_text": F.when(parts[2] == "-", F.lit("")).otherwise(parts[2]),
    }


def line_verdict(value: Column, fields: dict[str, Column] | None = None, local_time: Column | None = None) -> Column:
    """Why a line cannot become a request, or null when it is accepted.

    ``'unparsed'`` when it does not have the grammar's shape, else
    ``'bad_time'`` when the time is not a real calendar time, else
    ``'bad_size'`` when the size does not fit a ``bigint``.  ``fields`` may be
    the columns of already extracted fields, which saves matching the line again:
    the status group is never empty on a match, so an empty status means no match.
    ``local_time`` may be the column of the already parsed time.
    """
    fields = fields or line_fields(value)
    local_time = parse_log_time(fields["time_text"]) if local_time is None else local_time
    status = fields["status_text"]
    return (
        F.when(status.isNull() | (status == ""), F.lit("unparsed"))
        .when(local_time.isNull(), F.lit("bad_time"))
        .when(parse_size(fields["size_text"]).isNull(), F.lit("bad_size"))
    )
