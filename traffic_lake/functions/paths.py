"""Expressions over request targets (endpoints)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A static file: the path ends in a dot and 2 to 5 ASCII letters, digits or '_'.
# So .html, .php, .PNG and /v1.10 are static; '/a.css/' and '/help.html#top' are not.
STATIC_PATTERN = r"[.][A-Za-z0-9_]{2,5}\z"


def request_path(endpoint: Column) -> Column:
    """The endpoint's text before its first ``?`` (the query string is ignored)."""
    return F.substring_index(endpoint, "?", 1)


def is_static(endpoint: Column) -> Column:
    """True for a static file, false otherwise; null endpoints give false."""
    return F.coalesce(request_path(endpoint).rlike(STATIC_PATTERN), F.lit(False))


def path_section(endpoint: Column) -> Column:
    """Top-level section of the path: ``'/api'`` for ``'/api/v1/items?id=3'``.

    ``'/'`` stays ``'/'``; a path that does not start with ``/`` gives ``''``;
    a null endpoint gives null.
    """
    path = request_path(endpoint)
    first = F.substring_index(F.substring(path, 2, 1 << 30), "/", 1)
    return F.when(path.startswith("/"), F.concat(F.lit("/"), first)).when(path.isNotNull(), F.lit(""))
