"""Frames of documents built by the tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table of {doc_id: text}, with an extra column whose name clashes with a result's."""

    def make(texts: dict[int, str | None], **same: object):
        rows = [(i, text, same.get("lang", "en"), "s" if i % 3 else None, 0) for i, text in texts.items()]
        return spark.createDataFrame(rows, DOCUMENT).selectExpr("*", "'x' as n_lines", "1 as kept", "2 as rank").repartition(3)

    return make
