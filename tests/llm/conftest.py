"""Small tables that the tests build by hand."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A maker of document tables from ``(doc_id, text)`` pairs, with extra columns."""

    def make(rows):
        full = [(i, text, "en", "here", 0, "x", "y") for i, text in rows]
        schema = (
            "doc_id long, text string, lang string, source string, n_chars long, kept string, blob string"
        )
        return spark.createDataFrame(full, schema).repartition(3)

    return make
