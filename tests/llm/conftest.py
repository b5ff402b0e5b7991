"""Small document tables built by the tests, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts or (text, source) pairs; doc_id counts from 0."""
    def make(texts):
        rows = []
        for i, item in enumerate(texts):
            text, source = item if isinstance(item, tuple) else (item, "a.example")
            rows.append((i, text, None, source, None if text is None else len(text)))
        return spark.createDataFrame(rows, DOCUMENTS)
    return make
