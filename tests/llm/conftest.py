"""Small tables for the text jobs; all texts are made up for the tests."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \n\t ", "One", "the of", "a b c d e f g h i j k l", "x " * 3000, "Été 漢字 \U0001f600 end.", "a b c d e f g h i j k l"]


@pytest.fixture
def odd_docs(spark):
    """Null and empty texts, null and repeated ids, repeated rows, and extra columns with names that jobs use."""
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", 7, "own") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "null id words here", "fr", "s", 7, "own"), rows[5], rows[5], (5, "another text with the same id", "en", "t", 7, "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, id string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
