"""Rows with nulls, repeats and clashing column names. All texts are made up for the tests."""

import os
import sys
from pathlib import Path

import pytest

# Python workers import the package too, wherever the tests are started from.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def odd_documents(spark):
    """Every kind of odd row, with extra columns named like the operators' own."""
    passage = "The quick brown fox jumps over the lazy dog near the old river bank. " * 3
    rows = [
        (1, passage, "en", "a", 5), (1, passage, "en", "a", 5), (2, passage, None, "b", 5), (None, passage, "en", None, None),
        (3, None, "en", "a", None), (None, None, None, None, None), (4, "", "de", "a", 0), (5, " \n\t ", "de", "b", 4),
        (6, "one", "en", "b", 3), (6, "other text under the same id", "en", "b", 3), (7, "a b c\x00d é ü 漢字 😀. " * 20, "en", "a", 9),
        (8, "word " * 30_000, "en", "a", 150_000),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    names = ("size", "key", "row", "doc", "print", "score", "units", "spans", "found", "taken", "copy", "words", "root")
    return documents.selectExpr("*", *[f"'kept' AS `{name}`" for name in names])


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
