"""Documents with the odd cases that every text operator must take."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers find the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

# Made-up text for the tests.
LONG = " ".join(f"word{i % 977} runs{i % 89}" for i in range(15_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    shared = "The same quite ordinary line stands here"
    rows = [
        (1, f"first text\n{shared}\nend", "en", 7),
        (2, f"second text\n  {shared.upper()} \nother end", "en", 7),
        (3, None, "en", 7),
        (4, "", None, 7),
        (5, LONG, "en", None),
        (6, LONG + " tail", "en", 7),
        (6, LONG + " tail", "en", 7),
        (None, f"no id\n{shared}", "en", 7),
        (7, "12345 !!! \t\n ...", "en", 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id int").selectExpr(
        "*", "1 AS n_dropped", "2 AS _id", "3 AS id", "4 AS first", "5 AS n_words", "6 AS similarity"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
