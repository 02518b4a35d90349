"""Tables for the corpus operators: the stored ones and odd rows made up here."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, repeats, and columns that
    clash with names the operators use themselves."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    line = " ".join(f"p{i}" for i in range(60))
    rows = [
        (1, None, "x", 1),
        (2, "", "x", 2),
        (3, " \n\t ", None, 3),
        (4, "one", "x", 4),
        (5, "one", "x", 5),
        (6, long, "x", 6),
        (7, long + " end", "x", 7),
        (8, f"first\n{line}\nlast", None, None),
        (9, f"{line}\nother", None, None),
        (10, f"{line}\nother", None, None),
        (10, f"{line}\nother", None, None),
        (11, "Éa ß x  y z <|endoftext|> it's 'll", "x", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, id long")
