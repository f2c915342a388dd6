"""Small made-up documents with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, repeated rows, nulls, blanks, and columns with clashing names."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 7)))
    passage = [word() for _ in range(70)]
    rows = [(k, " ".join(word() for _ in range(rng.randint(1, 160))), "en", f"s{k % 3}", 0) for k in range(40)]
    rows += [(100 + k, " ".join([word() for _ in range(20 + k)] + passage[: 48 + k] + [word()]), "en", "s0", 0) for k in range(8)]
    rows += [(200, rows[3][1], "en", "s1", 0), rows[5], rows[5], (5, "another text of the same id", None, None, None)]
    rows += [(300, None, "en", "s0", 0), (301, "", "en", None, 0), (302, " \n\t ", "en", "s9", 0), (None, rows[7][1], "en", "s1", 0)]
    rows += [(400, "a " * 3000, "en", "s1", 0), (401, "a " * 500, "en", "s1", 0), (402, "Ünï #code|漢字\n\nx\nx", "de", "s2", 0)]
    clashing = ", node long, cell long, place long, score double, row string"
    return spark.createDataFrame([(*r, 1, 2, 3, 4.0, "5") for r in rows], DOCUMENTS + clashing)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
