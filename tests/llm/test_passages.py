"""Removal of repeated passages against brute force on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from airshed.llm.passages import remove_repeated_passages

LENGTH = 4


def expected(texts: dict) -> dict:
    """Words left when every run of LENGTH words seen before, in order of id, is cut."""
    seen, out = set(), {}
    for doc_id in sorted(texts, key=lambda i: (i is None, i)):
        words = (texts[doc_id] or "").split()
        gone = set()
        for i in range(len(words) - LENGTH + 1):
            window = tuple(words[i:i + LENGTH])
            if window in seen:
                gone |= set(range(i, i + LENGTH))
            seen.add(window)
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


@pytest.mark.parametrize("together", [1, 1 << 21])
def test_passages_match_brute_force(spark, together):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(list("abcdefg"), 40)) for _ in range(12)]
    texts = dict(enumerate([None, "", " \n\t", "a b c", *base, base[0], base[0], base[1] + "\n" + base[2],
                            "x " * 50, "x " * 3000, "é ü " * 5, " ".join(base * 20)]))
    texts[None] = base[3] + " end"
    rows = spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()],
                                 "doc_id long, text string, spans string, n long").repartition(3)
    got = {r.doc_id: (r.kept, r.n_words, sum(s.end - s.start for s in r.spans))
           for r in remove_repeated_passages(rows, LENGTH, together).collect()}
    assert got == expected(texts)


def test_rows_that_share_an_id_leave_each_other_alone(spark):
    texts = ["a b c d e f g", "a b c d e f g", "q a b c d e z", "b c d e f g h i"]
    rows = spark.createDataFrame([(1, "a b c d"), *[(2, t) for t in texts]], "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.kept) for r in remove_repeated_passages(rows, LENGTH).collect())
    assert got == [(1, "a b c d"), (2, "b c d e f g h i"), (2, "e f g"), (2, "e f g"), (2, "q e z")]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(empty).collect() == []
