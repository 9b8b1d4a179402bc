"""Stages of the document pipeline on odd rows: nulls, repeated rows, clashing column names, no rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from airshed.llm.packing import pack_sequences
from corpus_pipeline import drop_lines, drop_near_duplicates, mix

LONG = " ".join(f"w{i}" for i in range(300))
BIG = 2**60 + 1
ROWS = [(1, "one two three four five six", "a", 5), (1, "one two three four five six", "a", 5), (2, None, None, None),
        (3, "", "b", 0), (None, LONG, "a", 9), (BIG, LONG, "b", 9), (7, LONG + " x", None, 9)]
SCHEMA = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators make.
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit(4) for c in ("size", "taken", "n_dropped", "fp")})


def test_near_duplicates_keep_one_of_each_group_and_rows_without_id(spark, docs):
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 2, 2: 1, None: 1, 7: 1}


def test_mix_takes_each_repeated_row_for_itself(spark, docs):
    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        words[row.source] += len(row.text.split())
    # Sources a, b and null hold 312, 300 and 301 words and weigh 3, 1 and 2; a stops at twice its size.
    assert words == pytest.approx({"a": 624, "b": 248.5, None: 497}, abs=1)


def test_line_removal_keeps_every_document(spark, docs):
    kept = drop_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in ROWS)


def test_stages_accept_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, empty, "").count() for stage in (drop_lines, drop_near_duplicates, mix)] == [0, 0, 0]


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    pieces = spark.createDataFrame([(BIG, 0, 5, 1, 5, 4), (None, 0, 6, 2, 6, 5)],
                                   "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss long")
    assert {r.doc_id for r in pack_sequences(pieces, max_tokens=20).collect()} == {BIG, None}
