"""Training-data operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from airshed.llm import repeats
from airshed.llm.components import connected_components
from airshed.llm.lattice import embedding_groups
from airshed.llm.licenses import file_licenses
from airshed.llm.mixing import mix_sources
from airshed.llm.packing import pack_sequences, place
from airshed.llm.quality import quality_rules
from airshed.llm.repeats import LENGTH, remove_repeats
from airshed.llm.simhash import close_fingerprints, simhash_groups
from airshed.llm.templates import drop_recurring_lines
from airshed.llm.token_counts import PrefixTrie
from airshed.llm.toxicity import fit_toxicity, passage_ratio, toxicity_score


def _words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    base = [_words(rng, 80) for _ in range(8)]
    return [None, "", " \n ", "one", *base, base[0], base[1][:250] + " " + base[2][100:400], base[3] + base[3], "ab" * 300]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, count long")


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (3, 5), (9, 8), (7, 7), (8, 1)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {5: 3, 4: 3, 9: 1, 8: 1}
    assert connected_components(links.limit(0)).count() == 0


def test_repeats_match_brute_force(documents, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents).collect()}
    for i, d in enumerate(data):
        gone = {j for s in range(len(d) - LENGTH + 1) if seen[d[s:s + LENGTH]] > 1 for j in range(s, s + LENGTH)}
        assert got[i] == bytes(b for j, b in enumerate(d) if j not in gone)


def test_runs_are_read_in_bounded_pieces():
    frame = pd.DataFrame({"run": range(9), "data": [b"x" * (repeats.PIECE // 2)] * 9})
    pieces = list(repeats._pieces(iter([frame, frame[:0]])))
    assert [r for p in pieces for r in p["run"]] == list(range(9))
    assert max(p["data"].map(len).sum() for p in pieces) <= 2 * repeats.PIECE


def test_fingerprints_and_groups(documents, texts):
    got = {r.doc_id: r for r in simhash_groups(documents).collect()}
    assert len(got) == len(texts)
    assert got[3].fingerprint == format(xxhash.xxh64_intdigest(b"one", 42), "016x")
    assert [got[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and got[0].fingerprint == "0" * 16
    assert got[12].component_id == 4


def test_close_fingerprints_misses_no_pair(spark):
    rng = np.random.default_rng(1)
    heads = rng.integers(-2**63, 2**63 - 1, 40)
    near = [int(h) ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for h in heads for k in (1, 4, 5)]
    every = sorted({int(x) for x in heads} | set(near))
    want = {(a, b) for a in every for b in every if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    pairs = close_fingerprints(spark.createDataFrame([(x,) for x in every], "fp long"), 4)
    assert {(r.a, r.b) for r in pairs.collect()} == want


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    heads = rng.normal(size=(12, 32))
    rows = [h + rng.normal(size=32) * 0.12 for h in heads for _ in range(6)] + [heads[0]] * 3
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, data[0][1], None)]
    unit = np.array([v for _, v, _ in data])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    got = {r.vec_id: r for r in embedding_groups(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()}
    found, want = sum(got[i].n_links for i in range(len(unit))), int(linked.sum()) - len(unit)
    assert 0.95 * want <= found <= want
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_links_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(6)
    a, b = np.linalg.qr(rng.normal(size=(400, 64, 2)))[0].transpose(2, 0, 1)
    cosine = rng.uniform(0.931, 0.96, (400, 1))
    pairs = np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * b])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(pairs)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("n_links > 0").count() >= 0.98 * len(rows)


def test_mix_meets_targets(documents):
    rows = mix_sources(documents).collect()
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sum({r.target for r in rows}) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(tuple, mix_sources(documents).collect())) == sorted(map(tuple, rows))


def test_bins_keep_every_limit(spark):
    rng = np.random.default_rng(4)
    sizes = np.column_stack([rng.integers(1, 100, 500), np.ones(500, int), rng.integers(0, 60, 500)])
    bins = place(sizes, np.array([100, 5, 80]))
    filled = np.stack([np.bincount(bins, sizes[:, k]) for k in range(3)], axis=1)
    assert (filled <= [100, 5, 80]).all() and (bins >= 0).all()
    pieces = spark.createDataFrame([(i, 0, int(n), 0, int(n), int(n)) for i, n in enumerate(sizes[:, 0])],
                                   "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss long")
    packed = pack_sequences(pieces, max_tokens=100, max_loss=100).toPandas()
    assert len(packed) == 500 and packed.groupby("sequence_id")["length"].sum().max() <= 100


def test_trie_finds_the_best_segmentation():
    scores = {"a": -2.0, "ab": -2.5, "b": -2.0, "bc": -1.0, "abc": -3.5, "c": -3.0}
    trie = PrefixTrie(scores)
    assert [trie.count(w) for w in ("abc", "ab", "abcab", "", "é")] == [2, 1, 3, 0, 2]


def test_recurring_lines_keep_their_first_copy(spark):
    line = "Visit page {} of our shop for all the news about garden tools today"
    rows = [(i, f"own {_words(np.random.default_rng(i), 6)}\n{line.format(i)}", 1) for i in range(5)] + [(9, None, 1)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, place int")).collect()}
    assert [got[i].n_dropped for i in (0, 1, 2, 3, 4, 9)] == [0, 1, 1, 1, 1, 0]
    assert got[0].text == rows[0][1] and got[1].text == rows[1][1].split("\n")[0] and got[9].text is None


def test_lines_made_mostly_of_numbers_recur_only_when_equal(spark):
    rows = [(i, f"{i} {i + 30} 56\nTotal: {i * 17}\n7 8 9") for i in range(5)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text if i == 0 else text.removesuffix("\n7 8 9") for i, text in rows}


def test_variants_of_a_line_in_one_document_stay(spark):
    line = "The capital city of the country of {} is the old town of {}"
    text = "\n".join(line.format(*x) for x in (("France", "Paris"), ("Spain", "Madrid"), ("Italy", "Rome")))
    alone = spark.createDataFrame([(1, text), (1, text), (2, "other")], "doc_id long, text string")
    assert [r.n_dropped for r in drop_recurring_lines(alone).collect()] == [0, 0, 0]
    rows = [(1, text), (2, line.format("Peru", "Lima")), (3, line.format("Cuba", "Havana"))]
    shared = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_dropped for r in shared.collect()} == {1: 2, 2: 1, 3: 1}


def test_long_lines_recur_from_two_documents_on(spark):
    rng = np.random.default_rng(8)
    long, short = _words(rng, 51), _words(rng, 50)
    rows = [(i, f"{long}\n{short}") for i in range(2)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: short}


def test_toxicity_separates_held_out_texts(spark):
    # The insults are made up for the test.
    rng = np.random.default_rng(5)
    rows = [(i, _words(rng, 40) + (" you zorgling fool " if i % 4 == 0 else " "), int(i % 4 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.where("doc_id < 80"))
    scored = table.where("doc_id >= 80").select("toxic", toxicity_score(table, model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.toxic) for r in scored)


def test_toxicity_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, None, 1), (1, "", 0), (1, "", None), (2, "a " * 50_000, 0)], "doc_id long, text string, toxic int")
    for labelled in (rows, rows.limit(0)):
        scores = [r.p for r in rows.select(toxicity_score(rows, fit_toxicity(labelled)).alias("p")).collect()]
        assert len(scores) == 4 and all(0 <= p <= 1 for p in scores)


def test_the_most_toxic_passage_counts():
    assert passage_ratio(np.array([0.0, 3.0, 0.0, 3.0, 3.0])) == 2.0
    assert (passage_ratio(np.array([1.0, 2.0])), passage_ratio(np.array([]))) == (1.5, 0.0)


def test_quality_counts(spark):
    text = "a b c d e f a b c d e g\nsame\nsame\n#*"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules(rows, rows).collect()}
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (15, 2, 1, 10)
    assert got[2].base_failed and got[3].base_failed and got[2].n_words == 0


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x.txt", "words"), ("a/y.txt", None), ("a/z.txt", "Licensed under CC BY-NC 4.0.")], "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in file_licenses(files).collect()}
    assert got["a/b/c/x.txt"] == ("Apache-2.0", "a/b") and got["a/y.txt"] == ("MIT", "") and got["a/z.txt"][0] == "CC-BY-NC-4.0"


def test_ordinary_words_do_not_hide_a_notice(spark):
    rows = [(f"{i}.txt", "project notes" + "\nReleased under the MIT License" * (i % 2)) for i in range(300)]
    files = spark.createDataFrame([*rows, ("x.txt", "This project is released under the MIT License")], "path string, text string")
    assert [r.license for r in file_licenses(files).where("path = 'x.txt'").collect()] == ["MIT"]


def test_licenses_are_named_by_version_and_variant(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    texts = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, "
                   "either version 3 of the License, or\n(at your option) any later version.",
        "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007",
        "BSD-2-Clause": bsd, "BSD-3-Clause": f"{bsd}\nNeither the name of the copyright holder nor the names of its\n"
                                            "contributors may be used to endorse or promote products derived from\nthis software",
        "ISC": "ISC License", "CC0-1.0": "Licensed under CC0 1.0",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "LicenseRef-other": "Released under the Garden Tools License"}
    files = spark.createDataFrame([(f"{name}.txt", text) for name, text in texts.items()], "path string, text string")
    assert {r.path: r.license for r in file_licenses(files).collect()} == {f"{name}.txt": name for name in texts}


def test_lines_of_a_long_text_are_cut_in_time(spark):
    """A text of very many lines, half of which two others have as well."""
    shared = [f"line {'x' * (i % 50)} {i:x} of a long shared list" for i in range(40_000)]
    own = [f"own {'y' * (i % 50)} {i:x}z" for i in range(40_000)]
    mixed = "\n".join(line for pair in zip(shared, own) for line in pair)
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(shared)), (3, mixed)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    kept = got[3].split("\n")
    assert set(own) <= set(kept) and len(kept) < 80_000 and got[1] == "\n".join(shared)
