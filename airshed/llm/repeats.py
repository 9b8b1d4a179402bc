"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored

LENGTH = 200
QGRAM = 32
# Single strings are told apart in blocks of this many neighbouring ones first.
BLOCK = 16
# Longer texts are read in stretches of this many bytes, which overlap.
STRETCH = 1 << 22
# Texts of runs are handled in pieces of about this many bytes.
PIECE = 1 << 20
_PLACE = np.uint64((1 << 23) - 1)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_RUNS = "core long, whole long, doc_id long, first long, last long"
_SPANS = "array<struct<start:long,end:long>>"
_NAMES = [c.split()[0] for c in _RUNS.split(", ")]


def _refine(bucket: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Bucket identifiers of longer strings: each one's own and that of ``offset`` bytes later."""
    n = max(0, min(len(bucket), len(later) - offset))
    out = bucket[:n] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += later[offset:offset + n]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


class Buckets:
    """Bucket identifiers of the strings of any length that start at each byte.

    Equal strings have equal identifiers wherever they stand, so a refinement
    in one text holds for all.  Each level pairs the identifiers of the one
    before with those of a later offset, and the levels are reused for every
    length asked for.
    """

    def __init__(self, data: np.ndarray):
        self.levels = [_BYTES[data]]
        size = 1
        while 2 * size <= LENGTH:
            self.levels.append(_refine(self.levels[-1], self.levels[-1], size))
            size *= 2

    def of(self, length: int) -> np.ndarray:
        out, done = None, 0
        for power in reversed(range(len(self.levels))):
            if length >> power & 1:
                out = self.levels[power] if out is None else _refine(out, self.levels[power], done)
                done += 1 << power
        return out


def _whole(full: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Identifiers of the text from the first full-length string to the end of the last."""
    return _refine(_refine(full[first], full[last], 0), (last - first).astype(np.uint64), 0)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every stretch of ``width``."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _anchors(buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Q-gram identifiers, and for each full-length string the place of its smallest one."""
    start = buckets.of(QGRAM)
    marked = (start & ~_PLACE) | np.arange(len(start), dtype=np.uint64)
    return start, (_least(marked, LENGTH - QGRAM + 1) & _PLACE).astype(np.int64)


def _rows(core: np.ndarray, whole: np.ndarray, doc_id: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return np.column_stack([core.view(np.int64), whole.view(np.int64), np.full(len(first), doc_id), first, last])


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compress the texts, which are moved twice."""
    for frame in frames:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        yield pd.DataFrame({"doc_id": frame["doc_id"], "data": [squeeze(x) for x in frame["data"]]})


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring full-length strings that share their smallest q-gram, as one row."""
    for frame in frames:
        found = []
        for doc_id, text in zip(frame["doc_id"], frame["data"]):
            for begin in range(0, len(text) - LENGTH + 1, STRETCH):
                buckets = Buckets(np.frombuffer(text, np.uint8)[begin:begin + STRETCH + LENGTH - 1])
                start, anchor = _anchors(buckets)
                first = np.flatnonzero(np.diff(anchor, prepend=-1))
                last = np.append(first[1:], len(anchor)) - 1
                found.append(_rows(start[anchor[first]], _whole(buckets.of(LENGTH), first, last),
                                   doc_id, first + begin, last + begin))
        yield pd.DataFrame(np.concatenate([*found, np.empty((0, len(_NAMES)), np.int64)]), columns=_NAMES)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of every given run."""
    for frame in frames:
        rows, held = [], 0
        for doc_id, data, runs in zip(frame["doc_id"], frame["data"], frame["runs"]):
            text = _unpack(data)
            rows += [(doc_id, r["first"], text[r["first"]:r["last"] + LENGTH]) for r in runs]
            held += len(text)
            if held >= PIECE:
                yield pd.DataFrame(rows, columns=["doc_id", "run", "data"])
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=["doc_id", "run", "data"])


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with about ``PIECE`` bytes of ``data`` at a time."""
    for frame in frames:
        if len(frame):
            for _, piece in frame.groupby(frame["data"].map(len).cumsum() // PIECE):
                yield piece


def _parts(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Runs cut into blocks of ``size`` strings, counted from the smallest q-gram.

    A block's core is what all its strings have in common, so equal strings of
    two runs lie in blocks with equal cores.  Only strings in the stretches that
    are still ``open`` are looked at.
    """
    for frame in _pieces(frames):
        # All runs of a piece are read as one text; strings over a seam are not looked up.
        buckets = Buckets(np.frombuffer(b"".join(frame["data"]), np.uint8))
        sizes = frame["data"].map(len).to_numpy()
        begin = np.cumsum(sizes) - sizes
        count = sizes - (LENGTH - 1)
        owner = np.repeat(np.arange(len(frame)), count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = begin[owner] + place
        anchor = _anchors(buckets)[1][begin]
        block = (anchor[owner] - at) // size
        first = np.flatnonzero((np.diff(block, prepend=0) != 0) | (place == 0))
        last = np.append(first[1:], len(at)) - 1
        whole = _whole(buckets.of(LENGTH), at[first], at[last])
        core = buckets.of(LENGTH - size + 1)[anchor[owner[first]] - block[first] * size]
        # The same core at another distance from the q-gram is another string.
        core = _refine(core, block[first].astype(np.uint64), 0)

        run = frame["run"].to_numpy()
        opened = [(i, r["first"], r["last"]) for i, rs in enumerate(frame["open"]) for r in rs]
        slot, low, high = np.array(opened, np.int64).T
        base = (np.cumsum(count) - count)[slot] - run[slot]
        change = np.bincount(base + low, minlength=len(at) + 1) - np.bincount(base + high + 1, minlength=len(at) + 1)
        keep = np.cumsum(change)[first] > 0
        yield pd.DataFrame({
            "core": core.view(np.int64), "whole": whole.view(np.int64), "doc_id": frame["doc_id"].to_numpy()[owner[first]],
            "first": (run[owner] + place)[first], "last": (run[owner] + place)[last], "run": run[owner[first]]})[keep]


def _judge(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that repeat throughout and those to refine.

    A row whose core is unique holds no repeated string and goes.  One whose
    whole text occurs again repeats throughout.  Where a core has several whole
    texts, the first row of each has to be refined.
    """
    shared = runs.groupBy("core").agg(
        F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("mixed")).where("n > 1").drop("n")
    live = stored(runs.join(shared, "core").drop("core"), "live-runs")
    place = [c for c in live.columns if c not in ("whole", "mixed")]
    kinds = stored(live.groupBy("whole").agg(
        F.count("*").alias("n"), F.max("mixed").alias("mixed"),
        F.min(F.struct(*place)).alias("r")).where("n > 1 or mixed"), "kinds")
    throughout = live.join(kinds.where("n > 1").select("whole"), "whole").select("doc_id", "first", "last")
    return throughout, kinds.where("mixed").select("r.*")


def repeated_strings(texts: DataFrame, packed: DataFrame) -> DataFrame:
    """Places where a string of ``LENGTH`` bytes starts that also starts elsewhere.

    ``texts`` has ``doc_id`` and ``data`` (bytes), ``packed`` the same compressed.
    Returns ``doc_id``, ``first`` and ``last``: every start from first to last is
    such a place.

    Suffixes are sorted only as far as it matters.  Of the q-grams in each
    full-length string the one with the smallest bucket identifier stands for
    it, so equal strings meet in one bucket and neighbouring strings share a
    row.  What a bucket leaves open is refined by longer strings: blocks of
    neighbouring ones, then single ones.
    """
    long = texts.where(F.length("data") >= LENGTH)
    found, unsure = _judge(stored(long.mapInPandas(_runs, _RUNS), "runs"))
    by_text = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    slices = stored(packed.join(by_text, "doc_id").select("doc_id", "data", "runs").mapInPandas(
        _slices, "doc_id long, run long, data binary"), "slices")
    unsure = unsure.withColumn("run", F.col("first"))
    for size in (BLOCK, 1):
        still = unsure.groupBy("doc_id", "run").agg(F.collect_list(F.struct("first", "last")).alias("open"))
        parts = slices.join(still, ["doc_id", "run"]).select("doc_id", "run", "data", "open").mapInPandas(
            partial(_parts, size=size), f"{_RUNS}, run long")
        more, unsure = _judge(stored(parts, "parts"))
        found = found.unionByName(more)
    return found


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, data, starts in zip(frame["doc_id"], frame["data"], frame["starts"]):
            data = _unpack(data)
            change = np.zeros(len(data) + 1, np.int64)
            for s in starts:
                change[s["first"]] += 1
                change[s["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((doc_id, kept, [{"start": int(a), "end": int(b)} for a, b in edges]))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "spans"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every byte that a repeated string of ``LENGTH`` bytes covers.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``kept`` (the UTF-8
    bytes left) and ``spans``, the maximal removed
    stretches as start and end.  Strings are judged on the input, overlaps and
    repeats within one text included, and never reach over two texts.  A null
    text counts as an empty one.  Ids name texts, so they must not repeat; a
    text without an id is returned whole and not compared.
    """
    unnamed = documents.where("doc_id is null").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.array().cast(_SPANS).alias("spans"))
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    packed = texts.mapInPandas(_pack, "doc_id long, data binary")
    starts = repeated_strings(texts, packed).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    joined = packed.join(starts, "doc_id", "left").withColumn(
        "starts", F.coalesce("starts", F.array().cast("array<struct<first:long,last:long>>")))
    return joined.mapInPandas(_cut, f"doc_id long, kept binary, spans {_SPANS}").unionByName(unnamed)
