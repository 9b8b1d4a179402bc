"""Removal of passages of words that an earlier document, or the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Multiplier of the rolling hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
# Rows of windows sent to Spark at a time.
SLICE = 1 << 16
# Windows compared within a task before they are shuffled.
TOGETHER = 1 << 22
# Texts and bytes of the dictionary that helps to compress all others.  It has no part in the result.
SAMPLE_TEXTS = 1000
SAMPLE_BYTES = 1_000_000
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` words, by its first word.

    The hash of a window is the difference of two prefix sums of word hashes
    times powers of the base, moved back to power zero, so each costs the same
    whatever the length.
    """
    n = len(words)
    if n < length:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, n), dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * _powers(UNBASE, n)[:n - length + 1]


def _firsts(hashes: np.ndarray) -> np.ndarray:
    """Places where a value stands for the first time, in order."""
    return np.sort(np.unique(hashes, return_index=True)[1])


def _shared(found: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """Rows of windows of some documents, sorted by id.

    Of the documents that share a window, only the first competes for it
    with the rest of the table.  In the others it comes later for certain, so a stretch of
    such windows is one row: its first window, their number ``n`` and their
    sum ``total``.
    """
    hashes = np.concatenate([h for _, h in found])
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(h) for _, h in found])
    # Documents with the same id are neither before nor after each other.
    group = np.cumsum([i > 0 and found[i][0] != found[i - 1][0] for i in range(len(found))])
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    later = group[owner] > group[owner[first]][which]
    begins = later & (np.diff(owner, prepend=-1) != 0) | (np.diff(later.astype(np.int8), prepend=0) == 1)
    at = np.flatnonzero(begins | ~later)
    run = begins[at]
    size = np.diff(at, append=len(hashes))
    total = np.add.reduceat(hashes, at) if len(at) else hashes
    ids = pa.array([i for i, _ in found], pa.int64()).take(pa.array(owner[at]))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[at].view(np.int64)), ids, pa.array(size, pa.int64(), mask=~run),
         pa.array(total.view(np.int64), mask=~run)], ["window", "doc_id", "n", "total"])


def _windows(batches: Iterator[pa.RecordBatch], length: int, together: int) -> Iterator[pa.RecordBatch]:
    """Every document's distinct windows, a bounded number of them at a time."""
    def flush() -> Iterator[pa.RecordBatch]:
        rows = _shared(sorted(found, key=lambda d: (d[0] is None, d[0] or 0)))
        for at in range(0, rows.num_rows, SLICE):
            yield rows.slice(at, SLICE)

    found, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            hashes = window_hashes((text.as_py() or "").encode().split(), length)
            if len(hashes):
                found.append((doc_id.as_py(), hashes[_firsts(hashes)]))
                held += len(hashes)
            if held >= together:
                yield from flush()
                found, held = [], 0
    if found:
        yield from flush()


def earlier_windows(documents: DataFrame, length: int, together: int = TOGETHER) -> DataFrame:
    """Windows that a document with a smaller id has too, per ``doc_id``.

    ``windows`` holds single ones, ``runs`` stretches of a document's distinct windows.
    """
    rows = documents.mapInArrow(partial(_windows, length=length, together=together), "window long, doc_id long, n long, total long")
    # Stretches are settled; dealt by document, a passage that very many share makes no large group.
    same = Window.partitionBy("window", F.when(F.col("n").isNotNull(), F.coalesce("doc_id", F.lit(0))))
    first = F.min("doc_id").over(same)
    later = F.coalesce(F.col("doc_id") > first, F.col("doc_id").isNull() & first.isNotNull())
    return rows.withColumn("later", later).where("later or n is not null").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n").isNull(), F.col("window"))).alias("windows"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("window", "n", "total"))).alias("runs"))


def _sample(texts: DataFrame) -> bytes:
    """Beginnings of some texts, as a dictionary for compression."""
    rows = texts.select(F.substring("text", 1, SAMPLE_BYTES // SAMPLE_TEXTS).alias("text")).limit(SAMPLE_TEXTS).collect()
    return "\n".join(r.text or "" for r in rows).encode()[:SAMPLE_BYTES]


def _dictionary(sample: bytes) -> zstandard.ZstdCompressionDict | None:
    # Shorter ones are not accepted.
    return zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(sample) >= 8 else None


def _pack(batches: Iterator[pa.RecordBatch], sample: bytes) -> Iterator[pa.RecordBatch]:
    """Compress the texts for the shuffle."""
    squeeze = zstandard.ZstdCompressor(level=6, dict_data=_dictionary(sample)).compress
    for batch in batches:
        data = pa.array([squeeze((t.as_py() or "").encode()) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], data], ["doc_id", "data"])


def _given(values: np.ndarray, windows: pa.ListScalar, runs: pa.ListScalar) -> np.ndarray:
    """Which of a document's distinct windows ``earlier_windows`` names."""
    given = np.isin(values, windows.values.to_numpy().view(np.uint64))
    start, n, total = (runs.values.field(c).to_numpy() for c in ("window", "n", "total"))
    if len(start) and len(values):
        order = np.argsort(values)
        at = order[np.minimum(np.searchsorted(values, start.view(np.uint64), sorter=order), len(values) - 1)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        end = np.minimum(at + n, len(values))
        # A stretch of another text with the same id does not add up.
        own = sums[end] - sums[at] == total.view(np.uint64)
        change = np.bincount(at[own], minlength=len(sums)) - np.bincount(end[own], minlength=len(sums))
        given |= np.cumsum(change)[:-1] > 0
    return given


def _cut(batches: Iterator[pa.RecordBatch], length: int, sample: bytes) -> Iterator[pa.RecordBatch]:
    """Drop the words under a window that is given, or that the document had before."""
    unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(sample)).decompress
    for batch in batches:
        kept, spans, sizes = [], [], []
        for data, windows, runs in zip(batch["data"], batch["windows"], batch["runs"]):
            words = unpack(data.as_py()).split()
            hashes = window_hashes(words, length)
            first = _firsts(hashes)
            again = np.ones(len(hashes), bool)
            again[first] = _given(hashes[first], windows, runs) if windows.is_valid else False
            change = np.zeros(len(words) + 1, np.int64)
            change[:len(again)] += again
            change[length:length + len(again)] -= again
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            kept.append(b" ".join(w for w, g in zip(words, gone) if not g).decode())
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            sizes.append(len(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(spans, _SPANS)],
            ["doc_id", "kept", "n_words", "spans"])


def remove_repeated_passages(documents: DataFrame, length: int = 20, together: int = TOGETHER) -> DataFrame:
    """Cut every word that lies in a passage of ``length`` words seen before.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``kept`` (the words left, joined by one space), ``n_words`` (before) and
    ``spans`` (maximal removed stretches of words, as start and end).  A passage
    was seen before if a document with a smaller id has it, or the same document
    further up.  Passages are judged on the input, not on what is left.

    Words are runs of anything but the space and U+0009 to U+000D.  A null text
    has none.  A missing id comes after all others.  Rows that share an id are
    not compared with each other, as neither comes first, so repeated rows get the same result.
    Two different passages are taken for one with a chance of 2^-64.  Tasks compare about ``together``
    windows among themselves before they are shuffled.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = earlier_windows(texts, length, together)
    sample = _sample(texts)
    packed = texts.mapInArrow(partial(_pack, sample=sample), "doc_id long, data binary")
    joined = packed.join(windows.withColumnRenamed("doc_id", "named"), F.col("doc_id").eqNullSafe(F.col("named")), "left")
    return joined.select("doc_id", "data", "windows", "runs").mapInArrow(
        partial(_cut, length=length, sample=sample), "doc_id long, kept string, n_words long, spans array<struct<start:long,end:long>>")
