"""Token sequences for training, packed under several limits at once."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored

# The byte-level vocabulary's split of a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space: only there can a pre-token reach over a space.
_UNEVEN = re.compile(r"\s ")
_SPACE = re.compile(r"\s")
# The vocabulary's own token after all ranks; in a text it is read as that token.
SPECIAL = "<|endoftext|>"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss long"


@lru_cache(maxsize=2)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file of base64 tokens and ranks, and ``SPECIAL``."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def _encode_distinct(parts: list[str], lead: str, enc: tiktoken.Encoding) -> list[np.ndarray]:
    """Ids of each part, read with ``lead`` before it."""
    out: list[np.ndarray | None] = [None] * len(parts)
    plain = [i for i, p in enumerate(parts) if p and not _SPACE.search(p)]
    # A line break never merges with the words around it, so one call reads all.
    joined = enc.encode_to_numpy("".join(f"{lead}{parts[i]}\n" for i in plain)).astype("<u4")
    cuts = np.flatnonzero(joined == enc.encode_single_token(b"\n"))
    start = 0
    for i, cut in zip(plain, cuts.tolist()):
        out[i] = joined[start:cut]
        start = cut + 1
    for i, ids in enumerate(out):
        if ids is None:
            out[i] = np.array(enc.encode_ordinary(lead + parts[i]), dtype="<u4")
    return out


def encode_texts(texts: list[str], enc: tiktoken.Encoding) -> list[np.ndarray]:
    """Token ids of every text, each distinct word of the batch encoded once.

    Pre-tokens start at spaces, so a text is the sum of its space-separated
    parts.  Texts with white space before a space, or ``SPECIAL``, are encoded whole.
    """
    even = [not _UNEVEN.search(t) and SPECIAL not in t for t in texts]
    parts = pc.split_pattern(pa.array([t for t, e in zip(texts, even) if e], pa.string()), " ")
    offsets = np.asarray(parts.offsets)
    coded = parts.values.dictionary_encode()
    codes = np.asarray(coded.indices).astype(np.int64)
    words = coded.dictionary.to_pylist()
    heads = offsets[:-1]
    first, places = np.unique(codes[heads], return_inverse=True)
    ids = _encode_distinct(words, " ", enc) + _encode_distinct([words[i] for i in first], "", enc)
    codes[heads] = len(words) + places
    sizes = np.array([len(x) for x in ids], dtype=np.int64)
    flat = np.concatenate([*ids, np.empty(0, "<u4")])
    begins = np.cumsum(sizes) - sizes
    taken = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(taken)])
    index = np.repeat(begins[codes] - ends[:-1], taken) + np.arange(ends[-1])
    tokens = flat[index]
    whole = iter([tokens[a:b] for a, b in zip(ends[offsets[:-1]], ends[offsets[1:]])])
    return [next(whole) if e else np.array(enc.encode(t, allowed_special="all"), dtype="<u4") for t, e in zip(texts, even)]


def document_pieces(documents: DataFrame, ranks_path: str, max_tokens: int) -> DataFrame:
    """Encode every document, close it with id 0 and cut it every ``max_tokens`` ids.

    One row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``ids_crc32``, ``doc_tokens`` and ``loss``, the ids that bear loss: all but
    the closing one.  A null text is an empty one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks_path)
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(texts, enc)):
                ids = np.append(ids, np.uint32(0)).astype("<u4")
                for start in range(0, len(ids), max_tokens):
                    part = ids[start:start + max_tokens]
                    last = start + len(part) == len(ids)
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids), len(part) - last))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = [c.split()[0] for c in _PIECES.split(", ")]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def place(sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The bin of each example, by the dot-product heuristic.

    Fills one bin at a time: of the examples that fit in every dimension, the
    one whose size has the largest dot product with the room left goes in next.
    Ties go to the earlier example.  An example above a limit gets its own bin.
    """
    shares = sizes / limits
    bins = np.full(len(sizes), -1, dtype=np.int64)
    alone = (shares[:, 0] >= 1) | (shares > 1).any(axis=1)
    bins[alone] = np.arange(alone.sum())
    n_bins = int(alone.sum())
    # Equal sizes are one kind, so a step looks at kinds rather than examples.
    rest = np.flatnonzero(~alone)
    kinds, kind = np.unique(sizes[rest], axis=0, return_inverse=True)
    order = rest[np.argsort(kind.ravel(), kind="stable")]
    left = np.bincount(kind.ravel(), minlength=len(kinds))
    begin = np.cumsum(left) - left
    weights = kinds / limits
    while left.any():
        room = limits.astype(np.float64)
        while True:
            fits = (left > 0) & (kinds <= room).all(axis=1)
            if not fits.any():
                break
            best = int(np.where(fits, weights @ (room / limits), -1.0).argmax())
            bins[order[begin[best]]] = n_bins
            begin[best] += 1
            left[best] -= 1
            room -= kinds[best]
        n_bins += 1
    return bins


def pack_sequences(pieces: DataFrame, max_tokens: int = 1024, max_segments: int = 256,
                   max_loss: int = 1024, group: int = 4096) -> DataFrame:
    """Place pieces in sequences within limits on tokens, segments and loss-bearing tokens.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence.
    Pieces are dealt into groups of about ``group``, each packed by one task,
    so a group's last sequence is the only one likely to stay half empty.
    """
    pieces = stored(pieces, "pieces")
    n_groups = pieces.count() // group + 1
    limits = np.array([max_tokens, max_segments, max_loss])
    schema = f"{_PIECES}, sequence_id long, offset long"

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        # Nullable integers keep large ids exact beside missing ones.
        frame = table.drop(["part"]).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get).sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sizes = np.column_stack([frame["length"].to_numpy(np.int64), np.ones(len(frame), np.int64),
                                 frame["loss"].to_numpy(np.int64)])
        frame["sequence_id"] = place(sizes, limits) * n_groups + key[0].as_py()
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return pa.Table.from_pandas(frame, preserve_index=False)

    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_groups))
    return pieces.withColumn("part", part).groupBy("part").applyInArrow(pack, schema)
