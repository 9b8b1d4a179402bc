"""SimHash fingerprints and near-duplicate groups by multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.text import stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text: str | None, shingle: int) -> int:
    # bytes.split() cuts at the space and 0x09 to 0x0D only.
    tokens = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = (ends - [len(t) + 1 for t in tokens]).tolist()
    last = (ends - 1).tolist()[min(shingle, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """64-bit SimHash of a text's lower-cased word shingles, as a signed long.

    A bit is set when it is set in over half the shingles' XXH64 hashes.  A
    text shorter than one shingle counts as one; a null or blank text gives 0.
    """
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def _tables(blocks: int, chosen: int) -> list[tuple[int, int, list[int]]]:
    """(number, mask, single-bit flips and 0) of every choice of blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    out = []
    for number, pick in enumerate(combinations(range(blocks), chosen)):
        bits = [b for i in pick for b in range(edges[i], edges[i + 1])]
        out.append((number, signed(sum(1 << b for b in bits)), [0] + [signed(1 << b) for b in bits]))
    return out


def close_fingerprints(fingerprints: DataFrame, distance: int, blocks: int = 5) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints at most ``distance`` bits apart.

    Multi-index hashing: the 64 bits are cut into ``blocks``, and each segment
    is one choice of ``blocks - distance + 1`` of them.  Spread over the
    blocks, ``distance`` differing bits leave at least one segment with at
    most one of them.  So each fingerprint is filed once per segment and looked
    up under every value within one bit of its own, and the pairs that meet
    are kept when their complete distance fits.  No pair is missed.  More
    blocks make longer segments: fewer chance meetings, but more lookups.
    """
    tables = _tables(blocks, blocks - distance + 1)
    each = F.explode(F.array(*[
        F.struct(F.lit(n).alias("segment"), F.lit(mask).alias("mask"), F.lit(flips).alias("flips"))
        for n, mask, flips in tables])).alias("t")
    filed = (fingerprints.select(F.col("fp").alias("a"), each)
             .select("a", "t.segment", F.col("a").bitwiseAND(F.col("t.mask")).alias("value")))
    sought = (fingerprints.select(F.col("fp").alias("b"), each)
              .select("b", "t.segment", "t.mask", F.explode("t.flips").alias("flip"))
              .select("b", "segment", F.col("b").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("value")))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    on = ((filed.segment == sought.segment) & (filed.value == sought.value)
          & (F.col("a") < F.col("b")) & (apart <= distance))
    # The lookups outgrow the table they come from, so its size must not decide on a broadcast.
    return filed.hint("merge").join(sought.hint("merge"), on).select("a", "b").distinct()


def simhash_groups(documents: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 5) -> DataFrame:
    """Group documents whose fingerprints chain within ``distance`` bits.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id reachable by links.
    Equal fingerprints are merged first, so a group of copies costs one lookup
    however large it is.  Blank and null texts share fingerprint zero and are
    linked like any other; a repeated row is returned as often as it came.
    """
    marked = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    heads = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("head")), "heads")
    pairs = close_fingerprints(heads.select("fp"), distance, blocks)
    links = (pairs.join(heads.select(F.col("fp").alias("a"), F.col("head").alias("ha")), "a")
             .join(heads.select(F.col("fp").alias("b"), F.col("head").alias("hb")), "b")
             .select(F.col("ha").alias("a"), F.col("hb").alias("b")))
    roots = heads.join(connected_components(links), F.col("head") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "head").alias("component_id"))
    return marked.join(roots, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
