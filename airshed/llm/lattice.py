"""Near-duplicate embeddings by E8 lattice hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.components import connected_components
from airshed.llm.text import stored

# Size of a lattice cell, and the step to a neighbouring one in cells.
CELL = 0.8
STEP = 0.7
BLOCK = 1024


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1).astype(np.int64) & 1)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points, doubled so that they are whole numbers."""
    whole = _nearest_d8(points)
    half = _nearest_d8(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, seed: int = 5) -> np.ndarray:
    """Cells of unit vectors: for each table the own one, then ``probes`` neighbouring ones.

    A table projects a vector at random to two blocks of eight dimensions and
    decodes each to its nearest lattice point; the pair names the cell.  The
    neighbours are the cells met a short step away in random directions.
    """
    rng = np.random.default_rng(seed)
    mix = rng.integers(1, 1 << 62, 16) | 1
    out = np.empty((len(vectors), tables * (1 + probes)), np.int64)
    for slot in range(out.shape[1]):
        if slot % (1 + probes) == 0:
            at = vectors @ rng.normal(size=(vectors.shape[1], 16)) / (np.sqrt(8) * CELL)
            step = np.zeros(16)
        else:
            step = rng.normal(size=16)
            step *= STEP / np.linalg.norm(step)
        points = np.hstack([nearest_e8(at[:, :8] + step[:8]), nearest_e8(at[:, 8:] + step[8:])])
        out[:, slot] = (points * mix).sum(axis=1) * 64 + slot // (1 + probes)
    return out


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest member reachable by the links a-b among n rows."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(frame: pd.DataFrame, min_cosine: float, probes: int) -> pd.DataFrame:
    """Links between the vectors sought and those filed in one block of a cell.

    Several tables and probes can find one pair.  Every row knows all its
    cells, so the pair is counted only where it is found first.
    """
    sought, filed = frame[frame["slot"] >= 0], frame[frame["slot"] < 0]
    if sought.empty or filed.empty:
        return pd.DataFrame({"head": [], "links": [], "root": []}).astype("int64")
    left, right = np.stack(sought["unit"].to_numpy()), np.stack(filed["unit"].to_numpy())
    a, b = np.nonzero(left @ right.T >= min_cosine)
    ids = frame["head"].to_numpy()
    x, y = sought.index.to_numpy()[a], filed.index.to_numpy()[b]
    other = ids[x] != ids[y]
    x, y = x[other], y[other]
    # Rows of one vector are one node here.
    nodes, node = np.unique(ids, return_inverse=True)
    root = nodes[_local_roots(node[x], node[y], len(nodes))]
    links = np.zeros(len(nodes), np.int64)
    copies, slots, cells = frame["copies"].to_numpy(), frame["slot"].to_numpy(), np.stack(frame["cells"].to_numpy())
    for i in range(0, len(x), 1 << 16):
        u, v = x[i:i + (1 << 16)], y[i:i + (1 << 16)]
        forward = ids[u] < ids[v]
        low, high = np.where(forward, u, v), np.where(forward, v, u)
        own = np.arange(cells.shape[1]) // (1 + probes) * (1 + probes)
        met = np.hstack([cells[low] == cells[high][:, own], cells[high] == cells[low][:, own]])
        new = met.argmax(axis=1) == slots[u] + np.where(forward, 0, cells.shape[1])
        np.add.at(links, node[u[new]], copies[v[new]])
        np.add.at(links, node[v[new]], copies[u[new]])
    out = pd.DataFrame({"head": nodes, "links": links, "root": root})
    return out[(links > 0) | (root != nodes)]


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.93, tables: int = 16, probes: int = 3) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``min_cosine``.

    Reads ``vec_id``, ``embedding`` and ``label``; returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable)
    and ``kept``, true for one vector of each component.

    Candidates come from lattice cells, so a link can be missed: about one in 250 at a
    cosine of 0.93, fewer above.  None is made without its cosine in double precision.  Equal vectors are merged
    first and counted.  A cell with many vectors is compared in blocks, each a
    task of bounded size that returns counts and a spanning set of links, never
    the pairs.  Vectors that are null, empty, zero or hold a null or non-finite
    value, and those without a label or an id, link with nothing.
    """
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce((norm > 0) & (norm < float("inf")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    read = stored(embeddings.select(
        "vec_id", "label", F.when(usable, F.transform(values, lambda x: x / norm)).alias("unit")), "units")
    copies = stored(read.where("unit is not null").groupBy("label", "unit").agg(
        F.min("vec_id").alias("head"), F.count("*").alias("copies")), "distinct-vectors")

    def find_cells(frames):
        for frame in frames:
            frame["cells"] = None
            for _, same in frame.groupby(frame["unit"].map(len)):
                cells = lattice_cells(np.stack(same["unit"].to_numpy()), tables, probes)
                frame.loc[same.index, "cells"] = pd.Series(list(cells), index=same.index)
            yield frame

    celled = stored(copies.mapInPandas(
        find_cells, "label int, unit array<double>, head long, copies long, cells array<long>"), "cells")
    per_table = 1 + probes
    places = celled.select("label", F.size("unit").alias("width"), "head", F.posexplode("cells").alias("slot", "cell"))
    # A neighbouring cell can be the own one or come up twice; it is searched once.
    sought = places.groupBy("label", "width", "head", "cell").agg(F.min("slot").alias("slot"))
    filed = places.where(F.col("slot") % per_table == 0).withColumn("slot", F.lit(-1))
    key = ["label", "width", "cell"]
    sizes = (sought.unionByName(filed).groupBy(*key).agg(
        F.count_if(F.col("slot") < 0).alias("n_filed"), F.count_if(F.col("slot") >= 0).alias("n_sought"))
        .where("n_filed > 0 and n_sought > 1"))
    blocks = lambda n: F.floor((F.col(n) + BLOCK - 1) / BLOCK)
    own = lambda n: F.pmod(F.xxhash64("head"), blocks(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    dealt = (sought.join(sizes, key).select(*key, "head", "slot", own("n_sought").alias("i"), every("n_filed").alias("j"))
             .unionByName(filed.join(sizes, key).select(
                 *key, "head", "slot", every("n_sought").alias("i"), own("n_filed").alias("j"))))
    rows = dealt.join(celled.select("head", "unit", "copies", "cells"), "head")
    found = stored(rows.groupBy(*key, "i", "j").applyInPandas(
        lambda frame: _compare(frame, min_cosine, probes), "head long, links long, root long"), "found")

    links = found.groupBy("head").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("head").alias("a"), F.col("root").alias("b")))
    heads = (copies.join(links, "head", "left").join(components, F.col("head") == F.col("node"), "left")
             .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "head").alias("component_id")))
    return (read.join(heads, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
