"""Gradient boosting on binned features in NumPy: the arithmetic of one block of rows.

Trees are grown level by level from histograms of gradients (Chen and Guestrin,
2016) and kept as flat arrays of one fixed depth.  ``trees`` deals the rows to blocks and trains
every model of a forecaster in one Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Boosting:
    """Settings of one model.

    ``rows`` and ``columns`` are the shares that each tree sees, ``least`` the rows a
    leaf must have, ``gain`` what a split must improve, and ``l1`` and ``l2`` shrink leaves.  With ``quantile``
    the model learns that quantile (pinball loss) instead of the mean.
    """

    trees: int
    rate: float
    depth: int
    rows: float = 1.0
    columns: float = 1.0
    least: int = 1
    gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    quantile: float | None = None


@dataclass
class Forest:
    """Trees of equal depth; node ``i`` leads to ``2 i + 1``, or ``2 i + 2`` if the feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One value per row; an unknown feature goes the way of small ones."""
        return Scorer([self]).score(features)[:, 0]


def merge(forests: list[Forest]) -> Forest:
    """One forest that predicts the mean of several."""
    return Forest(np.concatenate([f.feature for f in forests]), np.concatenate([f.threshold for f in forests]),
                  np.concatenate([f.value for f in forests]) / len(forests), float(np.mean([f.base for f in forests])))


def bin_features(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Number of cuts below each value; 0 if it is unknown."""
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, features.T)], axis=1)
    return np.where(np.isnan(features), 0, binned).astype(np.uint8)


# Rows and trees scored at a time: the decisions at all nodes of these trees fit into a core's cache.
SLICE = 8192
TOGETHER = 8


class Scorer:
    """Scores rows with several forests.

    Many nodes share a feature and threshold.  Each such pair is compared with the rows once, and the outcomes are kept
    as a bit per row.  A tree then looks up its nodes' bits and finds the leaves from the lowest nodes up, eight rows to a byte.
    """

    def __init__(self, forests: list[Forest]):
        feature = np.concatenate([f.feature.ravel() for f in forests])
        threshold = np.concatenate([f.threshold.ravel() for f in forests])
        used = np.isfinite(threshold)
        self.cuts = [np.unique(threshold[used & (feature == i)]) for i in range(feature.max(initial=0) + 1)]
        first = np.cumsum([0, *map(len, self.cuts)])
        self.trees = []
        for f in forests:
            # A node without a split has the last place, whose bits are all 0.
            place = np.full(f.feature.shape, first[-1])
            for i, c in enumerate(self.cuts):
                here = (f.feature == i) & np.isfinite(f.threshold)
                place[here] = first[i] + np.searchsorted(c, f.threshold[here])
            self.trees.append((f.base, place, f.value))

    def score(self, features: np.ndarray) -> np.ndarray:
        """A row of predictions, one by each forest, for every row of ``features``."""
        out = np.empty((len(features), len(self.trees)))
        for start in range(0, len(features), SLICE):
            rows = np.ascontiguousarray(features[start:start + SLICE].T)
            right = [np.packbits(x > c[:, None], axis=1) for c, x in zip(self.cuts, rows)]
            right = np.concatenate([*right, np.zeros((1, -(-rows.shape[1] // 8)), np.uint8)])
            for i, (base, place, value) in enumerate(self.trees):
                total = np.full(rows.shape[1], base)
                for tree in range(0, len(place), TOGETHER):
                    found = _leaves(right.take(place[tree:tree + TOGETHER], axis=0), rows.shape[1])
                    for leaf, leaves in zip(found, value[tree:tree + TOGETHER]):
                        total += leaves.take(leaf)
                out[start:start + SLICE, i] = total
        return out


def _leaves(right: np.ndarray, rows: int) -> np.ndarray:
    """The leaf of each tree that each row reaches, from the bits that tell whether it would go right at each inner node."""
    width = (right.shape[1] + 1) // 2
    # The bits of the leaf's number below each node, the lowest first.
    below = right[:, width - 1:, None]
    while width > 1:
        width //= 2
        here, left = right[:, width - 1:2 * width - 1, None], below[:, 0::2]
        # Takes the right child's bits where the row goes right, without branches.
        below = np.concatenate([left ^ ((left ^ below[:, 1::2]) & here), here], axis=2)
    bits = np.unpackbits(below[:, 0], axis=2, count=rows)
    leaf = bits[:, -1].astype(np.uint8 if bits.shape[1] <= 8 else np.intp)
    for bit in range(bits.shape[1] - 2, -1, -1):
        leaf += leaf
        leaf += bits[:, bit]
    return leaf


def _shrunk(grad: np.ndarray, s: Boosting) -> np.ndarray:
    return np.sign(grad) * np.maximum(np.abs(grad) - s.l1, 0.0) if s.l1 else grad


def _leaf_quantiles(leaf: np.ndarray, residual: np.ndarray, leaves: int, q: float) -> np.ndarray:
    # Small integers are sorted by radix, so a plain sort of the residuals comes first.
    order = np.argsort(residual)
    order = order[np.argsort(leaf.astype(np.uint16)[order], kind="stable")]
    count = np.bincount(leaf, minlength=leaves)
    place = np.cumsum(count) - count + np.floor(q * np.maximum(count - 1, 0)).astype(np.int64)
    return np.where(count > 0, residual[order[np.minimum(place, len(order) - 1)]], 0.0)


def _paired(binned: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The bins of two columns in one number; the last column stands alone if their number is odd."""
    pairs = binned[columns[::2]].astype(np.uint16)
    pairs[:len(columns) // 2] += binned[columns[1::2]] * np.uint16(BINS)
    return pairs


def _histograms(pairs: np.ndarray, columns: int, node: np.ndarray, weights: np.ndarray, nodes: int) -> np.ndarray:
    """Sum of the weights per node, column and bin.  Both columns of a pair are counted in one pass over the rows."""
    out = np.zeros((nodes, len(pairs), 2, BINS))
    if len(node) < nodes * BINS * BINS // 2:
        # Few rows would leave most cells of a pair empty.
        first, at = node * BINS, np.empty_like(node)
        for i, pair in enumerate(pairs):
            for side, column in enumerate((pair % BINS, pair // BINS)[:columns - 2 * i]):
                np.add(first, column, out=at)
                out[:, i, side] = np.bincount(at, weights, nodes * BINS).reshape(nodes, BINS)
    else:
        first, at = node * BINS * BINS, np.empty_like(node)
        for i, pair in enumerate(pairs):
            np.add(first, pair, out=at)
            both = np.bincount(at, weights, nodes * BINS * BINS).reshape(nodes, BINS, BINS)
            both.sum(axis=1, out=out[:, i, 0])
            both.sum(axis=2, out=out[:, i, 1])
    return out.reshape(nodes, -1, BINS)[:, :columns]


def _grow(binned: np.ndarray, columns: np.ndarray, grad: np.ndarray, seen: np.ndarray | None,
          s: Boosting) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and cut of every inner node, and the leaf of every row.  A node without a split sends all rows left.

    ``binned`` has a row per feature.  Only rows that are ``seen`` (None: all) decide on splits.
    """
    feature = np.zeros(2 ** s.depth - 1, np.int64)
    cut = np.full(len(feature), BINS, np.int64)
    # Every row adds one unit and its gradient, so that one histogram holds counts and sums.
    unit = 2.0 ** np.ceil(np.log2(2 * np.abs(grad).sum() + 1))
    weights = grad + unit if seen is None else np.where(seen, grad + unit, 0.0)
    node, every = np.zeros(binned.shape[1], np.int64), np.arange(binned.shape[1])
    pairs = _paired(binned, columns)
    both = _histograms(pairs, len(columns), node, weights, 1)
    for depth in range(s.depth):
        nodes = 2 ** depth
        if depth:
            # The lighter child of each node is counted, and the other one is what remains.
            size = np.bincount(node, minlength=nodes)
            right = size[1::2] < size[0::2]
            lighter = np.stack([~right, right], axis=1).ravel()
            rows = np.flatnonzero(lighter.take(node))
            light = _histograms(pairs.take(rows, axis=1), len(columns), node.take(rows) >> 1, weights.take(rows), nodes // 2)
            heavy, right = both - light, right[:, None, None]
            both = np.stack([np.where(right, heavy, light), np.where(right, light, heavy)], axis=1).reshape(nodes, -1, BINS)
        n = np.rint(both / unit)
        g = (both - n * unit).cumsum(axis=2)
        n = n.cumsum(axis=2)
        all_g, all_n = g[:, :1, -1:], n[:, :1, -1:]
        gain = (_shrunk(g, s) ** 2 / (n + s.l2) + _shrunk(all_g - g, s) ** 2 / (all_n - n + s.l2)
                - _shrunk(all_g, s) ** 2 / (all_n + s.l2)) / 2
        gain[(n < s.least) | (all_n - n < s.least) | (n == 0) | (n == all_n)] = -np.inf
        best = gain.reshape(nodes, -1).argmax(axis=1)
        split = gain.reshape(nodes, -1)[np.arange(nodes), best] > max(s.gain, 1e-12)
        here = slice(nodes - 1, 2 * nodes - 1)
        feature[here] = columns[best // BINS]
        cut[here] = np.where(split, best % BINS, BINS)
        places = (feature[here] * binned.shape[1]).take(node)
        places += every
        goes_right = binned.ravel().take(places) > cut[here].astype(np.uint8).take(node)
        node *= 2
        node += goes_right
    return feature, cut, node


def fit_block(binned: np.ndarray, label: np.ndarray, cuts: list[np.ndarray], s: Boosting,
              allowed: np.ndarray, seed: int) -> Forest:
    """Boost one model on the rows of a block, using the ``allowed`` features."""
    binned = np.ascontiguousarray(binned.T)
    rng = np.random.default_rng(seed)
    base = float(np.quantile(label, s.quantile) if s.quantile is not None else label.mean())
    guess = np.full(len(label), base)
    inner = 2 ** s.depth - 1
    limits = np.full((len(cuts), BINS + 1), np.inf)
    for i, c in enumerate(cuts):
        limits[i, :len(c)] = c
    features, thresholds, values = [], [], []
    for _ in range(s.trees):
        seen = rng.random(len(label)) < s.rows if s.rows < 1 else None
        if seen is not None and not seen.any():
            seen = None
        columns = np.sort(rng.choice(allowed, max(1, round(s.columns * len(allowed))), replace=False))
        residual = label - guess
        grad = -residual if s.quantile is None else (residual < 0) - s.quantile
        feature, cut, node = _grow(binned, columns, grad, seen, s)
        leaf = node if seen is None else node[seen]
        if s.quantile is None:
            total = np.bincount(leaf, grad if seen is None else grad[seen], inner + 1)
            value = -_shrunk(total, s) / (np.bincount(leaf, minlength=inner + 1) + s.l2)
        else:
            value = _leaf_quantiles(leaf, residual if seen is None else residual[seen], inner + 1, s.quantile)
        features.append(feature)
        thresholds.append(limits[feature, cut])
        values.append(s.rate * value)
        guess += values[-1][node]
    if s.quantile is not None:
        # Small leaves pull quantiles apart; a last shift puts the promised share of rows below.
        base += float(np.quantile(label - guess, s.quantile))
    return Forest(np.array(features, np.int16), np.array(thresholds), np.array(values), base)
