"""The two-layer recurrent window encoder in NumPy (one partition's arithmetic).

Architecture: LSTM(64) over the 14 x 10 window, dropout, LSTM(32) whose last
hidden state is the 32-value embedding, dropout, and a dense layer to the
eight scaled targets (31,880 weights).  This module holds only the per-batch
forward and backward passes and Adam; ``encoder`` distributes them.
"""

from __future__ import annotations

import numpy as np

INPUTS = 10
HIDDEN1 = 64
HIDDEN2 = 32
OUTPUTS = 8
DROPOUT = 0.2

SHAPES = [
    ("W1", (INPUTS + HIDDEN1, 4 * HIDDEN1)), ("b1", (4 * HIDDEN1,)),
    ("W2", (HIDDEN1 + HIDDEN2, 4 * HIDDEN2)), ("b2", (4 * HIDDEN2,)),
    ("Wd", (HIDDEN2, OUTPUTS)), ("bd", (OUTPUTS,)),
]
N_WEIGHTS = sum(int(np.prod(s)) for _, s in SHAPES)


def unflatten(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in SHAPES:
        size = int(np.prod(shape))
        out[name] = flat[pos:pos + size].reshape(shape)
        pos += size
    return out


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[name].ravel() for name, _ in SHAPES])


def init_weights(seed: int = 42) -> np.ndarray:
    """Glorot-uniform kernels, zero biases with a forget-gate bias of 1."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in SHAPES:
        if name.startswith("W"):
            limit = np.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, size=shape)
        else:
            params[name] = np.zeros(shape)
    for b, h in (("b1", HIDDEN1), ("b2", HIDDEN2)):
        params[b][h:2 * h] = 1.0
    return flatten(params)


class Room:
    """Arrays that every step of a training pass fills anew, so that their memory is asked for once."""

    def __init__(self):
        self.arrays: dict[tuple, np.ndarray] = {}

    def empty(self, name: str, shape: tuple[int, ...], dtype) -> np.ndarray:
        key = name, shape, dtype
        if key not in self.arrays:
            self.arrays[key] = np.empty(shape, dtype)
        return self.arrays[key]


def _lstm_forward(x, W, b, hidden, room):
    """Hidden states of every step, from the inputs of every step.

    Both have the steps first and the windows last, so that each gate of a step is one block of memory.
    """
    steps, inputs, batch = x.shape
    # A sigmoid is taken as tanh(z / 2) / 2 + 1 / 2, so that one call serves all gates; the third is a plain tanh.
    slope = np.full(4 * hidden, 0.5, x.dtype)
    slope[2 * hidden:3 * hidden] = 1.0
    slopes = np.repeat(slope, batch).reshape(-1, batch)
    offsets = 1 - slopes
    weights = np.concatenate([W, b[None]]) * slope
    # What a step multiplies with the weights: its inputs, the state before it and a one for the bias.
    seen = room.empty("seen", (steps + 1, inputs + hidden + 1, batch), x.dtype)
    seen[:-1, :inputs], seen[0, inputs:-1], seen[:, -1] = x, 0.0, 1.0
    gates = room.empty("gates", (steps, 4 * hidden, batch), x.dtype)
    cs, tcs = room.empty("cs", (steps + 1, hidden, batch), x.dtype), room.empty("tcs", (steps, hidden, batch), x.dtype)
    cs[0] = 0.0
    for t in range(steps):
        z, c = gates[t], cs[t + 1]
        np.matmul(weights.T, seen[t], out=z)
        np.tanh(z, out=z)
        z *= slopes
        z += offsets
        np.multiply(z[hidden:2 * hidden], cs[t], out=c)
        c += z[:hidden] * z[2 * hidden:3 * hidden]
        np.tanh(c, out=tcs[t])
        np.multiply(z[3 * hidden:], tcs[t], out=seen[t + 1, inputs:-1])
    return seen[1:, inputs:-1], (seen[:-1], gates, cs, tcs)


def _lstm_backward(dhs, cache, W, hidden, room):
    """Gradients of the inputs, weights and biases, from those of the hidden states."""
    seen, gates, cs, tcs = cache
    steps, _, batch = gates.shape
    inputs = len(W) - hidden
    i, f, g, o = gates.reshape(steps, 4, hidden, batch).transpose(1, 0, 2, 3)
    # How the cell state (first three gates) and the hidden state (last one) change with what goes into each gate.
    slope = np.subtract(1, gates, out=room.empty("slope", gates.shape, gates.dtype))
    slope *= gates
    by = slope.reshape(steps, 4, hidden, batch)
    by[:, 0] *= g
    by[:, 1] *= cs[:-1]
    np.multiply(i, 1 - g * g, out=by[:, 2])
    by[:, 3] *= tcs
    through = np.multiply(tcs, tcs, out=room.empty("through", tcs.shape, tcs.dtype))
    np.subtract(1, through, out=through)
    through *= o
    # The windows of all steps side by side, for one product with what the steps have seen.
    flat = room.empty("flat", (4 * hidden, steps, batch), gates.dtype)
    dz, dx = room.empty("dz", by.shape[1:], by.dtype), room.empty("dx", (steps, inputs, batch), gates.dtype)
    dh_next = dc = np.zeros((hidden, batch), gates.dtype)
    for t in reversed(range(steps)):
        dh = dhs[t] + dh_next
        dc = dh * through[t] + dc
        np.multiply(by[t, :3], dc, out=dz[:3])
        np.multiply(by[t, 3], dh, out=dz[3])
        flat[:, t] = dz.reshape(-1, batch)
        back = W @ dz.reshape(-1, batch)
        dx[t], dh_next = back[:inputs], back[inputs:]
        dc *= f[t]
    side = room.empty("side", (seen.shape[1], steps, batch), seen.dtype)
    side[:] = seen.transpose(1, 0, 2)
    dW = side.reshape(len(side), -1) @ flat.reshape(len(flat), -1).T
    return dx, dW[:-1], dW[-1]


def _forward(p: dict[str, np.ndarray], x: np.ndarray, mask1, mask2, room: Room, draws: int = 1):
    """As ``forward``, with the windows last in all arrays but ``x`` and the masks."""
    h1, c1 = _lstm_forward(x.transpose(1, 2, 0).astype(p["W1"].dtype, copy=False), p["W1"], p["b1"], HIDDEN1, room)
    if draws > 1:
        h1 = np.repeat(h1, draws, axis=2)
    if mask1 is not None:
        mask1 = np.ascontiguousarray(mask1.transpose(1, 2, 0))
        h1 = h1 * mask1
    h2, c2 = _lstm_forward(h1, p["W2"], p["b2"], HIDDEN2, room)
    emb = h2[-1]
    a2 = emb * mask2.T if mask2 is not None else emb
    return emb, p["Wd"].T @ a2 + p["bd"][:, None], (c1, c2, a2, mask1)


def forward(flat: np.ndarray, x: np.ndarray, mask1=None, mask2=None, draws: int = 1):
    """Embeddings (batch, 32), outputs (batch, 8) and what the backward pass needs.

    ``mask1`` (batch, 14, 64) and ``mask2`` (batch, 32) are dropout masks
    already scaled by 1 / (1 - rate); None means dropout off.  All is computed in the precision of ``flat``.
    With ``draws``, each window has so many rows in the masks and results, and the first layer, which
    sees no mask, runs once for all of them.
    """
    emb, y, cache = _forward(unflatten(flat), x, mask1, mask2, Room(), draws)
    return emb.T, y.T, cache


# Windows encoded at a time: their gates fit into a core's cache.
SLICE = 256


def encode(flat: np.ndarray, x: np.ndarray, mask=None, draws: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings and outputs of any number of windows in single precision, ``draws`` rows for each.

    ``mask(rows)`` gives the dropout masks of a slice of these rows.
    """
    flat = flat.astype(np.float32)
    found, step = [], max(1, SLICE // draws)
    for start in range(0, len(x), step):
        part = x[start:start + step]
        rows = slice(start * draws, (start + len(part)) * draws)
        found.append(forward(flat, part, mask(rows) if mask else None, None, draws)[:2])
    return tuple(np.concatenate(part) for part in zip(*found))


def loss_and_grad(flat: np.ndarray, x: np.ndarray, labels: np.ndarray, mask1=None, mask2=None,
                  room: Room | None = None):
    """Mean squared error over known label cells, and its gradient."""
    p, room = unflatten(flat), room or Room()
    _, y, (c1, c2, a2, mask1) = _forward(p, x, mask1, mask2, room)
    known = ~np.isnan(labels.T)
    count = max(int(known.sum()), 1)
    err = np.where(known, y - labels.T, 0).astype(flat.dtype)
    loss = float((err * err).sum() / count)
    dy = err * flat.dtype.type(2 / count)
    grads = {"Wd": a2 @ dy.T, "bd": dy.sum(axis=1)}
    da2 = p["Wd"] @ dy
    dh2 = np.zeros((x.shape[1], HIDDEN2, len(x)), flat.dtype)
    dh2[-1] = da2 * mask2.T if mask2 is not None else da2
    dh1, grads["W2"], grads["b2"] = _lstm_backward(dh2, c2, p["W2"], HIDDEN2, room)
    if mask1 is not None:
        dh1 *= mask1
    _, grads["W1"], grads["b1"] = _lstm_backward(dh1, c1, p["W1"], HIDDEN1, room)
    return loss, flatten(grads)


def dropout_masks(rng: np.random.Generator, batch: int, steps: int, rate: float = DROPOUT):
    keep = 1.0 - rate
    m1 = (rng.random((batch, steps, HIDDEN1), np.float32) < keep) * np.float32(1 / keep)
    m2 = (rng.random((batch, HIDDEN2), np.float32) < keep) * np.float32(1 / keep)
    return m1, m2


class Adam:
    """Adam on a flat weight vector (Kingma and Ba, 2015)."""

    def __init__(self, size: int, lr: float = 1e-3, beta1: float = 0.9, beta2: float = 0.999,
                 eps: float = 1e-7, state=None):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps
        if state is None:
            self.m, self.v, self.t = np.zeros(size, np.float32), np.zeros(size, np.float32), 0
        else:
            self.m, self.v, self.t = state

    def step(self, w: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m += (1 - self.beta1) * (grad - self.m)
        self.v += (1 - self.beta2) * (grad * grad - self.v)
        size = np.sqrt(self.v / (1 - self.beta2 ** self.t)) + self.eps
        return w - self.lr / (1 - self.beta1 ** self.t) * self.m / size


def train_pass(flat: np.ndarray, x: np.ndarray, labels: np.ndarray, seed: int, batch: int = 32,
               lr: float = 1e-3) -> tuple[np.ndarray, float, int]:
    """One epoch of minibatch Adam over one partition's windows, starting from ``flat``, in single precision."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    opt, room = Adam(flat.size, lr=lr), Room()
    w = flat.astype(np.float32)
    x, labels = x.astype(np.float32, copy=False), labels.astype(np.float32, copy=False)
    total = 0.0
    for start in range(0, len(order), batch):
        idx = order[start:start + batch]
        m1, m2 = dropout_masks(rng, len(idx), x.shape[1])
        loss, grad = loss_and_grad(w, x[idx], labels[idx], m1, m2, room)
        w = opt.step(w, grad)
        total += loss * len(idx)
    return w, total, len(x)
