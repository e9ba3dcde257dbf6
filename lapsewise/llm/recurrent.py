"""A small bidirectional gated recurrent network over bytes, in numpy.

One network reads a text forwards, another backwards, and both together give
every position probabilities of the classes. Texts are read in windows of
``WINDOW`` bytes, many at a time: arrays hold a row per hidden unit and a column
per window.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 8
# Windows read together; their states fit in a processor's cache.
BLOCK = 4096
DIRECTIONS = ("ahead", "back")


def _new_weights(classes: int, r: np.random.Generator) -> dict[str, np.ndarray]:
    normal = lambda scale, *shape: r.normal(0, scale, shape).astype(np.float32)
    w = {"bias": np.zeros((classes, 1), np.float32)}
    for d in DIRECTIONS:
        # Rows of a byte's table and of the recurrent matrix: keep, reset and candidate.
        w |= {f"{d}_bytes": normal(0.1, 256, 3 * HIDDEN), f"{d}_states": normal(0.3, 3 * HIDDEN, HIDDEN),
              f"{d}_out": normal(0.3, classes, HIDDEN)}
    return w


def _logistic(x: np.ndarray) -> None:
    """In place; by the hyperbolic tangent, which never overflows."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


def _read(w: dict, d: str, ids: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Logits that one direction gives each position, as (position, class, window).

    ``ids`` has a row per position. ``trace`` receives what the gradients need.
    """
    table, states, out = w[f"{d}_bytes"], w[f"{d}_states"], w[f"{d}_out"]
    logits = np.empty((len(ids), len(out), ids.shape[1]), np.float32)
    h = np.zeros((HIDDEN, ids.shape[1]), np.float32)
    past = np.empty((3 * HIDDEN, ids.shape[1]), np.float32)
    for t in range(len(ids)) if d == "ahead" else reversed(range(len(ids))):
        gates = np.ascontiguousarray(np.take(table, ids[t], axis=0, mode="clip").T)
        np.matmul(states, h, out=past)
        gates[:2 * HIDDEN] += past[:2 * HIDDEN]
        _logistic(gates[:2 * HIDDEN])
        keep, reset, new = np.split(gates, 3)
        new += reset * past[2 * HIDDEN:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((t, h, gates, past[2 * HIDDEN:].copy()))
        h = new + keep * (h - new)
        np.matmul(out, h, out=logits[t])
    return logits


def _unroll(w: dict, d: str, trace: list, of_logits: np.ndarray, ids: np.ndarray) -> dict:
    """Gradients of one direction by backpropagation through time."""
    states, out = w[f"{d}_states"], w[f"{d}_out"]
    g_states, g_out = np.zeros_like(states), np.zeros_like(out)
    of_gates = np.empty((len(ids), 3 * HIDDEN, ids.shape[1]), np.float32)
    dh = np.zeros((HIDDEN, ids.shape[1]), np.float32)
    for t, before, gates, past in reversed(trace):
        keep, reset, new = np.split(gates, 3)
        g_out += of_logits[t] @ (new + keep * (before - new)).T
        dh = dh + out.T @ of_logits[t]
        d_new = dh * (1 - keep) * (1 - new * new)
        d_keep = dh * (before - new) * keep * (1 - keep)
        d_reset = d_new * past * reset * (1 - reset)
        of_gates[t] = np.concatenate([d_keep, d_reset, d_new])
        to_states = np.concatenate([d_keep, d_reset, d_new * reset])
        g_states += to_states @ before.T
        dh = dh * keep + states.T @ to_states
    by_gate = of_gates.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
    table = np.stack([np.bincount(ids.ravel(), row, 256) for row in by_gate], 1)
    return {f"{d}_bytes": table, f"{d}_states": g_states, f"{d}_out": g_out}


def _probabilities(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def gradients(w: dict, ids: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
    """Mean loss over all positions of the windows ``ids`` (a column each), and its gradients."""
    traces = {d: [] for d in DIRECTIONS}
    p = _probabilities(sum(_read(w, d, ids, traces[d]) for d in DIRECTIONS) + w["bias"])
    column = np.arange(len(target))
    loss = -np.log(np.maximum(p[:, target, column], 1e-30)).mean()
    p[:, target, column] -= 1
    p /= ids.size
    g = {"bias": p.sum((0, 2))[:, None]}
    for d in DIRECTIONS:
        g |= _unroll(w, d, traces[d], p, ids)
    return float(loss), g


def train(passages: list[bytes], target: np.ndarray, classes: int, steps: int = 300,
          batch: int = 256, rate: float = 0.02, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network to passages and their classes by Adam; equal input gives equal weights.

    Every step takes a window at a random place of random passages. Shorter
    passages are filled up with zero bytes, as ``pooled`` does.
    """
    r = np.random.default_rng(seed)
    w = _new_weights(classes, r)
    first = {n: np.zeros_like(m) for n, m in w.items()}
    second = {n: np.zeros_like(m) for n, m in w.items()}
    for step in range(1, steps + 1):
        rows = r.integers(0, len(passages), batch)
        ids = np.zeros((batch, WINDOW), np.uint8)
        for own, k in zip(ids, rows):
            at = r.integers(0, max(1, len(passages[k]) - WINDOW + 1))
            part = passages[k][at:at + WINDOW]
            own[:len(part)] = np.frombuffer(part, np.uint8)
        _, g = gradients(w, ids.T.astype(np.intp), target[rows])
        for n in w:
            first[n] += 0.1 * (g[n] - first[n])
            second[n] += 0.01 * (g[n] ** 2 - second[n])
            w[n] -= (rate * (1 - step / (steps + 1)) * (first[n] / (1 - 0.9 ** step))
                     / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def pooled(w: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Mean of the class probabilities over all positions of each text, which is not empty."""
    sizes = np.array([len(t) for t in texts])
    windows = -(-sizes // WINDOW)
    begins = np.cumsum(windows) - windows
    flat = np.zeros(windows.sum() * WINDOW, np.uint8)
    for begin, text in zip(begins * WINDOW, texts):
        flat[begin:begin + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), windows)
    filled = sizes[owner] - (np.arange(len(owner)) - begins[owner]) * WINDOW  # over WINDOW if more follow
    total = np.zeros((len(w["bias"]), len(texts)))
    for a in range(0, len(owner), BLOCK):
        part = slice(a, a + BLOCK)
        ids = flat[a * WINDOW:(a + BLOCK) * WINDOW].reshape(-1, WINDOW).T.astype(np.intp, order="C")
        p = _probabilities(sum(_read(w, d, ids) for d in DIRECTIONS) + w["bias"])
        p *= (np.arange(WINDOW)[:, None] < filled[part])[:, None]
        for k, row in enumerate(p.sum(0)):
            total[k] += np.bincount(owner[part], row, len(texts))
    return (total / sizes).T
