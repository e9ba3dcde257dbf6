"""A small causal self-attention model over subword ids, in numpy.

The model predicts the class of the next subword from a window of earlier ones;
within a class, subwords have the shares that they have in the whole corpus after
a subword of the class before, be it in the same word or the one before. This makes a probability for every subword of a
large vocabulary out of a small softmax.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 24  # subwords that a prediction can look back on at most, itself excluded
STRIDE = 20  # new subwords scored by each window after the first
WIDTH = 16
CLASSES = 64
BATCH_WINDOWS = 96
BATCH_TRAINED = 64


@dataclass
class Model:
    classes: np.ndarray  # class of each subword id
    weights: dict[str, np.ndarray]
    within: np.ndarray | None = None  # log10 share of each id in its class, by context


def subword_classes(sequences: list[np.ndarray], vocabulary: int, classes: int = CLASSES,
                    seed: int = 1) -> np.ndarray:
    """Group ids that stand beside the same frequent neighbours, by k-means.

    Ids that ``sequences`` lack share the last class.
    """
    flat = np.concatenate(sequences)
    known, place = np.unique(flat, return_inverse=True)
    found = np.full(vocabulary, classes - 1)
    if len(known) < classes:
        found[known] = np.arange(len(known))
        return found
    frequent = np.argsort(-np.bincount(place))[:256]
    column = np.full(len(known), -1)
    column[frequent] = np.arange(len(frequent))
    profile = np.zeros((len(known), 2 * len(frequent)), np.float32)
    for at, by, shift in ((place[:-1], place[1:], 0), (place[1:], place[:-1], len(frequent))):
        use = column[by] >= 0
        np.add.at(profile, (at[use], column[by[use]] + shift), 1)
    profile = np.sqrt(profile / np.maximum(1, profile.sum(1, keepdims=True)))
    # The most frequent ids start a class each, so that they end up apart.
    centres = profile[frequent[:classes - 1]]
    for _ in range(12):
        own = np.argmax(profile @ centres.T - (centres ** 2).sum(1) / 2, 1)
        for k in np.unique(own):
            centres[k] = profile[own == k].mean(0)
    found[known] = own
    return found


# Added to the scores of keys (rows) that come after the query (column).
_LATER = np.tril(np.full((WINDOW, WINDOW), -1e9, np.float32), -1)


def _attend(w: dict, ids: np.ndarray) -> tuple:
    """What the model knows after each position of each window, and what led to it.

    Keys are the leading axis of what is summed, which numpy does faster.
    """
    x = w["embed"][ids] + w["place"]
    flat = x.reshape(-1, WIDTH)
    q, k, v = ((flat @ w[name]).reshape(x.shape) for name in "qkv")
    s = k @ np.ascontiguousarray(q.transpose(0, 2, 1))
    s += _LATER
    s -= s.max(1, keepdims=True)
    np.exp(s, out=s)
    s /= s.sum(1, keepdims=True)
    a = s.transpose(0, 2, 1)
    z = a @ v
    h = flat + z.reshape(-1, WIDTH) @ w["o"]
    return h.reshape(x.shape), (x, q, k, v, a, z)


def _logits(w: dict, h: np.ndarray) -> np.ndarray:
    """Scores of the classes (rows) for rows of ``h``, the highest of each being 0."""
    logits = w["out"].T @ h.T
    logits += w["bias"][:, None]
    logits -= logits.max(0)
    return logits


def _forward(w: dict, ids: np.ndarray) -> tuple:
    """Class log probabilities after each position of each window, and what led to them."""
    h, before = _attend(w, ids)
    logits = _logits(w, h.reshape(-1, WIDTH))
    logits -= np.log(np.exp(logits).sum(0))
    return logits.T.reshape(*ids.shape, -1), (*before, h)


def _gradients(w: dict, ids: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
    """Mean loss of a batch of full windows and its gradients."""
    logp, (x, q, k, v, a, z, h) = _forward(w, ids)
    n = target.size
    rows = np.indices(target.shape)
    loss = -logp[rows[0], rows[1], target].mean()
    d = np.exp(logp)
    d[rows[0], rows[1], target] -= 1
    d /= n
    flat = lambda m: m.reshape(-1, m.shape[-1])
    g = {"out": flat(h).T @ flat(d), "bias": flat(d).sum(0)}
    dh = d @ w["out"].T
    g["o"] = flat(z).T @ flat(dh)
    dz = dh @ w["o"].T
    da = dz @ v.transpose(0, 2, 1)
    dv = a.transpose(0, 2, 1) @ dz
    ds = a * (da - (da * a).sum(-1, keepdims=True))
    dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
    g |= {name: flat(x).T @ flat(m) for name, m in (("q", dq), ("k", dk), ("v", dv))}
    dx = dh + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
    g["place"] = dx.sum(0)
    g["embed"] = np.zeros_like(w["embed"])
    np.add.at(g["embed"], ids, dx)
    return float(loss), g


def _fit(w: dict, flat: np.ndarray, classes: np.ndarray, steps: int, rate: float,
         r: np.random.Generator) -> None:
    """Improve weights in place by Adam on random windows of ``flat``, of known class."""
    # Both moments, and room for what is worked out from them: fresh arrays cost more than the sums.
    kept = {n: [np.zeros_like(m) for _ in range(4)] for n, m in w.items()}
    for step in range(1, steps + 1):
        at = r.integers(0, len(flat) - WINDOW, BATCH_TRAINED)[:, None] + np.arange(WINDOW)
        _, g = _gradients(w, flat[at], classes[flat[at + 1]])
        for n, (first, second, change, spread) in kept.items():
            np.subtract(g[n], first, out=change)
            change *= 0.1
            first += change
            np.square(g[n], out=spread)
            spread -= second
            spread *= 0.01
            second += spread
            np.divide(first, 1 - 0.9 ** step, out=change)
            change *= rate * (1 - step / (steps + 1))
            np.divide(second, 1 - 0.99 ** step, out=spread)
            np.sqrt(spread, out=spread)
            spread += 1e-8
            change /= spread
            w[n] -= change


def train(sequences: list[np.ndarray], vocabulary: int, end: int, steps: int = 1000,
          rate: float = 0.01, seed: int = 1) -> Model:
    """Fit a model to id sequences; the same input gives the same model."""
    r = np.random.default_rng(seed)
    flat = np.concatenate([[end], *[np.append(s, end) for s in sequences]]).astype(np.int64)
    if len(flat) <= WINDOW + 1:
        flat = np.resize(flat, WINDOW + 2)
    classes = subword_classes([flat], vocabulary)
    normal = lambda *shape: r.normal(0, 0.1, shape).astype(np.float32)
    # Ids that the sequences lack keep an embedding of zero: they are known by place alone.
    known, flat = np.unique(flat, return_inverse=True)
    w = {"embed": normal(len(known), WIDTH), "place": normal(WINDOW, WIDTH),
         "out": normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
    w |= {name: normal(WIDTH, WIDTH) for name in "qkvo"}
    _fit(w, flat, classes[known], steps, rate, r)
    embed = np.zeros((vocabulary, WIDTH), np.float32)
    embed[known] = w["embed"]
    return Model(classes, w | {"embed": embed})


def improve(model: Model, flat: np.ndarray, share: float = 0.05, rate: float = 0.003) -> int:
    """Go on fitting ``model`` in place to about a ``share`` of an id sequence.

    Returns the number of steps taken, none where the sequence is too short.
    """
    steps = round(share * len(flat) / (BATCH_TRAINED * WINDOW))
    if len(flat) <= WINDOW + 1 or not steps:
        return 0
    known, flat = np.unique(flat, return_inverse=True)
    w = model.weights | {"embed": model.weights["embed"][known]}
    _fit(w, flat, model.classes[known], steps, rate, np.random.default_rng(len(flat)))
    model.weights["embed"][known] = w["embed"]
    return steps


def parameters(model: Model) -> np.ndarray:
    """All weights as one vector."""
    return np.concatenate([model.weights[n].ravel() for n in sorted(model.weights)])


def set_parameters(model: Model, values: np.ndarray) -> None:
    """Take the weights from a vector made by ``parameters``."""
    begin = 0
    for n in sorted(model.weights):
        old = model.weights[n]
        model.weights[n] = values[begin:begin + old.size].reshape(old.shape).astype(np.float32)
        begin += old.size


def contexts(model: Model, ids: np.ndarray) -> np.ndarray:
    """What the shares of each of ``ids[1:]`` depend on: the class of the subword before."""
    return model.classes[ids[:-1]]


def set_shares(model: Model, counts: np.ndarray) -> None:
    """Learn the shares within classes from corpus counts by context and id.

    Rare contexts fall back on the shares in all of them, and subwords that the
    corpus lacks get a little.
    """
    def shares(n: np.ndarray) -> np.ndarray:
        return n / np.bincount(model.classes, n, minlength=CLASSES)[model.classes]

    overall = shares(counts.sum(0) + 0.1)
    model.within = np.stack([np.log10(shares(row + 5 * overall)) for row in counts]
                            ).astype(np.float32)


def score(model: Model, sequences: list[np.ndarray], end: int) -> np.ndarray:
    """log10 probability of each sequence, its end included.

    Long sequences are cut into windows that overlap, so that every subword but
    the first few has at least ``WINDOW - STRIDE`` others before it; each is
    scored once. Windows of all sequences are scored together in batches.
    """
    sizes = np.array([len(s) + 1 for s in sequences])  # predictions per sequence
    flat = np.concatenate([np.concatenate([[end], s]) for s in sequences] + [[end]]).astype(int)
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    windows = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), windows)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start, stop = begins[owner] + turn * STRIDE, (begins + sizes)[owner]
    shares = model.within[contexts(model, flat), flat[1:]]
    total = np.add.reduceat(shares.astype(float), begins)
    for a in range(0, len(owner), BATCH_WINDOWS):
        part = slice(a, a + BATCH_WINDOWS)
        at = start[part, None] + np.arange(WINDOW)
        new = (at < stop[part, None]) & ((np.arange(WINDOW) >= WINDOW - STRIDE)
                                         | (turn[part, None] == 0))
        at = np.minimum(at, len(flat) - 2)
        h, _ = _attend(model.weights, flat[at])
        logits = _logits(model.weights, h[new])
        picked = np.zeros(at.shape, np.float32)
        picked[new] = logits[model.classes[flat[at[new] + 1]], np.arange(logits.shape[1])]
        picked[new] -= np.log(np.exp(logits, out=logits).sum(0))
        total += np.bincount(owner[part], picked.sum(1), len(sizes)) / np.log(10)
    return total
