"""A character tagger: a bidirectional LSTM with a linear-chain CRF on top, in NumPy.

Works on batches of equally long rows of symbol numbers. Scores of single tags
come from both LSTM directions, scores of neighbouring tags from a transition
matrix; both are trained together by the likelihood of the labelled rows.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(symbols: int, tags: int, width: int = 16, hidden: int = 24, seed: int = 0) -> Params:
    rng = np.random.default_rng(seed)
    p = {"embed": rng.normal(0, 0.5, (symbols, width)), "out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in ("ahead", "back"):
        p[f"{way}_in"] = rng.normal(0, width**-0.5, (width, 4 * hidden))
        p[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        p[f"{way}_gates"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return {k: v.astype(np.float32) for k, v in p.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(p: Params, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over x (steps, rows, width), and what the backward pass needs."""
    n = p[f"{way}_state"].shape[0]
    drive = x @ p[f"{way}_in"] + p[f"{way}_gates"]
    h = c = np.zeros((x.shape[1], n), dtype=np.float32)
    states, kept = np.empty((*x.shape[:2], n), dtype=np.float32), []
    for t in range(len(x)):
        z = drive[t] + h @ p[f"{way}_state"]
        gates, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
        i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        before, c = (h, c), f * c + i * g
        u = np.tanh(c)
        h = o * u
        states[t] = h
        kept.append((*before, i, f, o, g, u))
    return states, kept


def _lstm_slopes(p: Params, way: str, x: np.ndarray, kept: list, down: np.ndarray, slopes: Params) -> np.ndarray:
    weights = p[f"{way}_state"]
    to_drive = np.empty((*x.shape[:2], weights.shape[1]), dtype=np.float32)
    to_h, to_c = np.zeros_like(down[0]), np.zeros_like(down[0])
    slopes[f"{way}_state"] = np.zeros_like(weights)
    for t in reversed(range(len(x))):
        h, c, i, f, o, g, u = kept[t]
        to_h = to_h + down[t]
        to_c = to_c + to_h * o * (1 - u * u)
        to_drive[t] = z = np.concatenate([to_c * g * i * (1 - i), to_c * c * f * (1 - f), to_h * u * o * (1 - o), to_c * i * (1 - g * g)], axis=1)
        slopes[f"{way}_state"] += h.T @ z
        to_h, to_c = z @ weights.T, to_c * f
    slopes[f"{way}_in"] = np.einsum("tnw,tng->wg", x, to_drive, optimize=True)
    slopes[f"{way}_gates"] = to_drive.sum(axis=(0, 1))
    return to_drive @ p[f"{way}_in"].T


def _scores(p: Params, rows: np.ndarray) -> tuple[np.ndarray, tuple]:
    x = p["embed"][rows.T]
    ahead, kept_ahead = _lstm(p, "ahead", x)
    back, kept_back = _lstm(p, "back", x[::-1])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ p["out"] + p["bias"], (x, both, kept_ahead, kept_back)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _step(p: Params, rows: np.ndarray, tags: np.ndarray) -> Params:
    """Slopes of the mean negative log-likelihood of the tags."""
    scores, (x, both, kept_ahead, kept_back) = _scores(p, rows)
    steps, n, k = scores.shape
    moves, tags = p["moves"], tags.T
    left, right = np.empty_like(scores), np.zeros_like(scores)
    left[0] = scores[0]
    for t in range(1, steps):
        left[t] = scores[t] + _logsum(left[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(steps - 1)):
        right[t] = _logsum(moves + (scores[t + 1] + right[t + 1])[:, None, :], 2)
    total = _logsum(left[-1], 1)
    down = np.exp(left + right - total[:, None])
    pairs = np.exp(left[:-1, :, :, None] + moves + (scores[1:] + right[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    down[np.arange(steps)[:, None], np.arange(n), tags] -= 1
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    down = (down / n).astype(np.float32)
    slopes = {"moves": pairs / n, "out": np.einsum("tnh,tnk->hk", both, down, optimize=True), "bias": down.sum(axis=(0, 1))}
    to_both = down @ p["out"].T
    half = to_both.shape[2] // 2
    to_x = _lstm_slopes(p, "ahead", x, kept_ahead, to_both[:, :, :half], slopes)
    to_x += _lstm_slopes(p, "back", x[::-1], kept_back, to_both[::-1, :, half:], slopes)[::-1]
    slopes["embed"] = np.zeros_like(p["embed"])
    np.add.at(slopes["embed"], rows.T, to_x)
    return slopes


def train(rows: np.ndarray, tags: np.ndarray, symbols: int, kinds: int, steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Params:
    """Fit by Adam on random batches; without rows, a tagger that has learnt nothing but tag 0."""
    p, rng = new_params(symbols, kinds, seed=seed), np.random.default_rng(seed)
    if not len(rows):
        p["bias"][0] = 100
        return p
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(rows), batch)
        slopes = _step(p, rows[chosen], tags[chosen])
        shrink = min(1.0, 5 / (1e-9 + np.sqrt(sum(float((s**2).sum()) for s in slopes.values()))))
        for k, slope in slopes.items():
            slope = slope * shrink
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            pace = rate * (1 - 0.9 * step / steps)
            p[k] = (p[k] - pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def scores(p: Params, rows: np.ndarray) -> np.ndarray:
    """Scores of every tag (rows, steps, tags) for rows of symbols."""
    return _scores(p, rows)[0].transpose(1, 0, 2)


def decode(p: Params, scores: np.ndarray) -> np.ndarray:
    """The likeliest tags of each row, given scores of single tags (rows, steps, tags)."""
    came = np.empty((scores.shape[1], len(scores), scores.shape[2]), dtype=np.uint8)
    best = scores[:, 0]
    for t in range(1, len(came)):
        options = best[:, :, None] + p["moves"]
        came[t] = options.argmax(axis=1)
        best = options.max(axis=1) + scores[:, t]
    out = np.empty(scores.shape[:2], dtype=np.uint8)
    out[:, -1] = best.argmax(axis=1)
    for t in reversed(range(1, len(came))):
        out[:, t - 1] = came[t][np.arange(len(out)), out[:, t]]
    return out
