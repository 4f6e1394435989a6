"""A small causal self-attention model of token ids, in NumPy.

From the tokens before a position, one attention head and a hidden layer choose
weights for a few distributions over the vocabulary; their mixture is the
prediction. The weights of the network follow the gradient, the distributions
are re-estimated from what each of them was responsible for.

A text is scored in windows of 48 tokens that overlap by 32. Each token is
scored in one window only, where it sees 32 to 47 tokens before it, or all
there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW, STEP = 48, 16
DIM, MIXED = 16, 32
_BATCH = 64  # runs of windows scored at once
_RUN = 8  # windows that follow each other and share what is computed of their tokens
_LARGE = 60  # powers of e up to this one, and sums of their products, fit a 32-bit float

_DISTANCE = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)


@dataclass
class Model:
    """``end`` is the id that stands before and after each text."""

    end: int
    weights: dict[str, np.ndarray]
    mixed: np.ndarray  # (ids, MIXED): each column is a distribution

    def tables(self) -> dict[str, np.ndarray]:
        """What the first layer makes of each id, computed once instead of for each token."""
        w = self.weights
        return {name: w["embed"] @ w[name] + (w["shift"] if name == "own" else 0) for name in ("query", "key", "value", "own")}


def windows(first: np.ndarray, run: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Positions that each run of windows covers, and how many of each window's lie before its text (to be hidden).

    Text t has its tokens at ``first[t]:first[t + 1]``; positions past its end
    repeat the last one. The windows of a run follow each other at a distance
    of STEP, also from one text to the next.
    """
    counts = -(-np.diff(first) // STEP)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = STEP * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    scored = np.minimum((first[text] + begin)[:, None] + np.arange(STEP), first[text + 1][:, None] - 1)
    before = np.maximum(WINDOW - STEP - begin, 0)
    if more := -len(scored) % run:  # the last run is filled up with repeats of the last position
        scored = np.concatenate([scored, np.full((more, STEP), scored[-1, -1])])
        before = np.append(before, np.zeros(more, dtype=before.dtype))
    blocks = np.arange(0, len(scored), run)[:, None] + np.arange(1 - WINDOW // STEP, run)
    return scored[np.maximum(blocks, 0)].reshape(len(blocks), -1), before.reshape(-1, run)


def _fresh(scored: np.ndarray) -> np.ndarray:
    """Which positions are not repeats past the end of a text; those come first in their right place."""
    return np.append(True, np.diff(scored.ravel()) != 0)


def _in_windows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of each window of each run, as rows and as columns. Small products are fastest if both lie ready."""

    def cut(x: np.ndarray, axis: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(x, WINDOW, axis=axis)

    return cut(x, 1)[:, ::STEP].swapaxes(2, 3), cut(np.ascontiguousarray(x.swapaxes(1, 2)), 2)[:, :, ::STEP].swapaxes(1, 2)


def _total(x: np.ndarray, width: int) -> np.ndarray:
    """Sums over the last axis, each repeated ``width`` times: arrays of one shape are combined faster than rows with numbers."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], width), dtype=x.dtype)).reshape(*x.shape[:-1], width)


def _plus(x: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Add ``row`` to each row of ``x``, in place and STEP rows at a time."""
    wide = x.reshape(-1, STEP * len(row))
    wide += np.tile(row, STEP)
    return x


def _powers(x: np.ndarray) -> np.ndarray:
    """e to each number, in place; rows with large numbers are first shifted, as only proportions within a row matter."""
    if max(x.max(), -x.min()) > _LARGE:
        x -= x.max(axis=-1, keepdims=True)
    return np.exp(x, out=x)


def _attention(query: np.ndarray, key: np.ndarray, near: np.ndarray, before: np.ndarray) -> np.ndarray:
    """What each scored position makes of each position of its window; not yet divided by the sum."""
    scores = query @ key
    early = np.nonzero(before)
    shown = np.arange(WINDOW) >= before[early][:, None, None]
    if max(scores.max(), -scores.min()) + np.abs(near).max() > _LARGE:
        scores += np.where(_DISTANCE < 0, np.float32(-1e9), near[np.maximum(_DISTANCE, 0)])
        scores[early] = np.where(shown, scores[early], np.float32(-1e9))
        scores -= scores.max(axis=-1, keepdims=True)
        return np.exp(scores, out=scores)
    np.exp(scores, out=scores)
    scores *= np.where(_DISTANCE < 0, np.float32(0), np.exp(near)[np.maximum(_DISTANCE, 0)])
    scores[early] *= shown
    return scores


def log_probabilities(model: Model, tables: dict[str, np.ndarray], seen: np.ndarray, due: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token in ``due``, after those in ``seen`` up to its position."""
    out = np.empty(len(due))
    w = model.weights
    at, before = windows(first, _RUN)
    for a in range(0, len(at), _BATCH):
        here = at[a : a + _BATCH]
        scored = here[:, WINDOW - STEP :]
        x, last = seen[here], seen[scored].reshape(len(here), -1, STEP)
        weight = _attention(tables["query"].take(last, axis=0), _in_windows(tables["key"].take(x, axis=0))[1], w["near"], before[a : a + _BATCH])
        hidden = weight @ _in_windows(tables["value"].take(x, axis=0))[0]
        hidden /= _total(weight, DIM)
        hidden += tables["own"].take(last, axis=0)
        share = _powers(_plus(np.tanh(hidden, out=hidden).reshape(-1, DIM) @ w["choose"], w["usual"]))
        flat, fresh = scored.ravel(), _fresh(scored)
        chance = np.einsum("nk,nk->n", share, model.mixed.take(due[flat], axis=0)) / _total(share, 1)[:, 0]
        out[flat[fresh]] = np.log(chance[fresh])
    return out


def start(size: int, seed: int = 0) -> Model:
    """An untrained model of ids below ``size - 1``; the last id marks the ends of texts."""
    rng = np.random.default_rng(seed)

    def normal(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    w = {
        "embed": normal(size, DIM), "query": normal(DIM, DIM), "key": normal(DIM, DIM), "value": normal(DIM, DIM), "own": normal(DIM, DIM),
        "near": np.zeros(WINDOW, np.float32), "shift": np.zeros(DIM, np.float32), "choose": normal(DIM, MIXED), "usual": np.zeros(MIXED, np.float32),
    }
    mixed = np.exp(normal(size, MIXED, scale=0.5))
    return Model(size - 1, w, mixed / mixed.sum(axis=0))


def estimated(held: np.ndarray, uses: np.ndarray, varied: np.ndarray | float = 1.0) -> np.ndarray:
    """Distributions from what each was responsible for. Ids that never occurred get a tenth of an occurrence."""
    return _distributions(held, _expected(uses, varied))


def _expected(uses: np.ndarray, varied: np.ndarray | float) -> np.ndarray:
    """What each distribution is taken to be responsible for beforehand."""
    return (20 * (uses + 0.1) / (uses.sum() + 0.1 * len(uses))).astype(np.float32)[:, None] * varied


def _distributions(held: np.ndarray, expected: np.ndarray) -> np.ndarray:
    mixed = held + expected
    mixed /= np.ones(len(mixed), dtype=mixed.dtype) @ mixed
    return mixed.astype(np.float32, copy=False)


class Learner:
    """Trains a model on texts that arrive bit by bit. ``uses`` counts the tokens learnt from, by id."""

    def __init__(self, model: Model, rate: float = 0.02, seed: int = 0):
        size = model.end + 1
        self.model = Model(model.end, {name: x.copy() for name, x in model.weights.items()}, model.mixed)
        self.rate, self.steps, self.rng = rate, 0, np.random.default_rng(seed)
        self.uses = np.zeros(size)
        self.held = np.zeros((size, MIXED), dtype=np.float32)  # divided by ``fade``, so that older steps fade by one number
        self.fade = 1.0
        self.varied = model.mixed / model.mixed.mean(axis=1, keepdims=True)
        self.expected = self.varied
        self.slope = np.zeros_like(model.weights["embed"])  # of vectors, used again in each step
        self.moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in model.weights.items()}

    def responsible(self) -> np.ndarray:
        """Every use of an id, the first as much as the last, shared out among the distributions."""
        total = self.held.sum(axis=1, keepdims=True)
        return self.uses[:, None] * np.where(total > 0, self.held / np.maximum(total, 1e-30), 1 / MIXED)

    def learn(self, due: np.ndarray, first: np.ndarray, again: bool = False, batch: int = 320) -> None:
        """Go once through all windows of some texts, whose ids include their ends, in random order of their runs."""
        if not again:
            self.uses += np.bincount(due, minlength=len(self.uses))
        self.expected = _expected(self.uses, self.varied)
        if not self.steps:
            self._estimate()
        due = due.astype(np.min_scalar_type(self.model.end))  # narrow ids are sorted faster
        seen = np.append(due.dtype.type(self.model.end), due[:-1])
        at, before = windows(first, _RUN)
        x, y = seen.take(at), due.take(at[:, WINDOW - STEP :])
        real = _fresh(at[:, WINDOW - STEP :]).reshape(y.shape)
        order = self.rng.permutation(len(at))
        for chosen in np.array_split(order, -(-len(order) * _RUN // batch)):
            self._step(x[chosen], y[chosen].ravel(), real[chosen].ravel(), before[chosen])
        self._estimate()

    def _estimate(self) -> None:
        self.model.mixed = _distributions(self.held * np.float32(self.fade), self.expected)

    def _step(self, x: np.ndarray, y: np.ndarray, real: np.ndarray, before: np.ndarray) -> None:
        self.steps += 1
        slope, (met, share) = _slopes(self.model, x, y, real, before, self.slope)
        self.fade *= 1 - 1 / (10 + self.steps / 4)
        if self.fade < 1e-6:
            self.held *= self.fade
            self.fade = 1.0
        ids, sums = _summed(y, share)
        self.held[ids] += sums * np.float32(real.sum() / self.fade)
        if self.steps % (5 if self.steps < 100 else 20) == 0:
            self._estimate()
        for name, g in slope.items():
            rows = met if name == "embed" else slice(None)  # the vectors of all other ids stay
            g, (mean, square) = g[rows], self.moments[name]
            mean[rows] = m = 0.9 * mean[rows] + 0.1 * g
            square[rows] = v = 0.99 * square[rows] + 0.01 * g * g
            self.model.weights[name][rows] -= self.rate / (1 - 0.9**self.steps) * m / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-6)


def train(texts: list[np.ndarray], size: int, steps: int = 240) -> Model:
    """Fit a model to a few token arrays without ends, going through them until ``steps`` are done."""
    learner = Learner(start(size))
    due = np.concatenate([np.append(t, size - 1) for t in texts])
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    while learner.steps < steps:
        learner.learn(due, first, again=learner.steps > 0)
    return learner.model


def _summed(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct id, and the sum of its rows."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[begins], np.add.reduceat(rows.take(order, axis=0), begins, axis=0)


def _slopes(model: Model, x: np.ndarray, y: np.ndarray, real: np.ndarray, before: np.ndarray, embed: np.ndarray | None = None) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Gradient of the mean loss for every weight, the ids met, and what each distribution did for each token, as shares of one.

    The slopes of vectors are written to ``embed``, if it is given, at the ids met only.
    """
    w = model.weights
    e = w["embed"].take(x, axis=0)
    every, last = e.reshape(-1, DIM), e[:, WINDOW - STEP :].reshape(-1, DIM)
    shape = (len(x), -1, STEP, DIM)
    query = (last @ w["query"]).reshape(shape)
    both, columns = _in_windows((every @ np.hstack([w["key"], w["value"]])).reshape(*x.shape, -1))
    weight = _attention(query, columns[:, :, :DIM], w["near"], before)
    total = _total(weight, DIM)
    found = weight @ both[..., DIM:]
    found /= total
    flat = last @ w["own"]
    flat += found.reshape(-1, DIM)
    np.tanh(_plus(flat, w["shift"]), out=flat)
    # Tokens that aren't real weigh nothing from here on.
    real = (real / real.sum()).astype(np.float32)[:, None]
    prior = _powers(_plus(flat @ w["choose"], w["usual"]))
    share = prior * model.mixed.take(y, axis=0)
    prior *= real / _total(prior, 1)
    share *= real / _total(share, 1)

    d_choice = np.subtract(prior, share, out=prior)
    d_hidden = d_choice @ w["choose"].T
    d_hidden -= d_hidden * flat * flat
    d_found = d_hidden.reshape(shape) / total
    d_score = d_found @ columns[:, :, DIM:]
    d_score -= _total(d_found * found, 1)
    d_score *= weight
    d_query = (d_score @ both[..., :DIM]).reshape(-1, DIM)
    d_key, d_value = _overlaid(d_score.swapaxes(2, 3) @ query), _overlaid(weight.swapaxes(2, 3) @ d_found)
    d_e = d_key @ w["key"].T
    d_e += d_value @ w["value"].T
    d_e = d_e.reshape(e.shape)
    d_last = d_query @ w["query"].T
    d_last += d_hidden @ w["own"].T
    d_e[:, WINDOW - STEP :] += d_last.reshape(len(x), -1, DIM)
    embed = np.zeros_like(w["embed"]) if embed is None else embed
    ids, sums = _summed(x.ravel(), d_e.reshape(-1, DIM))
    embed[ids] = sums
    near = np.bincount(np.maximum(_DISTANCE, 0).ravel(), d_score.sum(axis=(0, 1)).ravel(), WINDOW).astype(np.float32)

    def outer(a: np.ndarray, b: np.ndarray) -> np.ndarray:  # run by run, as long products are slower
        return (a.reshape(len(x), -1, a.shape[1]).swapaxes(1, 2) @ b.reshape(len(x), -1, b.shape[1])).sum(axis=0)

    one = np.ones(len(flat), dtype=flat.dtype)
    return {
        "embed": embed, "query": outer(last, d_query), "key": outer(every, d_key), "value": outer(every, d_value), "own": outer(last, d_hidden),
        "near": near, "shift": one @ d_hidden, "choose": outer(flat, d_choice), "usual": one @ d_choice,
    }, (ids, share)


def _overlaid(x: np.ndarray) -> np.ndarray:
    """What all windows of a run add up to for each of its positions."""
    runs, count = x.shape[:2]
    parts = x.reshape(runs, count, WINDOW // STEP, -1)
    out = np.zeros((runs, count + WINDOW // STEP - 1, STEP * DIM), dtype=x.dtype)
    for k in range(WINDOW // STEP):
        out[:, k : k + count] += parts[:, :, k]
    return out.reshape(-1, DIM)
