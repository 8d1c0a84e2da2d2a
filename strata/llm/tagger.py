"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Labels are 0 for text outside any span, then a begin and an inside label for each kind.
Texts are fed as windows of fixed length; windows of a longer stretch overlap, their
scores are averaged, and one best path is decoded over the whole stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 48
PAD = 0
CHARS = 129  # ASCII characters as they are, 128 for all others


def characters(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), CHARS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Weights by name; ``fit`` trains them, ``tag`` labels stretches of characters."""

    def __init__(self, kinds: int, hidden: int = 20, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = 1 + 2 * kinds
        self.hidden = hidden
        draw = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {
            "out": draw(2 * hidden, self.labels),
            "bias": np.zeros(self.labels, np.float32),
            "steps": draw(self.labels, self.labels),
        }
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(CHARS, 4 * hidden), f"{way}_own": draw(hidden, 4 * hidden)}
            self.weights[f"{way}_in"][:, hidden : 2 * hidden] += 1  # remember by default

    def _lstm(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States (time, batch, hidden) for windows ``x`` (batch, time), and what training needs."""
        n, (into, own) = self.hidden, (self.weights[f"{way}_in"], self.weights[f"{way}_own"])
        h = c = np.zeros((len(x), n), np.float32)
        states, kept = np.empty((x.shape[1], len(x), n), np.float32), []
        for t in range(x.shape[1]):
            z = into[x[:, t]] + h @ own
            gates, g = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            kept.append((*before, i, f, o, g, squashed))
        return states, kept

    def _lstm_gradients(self, x: np.ndarray, way: str, kept: list, given: np.ndarray) -> dict[str, np.ndarray]:
        own = self.weights[f"{way}_own"]
        d_in, d_own = np.zeros((CHARS, 4 * self.hidden), np.float32), np.zeros_like(own)
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h0, c0, i, f, o, g, squashed = kept[t]
            dh = dh + given[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1
            )
            np.add.at(d_in, x[:, t], dz)
            d_own += h0.T @ dz
            dh, dc = dz @ own.T, dc * f
        return {f"{way}_in": d_in, f"{way}_own": d_own}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        ahead, a = self._lstm(x, "ahead")
        back, b = self._lstm(x[:, ::-1], "back")
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ self.weights["out"] + self.weights["bias"], states, (a, b)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of labels ``y`` and its gradient for each weight."""
        scores, states, (a, b) = self._scores(x)
        steps, (times, batch, _), rows = self.weights["steps"], scores.shape, np.arange(len(x))
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, times):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + steps, 1)
        for t in range(times - 2, -1, -1):
            beta[t] = _log_sum(steps + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        d_steps = np.zeros_like(steps)
        gold = scores[0, rows, y[:, 0]].copy()
        for t in range(times):
            d_scores[t, rows, y[:, t]] -= 1
            if t:
                pair = alpha[t - 1][:, :, None] + steps + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
                d_steps += np.exp(pair).sum(0)
                np.subtract.at(d_steps, (y[:, t - 1], y[:, t]), 1)
                gold += scores[t, rows, y[:, t]] + steps[y[:, t - 1], y[:, t]]
        d_states = d_scores @ self.weights["out"].T
        found = {
            "out": np.einsum("tbh,tbl->hl", states, d_scores),
            "bias": d_scores.sum((0, 1)),
            "steps": d_steps,
            **self._lstm_gradients(x, "ahead", a, d_states[..., : self.hidden]),
            **self._lstm_gradients(x[:, ::-1], "back", b, d_states[::-1, :, self.hidden :]),
        }
        return float((total - gold).mean()), {k: v / batch for k, v in found.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> Tagger:
        """Adam over shuffled batches; the same windows always give the same weights."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                _, grads = self.gradients(x[order[at : at + batch]], y[order[at : at + batch]])
                step += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    scale = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] -= (scale * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype(np.float32)
        return self

    def tag(self, stretches: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Labels for each stretch of characters, of any length."""
        if not stretches:
            return []
        # All stretches in one row of characters, each followed by a window of padding.
        sizes = np.array([len(s) for s in stretches])
        starts = np.concatenate([[0], np.cumsum(sizes + WINDOW)])
        line = np.full(starts[-1], PAD)
        for start, own in zip(starts, stretches, strict=False):
            line[start : start + len(own)] = own
        first = np.concatenate([np.arange(s, s + max(n - WINDOW // 2, 1), WINDOW // 2) for s, n in zip(starts, sizes, strict=False)])
        places = first[:, None] + np.arange(WINDOW)
        total, count = np.zeros((len(line), self.labels), np.float32), np.zeros(len(line), np.float32)
        for at in range(0, len(places), 2048):
            own = places[at : at + 2048]
            scores = self._scores(line[own])[0].transpose(1, 0, 2)
            for half in (slice(0, WINDOW // 2), slice(WINDOW // 2, WINDOW)):  # no place twice in either half
                total[own[:, half]] += scores[:, half]
                count[own[:, half]] += 1
        total /= np.maximum(count, 1)[:, None]
        total[line == PAD, 1:] -= 1e4
        path = self._best_path(total, starts)
        return [path[s : s + n] for s, n in zip(starts, sizes, strict=False)]

    def _best_path(self, scores: np.ndarray, starts: np.ndarray, lanes: int = 64) -> np.ndarray:
        """Viterbi over all stretches, side by side in lanes of whole stretches."""
        ends = np.unique(starts[np.searchsorted(starts, np.linspace(0, starts[-1], lanes + 1))])
        length = int(np.diff(ends).max())
        at = np.minimum(ends[:-1, None] + np.arange(length), len(scores) - 1)
        steps, best = self.weights["steps"], scores[at[:, 0]]
        origin = np.empty((length, *best.shape), np.int8)
        for t in range(1, length):
            options = best[:, :, None] + steps
            origin[t] = options.argmax(1)
            best = options.max(1) + scores[at[:, t]]
        path, labels = np.empty((len(at), length), np.int8), best.argmax(1)
        for t in range(length - 1, -1, -1):
            path[:, t] = labels
            if t:
                labels = origin[t][np.arange(len(at)), labels]
        return np.concatenate([p[: e - s] for p, s, e in zip(path, ends, ends[1:], strict=False)])
