"""A character-level bidirectional LSTM with CRF transitions, in numpy.

The tagger reads windows of character classes, one LSTM from each side, and
scores a tag for every character; transitions between tags are learnt with them,
and Viterbi decoding finds the best path. It is small enough to train in seconds
on the driver and to be sent to every task.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Tags windows of ``classes`` character classes with ``tags`` tags; ``hidden`` units read from each side."""

    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 3):
        draw = np.random.default_rng(seed)
        weight = lambda *shape: (draw.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        self.hidden = hidden
        self.p = {"out": weight(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        self.p |= {"read": weight(2, classes, 4 * hidden), "keep": weight(2, hidden, 4 * hidden)}
        self.p["read"][:, :, hidden: 2 * hidden] += 0.5  # forget little at first

    def _read(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) of both sides together, and what the gradient needs.

        The second side reads the windows backwards; the two take each step together.
        """
        n, sides = self.hidden, np.stack([x, x[::-1]], 1)
        h = c = np.zeros((2, x.shape[1], n), np.float32)
        out, trace = np.empty((len(x), *h.shape), np.float32), []
        for t, codes in enumerate(sides):
            z = self.p["read"][[[0], [1]], codes] + h @ self.p["keep"]
            gates, new = _sigmoid(z[..., : 3 * n]), np.tanh(z[..., 3 * n:])
            i, f, o = gates[..., :n], gates[..., n: 2 * n], gates[..., 2 * n:]
            before, c_before = h, c
            c = f * c + i * new
            squashed = np.tanh(c)
            out[t] = h = o * squashed
            trace.append((codes, before, c_before, i, f, o, new, squashed))
        return np.concatenate([out[:, 0], out[::-1, 1]], 2), trace

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of windows ``x`` (time, window)."""
        return self._read(x)[0] @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag path (time, window) by Viterbi."""
        e = self.scores(x)
        best, back = e[0], []
        for t in range(1, len(e)):
            ways = best[:, :, None] + self.p["move"]
            back.append(ways.argmax(1))
            best = ways.max(1) + e[t]
        path = [best.argmax(1)]
        for choice in reversed(back):
            path.append(choice[np.arange(len(choice)), path[-1]])
        return np.stack(path[::-1])

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the paths ``y`` and its gradient."""
        both, trace = self._read(x)
        e, move, (steps, n) = both @ self.p["out"] + self.p["bias"], self.p["move"], x.shape
        ahead, behind = [e[0]], [np.zeros_like(e[0])]
        for t in range(1, steps):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + move, 1) + e[t])
            behind.append(_logsumexp(move + (e[steps - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total, rows = _logsumexp(ahead[-1], 1), np.arange(n)
        de = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        gold = e[np.arange(steps)[:, None], rows, y].sum(0) + move[y[:-1], y[1:]].sum(0)
        d_move = np.zeros_like(move)
        for t in range(1, steps):
            d_move += np.exp(ahead[t - 1][:, :, None] + move + (e[t] + behind[t] - total[:, None])[:, None, :]).sum(0)
        np.add.at(d_move, (y[:-1].ravel(), y[1:].ravel()), -1)
        de[np.arange(steps)[:, None], rows, y] -= 1
        flat = de.reshape(-1, de.shape[2])
        grad = {"out": both.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0), "move": d_move}
        d_both = de @ self.p["out"].T
        d_sides = np.stack([d_both[:, :, : self.hidden], d_both[::-1, :, self.hidden:]], 1)
        grad |= {"read": np.zeros_like(self.p["read"]), "keep": np.zeros_like(self.p["keep"])}
        dh = dc = np.zeros((2, n, self.hidden), np.float32)
        for d_out, (codes, before, c_before, i, f, o, new, squashed) in zip(d_sides[::-1], reversed(trace)):
            dh = dh + d_out
            dc = dc + dh * o * (1 - squashed * squashed)
            dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new * new)], 2)
            np.add.at(grad["read"], ([[0], [1]], codes), dz)
            grad["keep"] += before.transpose(0, 2, 1) @ dz
            dh, dc = dz @ self.p["keep"].transpose(0, 2, 1), dc * f
        return float((total - gold).mean()), {k: g / n for k, g in grad.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 5) -> "CharTagger":
        """Adam on random batches of windows ``x`` and tag paths ``y``, both (window, time)."""
        draw, m, v = np.random.default_rng(seed), {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}
        for step in range(1, steps + 1 if len(x) else 0):
            rows = draw.integers(0, len(x), batch)
            _, grad = self.gradient(x[rows].T, y[rows].T)
            size = max(1.0, sum(float((g * g).sum()) for g in grad.values()) ** 0.5 / 5)
            for k, g in grad.items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g / size, 0.99 * v[k] + 0.01 * (g / size) ** 2
                change = m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-7)
                self.p[k] = (self.p[k] - rate * (1 - 0.9 * step / steps) * change).astype(np.float32)
        return self
