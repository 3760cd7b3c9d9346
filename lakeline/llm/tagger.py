"""Character tagger: a bidirectional LSTM with a conditional random field, in numpy.

Arrays are laid out time first (steps, windows, values), so that one step of all
windows is one matrix product.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags each character of fixed-length windows of character codes."""

    def __init__(self, codes: int, tags: int, hidden: int = 24, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.w: dict[str, np.ndarray] = {"out_b": np.zeros(tags), "cross": rng.normal(0, 0.1, (tags, tags))}
        for side in "fb":
            self.w[f"{side}_in"] = rng.normal(0, 0.3, (codes, 4 * hidden))
            self.w[f"{side}_rec"] = rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
            self.w[f"{side}_out"] = rng.normal(0, hidden ** -0.5, (hidden, tags))
            self.w[f"{side}_in"][:, hidden:2 * hidden] += 1  # remember at first
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _lstm(self, side: str, x: np.ndarray, keep: bool):
        """States of one direction over codes x; with ``keep`` also what the
        backward pass needs.  Gates stand in the order input, forget, output, new."""
        h, steps = self.hidden, range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
        state = cell = np.zeros((x.shape[1], h), np.float32)
        out, kept = np.zeros((*x.shape, h), np.float32), []
        enter, recur = self.w[f"{side}_in"], self.w[f"{side}_rec"]
        for t in steps:
            gates = enter[x[t]] + state @ recur
            gates[:, :3 * h] = _sigmoid(gates[:, :3 * h])
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            i, f, o, g = (gates[:, k * h:(k + 1) * h] for k in range(4))
            before, old = cell, state
            cell = f * cell + i * g
            squashed = np.tanh(cell)
            state = o * squashed
            out[t] = state
            if keep:
                kept.append((t, gates, before, old, squashed))
        return out, kept

    def _lstm_back(self, side: str, x: np.ndarray, kept: list, by_out: np.ndarray, grad: dict) -> None:
        h = self.hidden
        by_state = by_cell = np.zeros((x.shape[1], h), np.float32)
        recur, entered = np.zeros_like(self.w[f"{side}_rec"]), np.zeros((*x.shape, 4 * h), np.float32)
        for t, gates, before, old, squashed in reversed(kept):
            i, f, o, g = (gates[:, k * h:(k + 1) * h] for k in range(4))
            by_state = by_state + by_out[t]
            by_cell = by_cell + by_state * o * (1 - squashed ** 2)
            by_gates = np.concatenate([by_cell * g * i * (1 - i), by_cell * before * f * (1 - f),
                                       by_state * squashed * o * (1 - o), by_cell * i * (1 - g ** 2)], axis=1)
            entered[t] = by_gates
            recur += old.T @ by_gates
            by_state, by_cell = by_gates @ self.w[f"{side}_rec"].T, by_cell * f
        chosen = (np.arange(len(self.w[f"{side}_in"]))[:, None] == x.ravel()).astype(np.float32)
        grad[f"{side}_in"], grad[f"{side}_rec"] = chosen @ entered.reshape(-1, 4 * h), recur

    def emissions(self, x: np.ndarray, keep: bool = False):
        forward, kept_f = self._lstm("f", x, keep)
        backward, kept_b = self._lstm("b", x, keep)
        return (forward @ self.w["f_out"] + backward @ self.w["b_out"] + self.w["out_b"],
                (forward, backward, kept_f, kept_b))

    def step(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags y for codes x, and its gradient."""
        score, (forward, backward, kept_f, kept_b) = self.emissions(x, keep=True)
        cross, (steps, n) = self.w["cross"], x.shape
        alpha, beta = np.zeros_like(score), np.zeros_like(score)
        alpha[0] = score[0]
        for t in range(1, steps):
            alpha[t] = score[t] + _lse(alpha[t - 1][:, :, None] + cross, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _lse(cross + (score[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = _lse(alpha[-1], 1)
        at, each = np.arange(steps)[:, None], np.arange(n)
        loss = whole - score[at, each, y].sum(0) - cross[y[:-1], y[1:]].sum(0)
        by_score = np.exp(alpha + beta - whole[:, None])
        by_score[at, each, y] -= 1
        moves = np.exp(alpha[:-1, :, :, None] + cross + (score[1:] + beta[1:])[:, :, None, :] - whole[:, None, None])
        by_cross = moves.sum((0, 1))
        np.subtract.at(by_cross, (y[:-1], y[1:]), 1)
        by_score /= n
        grad = {"cross": by_cross / n, "out_b": by_score.sum((0, 1)),
                "f_out": np.einsum("tnh,tnk->hk", forward, by_score), "b_out": np.einsum("tnh,tnk->hk", backward, by_score)}
        self._lstm_back("f", x, kept_f, by_score @ self.w["f_out"].T, grad)
        self._lstm_back("b", x, kept_b, by_score @ self.w["b_out"].T, grad)
        return float(loss.mean()), grad

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.01, seed: int = 3) -> float:
        """Adam steps on windows x and tags y (steps, windows); the last losses' mean."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.w.items()}
        second = {k: np.zeros_like(v) for k, v in self.w.items()}
        losses = []
        for k in range(1, steps + 1):
            own = rng.integers(0, x.shape[1], min(batch, x.shape[1]))
            loss, grad = self.step(x[:, own], y[:, own])
            losses.append(loss)
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in grad.values()))
            now, clip = rate * (1 - (k - 1) / steps), min(1, 50 / max(norm, 1e-9))
            for name, g in grad.items():
                g = clip * g
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.001 * (g * g - second[name])
                self.w[name] -= (now * (first[name] / (1 - 0.9 ** k)) / (np.sqrt(second[name] / (1 - 0.999 ** k)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely tags (steps, windows), and each one's emission lead over tag 0."""
        score, _ = self.emissions(x)
        cross, steps = self.w["cross"], len(x)
        came = np.zeros(score.shape, np.int8)
        best = score[0]
        for t in range(1, steps):
            ways = best[:, :, None] + cross
            came[t] = ways.argmax(1)
            best = score[t] + ways.max(1)
        tags = np.zeros(x.shape, np.int64)
        tags[-1] = best.argmax(1)
        each = np.arange(x.shape[1])
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t, each, tags[t]]
        return tags, np.take_along_axis(score, tags[:, :, None], 2)[:, :, 0] - score[:, :, 0]
