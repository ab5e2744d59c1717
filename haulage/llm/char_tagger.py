"""Character tagger: a bidirectional LSTM whose tags follow learned transitions (CRF).

Both directions run as one stacked array. Training minimises the negative log
likelihood of whole tag sequences; decoding finds the best sequence.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 0):
        random = np.random.default_rng(seed)
        def start(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"symbol": start(2, symbols, 4 * hidden), "state": start(2, hidden, 4 * hidden),
                        "out": start(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "moves": start(tags, tags)}
        self.weights["symbol"][..., hidden:2 * hidden] += 1  # remember at first

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (length, rows, tags) of symbol rows ``x``, and what training needs."""
        w, size = self.weights, self.weights["state"].shape[1]
        both = np.stack([x, x[:, ::-1]])
        hidden = cell = np.zeros((2, len(x), size), np.float32)
        steps, states = [], []
        for t in range(x.shape[1]):
            gates = np.stack([w["symbol"][d][both[d, :, t]] for d in (0, 1)]) + hidden @ w["state"]
            gates[..., :3 * size] = sigmoid(gates[..., :3 * size])
            gates[..., 3 * size:] = np.tanh(gates[..., 3 * size:])
            take, keep, show, new = np.split(gates, 4, -1)
            before, cell = (hidden, cell), keep * cell + take * new
            hidden = show * np.tanh(cell)
            steps.append((gates, *before, cell))
            states.append(hidden)
        states = np.array(states)
        features = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        return features @ w["out"] + w["bias"], [both, steps, features]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, size = self.weights, self.weights["state"].shape[1]
        scores, (both, steps, features) = self.emissions(x)
        length, rows, tags = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + w["moves"], 1) + scores[t]
            back[-1 - t] = log_sum(w["moves"] + (back[-t] + scores[-t])[:, None], 2)
        total = log_sum(ahead[-1], 1)
        error = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + w["moves"] + (back + scores)[1:, :, None] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        error -= np.eye(tags, dtype=np.float32)[y.T]
        grads = {"moves": pairs, "out": np.einsum("lrf,lrt->ft", features, error), "bias": error.sum((0, 1)),
                 "symbol": np.zeros_like(w["symbol"]), "state": np.zeros_like(w["state"])}
        down = error @ w["out"].T
        down = np.stack([down[..., :size], down[::-1, :, size:]], 1)
        d_hidden = d_cell = np.zeros((2, rows, size), np.float32)
        for t in range(length - 1, -1, -1):
            gates, hidden, cell, after = steps[t]
            take, keep, show, new = np.split(gates, 4, -1)
            d_hidden = d_hidden + down[t]
            curve = np.tanh(after)
            d_cell = d_cell + d_hidden * show * (1 - curve**2)
            d_gates = np.concatenate([d_cell * new * take * (1 - take), d_cell * cell * keep * (1 - keep),
                                      d_hidden * curve * show * (1 - show), d_cell * take * (1 - new**2)], -1)
            for d in (0, 1):
                np.add.at(grads["symbol"][d], both[d, :, t], d_gates[d])
            grads["state"] += hidden.transpose(0, 2, 1) @ d_gates
            d_hidden, d_cell = d_gates @ w["state"].transpose(0, 2, 1), d_cell * keep
        return {name: g / rows for name, g in grads.items()}

    def train(self, x: np.ndarray, y: np.ndarray, rounds: int = 300, rows: int = 64, pace: float = 0.02, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        mean = {n: np.zeros_like(w) for n, w in self.weights.items()}
        square = {n: np.zeros_like(w) for n, w in self.weights.items()}
        for k in range(1, rounds + 1):
            pick = random.integers(0, len(x), rows)
            for name, g in self.gradients(x[pick], y[pick]).items():
                g = np.clip(g, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                step = mean[name] / (1 - 0.9**k) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-6)
                self.weights[name] -= (pace * min(1, 2 - 2 * k / (rounds + 1)) * step).astype(np.float32)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        scores, _ = self.emissions(x)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["moves"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.array(tags[::-1]).T
