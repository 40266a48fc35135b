"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads short strings once from each side and gives every position a
probability for each label from the two states there. Strings are laid out as
columns in falling order of their length, so that those still being read are
always the first ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
SIDES = ("right", "left")

Weights = dict[str, np.ndarray]


def new_weights(labels: int, seed: int = 1) -> Weights:
    """Small random weights; without any, all labels are equally likely."""
    random = np.random.default_rng(seed)
    w = {"bias": np.zeros(labels)}
    for side in SIDES:
        w[f"{side}_byte"] = 0.3 * random.standard_normal((256, 3 * HIDDEN))
        w[f"{side}_state"] = HIDDEN**-0.5 * random.standard_normal((HIDDEN, 3 * HIDDEN))
        w[f"{side}_label"] = 0.1 * random.standard_normal((HIDDEN, labels))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _read(w: Weights, side: str, letters: np.ndarray, live: list[int]) -> Iterator[tuple[int, np.ndarray, tuple]]:
    """From one side, each position with the states there and what the gradients need."""
    state = np.zeros((letters.shape[1], HIDDEN), np.float32)
    places = range(len(live)) if side == "right" else reversed(range(len(live)))
    for t in places:
        before = state[: live[t]].copy()
        fresh, held = w[f"{side}_byte"][letters[t, : live[t]]], before @ w[f"{side}_state"]
        gates = _sigmoid(fresh[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(fresh[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
        after = new + keep * (before - new)
        state[: live[t]] = after
        yield t, after, (before, keep, reset, new, held[:, 2 * HIDDEN :])


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def log_chances(w: Weights, letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum over the positions of each string of the log-probabilities of the labels; letters[t, i] is byte t of string i."""
    live = [int(np.searchsorted(-sizes, -t, "left")) for t in range(len(letters))]
    marks = {t: states @ w["right_label"] for t, states, _ in _read(w, "right", letters, live)}
    total = np.zeros((len(sizes), len(w["bias"])), np.float32)
    for t, states, _ in _read(w, "left", letters, live):
        total[: live[t]] += _log_softmax(marks[t] + states @ w["left_label"] + w["bias"])
    return total


def gradients(w: Weights, letters: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> tuple[Weights, float]:
    """Gradients of the mean loss over all positions, by backpropagation through time, and that loss."""
    live = [int(np.searchsorted(-sizes, -t, "left")) for t in range(len(letters))]
    steps = {side: {t: (states, held) for t, states, held in _read(w, side, letters, live)} for side in SIDES}
    g, scale, loss = {k: np.zeros_like(v) for k, v in w.items()}, np.float32(1 / sizes.sum()), 0.0
    errors = {}
    for t, k in enumerate(live):
        logs = _log_softmax(sum(steps[side][t][0] @ w[f"{side}_label"] for side in SIDES) + w["bias"])
        loss -= float(logs[np.arange(k), label[:k]].sum() * scale)
        error = np.exp(logs)
        error[np.arange(k), label[:k]] -= 1
        errors[t] = error * scale
        g["bias"] += errors[t].sum(0)
    for side in SIDES:
        later = np.zeros((len(sizes), HIDDEN), np.float32)
        read, inner = [], []
        for t in reversed(steps[side]):
            states, (before, keep, reset, new, held) = steps[side][t]
            g[f"{side}_label"] += states.T @ errors[t]
            d = errors[t] @ w[f"{side}_label"].T + later[: live[t]]
            d_new = d * (1 - keep) * (1 - new * new)
            gates = np.hstack([d * (before - new) * keep * (1 - keep), d_new * held * reset * (1 - reset)])
            back = np.hstack([gates, d_new * reset])
            g[f"{side}_state"] += before.T @ back
            later[: live[t]] = d * keep + back @ w[f"{side}_state"].T
            read.append(letters[t, : live[t]])
            inner.append(np.hstack([gates, d_new]))
        read, inner = np.concatenate(read), np.concatenate(inner)
        order = np.argsort(read, kind="stable")
        used, first = np.unique(read[order], return_index=True)
        g[f"{side}_byte"][used] = np.add.reduceat(inner[order], first)
    return g, loss


class Trainer:
    """Adam over batches of labelled strings."""

    def __init__(self, w: Weights, rate: float = 0.01):
        self.w, self.rate, self.updates = w, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))

    def learn(self, letters: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> float:
        """One update; returns the loss before it."""
        g, loss = gradients(self.w, letters, sizes, label)
        self.updates += 1
        scale = self.rate * (1 - 0.99**self.updates) ** 0.5 / (1 - 0.9**self.updates)
        for k, x in g.items():
            self.mean[k] += 0.1 * (x - self.mean[k])
            self.square[k] += 0.01 * (x * x - self.square[k])
            self.w[k] -= np.float32(scale) * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-6))
        return loss
