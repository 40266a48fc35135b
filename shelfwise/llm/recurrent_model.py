"""A small gated recurrent language model in numpy.

Token 0 ends a text; the state is zero after it. The output is factored: a
softmax over classes of WIDTH tokens of similar frequency, then one over the
tokens of the class. The last class is the token OTHER alone, which stands for
all words without a token of their own.

States have a row for each unit and a column for each text, so that the values
of a gate lie together in memory.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
CLASSES = 33
OTHER = (CLASSES - 1) * WIDTH
HIDDEN = 24
EMBEDDED = 12
#: Steps of a training window; the state goes on into the next window, gradients do not.
WINDOW = 16
LANES = 1024

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray | None = None, seed: int = 1) -> Weights:
    """Small random weights; with the counts of tokens 0 to OTHER, the biases give each its share from the start."""
    random = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES * WIDTH, EMBEDDED), "input": (EMBEDDED, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "group": (HIDDEN, CLASSES), "token": (CLASSES, HIDDEN, WIDTH)}
    scale = {"embed": 1.0, "input": EMBEDDED**-0.5, "state": HIDDEN**-0.5, "group": 0.05, "token": 0.05}
    w = {k: (scale[k] * random.standard_normal(s)).astype(np.float32) for k, s in shapes.items()}
    shares = np.zeros(CLASSES * WIDTH) if counts is None else np.log(np.pad(counts, (0, WIDTH - 1)) + 0.5)
    groups = np.log(np.exp(shares.reshape(CLASSES, WIDTH)).sum(1))
    w |= {"gates": np.zeros(3 * HIDDEN), "group_bias": groups - groups.mean(), "token_bias": shares.reshape(CLASSES, WIDTH) - groups[:, None]}
    return {k: v.astype(np.float32) for k, v in w.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x += 1
    x *= np.float32(0.5)
    return x


def step(w: Weights, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state after reading a token, and what the gradients need."""
    state = state * (token != 0)
    fresh, held = w["input"].T @ w["embed"][token].T, w["state"].T @ state
    fresh += w["gates"][:, None]
    gates = _sigmoid(fresh[: 2 * HIDDEN] + held[: 2 * HIDDEN])
    keep, reset = gates[:HIDDEN], gates[HIDDEN:]
    new = np.tanh(fresh[2 * HIDDEN :] + reset * held[2 * HIDDEN :])
    return new + keep * (state - new), state, keep, reset, new, held[2 * HIDDEN :]


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of scores, which are kept small enough for them, and the sum of each row."""
    x = np.exp(np.clip(x, -60, 60, out=x))
    return x, x @ np.ones((x.shape[1], 1), x.dtype)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    return x - np.log(_exponentials(x)[1])


def _errors(x: np.ndarray, target: np.ndarray, share: np.float32) -> np.ndarray:
    """The softmax of each row less 1 at its target, times `share`."""
    x, total = _exponentials(x)
    x *= share / total
    x[np.arange(len(target)), target] -= share
    return x


def _by_class(target: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(target // WIDTH, kind="stable")
    edges = np.searchsorted(target[order] // WIDTH, np.arange(CLASSES + 1))
    return [(k, order[edges[k] : edges[k + 1]]) for k in range(CLASSES - 1) if edges[k] < edges[k + 1]]


def log_chances(w: Weights, states: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target after its state, a row here."""
    every = np.arange(len(target))
    total = _log_softmax(states @ w["group"] + w["group_bias"])[every, target // WIDTH]
    for k, rows in _by_class(target):
        total[rows] += _log_softmax(states[rows] @ w["token"][k] + w["token_bias"][k])[np.arange(len(rows)), target[rows] % WIDTH]
    return total


def _gradients(w: Weights, tokens: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients over one window, tokens[t + 1] being the target after tokens[t], and the state at its end."""
    steps = []
    for t in range(len(tokens) - 1):
        steps.append(step(w, tokens[t], state))
        state = steps[-1][0]
    states, target = np.concatenate([s[0].T for s in steps]), tokens[1:].reshape(-1)
    g = {k: np.zeros_like(v) for k, v in w.items()}
    n = np.float32(1 / len(target))
    error = _errors(states @ w["group"] + w["group_bias"], target // WIDTH, n)
    g["group"], g["group_bias"] = states.T @ error, error.sum(0)
    up = error @ w["group"].T
    for k, rows in _by_class(target):
        chosen = states[rows]
        error = _errors(chosen @ w["token"][k] + w["token_bias"][k], target[rows] % WIDTH, n)
        g["token"][k], g["token_bias"][k] = chosen.T @ error, error.sum(0)
        up[rows] += error @ w["token"][k].T
    up = np.ascontiguousarray(up.reshape(len(steps), -1, HIDDEN).transpose(0, 2, 1))
    later = np.zeros_like(state)
    inner, outer = np.empty((2, len(steps), 3 * HIDDEN, state.shape[1]), np.float32)
    for t in reversed(range(len(steps))):
        _, before, keep, reset, new, held = steps[t]
        d = up[t] + later
        kept = d * keep
        d_new = (d - kept) * (1 - new * new)
        inner[t, :HIDDEN] = kept * (before - new) * (1 - keep)
        inner[t, HIDDEN : 2 * HIDDEN] = d_new * held * reset * (1 - reset)
        inner[t, 2 * HIDDEN :] = d_new
        outer[t, : 2 * HIDDEN] = inner[t, : 2 * HIDDEN]
        outer[t, 2 * HIDDEN :] = d_new * reset
        later = (kept + w["state"] @ outer[t]) * (tokens[t] != 0)
        g["state"] += before @ outer[t].T
        g["input"] += w["embed"][tokens[t]].T @ inner[t].T
    g["gates"] = inner.sum((0, 2))
    for k, values in enumerate((w["input"] @ inner).transpose(1, 0, 2)):
        g["embed"][:, k] = np.bincount(tokens[:-1].reshape(-1), values.reshape(-1), len(g["embed"]))
    return g, state


class Trainer:
    """Truncated backpropagation through time with Adam over a stream of tokens."""

    def __init__(self, w: Weights, rate: float):
        self.w, self.rate = {k: v.copy() for k, v in w.items()}, rate
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        self.updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Reads the tokens, cut into equal lanes that advance together."""
        lanes = max(1, min(LANES, len(tokens) // (16 * WINDOW)))
        length = len(tokens) // lanes
        stream = np.ascontiguousarray(tokens[: lanes * length].reshape(lanes, length).T)
        state = np.zeros((HIDDEN, lanes), np.float32)
        for t in range(0, length - 1, WINDOW):
            g, state = _gradients(self.w, stream[t : t + WINDOW + 1], state)
            self.updates += 1
            scale = self.rate * (1 - 0.99**self.updates) ** 0.5 / (1 - 0.9**self.updates)
            for k, x in g.items():
                self.mean[k] += 0.1 * (x - self.mean[k])
                self.square[k] += 0.01 * (x * x - self.square[k])
                self.w[k] -= np.float32(scale) * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-6))


def score(w: Weights, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text, which ends with token 0; first: the n+1 offsets.

    Texts advance together, the longest ones on their own at the end, and
    each carries its state from its first token to its last.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    total = np.zeros(len(size))
    state, last = np.zeros((HIDDEN, len(size)), np.float32), np.zeros(len(size), tokens.dtype)
    ends = np.searchsorted(-size[order], -np.arange(int(size.max(initial=0))), "left")
    held, waiting = [], 0
    for t, live in enumerate(ends.tolist()):
        state = step(w, last[:live], state[:, :live])[0]
        last = tokens[first[order[:live]] + t]
        held.append((state, last))
        waiting += live
        if waiting > 50_000 or t == len(ends) - 1:
            chances = log_chances(w, np.concatenate([s.T for s, _ in held]), np.concatenate([x for _, x in held]))
            total += np.bincount(np.concatenate([order[: len(x)] for _, x in held]), chances, len(total))
            held, waiting = [], 0
    return total
