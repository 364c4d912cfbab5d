"""A small bidirectional gated recurrent network over bytes, in numpy.

Arrays have windows of text in the last axis, so every step works on long rows.
Gates are piecewise linear, which costs a fraction of exponentials.
"""

from __future__ import annotations

import numpy as np

STEPS = 64  # bytes in a window
HIDDEN = 8


class Direction:
    """One recurrent layer. ``bytes_in`` holds, for each byte, its input to the three gates."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.bytes_in = rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        self.recurrent = rng.normal(0, HIDDEN**-0.5, (3 * HIDDEN, HIDDEN)).astype(np.float32)
        # Gates are linear from 0 to 1 and start half open, with a gentle slope.
        self.bytes_in[: 2 * HIDDEN] = self.bytes_in[: 2 * HIDDEN] / 4 + 0.5
        self.recurrent[: 2 * HIDDEN] /= 4

    def states(self, data: np.ndarray, kept: list | None = None) -> np.ndarray:
        """State after each byte of ``data`` (steps, windows); ``kept`` gets what training needs."""
        out = np.empty((len(data), HIDDEN, data.shape[1]), np.float32)
        state = np.zeros((HIDDEN, data.shape[1]), np.float32)
        for step, values in enumerate(data):
            given = np.take(self.bytes_in, values, axis=1, mode="wrap")
            passed = self.recurrent @ state
            gates = given[: 2 * HIDDEN]
            gates += passed[: 2 * HIDDEN]
            np.clip(gates, 0, 1, out=gates)
            hold, use = gates[:HIDDEN], gates[HIDDEN:]
            new = given[2 * HIDDEN :]
            new += use * passed[2 * HIDDEN :]
            np.clip(new, -1, 1, out=new)
            if kept is not None:
                kept.append((state, hold, use, new, passed[2 * HIDDEN :]))
            state = np.subtract(state, new, out=out[step])
            state *= hold
            state += new
        return out

    def gradients(self, data: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time of ``wanted``, the gradient of each state."""
        at_gates = np.empty((len(data), 3 * HIDDEN, data.shape[1]), np.float32)
        recurrent = np.zeros_like(self.recurrent)
        back = np.zeros_like(wanted[0])
        for step in range(len(data) - 1, -1, -1):
            state, hold, use, new, passed = kept[step]
            back = back + wanted[step]
            to_new = back * (1 - hold) * (np.abs(new) < 1)
            to_hold = back * (state - new) * ((hold > 0) & (hold < 1))
            to_use = to_new * passed * ((use > 0) & (use < 1))
            at_gates[step] = np.concatenate([to_hold, to_use, to_new])
            through = np.concatenate([to_hold, to_use, to_new * use])
            recurrent += through @ state.T
            back = back * hold + self.recurrent.T @ through
        flat, values = at_gates.transpose(1, 0, 2).reshape(3 * HIDDEN, -1), data.ravel()
        bytes_in = np.stack([np.bincount(values, row, minlength=256) for row in flat])
        return bytes_in.astype(np.float32), recurrent


class Network:
    """Labels each byte of a window from what stands before and after it."""

    def __init__(self, labels: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = rng.normal(0, 0.3, (labels, 2 * HIDDEN + 1)).astype(np.float32)

    def features(self, data: np.ndarray, kept: tuple[list, list] | tuple[None, None] = (None, None)) -> np.ndarray:
        data = data.astype(np.intp)
        both = np.ones((len(data), 2 * HIDDEN + 1, data.shape[1]), np.float32)
        both[:, :HIDDEN] = self.ahead.states(data, kept[0])
        both[:, HIDDEN : 2 * HIDDEN] = self.back.states(data[::-1], kept[1])[::-1]
        return both

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = self.out @ features
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def fit(self, data: np.ndarray, labels: np.ndarray, passes: int = 4, batch: int = 256, seed: int = 12) -> None:
        """Trains on windows (windows, steps) with one label each, by Adam with a falling rate."""
        rng = np.random.default_rng(seed)
        weights = [self.ahead.bytes_in, self.ahead.recurrent, self.back.bytes_in, self.back.recurrent, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        total, step = passes * -(-len(data) // batch), 0
        for _ in range(passes):
            order = rng.permutation(len(data))
            for begin in range(0, len(data), batch):
                step += 1
                chosen = order[begin : begin + batch]
                for w, g, m, s in zip(weights, self.gradients(data[chosen].T, labels[chosen]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    rate = 0.02 * (1 - 0.95 * step / total)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        kept: tuple[list, list] = ([], [])
        features = self.features(data, kept)
        error = self.probabilities(features)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= error.shape[0] * error.shape[2]
        out = np.einsum("tlb,tfb->lf", error, features, optimize=True)
        wanted = self.out.T @ error
        ahead = self.ahead.gradients(data, kept[0], wanted[:, :HIDDEN])
        back = self.back.gradients(data[::-1], kept[1], wanted[::-1, HIDDEN : 2 * HIDDEN])
        return [*ahead, *back, out]
