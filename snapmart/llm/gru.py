"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

from snapmart.llm.activations import sigmoid, tanh

HIDDEN = 8
WORD_SIZE, CHAR_SIZE = 8, 8
CHAR_BUCKETS = 1 << 15


def char_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character trigrams of each word (with a space on either side) and where each word's begin."""
    text = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))  # a word of n bytes has n trigrams
    ends = np.cumsum(sizes + 2)
    grams = ((text[:-2] * 31 + text[1:-1]) * 31 + text[2:]) * np.uint32(2654435761) >> np.uint32(17)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = inside[ends - 2] = False  # no trigram spans two words
    return grams[inside[: len(grams)]].astype(np.int64), np.cumsum(sizes) - sizes


class Recurrent:
    """Scores windows of words. Parameters live in ``p``; inputs are a word's own vector and the mean of its trigrams'."""

    def __init__(self, vocabulary: list[bytes], seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3 / np.sqrt(shape[0] if shape[0] < 100 else 1)).astype(np.float32)
        self.index = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: any other word
        self.p = {"words": draw(len(vocabulary) + 1, WORD_SIZE), "chars": draw(CHAR_BUCKETS, CHAR_SIZE),
                  "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1.0, np.float32)}
        self.p["words"][0] = 0
        for way in "fb":  # forward and backward
            self.p |= {f"in_{way}": draw(WORD_SIZE + CHAR_SIZE, 3 * HIDDEN), f"gate_{way}": np.zeros(3 * HIDDEN, np.float32),
                       f"state_{way}": draw(HIDDEN, 3 * HIDDEN)}

    def features(self, words: list[bytes]) -> np.ndarray:
        grams, starts = char_hashes(words)
        chars = np.add.reduceat(self.p["chars"][grams], starts, axis=0)
        sizes = np.diff(np.append(starts, len(grams)))
        own = self.p["words"][[self.index.get(w, 0) for w in words]]
        return np.hstack([own, chars / sizes[:, None].astype(np.float32)])

    def projected(self, features: np.ndarray, way: str) -> np.ndarray:
        return features @ self.p[f"in_{way}"] + self.p[f"gate_{way}"]

    def _states(self, gates: np.ndarray, window: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States (steps, windows, HIDDEN). gates: one row per word; window: (steps, windows) row numbers."""
        weights, h = self.p[f"state_{way}"], np.zeros((window.shape[1], HIDDEN), np.float32)
        states = np.empty((*window.shape, HIDDEN), np.float32)
        for t in range(len(window)) if way == "f" else range(len(window) - 1, -1, -1):
            given, back = gates[window[t]], h @ weights
            both = sigmoid(given[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            reset, update, inner = both[:, :HIDDEN], both[:, HIDDEN:], back[:, 2 * HIDDEN :]
            fresh = tanh(given[:, 2 * HIDDEN :] + reset * inner)
            if trace is not None:
                trace.append((t, h, reset, update, inner, fresh))
            h = fresh + update * (h - fresh)
            states[t] = h
        return states

    def scores(self, gates: dict[str, np.ndarray], window: np.ndarray, real: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log-odds of each window. real: which (step, window) places hold a word."""
        traces = {"f": [], "b": []} if trace is not None else {"f": None, "b": None}
        states = np.concatenate([self._states(gates[way], window, way, traces[way]) for way in "fb"], axis=2)
        weight = np.where(real, states @ self.p["attend"], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled, **traces}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, words: list[bytes], window: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss of windows over ``words``, by backpropagation through time."""
        p, trace, x = self.p, {}, self.features(words)
        logits = self.scores({way: self.projected(x, way) for way in "fb"}, window, real, trace)
        wrong = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, weight = trace["states"], trace["weight"]
        to_pooled = wrong[:, None] * p["out"]
        to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * p["attend"]
        g = {"out": wrong @ trace["pooled"], "bias": wrong.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", to_score, states)}
        to_x = np.zeros_like(x)
        for k, way in enumerate("fb"):
            recurrent, passed = p[f"state_{way}"], np.zeros((window.shape[1], HIDDEN), np.float32)
            g[f"state_{way}"], to_gates = np.zeros_like(recurrent), np.zeros((len(words), 3 * HIDDEN), np.float32)
            for t, before, reset, update, inner, fresh in reversed(trace[way]):
                passed = passed + to_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                to_fresh = passed * (1 - update) * (1 - fresh**2)
                to_both = np.hstack([to_fresh * inner * reset * (1 - reset), passed * (before - fresh) * update * (1 - update)])
                to_back = np.hstack([to_both, to_fresh * reset])
                np.add.at(to_gates, window[t], np.hstack([to_both, to_fresh]))
                g[f"state_{way}"] += before.T @ to_back
                passed = passed * update + to_back @ recurrent.T
            g[f"in_{way}"], g[f"gate_{way}"] = x.T @ to_gates, to_gates.sum(axis=0)
            to_x += to_gates @ p[f"in_{way}"].T
        grams, starts = char_hashes(words)
        sizes = np.diff(np.append(starts, len(grams)))
        g["words"], g["chars"] = np.zeros_like(p["words"]), np.zeros_like(p["chars"])
        np.add.at(g["words"], [self.index.get(w, 0) for w in words], to_x[:, :WORD_SIZE])
        np.add.at(g["chars"], grams, np.repeat(to_x[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        g["words"][0] = 0
        return g


class Adam:
    """Steps along gradients scaled by their running size."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, {}, {}

    def step(self, p: dict[str, np.ndarray], g: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, v in g.items():
            self.mean[k] = 0.9 * self.mean.get(k, 0) + 0.1 * v
            self.square[k] = 0.999 * self.square.get(k, 0) + 0.001 * v * v
            size = np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8
            p[k] -= (self.rate * self.mean[k] / (1 - 0.9**self.steps) / size).astype(np.float32)
