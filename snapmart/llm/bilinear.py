"""A log-bilinear model of word classes, fitted by noise-contrastive estimation in numpy."""

from __future__ import annotations

import numpy as np

from snapmart.llm.activations import sigmoid

SIZE = 16  # of the vectors
CONTEXT = 2  # classes that predict the next one
NOISE = 48  # noise classes each batch of true ones is told from
BATCH, RATE = 1024, 0.05


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Values (n, width) added up by row number, as (size, width)."""
    order = np.argsort(rows.astype(np.int16), kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    total = np.zeros((size, values.shape[1]), np.float32)
    total[rows[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return total


class Bilinear:
    """Scores the next class by the dot product of its vector with a linear blend of the context's vectors."""

    def __init__(self, shares: np.ndarray, seed: int = 0):
        rng, classes = np.random.default_rng(seed), len(shares)
        self.shares = shares  # how often each class occurs: the noise, and where the biases start
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {"given": draw(classes, SIZE), "next": draw(classes, SIZE), "bias": np.log(shares).astype(np.float32),
                  "blend": np.stack([np.eye(SIZE, dtype=np.float32)] * CONTEXT)}

    def blended(self) -> np.ndarray:
        """Each class's contribution to the prediction from each context place: (places, classes, SIZE)."""
        return self.p["given"] @ self.p["blend"]

    def log_totals(self) -> np.ndarray:
        """Logarithm of the summed scores over all next classes, for every pair of context classes."""
        first, second = self.blended()
        totals = np.empty((len(first), len(second)), np.float32)
        for i, vector in enumerate(first):
            scores = (second + vector) @ self.p["next"].T + self.p["bias"]
            top = scores.max(axis=1)
            totals[i] = np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top
        return totals

    def fit(self, classes: np.ndarray, seed: int, square: dict[str, np.ndarray]) -> None:
        """One pass over a sequence of classes, each learned from once. square: running sums of squared gradients, kept between calls."""
        p, rng = self.p, np.random.default_rng(seed)
        edges = np.cumsum(self.shares)
        penalty = np.log(NOISE * self.shares).astype(np.float32)
        for k in rng.permutation(np.arange(CONTEXT, len(classes), BATCH)):
            target = np.arange(k, min(k + BATCH, len(classes)))
            context = [classes[target - CONTEXT + j] for j in range(CONTEXT)]
            true = classes[target]
            noise = np.searchsorted(edges, rng.random(NOISE) * edges[-1])
            given = [p["given"][c] for c in context]
            guess = sum(g @ b for g, b in zip(given, p["blend"]))
            offset, after, other = p["bias"] - penalty, p["next"][true], p["next"][noise]
            on_true = np.einsum("nd,nd->n", guess, after) + offset[true]
            on_noise = guess @ other.T + offset[noise]
            # Slopes of the loss that tells true classes from noise.
            up = -sigmoid(-on_true).astype(np.float32) / len(target)
            down = sigmoid(on_noise).astype(np.float32) / len(target)
            to_guess = up[:, None] * after + down @ other
            size = len(p["bias"])
            g = {"next": summed(np.concatenate([true, noise]), np.concatenate([up[:, None] * guess, down.T @ guess]), size),
                 "bias": np.bincount(np.concatenate([true, noise]), np.concatenate([up, down.sum(axis=0)]), size).astype(np.float32),
                 "blend": np.stack([x.T @ to_guess for x in given]),
                 "given": summed(np.concatenate(context), np.concatenate([to_guess @ b.T for b in p["blend"]]), size)}
            for name, v in g.items():
                square[name] = square.get(name, 1e-8) + v * v
                p[name] -= RATE * v / np.sqrt(square[name])
