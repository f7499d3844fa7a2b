"""Small linear models over the words that texts contain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class WordModel:
    """Logistic regression: a bias, one weight for each word hash (sorted), and weights for extra inputs."""

    words: np.ndarray
    weights: np.ndarray
    extra: np.ndarray
    bias: float

    def logits(self, hashes: np.ndarray, text: np.ndarray, texts: int, extra: np.ndarray) -> np.ndarray:
        """Score texts by the words they contain; a word counts once however often it occurs."""
        total = np.full(texts, self.bias) + extra @ self.extra
        if len(self.words) and len(hashes):
            maybe = np.zeros(1 << 16, bool)
            maybe[(self.words >> np.uint64(48)).astype(int)] = True
            near = np.flatnonzero(maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
            hit = self.words[at] == hashes[near]
            pairs = np.unique(text[near][hit].astype(np.int64) * len(self.words) + at[hit])
            np.add.at(total, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def telling_words(hashes: np.ndarray, text: np.ndarray, label: np.ndarray, most: int, least_z: float = 5.0) -> np.ndarray:
    """The words whose share of texts differs most between the two labels, by a two-sample test."""
    words, column = np.unique(hashes, return_inverse=True)
    seen = np.bincount(column, minlength=len(words))
    positive = np.bincount(column, weights=label[text], minlength=len(words))
    n, p = len(label), label.sum()
    if not 0 < p < n:
        return words[:0]
    share = seen / n
    z = np.abs(positive / p - (seen - positive) / (n - p)) / np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / p + 1 / (n - p)))
    best = np.lexsort((words, -z))[:most]
    return np.sort(words[best][z[best] >= least_z])


def fit(hashes: np.ndarray, text: np.ndarray, label: np.ndarray, extra: np.ndarray, most_words: int,
        ridge: float = 0.02, rounds: int = 25) -> WordModel:
    """Fit by Newton steps on the telling words. ``hashes``/``text`` list each text's distinct words."""
    words = telling_words(hashes, text, label, most_words)
    x = np.zeros((len(label), len(words) + extra.shape[1] + 1))
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        hit = words[at] == hashes
        x[text[hit], at[hit]] = 1
    x[:, len(words):-1] = extra
    x[:, -1] = 1
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (label - p) - penalty * w)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return WordModel(words, w[:len(words)], w[len(words):-1], float(w[-1]))
