"""Skip-chain conditional random field over the tokens of many documents.

Neighbouring tokens and repeated or similar tokens share pair potentials.
Weights are fitted by pseudo-likelihood, which is a softmax regression of
each label on the token's features and its neighbours' labels.  Marginals
come from loopy belief propagation, with all messages of all documents
updated together.  Label 0 stands for tokens without a label.
"""

from __future__ import annotations

import numpy as np


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class SkipChainCRF:
    def __init__(self, n_labels: int, rounds: int = 15):
        self.n_labels, self.rounds = n_labels, rounds

    def _neighbours(self, edges: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """How many neighbours of each label every token has."""
        counts = np.zeros((len(labels), self.n_labels))
        np.add.at(counts, (edges[:, 0], labels[edges[:, 1]]), 1)
        np.add.at(counts, (edges[:, 1], labels[edges[:, 0]]), 1)
        return counts

    def fit(self, features: np.ndarray, chain: np.ndarray, skip: np.ndarray, labels: np.ndarray,
            steps: int = 1500, penalty: float = 1e-4) -> SkipChainCRF:
        n, k = features.shape[1], self.n_labels
        near, alike = self._neighbours(chain, labels), self._neighbours(skip, labels)
        # A token without a label that repeats a labelled one is no evidence.
        sure = (labels > 0) | ~alike[:, 1:].any(axis=1)
        features, near, alike, labels = features[sure], near[sure], alike[sure], labels[sure]
        # Each token also counts without its chain, as a mention cut short, and
        # repeated tokens count by their repeats alone, as mentions in a new form.
        twin = alike.any(axis=1)
        x = np.vstack([np.hstack([features, near, alike]), np.hstack([features, 0 * near, alike]),
                       np.hstack([0 * features, 0 * near, alike])[twin]])
        target = np.eye(k)[np.concatenate([labels, labels, labels[twin]])]
        weights, speed = np.zeros((x.shape[1], k)), 0.0
        rate = 2.0 / max(1.0, (x ** 2).sum(axis=1).mean())
        for _ in range(steps):
            slope = x.T @ (_softmax(x @ weights) - target) / len(x) + penalty * weights
            speed = 0.9 * speed - rate * slope
            weights = weights + speed
        self.tokens = weights[:n]
        # One potential per edge, the same from both ends.
        self.chain, self.skip = ((w + w.T) / 2 for w in (weights[n:n + k], weights[n + k:]))
        return self

    def marginals(self, features: np.ndarray, chain: np.ndarray, skip: np.ndarray,
                  known: np.ndarray) -> np.ndarray:
        """Label probabilities of every token; ``known`` holds labels that are
        certain, or -1."""
        own = features @ self.tokens
        sure = known >= 0
        own[sure] = np.where(np.eye(self.n_labels)[known[sure]] > 0, 0.0, -50.0)
        edges = np.concatenate([chain, skip])
        if not len(edges):
            return _softmax(own)
        pair = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        pair, back = np.concatenate([pair, pair]), np.roll(np.arange(2 * len(edges)), len(edges))
        messages = np.zeros((len(source), self.n_labels))
        for _ in range(self.rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + pair
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            new -= new.max(axis=1, keepdims=True)
            moved, messages = np.abs(new - messages).max(), 0.5 * (new + messages)
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)
