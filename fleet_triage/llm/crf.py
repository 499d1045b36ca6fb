"""A linear-chain conditional random field over categorical features, in numpy.

Sequences of all lengths are kept one after another in flat arrays. Each step
of the forward, backward and Viterbi passes handles the same position of all
sequences that are long enough, so no padding is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Chains:
    """Sequences of the given ``lengths`` (all at least 1) laid out one after another."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
        self.last = self.first + lengths - 1
        self.size = int(lengths.sum())
        self._starts = self.first[np.argsort(-lengths, kind="stable")]
        self._active = np.searchsorted(np.sort(-lengths), -np.arange(1, int(lengths.max(initial=0)) + 1), "right")

    def steps(self) -> Iterator[np.ndarray]:
        """Flat places of the second, third, ... items of all sequences that have one."""
        for t in range(1, len(self._active)):
            yield self._starts[:self._active[t]] + t


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class LinearChainCRF:
    """Feature ``k`` of an item takes values below ``sizes[k]``; label scores add up over features."""

    def __init__(self, sizes: list[int], labels: int):
        self.base = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.weights = np.zeros((int(self.base[-1]), labels))
        self.moves = np.zeros((labels, labels))
        self.start = np.zeros(labels)

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), self.weights.shape[1]))
        for k in range(features.shape[1]):
            out += self.weights[self.base[k] + features[:, k]]
        return out

    def _passes(self, scores: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ahead, behind = scores.copy(), np.zeros_like(scores)
        ahead[chains.first] += self.start
        steps = list(chains.steps())
        for at in steps:
            ahead[at] += _log_sum(ahead[at - 1][:, :, None] + self.moves, 1)
        for at in reversed(steps):
            behind[at - 1] = _log_sum(self.moves + (scores[at] + behind[at])[:, None, :], 2)
        return ahead, behind, _log_sum(ahead[chains.last], 1)

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Probability of each label for each item, given its whole sequence."""
        ahead, behind, _ = self._passes(self.scores(features), chains)
        joint = ahead + behind
        joint -= joint.max(axis=1, keepdims=True)
        out = np.exp(joint)
        return out / out.sum(axis=1, keepdims=True)

    def decode(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """The most probable labels of each sequence (Viterbi)."""
        best = self.scores(features)
        best[chains.first] += self.start
        source = np.zeros(best.shape, dtype=np.int64)
        steps = list(chains.steps())
        for at in steps:
            ways = best[at - 1][:, :, None] + self.moves
            source[at] = ways.argmax(1)
            best[at] += ways.max(1)
        out = np.zeros(chains.size, dtype=np.int64)
        out[chains.last] = best[chains.last].argmax(1)
        for at in reversed(steps):
            out[at - 1] = source[at, out[at]]
        return out

    def fit(self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 80,
            rate: float = 0.1, shrink: float = 1e-4) -> LinearChainCRF:
        """Maximise the labels' likelihood by Adam over all sequences at once, with an L2 penalty."""
        if not len(features):
            return self
        chains = Chains(lengths)
        n = chains.size
        given = np.zeros((n, self.weights.shape[1]))
        given[np.arange(n), labels] = 1.0
        inner = np.ones(n, bool)
        inner[chains.first] = False
        at = np.flatnonzero(inner)
        given_moves = np.zeros_like(self.moves)
        np.add.at(given_moves, (labels[at - 1], labels[at]), 1.0)
        parts = [self.weights, self.moves, self.start]
        mean = [np.zeros_like(p) for p in parts]
        square = [np.zeros_like(p) for p in parts]
        total = np.repeat(np.arange(len(lengths)), lengths)
        for step in range(1, rounds + 1):
            scores = self.scores(features)
            ahead, behind, log_z = self._passes(scores, chains)
            node = np.exp(ahead + behind - log_z[total][:, None])
            error = node - given
            slope = np.zeros_like(self.weights)
            for k in range(features.shape[1]):
                for label in range(slope.shape[1]):
                    slope[self.base[k]:self.base[k + 1], label] = np.bincount(
                        features[:, k], error[:, label], minlength=self.base[k + 1] - self.base[k])
            pair = np.exp(ahead[at - 1][:, :, None] + self.moves + (scores[at] + behind[at])[:, None, :]
                          - log_z[total[at]][:, None, None]).sum(0)
            slopes = [slope, pair - given_moves, error[chains.first].sum(0)]
            for i, part in enumerate(parts):
                g = slopes[i] / n + shrink * part
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                part -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
        return self
