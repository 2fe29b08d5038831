"""A small linear-chain conditional random field in numpy: training and Viterbi decoding in batches."""

from __future__ import annotations

import numpy as np


def _pad(rows: list[list[list[int]]], width: int, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers as (sequence, position, feature), padded with ``empty``, and the lengths."""
    length = np.array([len(r) for r in rows])
    out = np.full((len(rows), int(length.max()), width), empty, np.int32)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, length


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Chain:
    """Weights of features by label and of moves from label to label.

    Each position of a sequence has the same number of named features; names
    not seen in training weigh nothing.
    """

    def __init__(self, labels: list[str], names: dict[str, int]):
        self.labels, self.names = labels, names
        self.emit = np.zeros((len(names) + 1, len(labels)))
        self.move = np.zeros((len(labels), len(labels)))

    def _numbers(self, features: list[list[str]]) -> list[list[int]]:
        unseen = len(self.names)
        return [[self.names.get(f, unseen) for f in position] for position in features]

    @classmethod
    def train(cls, sequences, tags, labels: list[str], steps: int = 250, penalty: float = 0.02) -> Chain:
        """Maximise the penalised conditional likelihood by full-batch gradient steps (Adam)."""
        names = {f: i for i, f in enumerate(sorted({f for s in sequences for p in s for f in p}))}
        self = cls(labels, names)
        x, length = _pad([self._numbers(s) for s in sequences], len(sequences[0][0]), len(names))
        n, size, _ = x.shape
        number = {t: i for i, t in enumerate(labels)}
        y = np.zeros((n, size), int)
        for i, t in enumerate(tags):
            y[i, : len(t)] = [number[k] for k in t]
        live = np.arange(size) < length[:, None]
        both = live[:, 1:]
        k = len(labels)
        truth = np.eye(k)[y] * live[..., None]
        true_moves = np.zeros((k, k))
        np.add.at(true_moves, (y[:, :-1][both], y[:, 1:][both]), 1)
        state = [np.zeros_like(v) for v in (self.emit, self.emit, self.move, self.move)]
        for step in range(1, steps + 1):
            e = self.emit[x].sum(axis=2)
            ahead, back = np.zeros((n, size, k)), np.zeros((n, size, k))
            ahead[:, 0] = e[:, 0]
            for t in range(1, size):
                ahead[:, t] = np.where(live[:, t, None], _logsum(ahead[:, t - 1, :, None] + self.move, 1) + e[:, t], ahead[:, t - 1])
            for t in range(size - 2, -1, -1):
                back[:, t] = np.where(both[:, t, None], _logsum(self.move + (e[:, t + 1] + back[:, t + 1])[:, None], 2), 0)
            total = _logsum(ahead[:, -1], 1)
            share = np.exp(ahead + back - total[:, None, None]) * live[..., None]
            pairs = ahead[:, :-1, :, None] + self.move + (e[:, 1:] + back[:, 1:])[:, :, None]
            moves = (np.exp(pairs - total[:, None, None, None]) * both[..., None, None]).sum(axis=(0, 1))
            d_emit = -penalty * self.emit
            np.add.at(d_emit, x.reshape(n * size, -1).T, (truth - share).reshape(n * size, k)[None])
            d_emit[-1] = 0
            for v, g, m, s in ((self.emit, d_emit, *state[:2]), (self.move, true_moves - moves - penalty * self.move, *state[2:])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, sequences: list[list[list[str]]], batch: int = 512) -> list[list[str]]:
        """The likeliest labels of each sequence, by Viterbi over batches of similar length."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            x, length = _pad([self._numbers(sequences[i]) for i in chosen], len(sequences[chosen[0]][0]), len(self.names))
            e = self.emit[x].sum(axis=2)
            n, size, k = e.shape
            best, came = e[:, 0], np.zeros((n, size, k), np.int8)
            for t in range(1, size):
                step = best[:, :, None] + self.move
                came[:, t] = step.argmax(axis=1)
                best = np.where((t < length)[:, None], step.max(axis=1) + e[:, t], best)
            tag = best.argmax(axis=1)
            tags = np.zeros((n, size), int)
            for t in range(size - 1, -1, -1):
                tags[:, t] = tag
                tag = np.where(t < length, came[np.arange(n), t, tag], tag)
            for i, row, m in zip(chosen, tags, length):
                out[i] = [self.labels[j] for j in row[:m]]
        return out
