"""Hidden Markov model over sequences of symbols, for many sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Steps of a sequence that are taken in one go. Segments of all sequences advance together.
SEGMENT = 64
#: Steps after which a segment's products are scaled back to 1, long before they could vanish.
RESCALED = 16


@dataclass
class HiddenMarkov:
    """`start` is the state before the first symbol; each step changes the state and then emits a symbol from it."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def random(cls, states: int, symbols: int, seed: int = 7) -> HiddenMarkov:
        """States that tend to last, with slightly different emissions."""
        emits = np.random.default_rng(seed).uniform(0.5, 1.5, (states, symbols))
        moves = np.full((states, states), 0.2 / states) + np.eye(states) * 0.8
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, symbols: int, prior: float = 0.1) -> HiddenMarkov:
        """The model that expected counts, as `expected_counts` returns them, make most likely; `prior` is added to each."""
        start, moves, emits = np.split(counts + prior, [states, states + states**2])
        moves, emits = moves.reshape(states, states), emits.reshape(states, symbols)
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))

    @property
    def typical(self) -> np.ndarray:
        """Average probability of each symbol. Emissions are divided by it, which keeps products near 1."""
        return self.emits.mean(axis=0)

    def _segments(self, symbols: np.ndarray, lengths: np.ndarray):
        """Segments, longest first: where their symbols stand, how many go on at each step, owner, and place in its sequence."""
        parts = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        steps = np.minimum(lengths[owner] - place * SEGMENT, SEGMENT)
        order = np.argsort(-steps, kind="stable")
        first = (np.cumsum(lengths) - lengths)[owner] + place * SEGMENT
        where = np.minimum(first[order] + np.arange(SEGMENT)[:, None], len(symbols) - 1)
        active = np.searchsorted(-steps[order], -np.arange(SEGMENT), side="left")
        return where, active, owner[order], place[order]

    def _chained(self, seen: np.ndarray, active: np.ndarray, owner: np.ndarray, place: np.ndarray, n: int):
        """Scaled forward recursion over whole segments: log10 likelihood ratios, and each segment's state before and after.

        Inside the steps, segments are the last dimension, so that numpy's inner loops run over them.
        """
        states, ratios = len(self.start), self.emits / self.typical
        through, moves = np.tile(np.eye(states)[:, :, None], len(owner)), np.ascontiguousarray(self.moves.T)
        logs = np.zeros(n)
        for t, a in enumerate(active):
            np.multiply(moves @ through[:, :, :a], ratios.take(seen[t, :a], axis=1), out=through[:, :, :a])
            if t % RESCALED == RESCALED - 1:
                scale = through.max(axis=(0, 1))
                through /= scale
                logs += np.bincount(owner, np.log10(scale), n)
        through = np.ascontiguousarray(through.transpose(2, 0, 1))
        rounds = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])
        now, before = np.tile(self.start, (n, 1)), np.empty((len(owner), states))
        for at in rounds:
            before[at] = now[owner[at]]
            new = np.einsum("ns,nst->nt", before[at], through[at])
            total = new.sum(axis=1, keepdims=True)
            logs[owner[at]] += np.log10(total[:, 0])
            now[owner[at]] = new / total
        ahead, after = np.ones((n, states)), np.empty((len(owner), states))
        for at in rounds[::-1]:
            after[at] = ahead[owner[at]]
            new = np.einsum("nst,nt->ns", through[at], after[at])
            ahead[owner[at]] = new / new.sum(axis=1, keepdims=True)
        return logs, before, after

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each sequence, relative to independent symbols with the probabilities `typical`."""
        where, *segments = self._segments(symbols, lengths)
        return self._chained(symbols[where], *segments, len(lengths))[0]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions, in one flat array that adds up over sequences."""
        return self.expectation(symbols, lengths)[1]

    def expectation(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[float, np.ndarray]:
        """Log10 probability of all sequences together, and their expected counts."""
        states, ratios = len(self.start), self.emits / self.typical
        where, active, owner, place = self._segments(symbols, lengths)
        seen = symbols[where]
        logs, *ends = self._chained(seen, active, owner, place, len(lengths))
        before, after = (np.ascontiguousarray(end.T) for end in ends)
        likelihood = float(logs.sum() + np.log10(self.typical)[symbols].sum())
        forward = np.empty((SEGMENT + 1, *before.shape))
        forward[0], back = before, np.ascontiguousarray(self.moves.T)
        for t, a in enumerate(active):
            new = back @ forward[t, :, :a]
            new *= ratios.take(seen[t, :a], axis=1)
            np.divide(new, new.sum(axis=0), out=forward[t + 1, :, :a])
        moves, weights = np.zeros((states, states)), np.empty((states, *seen.shape))
        for t in range(SEGMENT - 1, -1, -1):
            a = active[t]
            later = after[:, :a] * ratios.take(seen[t, :a], axis=1)
            both = back @ forward[t, :, :a]
            both *= later
            total = both.sum(axis=0)
            np.divide(both, total, out=weights[:, t, :a])
            weights[:, t, a:] = 0
            moves += (forward[t, :, :a] / total) @ later.T
            new = self.moves @ later
            np.divide(new, new.sum(axis=0), out=after[:, :a])
        emits = [np.bincount(seen.ravel(), w.ravel(), self.emits.shape[1]) for w in weights]
        starts = self.start[:, None] * after[:, place == 0]
        return likelihood, np.concatenate([(starts / starts.sum(axis=0)).sum(axis=1), (moves * self.moves).ravel(), *emits])
