"""A log-bilinear language model over a small vocabulary of units, in numpy.

The vectors of the units before a place, each weighed by its distance, add up to
a prediction of the next unit's vector. Training contrasts each true unit with
units drawn from the noise distribution; scoring normalises over all units.
"""

from __future__ import annotations

from copy import deepcopy

import numpy as np

CONTEXT = 4
# Tokens scored or learnt from at once.
SCORED_AT_ONCE, LEARNT_AT_ONCE = 512, 2048
NOISE_UNITS = 64


def summed(units: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of each of ``count`` units."""
    order = np.argsort(units.astype(np.int16), kind="stable")
    units = units.take(order)
    starts = np.flatnonzero(np.diff(units, prepend=-1))
    totals = np.zeros((count, rows.shape[1]), np.float32)
    totals[units[starts]] = np.add.reduceat(rows.take(order, 0), starts, axis=0)
    return totals


class LogBilinear:
    """Vectors of ``size`` components for ``units`` units, of which the last stands before a text begins."""

    def __init__(self, frequencies: np.ndarray, size: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        units = len(frequencies)
        self.noise = (frequencies / frequencies.sum()).astype(np.float32)
        self.seen = rng.normal(0, 0.1, (units + 1, size)).astype(np.float32)
        self.predicted = rng.normal(0, 0.1, (units, size)).astype(np.float32)
        self.distances = np.full((CONTEXT, size), 1 / CONTEXT, np.float32)
        self.bias = np.log(self.noise)

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.seen, self.predicted, self.distances, self.bias]

    def values(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([part.ravel() for part in self.parts]).astype(np.float64)

    def with_values(self, values: np.ndarray) -> LogBilinear:
        """A network like this one with other parameters."""
        changed = self.copy()
        ends = np.cumsum([part.size for part in changed.parts])
        for part, new in zip(changed.parts, np.split(values, ends[:-1]), strict=True):
            part[:] = new.reshape(part.shape)
        return changed

    def copy(self) -> LogBilinear:
        return deepcopy(self)

    def fresh_squares(self) -> list[np.ndarray]:
        """Sums of squared gradients before the first step."""
        return [np.full(part.shape, 1e-6, np.float32) for part in self.parts]

    def laid_out(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts in one run, each after ``CONTEXT`` marks of a beginning, and the places of their units."""
        start = np.full(CONTEXT, len(self.bias), np.int32)
        run = np.concatenate([part for text in texts for part in (start, text)])
        return run, np.flatnonzero(run != len(self.bias))

    def tables(self) -> np.ndarray:
        """What each unit adds to the prediction, by its distance."""
        return self.seen * self.distances[:, None]

    def learn(self, texts: list[np.ndarray], rng: np.random.Generator, squares: list[np.ndarray], rate: float) -> None:
        """One pass of noise-contrastive estimation with Adagrad over random batches, which share their noise units."""
        run, places = self.laid_out(texts)
        places = rng.permutation(places)
        log_noise = np.log(NOISE_UNITS * self.noise)
        chances = self.noise.astype(np.float64) / self.noise.sum(dtype=np.float64)

        for first in range(0, len(places), LEARNT_AT_ONCE):
            at = places[first:first + LEARNT_AT_ONCE]
            goal = run[at]
            drawn = rng.choice(len(chances), NOISE_UNITS, p=chances)
            before = [run[at - 1 - j] for j in range(CONTEXT)]
            expected = sum(table.take(units, 0) for table, units in zip(self.tables(), before, strict=True))
            aims, noise = self.predicted.take(goal, 0), self.predicted[drawn]
            true = np.einsum("ij,ij->i", expected, aims) + (self.bias - log_noise)[goal]
            false = expected @ noise.T
            false += (self.bias - log_noise)[drawn]
            up = (1 / (1 + np.exp(-true)) - 1) / len(at)
            np.exp(np.negative(false, out=false), out=false)
            false += 1
            down = np.divide(np.float32(1 / len(at)), false, out=false)
            back = up[:, None] * aims + down @ noise
            shifts = np.array([summed(units, back, len(self.seen)) for units in before])
            changes = [
                (shifts * self.distances[:, None]).sum(0),
                summed(goal, up[:, None] * expected, len(self.bias)) + summed(drawn, down.T @ expected, len(self.bias)),
                (shifts * self.seen).sum(1),
                np.bincount(goal, up, len(self.bias)) + np.bincount(drawn, down.sum(0), len(self.bias))]
            for part, square, change in zip(self.parts, squares, changes, strict=True):
                square += change ** 2
                part -= rate * change / np.sqrt(square)

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The summed log probability of each text's units."""
        run, places = self.laid_out(texts)
        found = np.empty(len(places), np.float64)
        # The bias enters the product as one more component, which is 1 / CONTEXT in each table.
        tables = np.pad(self.tables(), ((0, 0), (0, 0), (0, 1)), constant_values=1 / CONTEXT)
        aims = np.column_stack([self.predicted, self.bias]).T.copy()
        ones = np.ones(len(self.bias), np.float32)
        # No score is larger than this; scores are lowered where their exponentials could overflow.
        above = max(float((np.abs(tables).max(1).sum(0) @ np.abs(aims)).max()) - 80, 0.0)
        for first in range(0, len(places), SCORED_AT_ONCE):
            at = places[first:first + SCORED_AT_ONCE]
            scores = sum(table.take(run[at - 1 - j], 0) for j, table in enumerate(tables)) @ aims
            if above:
                scores -= scores.max(1, keepdims=True)
            own = scores[np.arange(len(at)), run[at]]
            found[first:first + len(at)] = own - np.log(np.exp(scores, out=scores) @ ones)
        ends = np.cumsum([len(t) for t in texts])
        totals = np.append(0, np.cumsum(found))
        return totals[ends] - totals[np.append(0, ends[:-1])]
