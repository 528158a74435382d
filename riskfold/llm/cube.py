"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of units.

The inclusion probabilities are a point in the unit cube. The *flight phase* moves that point by a random walk that
preserves the expected document and word counts, until at most two coordinates are not 0 or 1. The *landing phase*
resolves those by relaxing the constraints one at a time. The walk is a martingale, so each unit's inclusion
probability is preserved exactly.
"""

import random
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_ROUNDING_TOLERANCE = 1e-12
# A unit is oversized if its word count exceeds the next unit's by more than this factor.
_OVERSIZE_FACTOR = 2


@dataclass
class SamplingBlock:
    """Inclusion probabilities, document counts and word counts of units, in descending order of document size."""

    chances: list[float]
    documents: Sequence[int]
    words: Sequence[int]
    draws: random.Random

    def fly(self) -> None:
        """Run the flight phase: resolve all but at most two units while preserving both expected totals.

        Most steps update the two largest undecided units and the smallest: the large ones balance the word count and
        the small one balances the document count. An oversized unit is instead balanced against all the others at
        once. This resolves long documents early and limits the error that the landing phase can introduce.
        """
        undecided = deque(filter(self._is_open, range(len(self.chances))))
        while len(undecided) > 2:
            is_oversized = (
                self.words[undecided[0]] > _OVERSIZE_FACTOR * self.words[undecided[1]]
            )
            if is_oversized and (direction := self._against_all(*undecided)):
                self._step(undecided, direction)
                undecided = deque(filter(self._is_open, undecided))
            else:
                first, second, last = units = (
                    undecided.popleft(),
                    undecided.popleft(),
                    undecided.pop(),
                )
                self._step(units, self._null_direction(units))
                undecided.extendleft(filter(self._is_open, (second, first)))
                undecided.extend(filter(self._is_open, (last,)))

    def land(self) -> None:
        """Run the landing phase: resolve remaining units under the word constraint alone, then by Bernoulli draws."""
        undecided = [
            unit
            for unit, words in enumerate(self.words)
            if words and self._is_open(unit)
        ]
        if len(undecided) == 2:
            self._step(undecided, (self.words[undecided[1]], -self.words[undecided[0]]))
        for unit in filter(self._is_open, range(len(self.chances))):
            self._step((unit,), (1,))

    def _is_open(self, unit: int) -> bool:
        return 0 < self.chances[unit] < 1

    def _null_direction(self, units: Sequence[int]) -> tuple[int, int, int]:
        """Return a direction orthogonal to both constraints: their cross product, unless they are parallel."""
        (d1, d2, d3), (w1, w2, w3) = [self.documents[unit] for unit in units], [
            self.words[unit] for unit in units
        ]
        cross = (d2 * w3 - d3 * w2, d3 * w1 - d1 * w3, d1 * w2 - d2 * w1)
        return cross if any(cross) else (d2, -d1, 0)

    def _against_all(self, unit: int, *others: int) -> list[float] | None:
        """Return the direction that moves ``unit`` and perturbs ``others`` least, or None if they share one document size."""
        probs, documents, words = (
            np.take(values, others)
            for values in (self.chances, self.documents, self.words)
        )
        sizes = words / documents
        variances = probs * (1 - probs)
        if sizes.min() == sizes.max():
            return None
        mean = np.average(sizes, weights=variances * documents)
        slope = (self.words[unit] - mean * self.documents[unit]) / np.sum(
            variances * documents * (sizes - mean) ** 2
        )
        return [
            1.0,
            *(
                -variances
                * (
                    self.documents[unit] / np.sum(variances * documents)
                    + slope * (sizes - mean)
                )
            ).tolist(),
        ]

    def _step(self, units: Sequence[int], direction: Sequence[float]) -> None:
        """Step randomly forwards or backwards to a face of the cube, leaving the expected position unchanged."""
        moves = [
            (unit, self.chances[unit], slope)
            for unit, slope in zip(units, direction, strict=True)
            if slope
        ]
        max_forward = min(((slope > 0) - prob) / slope for _, prob, slope in moves)
        max_backward = min((prob - (slope < 0)) / slope for _, prob, slope in moves)
        step_size = (
            max_forward
            if self.draws.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, prob, slope in moves:
            updated = prob + step_size * slope
            self.chances[unit] = (
                float(round(updated))
                if abs(updated - round(updated)) < _ROUNDING_TOLERANCE
                else updated
            )
