"""Candidate split thresholds: equal-frequency bins over all training rows, each divided into sub-bins (steps).

Every training row is counted on a logarithmic grid whose cells are 0.4% wide. These counts merge exactly and in any
order, so the bins are deterministic and independent of partitioning.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from riskfold.models.blocks import CHANNELS, Block

BINS = 128
STEPS = 64
# Rows processed per chunk, small enough to fit in the CPU cache.
CHUNK_ROWS = 2048

# A grid cell is identified by the sign, exponent and top eight mantissa bits of a float32 value.
_CELL_BITS = 17
# Steps end at irrational fractions of a bin, so no integer lands on a boundary where rounding would decide its step.
_STEP_ENDS = np.minimum((np.arange(STEPS) + np.sqrt(2)) / STEPS, 1)


class Bins(NamedTuple):
    """A fold's bins, indexed across all features. Stores each bin's feature and the upper bound of each step."""

    features: np.ndarray
    limits: np.ndarray

    @property
    def starts(self) -> list[int]:
        """The index of each feature's first step, followed by the total step count."""
        return (
            STEPS * np.searchsorted(self.features, np.arange(self.features[-1] + 2))
        ).tolist()

    def steps(self, block: Block) -> np.ndarray:
        """Map each value in the block to its step index within its feature, with one output row per feature."""
        offsets = self.starts
        steps = np.empty(block.x.T.shape, np.min_scalar_type(np.diff(offsets).max()))
        for feature, values in enumerate(block.x.T):
            codes, uniques = pd.factorize(values, use_na_sentinel=False)
            steps[feature] = np.searchsorted(
                self.limits[offsets[feature] : offsets[feature + 1] - 1], uniques
            )[codes]
        return steps

    def cells(self, steps: np.ndarray, channels: np.ndarray) -> np.ndarray:
        """Map ``steps`` to flat indices into a (bin, channel) histogram, with one output column per feature."""
        cells = np.empty(
            steps.T.shape, np.min_scalar_type(len(self.features) * CHANNELS)
        )
        offsets = (np.array(self.starts[:-1]) // STEPS).astype(cells.dtype)[:, None]
        for start in range(0, len(cells), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            cells[chunk] = (
                (steps[:, chunk] // STEPS + offsets) * CHANNELS
                + channels[chunk].astype(cells.dtype)
            ).T
        return cells


class ValueGrid(NamedTuple):
    """The non-empty grid cells of all features in ascending order, each with its count, minimum and maximum."""

    cells: np.ndarray
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "ValueGrid":
        """Build a grid from all values in a feature matrix."""
        values = np.sort(x.T).ravel()
        magnitudes = np.abs(values).astype(np.float32).view(np.int32) >> 32 - _CELL_BITS
        cells = (
            np.arange(x.shape[1]).repeat(len(x)) * 2 + 1 << _CELL_BITS - 1
        ) + np.sign(values) * magnitudes
        return cls(
            cells.astype(np.int64), np.ones(len(values), np.int64), values, values
        )._combined(cells)

    def merged(self, other: "ValueGrid") -> "ValueGrid":
        """Return a new grid that merges this one with ``other``."""
        arrays = [
            np.append(left, right) for left, right in zip(self, other, strict=True)
        ]
        order = np.argsort(arrays[0], kind="stable")
        return ValueGrid(*(values[order] for values in arrays))._combined(
            arrays[0][order]
        )

    def bins(self, n_bins: int) -> Bins:
        """Build about ``n_bins`` equal-frequency bins per feature, or one bin per cell for low-cardinality features."""
        features, n_cells = np.unique(self.cells >> _CELL_BITS, return_counts=True)
        n_rows = self.counts.sum() // len(features)
        quantiles = (2 * self.counts.cumsum() - self.counts) * n_bins // (2 * n_rows)
        bins = self._combined(
            np.where(n_cells.repeat(n_cells) <= n_bins, -1 - self.cells, quantiles)
        )
        upper_bounds = bins.highs[:, None] - np.outer(
            bins.highs - bins.lows, 1 - _STEP_ENDS
        )
        return Bins(bins.cells >> _CELL_BITS, upper_bounds.ravel())

    def _combined(self, group_ids: np.ndarray) -> "ValueGrid":
        """Merge consecutive cells that have the same group ID."""
        starts = np.flatnonzero(np.diff(group_ids, prepend=np.nan))
        lows = np.minimum.reduceat(self.lows, starts)
        highs = np.maximum.reduceat(self.highs, starts)
        return ValueGrid(
            self.cells[starts], np.add.reduceat(self.counts, starts), lows, highs
        )
