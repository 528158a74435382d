"""Level-wise, histogram-based decision tree training that shares passes across folds and hyperparameter candidates.

MLlib grows one tree per series of passes, limits depth to 30, and cannot stop on a node's row count or on
its share of the whole tree's impurity. Here, two passes grow one level of every tree:

1. each task builds a histogram over the bins of all features for every active node;
2. Spark shuffles the histograms by node, and the task that sums them also picks the two bins to split between;
3. the second pass repeats this for the sub-bins (steps) of those two bins to find the best threshold;
4. only the chosen splits are collected, and their children become the active nodes.

Trees with different settings usually share their first splits, so each region of the feature space is counted once
for all trees that contain it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskfold.choices import validate_choices
from riskfold.models.blocks import (
    CHANNELS,
    Block,
    BlockAggregator,
    TrainingBlocks,
    training_blocks,
)
from riskfold.models.tree_bins import BINS, CHUNK_ROWS, STEPS, Bins, ValueGrid
from riskfold.operators.pruning import LEAF_PENALTY, MIN_GAIN, MIN_SPLIT
from riskfold.operators.sampling import ClassSizes, compute_class_weights
from riskfold.runtime import SEED, eager_shuffle_cleanup

_REGIONS_PER_PASS = 20_000
_FEATURE_ORDERS = 1_000
_GAIN_EPSILON = 1e-12
# Above this fraction of a block's rows, a boolean mask is faster than selecting rows by index.
_MASK_MIN_FRACTION = 1 / 32

# The splits from the root to a node, each as (feature, last step on the left, whether the left branch is taken).
_Path = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class TreeSettings:
    """Growth and pruning hyperparameters. ``min_gain`` and ``leaf_price`` are relative to the tree's total weight."""

    criterion: str = "entropy"
    max_depth: int | None = 15
    min_split: int = MIN_SPLIT
    min_leaf: int = 13
    max_features: str = "all"
    class_weight: str = "1:2"
    min_gain: float = MIN_GAIN
    leaf_price: float = LEAF_PENALTY

    def __post_init__(self) -> None:
        validate_choices("criterion", ("entropy", "gini"), self.criterion)

    def features_per_split(self, n_features: int) -> int:
        """Return the number of features to sample for each split."""
        presets = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
        }
        count = (
            presets[self.max_features]
            if self.max_features in presets
            else float(self.max_features) * n_features
        )
        return max(int(count), 1)


@dataclass
class Region:
    """The subset of a fold's rows selected by a path of splits, with row ``counts`` per channel.

    A region can be a node in several candidates' trees. ``hopeful`` lists the candidates still eligible to split it,
    and ``children`` maps each candidate that did to its left and right child.
    """

    fold: int
    path: _Path
    counts: tuple[int, ...]
    hopeful: list[int]
    children: dict[int, tuple["Region", ...]] = field(default_factory=dict)

    def nodes(self, candidate: int) -> list["Region"]:
        """Return this region and its descendants in a candidate's tree, in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children.get(candidate, ())
        return nodes


class _Split(NamedTuple):
    """A coarse split of a region between two bins, with the candidates that chose it and the row counts below both."""

    region: Region
    candidates: list[int]
    bins: tuple[int, int]
    below: tuple[int, ...]


class GrownTrees(NamedTuple):
    """Each fold's root region and bins."""

    roots: list[Region]
    bins: list[Bins]


def impurity(
    criterion: str, weight_0: np.ndarray | float, weight_1: np.ndarray | float
) -> np.ndarray:
    """Compute the entropy (in bits) or Gini impurity of nodes from their weighted class counts."""
    positive_rate = weight_1 / np.maximum(weight_0 + weight_1, np.finfo(float).tiny)
    if criterion == "gini":
        return 2 * positive_rate * (1 - positive_rate)
    return np.abs(
        sum(
            p * np.log2(np.where(p > 0, p, 1))
            for p in (positive_rate, 1 - positive_rate)
        )
    )


def grow_trees(
    rows: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[TreeSettings],
    held_out: str = "false",
    seed: int = SEED,
    n_bins: int = BINS,
) -> GrownTrees:
    """Grow one unpruned tree per fold and candidate. Rows matching ``held_out`` are counted but not trained on."""
    grid_agg = BlockAggregator(lambda block: ValueGrid.of(block.x), ValueGrid.merged)
    with eager_shuffle_cleanup(rows.sparkSession), training_blocks(
        rows, columns, held_out, grid_agg
    ) as blocks:
        splitter = _Splitter(
            candidates=list(candidates),
            class_sizes={
                fold: summary.counts[:2] for fold, summary in blocks.folds.items()
            },
            bins={
                fold: summary.digest.bins(n_bins)
                for fold, summary in blocks.folds.items()
            },
            orders=np.random.default_rng(seed)
            .random((_FEATURE_ORDERS, len(columns)))
            .argsort()
            .astype(np.int16),
        )
        roots = [
            Region(
                fold,
                (),
                summary.counts,
                splitter.hopeful(fold, 0, summary.counts, range(len(candidates))),
            )
            for fold, summary in blocks.folds.items()
        ]
        with blocks.recoded(
            lambda block: (splitter.bins[block.fold].steps(block),)
        ) as binned_blocks:
            pending = [root for root in roots if root.hopeful]
            while pending:
                regions, pending = (
                    pending[:_REGIONS_PER_PASS],
                    pending[_REGIONS_PER_PASS:],
                )
                pending += [
                    child
                    for child in _split_regions(binned_blocks, splitter, regions)
                    if child.hopeful
                ]
    return GrownTrees(roots, list(splitter.bins.values()))


@dataclass(frozen=True)
class _Splitter:
    """Builds region histograms and selects splits on the executors. ``orders`` holds random feature permutations."""

    candidates: list[TreeSettings]
    class_sizes: dict[int, ClassSizes]
    bins: dict[int, Bins]
    orders: np.ndarray

    def histograms(
        self, block: Block, regions: Sequence[Region]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a (bin, channel) histogram for each region with rows in a binned block."""
        bins = self.bins[block.fold]
        cells = bins.cells(block.x[0], block.channels)
        size = len(bins.features) * CHANNELS
        for key, members in _rows_by_region(block, regions, bins.starts):
            is_sampled = (
                self._turns(regions[key]) < self._n_tried[regions[key].hopeful].max()
            )
            rows = _positions(members)
            columns = slice(None) if is_sampled.all() else np.flatnonzero(is_sampled)
            histogram = np.zeros(size, np.int64)
            for start in range(0, len(rows), CHUNK_ROWS):
                chunk_cells = cells.take(rows[start : start + CHUNK_ROWS], axis=0)[
                    :, columns
                ]
                np.add.at(histogram, chunk_cells.ravel("K").astype(np.intp), 1)
            yield key, histogram

    def choose(self, region: Region, histogram: np.ndarray) -> list[tuple]:
        """Select the best coarse splits and return each distinct one as the ``_Split`` fields after ``region``."""
        counts = histogram.reshape(-1, CHANNELS).astype(np.int64)
        totals = np.array(region.counts)
        # The left side of a new split must end at a bin that contains training rows.
        bins = np.flatnonzero(counts[:, 0] + counts[:, 1])
        features = self.bins[region.fold].features[bins]
        # Each preceding sampled feature adds the region's totals to the cumulative sum, so subtract them.
        n_prior_features = np.cumsum(np.diff(features, prepend=features[0]) > 0)
        left_counts = counts.cumsum(axis=0)[bins] - n_prior_features[:, None] * totals
        best_splits = self._choosers(
            region,
            region.hopeful,
            left_counts,
            self._turns(region)[features],
            final=False,
        )
        return [
            (
                candidates,
                tuple(bins[idx : idx + 2].tolist()),
                tuple((left_counts[idx] - counts[bins[idx]]).tolist()),
            )
            for idx, candidates in best_splits.items()
        ]

    def fine_histograms(
        self, block: Block, splits: Sequence[_Split]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a (step, channel) histogram over each split's two bins.

        Held-out rows that fall between the two bins are counted in the first step of the second bin.
        """
        bins = self.bins[block.fold]
        steps = block.x[0]
        channels = block.channels
        offsets = bins.starts
        for key, members in _rows_by_region(
            block, [split.region for split in splits], offsets
        ):
            first, second = splits[key].bins
            feature = bins.features[first]
            low = first * STEPS - offsets[feature]
            rows = _positions(
                _filter_bin_range(
                    members, steps[feature], low, low + (second - first + 1) * STEPS - 1
                )
            )
            local_steps = steps[feature].take(rows).astype(np.int64) - low
            if n_skipped := (second - first - 1) * STEPS:
                local_steps = np.maximum(
                    local_steps - n_skipped, np.minimum(local_steps, STEPS)
                )
            cells = local_steps * CHANNELS + channels.take(rows)
            yield key, np.bincount(cells, minlength=2 * STEPS * CHANNELS)

    def refine(
        self, split: _Split, histogram: np.ndarray
    ) -> list[tuple[list[int], list[tuple]]]:
        """Refine a coarse split and return the candidates and child ``Region`` fields of each distinct final split."""
        region = split.region
        counts = histogram.reshape(-1, CHANNELS).astype(np.int64)
        nonempty_steps = np.flatnonzero(counts[:, 0] + counts[:, 1])
        left_counts = split.below + counts.cumsum(axis=0)[nonempty_steps]
        best_splits = self._choosers(
            region, split.candidates, left_counts, 0, final=True
        )
        feature = int(self.bins[region.fold].features[split.bins[0]])

        def build_child_fields(idx: int, is_left: bool) -> tuple:
            bin_idx, step = divmod(int(nonempty_steps[idx]), STEPS)
            path = (
                *region.path,
                (feature, split.bins[bin_idx] * STEPS + step, is_left),
            )
            child_counts = tuple(
                (
                    left_counts[idx] if is_left else region.counts - left_counts[idx]
                ).tolist()
            )
            return (
                region.fold,
                path,
                child_counts,
                self.hopeful(region.fold, len(path), child_counts, best_splits[idx]),
            )

        return [
            (ids, [build_child_fields(i, True), build_child_fields(i, False)])
            for i, ids in best_splits.items()
        ]

    def hopeful(
        self, fold: int, depth: int, counts: tuple[int, ...], candidates: Sequence[int]
    ) -> list[int]:
        """Return the candidates eligible to split a node. Its cost bounds the gain of any split or subtree."""
        costs, eligible = {}, []
        for candidate in candidates:
            settings = self.candidates[candidate]
            if depth == settings.max_depth or sum(counts[:2]) < max(
                settings.min_split, 2 * settings.min_leaf
            ):
                continue
            cache_key = settings.criterion, settings.class_weight
            if cache_key not in costs:
                costs[cache_key] = self._cost(fold, settings, np.array(counts))
            if costs[cache_key] >= max(
                settings.min_gain, settings.leaf_price, _GAIN_EPSILON
            ):
                eligible.append(candidate)
        return eligible

    def _choosers(
        self,
        region: Region,
        candidates: Sequence[int],
        left_counts: np.ndarray,
        ranks: np.ndarray | int,
        final: bool,
    ) -> dict[int, list[int]]:
        """Group candidates by the index of their best split. ``min_gain`` applies only when ``final`` is true."""
        child_counts = np.array([left_counts, region.counts - left_counts])
        min_child_size = (child_counts[..., 0] + child_counts[..., 1]).min(axis=0)
        gains, best_splits = {}, {}
        for candidate in candidates:
            settings = self.candidates[candidate]
            cache_key = settings.criterion, settings.class_weight
            if cache_key not in gains:
                costs = self._cost(
                    region.fold, settings, np.vstack([*child_counts, region.counts])
                )
                gains[cache_key] = costs[-1] - costs[:-1].reshape(2, -1).sum(axis=0)
            is_valid = (min_child_size >= max(settings.min_leaf, 1)) & (
                ranks < self._n_tried[candidate]
            )
            best = int(np.where(is_valid, gains[cache_key], -1).argmax())
            if is_valid[best] and gains[cache_key][best] >= max(
                settings.min_gain if final else 0, _GAIN_EPSILON
            ):
                best_splits.setdefault(best, []).append(candidate)
        return best_splits

    def _cost(
        self, fold: int, settings: TreeSettings, counts: np.ndarray
    ) -> np.ndarray:
        """Return each node's impurity times its share of the fold's weight. ``counts`` has channels as last axis."""
        sizes = self.class_sizes[fold]
        w_0, w_1 = compute_class_weights(settings.class_weight, sizes)
        weight_0 = w_0 * counts[..., 0]
        weight_1 = w_1 * counts[..., 1]
        weight_fraction = (weight_0 + weight_1) / (w_0 * sizes[0] + w_1 * sizes[1])
        return impurity(settings.criterion, weight_0, weight_1) * weight_fraction

    def _turns(self, region: Region) -> np.ndarray:
        """Return each feature's rank in the region's random permutation, which all tasks and candidates share."""
        return self.orders[hash(region.path) % len(self.orders)]

    @cached_property
    def _n_tried(self) -> np.ndarray:
        return np.array(
            [
                settings.features_per_split(self.orders.shape[1])
                for settings in self.candidates
            ]
        )


def _rows_by_region(
    block: Block, regions: Sequence[Region], offsets: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a binned block's rows for each non-empty region. Paths are sorted, so common prefixes are filtered once."""
    steps = block.x[0]
    prev_path = ()
    member_stack = [np.ones(len(block.labels), bool)]
    for key, region in enumerate(regions):
        if region.fold != block.fold:
            continue
        while (
            prev_path[: len(member_stack) - 1] != region.path[: len(member_stack) - 1]
        ):
            member_stack.pop()
        for feature, threshold_step, is_left in region.path[len(member_stack) - 1 :]:
            threshold = threshold_step - offsets[feature]
            low, high = (0, threshold) if is_left else (threshold + 1, None)
            member_stack.append(
                _filter_bin_range(member_stack[-1], steps[feature], low, high)
            )
        prev_path = region.path
        if len(member_stack[-1]):
            yield key, member_stack[-1]


def _filter_bin_range(
    members: np.ndarray, steps: np.ndarray, low: int, high: int | None
) -> np.ndarray:
    """Filter ``members`` to steps in ``[low, high]``. Dense selections use a boolean mask, sparse ones row indices."""
    is_mask = members.dtype == bool
    row_steps = steps if is_mask else steps.take(members)
    in_range = row_steps >= low if high is None else row_steps <= high
    if low and high is not None:
        in_range &= row_steps >= low
    if not is_mask:
        return members.compress(in_range)
    in_range &= members
    return (
        in_range
        if np.count_nonzero(in_range) > _MASK_MIN_FRACTION * len(in_range)
        else np.flatnonzero(in_range)
    )


def _positions(members: np.ndarray) -> np.ndarray:
    return np.flatnonzero(members) if members.dtype == bool else members


def _split_regions(
    blocks: TrainingBlocks, splitter: _Splitter, regions: list[Region]
) -> list[Region]:
    """Split the regions with a coarse pass and a refinement pass, and return their children."""
    regions = sorted(regions, key=lambda region: region.path)
    coarse_splits = blocks.reduce_by_key(
        lambda block: splitter.histograms(block, regions),
        lambda key, histogram: splitter.choose(regions[key], histogram),
        shape=(
            len(regions),
            max(len(bins.features) for bins in splitter.bins.values()) * CHANNELS,
        ),
    )
    splits = [
        _Split(region, *fields)
        for key, region in enumerate(regions)
        for fields in coarse_splits[key]
    ]
    if not splits:
        return []
    refined_splits = blocks.reduce_by_key(
        lambda block: splitter.fine_histograms(block, splits),
        lambda key, histogram: splitter.refine(splits[key], histogram),
        shape=(len(splits), 2 * STEPS * CHANNELS),
    )
    children = []
    for key, split in enumerate(splits):
        for candidates, child_fields in refined_splits[key]:
            child_pair = tuple(Region(*fields) for fields in child_fields)
            split.region.children.update(dict.fromkeys(candidates, child_pair))
            children += child_pair
    return children
