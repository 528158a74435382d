"""Seeded, stratified samples and folds with exact class counts.

Rows are ordered by a hash of their ``row_id``, so results are independent of input order and partitioning,
and deterministic across task retries. The hash is uniform, so its leading bits split even the largest
class into evenly sized slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from riskfold.functions.sql import double
from riskfold.operators.frames import aggregate
from riskfold.operators.skew import MAX_SLICES, SLICE
from riskfold.operators.steps import per_fold, with_fold
from riskfold.runtime import SEED, parallelism, create_local_frame, choose_task_count

FOLDS = 5
CALIBRATION_FRACTION = 0.2
HOLDOUT_FRACTION = 0.2
FIT = "fit"
CALIBRATION = "calibration"
VALIDATION = "validation"

_SLICES_PER_TASK = 16

ClassSizes = tuple[int, int]


@dataclass(frozen=True)
class Shuffle:
    """A random ordering of labelled rows within each label, and within each ``fold`` if that column exists.

    ``counts`` holds row counts by fold, label and slice; its size scales with the cluster, not the data volume.
    """

    rows: DataFrame
    counts: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, seed: int = SEED, namespace: str = "folds") -> "Shuffle":
        """Hash ``df`` into slices and count their rows. Namespaces give independent orderings for the same seed."""
        slice_bits = (
            min(
                _SLICES_PER_TASK * parallelism(df.sparkSession), MAX_SLICES
            ).bit_length()
            - 1
        )
        hash_expr = f"shiftrightunsigned(xxhash64('{namespace}', {seed}L, row_id), 1)"
        hashed_df = df.selectExpr(
            "*",
            f"{hash_expr} AS _draw",
            f"int(shiftright({hash_expr}, {63 - slice_bits})) AS {SLICE}",
        )
        count_rows = (
            with_fold(hashed_df).groupBy("fold", "label", SLICE).count().collect()
        )
        counts = np.zeros(
            (max((row.fold for row in count_rows), default=1), 2, 1 << slice_bits),
            np.int64,
        )
        for fold, label, slice_id, count in count_rows:
            counts[fold - 1, label, slice_id] = count
        return cls(hashed_df, counts)

    @property
    def sizes(self) -> list[ClassSizes]:
        """Row counts for labels 0 and 1, in fold order."""
        return [tuple(sizes) for sizes in self.counts.sum(axis=2).tolist()]

    def ranked(self) -> DataFrame:
        """Return the rows with their 1-based ``rank`` within their class and the class size as ``rank_total``."""
        spark = self.rows.sparkSession
        offsets = self.counts.cumsum(axis=2) - self.counts
        sizes = self.sizes
        strata = [name for name in ("fold", "label") if name in self.rows.columns]
        offset_rows = [
            (f + 1, y, s, offsets[f, y, s], sizes[f][y])
            for f, y, s in np.argwhere(self.counts).tolist()
        ]
        offsets_df = create_local_frame(
            spark,
            offset_rows,
            f"fold int, label int, {SLICE} int, _before bigint, rank_total bigint",
        )
        n_partitions = min(
            choose_task_count(spark, int(self.counts.sum())), self.counts.shape[2]
        )
        rank_expr = f"row_number() OVER (PARTITION BY {SLICE}, {', '.join(strata)} ORDER BY _draw, row_id) AS _place"
        ranked_df = self.rows.repartitionById(n_partitions, SLICE).selectExpr(
            "*", rank_expr
        )
        joined_df = ranked_df.join(
            broadcast(offsets_df.select(*strata, SLICE, "_before", "rank_total")),
            [*strata, SLICE],
        )
        return joined_df.selectExpr(
            *self._columns, "_before + _place AS rank", "rank_total"
        )

    def first(self, quotas: ClassSizes) -> DataFrame:
        """Return the first ``quotas[label]`` rows for labels 0 and 1.

        Slices that fit entirely within a quota need only a filter. Only the boundary slice is sorted.
        """
        cumulative = self.counts[0].cumsum(axis=1)
        last_slices = [
            min(int(np.searchsorted(cumulative[y], quotas[y])), cumulative.shape[1] - 1)
            for y in (0, 1)
        ]
        remaining = [
            quotas[y]
            - cumulative[y, last_slices[y]]
            + self.counts[0, y, last_slices[y]]
            for y in (0, 1)
        ]
        boundary, remainder = (
            f"IF(label = 0, {pair[0]}, {pair[1]})" for pair in (last_slices, remaining)
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY label ORDER BY _draw, row_id) AS _place"
        )
        boundary_df = (
            self.rows.filter(f"{SLICE} = {boundary}")
            .selectExpr("*", rank_expr)
            .filter(f"_place <= {remainder}")
        )
        return (
            self.rows.filter(f"{SLICE} < {boundary}")
            .unionByName(boundary_df.drop("_place"))
            .selectExpr(*self._columns)
        )

    @property
    def _columns(self) -> list[str]:
        return self.rows.columns[:-2]


def shuffled_rank(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a random 1-based ``rank`` within each label, and the label's row count as ``rank_total``."""
    return Shuffle.of(df, seed).ranked()


def assign_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Assign each row a stratified ``fold`` from 1 to ``folds``; fold sizes differ by at most 1 per label."""
    _check_folds(folds)
    ranked_df = shuffled_rank(df, seed)
    return ranked_df.selectExpr(
        "* EXCEPT (rank, rank_total)", f"int((rank - 1) % {folds} + 1) AS fold"
    )


def slice_sizes(
    class_size: int, fold: int, folds: int, calibration_fraction: float
) -> tuple[int, int, int]:
    """Return the fit, calibration and validation row counts that ``fold_slices`` produces for a class and fold."""
    n_validation = (class_size + folds - fold) // folds
    n_calibration = math.ceil(calibration_fraction * (class_size - n_validation) - 0.5)
    return class_size - n_validation - n_calibration, n_calibration, n_validation


def fold_slices(
    ranked_df: DataFrame,
    folds: int = FOLDS,
    calibration_fraction: float = CALIBRATION_FRACTION,
) -> DataFrame:
    """Replicate each ranked row per ``fold`` and assign its ``split_name`` in that fold, without a shuffle.

    A fold's training rows are already in random order, so any contiguous range is a random sample. Each fold
    takes its calibration range from a different offset in that order.
    """
    _check_folds(folds)
    position, n_training = (
        f"({rank} - ({rank} + {folds} - fold) div {folds})"
        for rank in ("rank", "rank_total")
    )
    rotated_position = (
        f"({position} + (fold - 1) * {n_training} div {folds}) % {n_training}"
    )
    split_expr = f"""CASE
        WHEN (rank - 1) % {folds} + 1 = fold THEN '{VALIDATION}'
        WHEN {rotated_position} + 0.5D < {double(calibration_fraction)} * {n_training} THEN '{CALIBRATION}'
        ELSE '{FIT}' END"""
    exploded_df = ranked_df.selectExpr("*", f"explode(sequence(1, {folds})) AS fold")
    return exploded_df.selectExpr(
        "* EXCEPT (rank, rank_total)", f"{split_expr} AS split_name"
    )


def hold_out(ranked_df: DataFrame, fraction: float, holdout_name: str) -> DataFrame:
    """Set ``split_name`` to ``holdout_name`` for ``fraction`` of each stratum, and to ``fit`` for the rest."""
    split_expr = (
        f"IF(rank - 0.5D < {double(fraction)} * rank_total, '{holdout_name}', '{FIT}')"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (rank, rank_total)", f"{split_expr} AS split_name"
    )


def stratified_sample(
    df: DataFrame, quota_fn: Callable[[ClassSizes], ClassSizes], seed: int = SEED
) -> DataFrame:
    """Sample exactly ``quota_fn(class sizes)`` rows of labels 0 and 1, without replacement."""
    shuffle = Shuffle.of(df, seed, "sample")
    return shuffle.first(quota_fn(shuffle.sizes[0]))


def with_draw_order(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw_order``, a random 1-based row number across all labels."""
    single_class_df = df.selectExpr("* EXCEPT (label)", "label AS _label", "0 AS label")
    ranked_df = (
        Shuffle.of(single_class_df, seed, "draw order")
        .ranked()
        .drop("label")
        .withColumnRenamed("_label", "label")
    )
    return ranked_df.selectExpr(*df.columns, "rank AS draw_order")


def capped_quotas(limit: int) -> Callable[[ClassSizes], ClassSizes]:
    """Return a quota function that caps each class at ``limit`` rows."""
    return lambda sizes: (min(sizes[0], limit), min(sizes[1], limit))


def balanced_quotas(limit: int | None = None) -> Callable[[ClassSizes], ClassSizes]:
    """Return a quota function that downsamples both classes to the minority class size, capped at ``limit``."""
    return lambda sizes: (min(sizes if limit is None else (*sizes, limit)),) * 2


def proportional_quotas(sample_size: int) -> Callable[[ClassSizes], ClassSizes]:
    """Return a quota function that splits ``sample_size`` by class proportion, rounding label 1 half up."""

    def compute_quotas(sizes: ClassSizes) -> ClassSizes:
        if sum(sizes) <= sample_size:
            return sizes
        n_positive = (2 * sample_size * sizes[1] + sum(sizes)) // (2 * sum(sizes))
        return sample_size - n_positive, n_positive

    return compute_quotas


def class_sizes(df: DataFrame) -> list[ClassSizes]:
    """Return the row counts for labels 0 and 1, in fold order."""
    count_aggs = {
        "negatives": "count_if(label = 0)",
        "positives": "count_if(label = 1)",
    }
    return [
        (row.negatives, row.positives)
        for row in sorted(aggregate(with_fold(df), ["fold"], count_aggs).collect())
    ]


def compute_class_weights(class_weight: str, sizes: ClassSizes) -> tuple[float, float]:
    """Return weights for labels 0 and 1: ``balanced`` equalizes class totals; a ratio like ``1:2`` is used as is."""
    if class_weight == "balanced":
        n_classes = sum(size > 0 for size in sizes)
        return tuple(sum(sizes) / (n_classes * size) if size else 0.0 for size in sizes)
    parts = class_weight.split(":")
    if len(parts) != 2:
        raise ValueError(
            f"A class weight is 'balanced' or a ratio such as '1:2', not {class_weight!r}"
        )
    return float(parts[0]), float(parts[1])


def row_weight(class_weight: str, sizes_by_fold: Sequence[ClassSizes]) -> str:
    """Build the SQL expression for a row's weight from the class sizes of each fold."""
    weights_by_fold = [
        compute_class_weights(class_weight, sizes) for sizes in sizes_by_fold
    ]
    negative_weight, positive_weight = (
        per_fold([weights[label] for weights in weights_by_fold]) for label in (0, 1)
    )
    return f"IF(label = 1, {positive_weight}, {negative_weight})"


def _check_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
