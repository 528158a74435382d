"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002), for all folds at once."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskfold.columns import feature_columns
from riskfold.functions.numeric import deterministic_uniform
from riskfold.functions.sql import quoted
from riskfold.operators.batches import feature_array
from riskfold.operators.frames import split_codegen_stage, with_many_columns
from riskfold.operators.neighbours import NeighbourSearch
from riskfold.operators.sampling import Shuffle
from riskfold.operators.steps import per_fold, with_fold
from riskfold.runtime import SEED, Store, checkpoint, eager_shuffle_cleanup
from riskfold.sources.outputs import scratch_tables

NEIGHBOURS = 5

_POINT_KEY = ["fold", "id"]


@dataclass(frozen=True)
class Minority:
    """The minority class of each fold (label 1 on a tie). Its ``points`` are numbered by ``id`` in random order."""

    points: DataFrame
    features: list[str]
    sizes: list[int]
    shortfalls: list[int]
    seed: int
    store: Store

    @classmethod
    def of(
        cls, df: DataFrame, seed: int = SEED, store: Store = checkpoint
    ) -> "Minority":
        """Extract the minority class from ``df``, which must have ``row_id``, ``label`` and feature columns.

        ``store`` materialises the points and, later, their neighbours.
        """
        features = feature_columns(df)
        point_exprs = ("fold", "row_id", "label", f"{feature_array(features)} AS x")
        vectors = split_codegen_stage(with_fold(df)).selectExpr(*point_exprs)
        shuffle = Shuffle.of(vectors, seed, "oversampling")
        class_sizes = shuffle.sizes
        minority_label = _per_fold_bigint(
            [int(positives <= negatives) for negatives, positives in class_sizes]
        )
        ranked = replace(
            shuffle, rows=shuffle.rows.filter(f"label = {minority_label}")
        ).ranked()
        points = store(ranked.selectExpr("fold", "rank AS id", "row_id", "label", "x"))
        shortfalls = [
            max(sizes) - min(sizes) if min(sizes) > 1 else 0 for sizes in class_sizes
        ]
        return cls(
            points,
            features,
            [min(sizes) for sizes in class_sizes],
            shortfalls,
            seed,
            store,
        )

    def neighbours(self, k: int = NEIGHBOURS) -> DataFrame:
        """Return one row per minority row and neighbour, with its rank (``place``, 1 to k) and Euclidean distance."""
        points = self.points.selectExpr("fold", "row_id AS id", "x", "true AS wanted")
        knn = NeighbourSearch(seed=self.seed).nearest(
            points, max(self.sizes), k, self.store
        )
        return knn.selectExpr(
            "fold", "id AS row_id", "posexplode(nearest) AS (position, neighbour)"
        ).selectExpr(
            "fold",
            "row_id",
            "position + 1 AS place",
            "neighbour.id AS neighbour_row_id",
            "neighbour.distance",
        )

    def synthetic_rows(self, k: int = NEIGHBOURS) -> DataFrame:
        """Generate the rows needed to balance the classes by interpolating between minority rows and their neighbours.

        The base row, neighbour and interpolation factor (``gap``) are sampled deterministically from the synthetic
        row's number. The neighbour search runs only for the sampled base rows.
        """
        base_rand, neighbour_rand, gap_rand = (
            deterministic_uniform(purpose, self.seed, "fold", "synthetic_no")
            for purpose in ("base", "neighbour", "gap")
        )
        samples = (
            self.points.sparkSession.range(1, max(self.shortfalls) + 1)
            .selectExpr(
                "id AS synthetic_no", f"explode(sequence(1, {len(self.sizes)})) AS fold"
            )
            .filter(f"synthetic_no <= {_per_fold_bigint(self.shortfalls)}")
            .selectExpr(
                "*", f"floor({base_rand} * {_per_fold_bigint(self.sizes)}) + 1 AS id"
            )
        )
        base_keys = (
            samples.select(*_POINT_KEY).distinct().selectExpr("*", "true AS drawn")
        )
        points = self.points.join(base_keys, _POINT_KEY, "left").selectExpr(
            *_POINT_KEY, "x", "drawn IS NOT NULL AS wanted"
        )
        knn = NeighbourSearch(seed=self.seed).nearest(
            points, max(self.sizes), k, self.store, max(self.shortfalls)
        )
        base_points = samples.join(knn, _POINT_KEY).join(self.points, _POINT_KEY)
        pairs = base_points.selectExpr(
            "fold",
            "synthetic_no",
            "row_id AS base_row_id",
            "x AS base",
            f"get(nearest, int({neighbour_rand} * size(nearest))).id AS id",
            f"{gap_rand} AS gap",
        )
        feature_exprs = {
            name: f"get(base, {i}) + gap * (get(x, {i}) - get(base, {i}))"
            for i, name in enumerate(self.features)
        }
        return with_many_columns(
            pairs.join(self.points, _POINT_KEY), feature_exprs
        ).selectExpr(
            "fold",
            "synthetic_no",
            "base_row_id",
            "row_id AS neighbour_row_id",
            "label",
            "gap",
            *map(quoted, feature_exprs),
        )


def with_synthetic_rows(df: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Append the synthetic rows to ``df``, with a null ``row_id``."""
    common_cols = [quoted(name) for name in df.columns if name in synthetic.columns]
    return df.unionByName(synthetic.selectExpr(*common_cols), allowMissingColumns=True)


def oversample(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Oversample each fold's minority class to the size of its majority class.

    Only the synthetic rows stay on disk. Temporary copies of the minority class are deleted as soon as the search ends.
    """
    with eager_shuffle_cleanup(df.sparkSession), scratch_tables(
        df.sparkSession
    ) as store_temp:
        return with_synthetic_rows(
            df, checkpoint(Minority.of(df, seed, store_temp).synthetic_rows())
        )


def _per_fold_bigint(values: list[int]) -> str:
    return per_fold(values, "bigint")
