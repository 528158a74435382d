"""Feature scaling.

MLlib's scalers use the sample standard deviation, approximate quartiles and 0.5 for a constant column. These
scalers use the population standard deviation and exact quartiles, and divide by 1 when the spread is 0.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskfold.columns import feature_columns, require_columns
from riskfold.functions.sql import double, quoted
from riskfold.operators.frames import with_many_columns
from riskfold.operators.statistics import (
    QUARTILES,
    approximate_quantiles,
    column_statistics,
    exact_quantiles,
)
from riskfold.operators.steps import (
    FittedStep,
    Step,
    by_column,
    collect_by_fold,
    per_fold,
    with_fold,
)

# Up to this many folds, a CASE expression with per-fold literals is faster than a lookup for every value.
_MAX_BRANCHES = 5
_BRANCHES_PER_METHOD = 35


@dataclass(eq=False)
class ScalerModel(FittedStep):
    """Scales each feature as (value - center) / spread, without clipping."""

    centers: dict[str, list[float | None]]
    spreads: dict[str, list[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.centers, "scaling")
        n_folds = max(map(len, self.centers.values()), default=1)
        if 1 < n_folds <= _MAX_BRANCHES:
            case_exprs = {name: self._branching(name) for name in self.centers}
            return with_many_columns(df, case_exprs, _BRANCHES_PER_METHOD // n_folds)
        scaled_exprs = {
            name: f"({quoted(name)} - {per_fold(centers)}) / {per_fold(self.spreads[name])}"
            for name, centers in self.centers.items()
        }
        return with_many_columns(df, scaled_exprs)

    def _branching(self, name: str) -> str:
        parameters = zip(self.centers[name], self.spreads[name], strict=True)
        scaled_exprs = [
            f"({quoted(name)} - {double(center)}) / {double(spread)}"
            for center, spread in parameters
        ]
        when_clauses = " ".join(
            f"WHEN {fold} THEN {expr}"
            for fold, expr in enumerate(scaled_exprs, start=1)
        )
        return (
            f"CASE fold {when_clauses} END"
            if len(set(scaled_exprs)) > 1
            else scaled_exprs[0]
        )


@dataclass(eq=False)
class Scaler(Step):
    """Base class for scalers that fit a center and a spread for ``columns`` (all features by default)."""

    columns: Sequence[str] | None = None

    @abstractmethod
    def _measure(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Compute ``center`` and ``spread`` for each fold and column position."""

    def _fit(self, df: DataFrame) -> ScalerModel:
        columns = self.columns or feature_columns(df)
        stats_df = self._measure(with_fold(df), columns).select(
            "fold", "position", "center", "spread"
        )
        stats_by_fold = collect_by_fold(stats_df)
        return ScalerModel(
            centers=by_column(
                columns,
                [[row.center for row in fold_stats] for fold_stats in stats_by_fold],
            ),
            spreads=by_column(
                columns,
                [
                    [row.spread or 1.0 for row in fold_stats]
                    for fold_stats in stats_by_fold
                ],
            ),
        )


@dataclass(eq=False)
class StandardScaler(Scaler):
    """Scales by mean and population standard deviation."""

    def _measure(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        stats_df = column_statistics(df, columns, ["fold"])
        return stats_df.selectExpr(
            "*", "mean_value AS center", "sqrt(variance) AS spread"
        )


@dataclass(eq=False)
class MinMaxScaler(Scaler):
    """Scales the training range to [0, 1]."""

    def _measure(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        stats_df = column_statistics(df, columns, ["fold"])
        return stats_df.selectExpr(
            "*", "min_value AS center", "max_value - min_value AS spread"
        )


@dataclass(eq=False)
class RobustScaler(Scaler):
    """Scales by median and interquartile range. ``exact=False`` uses approximate quantiles to avoid a sort."""

    exact: bool = True

    def _measure(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        quantile_fn = exact_quantiles if self.exact else approximate_quantiles
        return quantile_fn(df, columns, QUARTILES, ["fold"]).selectExpr(
            "*", "q2 AS center", "q3 - q1 AS spread"
        )


@dataclass(eq=False)
class Binarizer(FittedStep):
    """Maps each feature value to 1 if it exceeds ``threshold``, and to 0 otherwise."""

    threshold: float = 0.0

    def _transform(self, df: DataFrame) -> DataFrame:
        threshold = double(self.threshold)
        return with_many_columns(
            df,
            {
                name: f"double({quoted(name)} > {threshold})"
                for name in feature_columns(df)
            },
        )
