"""Feature selection.

Features are selected per fold. A feature dropped in a fold is set to null in that fold's rows, which downstream
steps treat as absent. A feature dropped in every fold is removed from the schema.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskfold.columns import feature_columns
from riskfold.functions.sql import quoted
from riskfold.operators.correlation import Covariance, covariances
from riskfold.operators.frames import with_many_columns
from riskfold.operators.information import binned_information, neighbour_information
from riskfold.operators.statistics import column_statistics
from riskfold.operators.steps import (
    FittedStep,
    Step,
    by_column,
    collect_by_fold,
    with_fold,
)

MIN_LABEL_CORRELATION = 0.05
MIN_VARIANCE = 0.01
MAX_FEATURE_CORRELATION = 0.90
TOP_K_FEATURES = 21


@dataclass(eq=False)
class SelectorModel(FittedStep):
    """Keeps each feature in the folds that selected it."""

    selected: dict[str, list[bool]]

    def _transform(self, df: DataFrame) -> DataFrame:
        unused_columns, mask_exprs = [], {}
        for name, flags in self.selected.items():
            selected_folds = [
                str(index + 1) for index, flag in enumerate(flags) if flag
            ]
            if not selected_folds:
                unused_columns.append(name)
            elif not all(flags):
                mask_exprs[name] = (
                    f"IF(fold IN ({', '.join(selected_folds)}), {quoted(name)}, NULL)"
                )
        return with_many_columns(df.drop(*unused_columns), mask_exprs)


class Selector(Step):
    """Base class for steps that evaluate every feature and keep the selected ones."""

    @abstractmethod
    def verdicts(self, df: DataFrame) -> list[list]:
        """Return, for each fold, one result per feature in column order, each with a ``selected`` flag."""

    def _fit(self, df: DataFrame) -> SelectorModel:
        flags = [
            [result.selected for result in fold_results]
            for fold_results in self.verdicts(df)
        ]
        return SelectorModel(by_column(feature_columns(df), flags))


class CorrelationResult(NamedTuple):
    """A feature's absolute correlation with the label."""

    feature: str
    abs_corr: float
    selected: bool


@dataclass(eq=False)
class LabelCorrelationSelector(Selector):
    """Selects features by absolute label correlation, falling back to the strongest if none meets the threshold."""

    min_correlation: float = MIN_LABEL_CORRELATION

    def verdicts(self, df: DataFrame) -> list[list[CorrelationResult]]:
        columns = feature_columns(df)
        stats_df = column_statistics(with_fold(df), columns, ["fold"], label="label")
        stats_by_fold = collect_by_fold(
            stats_df.select("fold", "position", "correlation")
        )
        return [
            self.assess(columns, [row.correlation for row in fold_stats])
            for fold_stats in stats_by_fold
        ]

    def assess(
        self, columns: Sequence[str], correlations: Sequence[float | None]
    ) -> list[CorrelationResult]:
        """Return the selection results for one fold's correlations. Undefined correlations are treated as 0."""
        abs_corrs = [abs(correlation or 0.0) for correlation in correlations]
        best_feature = columns[abs_corrs.index(max(abs_corrs))]
        return [
            CorrelationResult(
                name, abs_corr, abs_corr >= self.min_correlation or name == best_feature
            )
            for name, abs_corr in zip(columns, abs_corrs, strict=True)
        ]


class RedundancyResult(NamedTuple):
    """A feature's variance and its maximum absolute correlation with an earlier feature."""

    feature: str
    variance: float
    max_abs_corr: float | None
    decision: str

    @property
    def selected(self) -> bool:
        return self.decision == "kept"


@dataclass(eq=False)
class RedundancyFilter(Selector):
    """Drops low-variance features, then features highly correlated with an earlier one.

    The earlier feature counts even if it is itself dropped as correlated.
    """

    min_variance: float = MIN_VARIANCE
    max_correlation: float = MAX_FEATURE_CORRELATION

    def verdicts(self, df: DataFrame) -> list[list[RedundancyResult]]:
        columns = feature_columns(df)
        return [
            self._assess(columns, covariance) for covariance in covariances(df, columns)
        ]

    def _assess(
        self, columns: Sequence[str], covariance: Covariance
    ) -> list[RedundancyResult]:
        abs_corrs = np.nan_to_num(np.abs(covariance.correlations))
        variance_mask = covariance.variances > self.min_variance
        results = []
        for position, (name, variance) in enumerate(
            zip(columns, covariance.variances.tolist(), strict=True)
        ):
            max_abs_corr = max(
                abs_corrs[position, :position][variance_mask[:position]].tolist(),
                default=None,
            )
            if not variance_mask[position]:
                results.append(RedundancyResult(name, variance, None, "low_variance"))
            elif max_abs_corr is not None and max_abs_corr > self.max_correlation:
                results.append(
                    RedundancyResult(name, variance, max_abs_corr, "correlated")
                )
            else:
                results.append(RedundancyResult(name, variance, max_abs_corr, "kept"))
        return results


class MutualInformationResult(NamedTuple):
    """A feature's mutual information with the label and its resulting rank."""

    feature: str
    n_bins: int | None
    mutual_info: float
    place: int
    selected: bool


@dataclass(eq=False)
class MutualInformationSelector(Selector):
    """Selects the top ``keep`` features by mutual information with the label, breaking ties by column order."""

    keep: int = TOP_K_FEATURES
    binned: bool = False

    def verdicts(self, df: DataFrame) -> list[list[MutualInformationResult]]:
        columns = feature_columns(df)
        if self.binned:
            estimates_df = binned_information(df, columns)
        else:
            estimates_df = neighbour_information(df, columns).selectExpr(
                "*", "int(NULL) AS n_bins"
            )
        return [
            self._assess(columns, fold_estimates)
            for fold_estimates in collect_by_fold(estimates_df)
        ]

    def _assess(
        self, columns: Sequence[str], estimates: list
    ) -> list[MutualInformationResult]:
        ranking = sorted(
            estimates, key=lambda row: (-round(row.mutual_info, 12), row.position)
        )
        ranks = [ranking.index(row) + 1 for row in estimates]
        return [
            MutualInformationResult(
                name, row.n_bins, row.mutual_info, rank, rank <= self.keep
            )
            for name, row, rank in zip(columns, estimates, ranks, strict=True)
        ]
