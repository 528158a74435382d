"""Base classes for the ``pyspark.ml`` stages in this library.

If the training data has a ``fold`` column, numbered from 1, a step fits one set of parameters per fold
in the same Spark job, and the fitted step transforms each row with the parameters of its fold.
Cross-validation therefore takes as many jobs as a single fit. Without that column, only one set is fitted.
"""

import dataclasses
from collections.abc import Sequence
from typing import ClassVar

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, Row

from riskfold.choices import validate_choices
from riskfold.functions.sql import array_literal


class Step(Estimator):
    """An estimator configured through dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStep(Model):
    """A transformer whose fitted parameters are JSON-serialisable dataclass fields."""

    _kinds: ClassVar[dict[str, type["FittedStep"]]] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        FittedStep._kinds[cls.__name__] = cls

    def __post_init__(self) -> None:
        Model.__init__(self)

    def to_document(self) -> dict:
        """Serialise the step's class name (``kind``) and parameters to a dict."""
        return {
            "kind": type(self).__name__,
            **{f.name: getattr(self, f.name) for f in dataclasses.fields(self)},
        }

    @staticmethod
    def from_document(document: dict) -> "FittedStep":
        """Deserialise a step from the output of ``to_document``."""
        parameters = dict(document)
        kind = parameters.pop("kind")
        validate_choices("kind of fitted step", FittedStep._kinds, kind)
        return FittedStep._kinds[kind](**parameters)


def with_fold(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column set to 1 if ``df`` does not already have one."""
    return df if "fold" in df.columns else df.selectExpr("*", "1 AS fold")


def fold_index(n_folds: int) -> str:
    """Return a SQL expression for a row's zero-based index into the parameters of ``n_folds`` folds."""
    return "0" if n_folds == 1 else "(fold - 1)"


def per_fold(values: Sequence[float | None], sql_type: str = "double") -> str:
    """Return a SQL expression that looks up the value for each row's fold."""
    if len(set(values)) > 1:
        return f"get({array_literal([0, *values], sql_type)}, fold)"
    return f"try_cast('{values[0] if values else None}' AS {sql_type})"


def collect_by_fold(statistics: DataFrame) -> list[list[Row]]:
    """Collect column statistics into one list per fold, ordered by ``fold`` and column ``position``."""
    rows_by_fold: dict[int, list[Row]] = {}
    for row in sorted(statistics.collect(), key=lambda row: (row.fold, row.position)):
        rows_by_fold.setdefault(row.fold, []).append(row)
    if list(rows_by_fold) != list(range(1, len(rows_by_fold) + 1)):
        raise ValueError(
            f"Folds must be numbered from 1 without gaps, found {list(rows_by_fold)}"
        )
    return list(rows_by_fold.values())


def by_column[T](
    columns: Sequence[str], fold_params: Sequence[Sequence[T]]
) -> dict[str, list[T]]:
    """Transpose per-fold parameter lists into a mapping from column name to per-fold values."""
    return {
        name: [params[position] for params in fold_params]
        for position, name in enumerate(columns)
    }
