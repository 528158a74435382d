"""Turning unusable numbers into gaps, and filling the gaps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskfold.choices import validate_choices
from riskfold.columns import feature_columns, require_columns
from riskfold.functions.numeric import finite_or_null
from riskfold.functions.sql import quoted
from riskfold.operators.frames import with_columns, with_many_columns
from riskfold.operators.statistics import profile_missing_values
from riskfold.operators.steps import (
    FittedStep,
    Step,
    by_column,
    collect_by_fold,
    per_fold,
    with_fold,
)

FILL_STRATEGIES = ("zero", "mode")


def nullify_nonfinite(rows: DataFrame) -> DataFrame:
    """Null in place of every NaN and infinity. Left in, NaN would compare as greater than any number."""
    floats = [name for name, kind in rows.dtypes if kind in ("float", "double")]
    return with_columns(rows, {name: finite_or_null(quoted(name)) for name in floats})


@dataclass(eq=False)
class ImputerModel(FittedStep):
    """Replaces nulls, NaN and infinities by each column's fill value. Columns keep their types."""

    fills: dict[str, list[float]]

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.fills, "filling gaps")
        types = dict(rows.dtypes)
        filled = {}
        for name, fills in self.fills.items():
            value = (
                finite_or_null(quoted(name))
                if types[name] in ("float", "double")
                else quoted(name)
            )
            fits_column = all(float(fill).is_integer() for fill in fills)
            filled[name] = (
                f"coalesce({value}, cast({per_fold(fills)} AS {types[name] if fits_column else 'double'}))"
            )
        return with_many_columns(rows, filled)


@dataclass(eq=False)
class MissingValueImputer(Step):
    """Learns what fills the gaps of each column: 0, or its most frequent value (the smallest on ties)."""

    strategy: str = "mode"
    columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_choices("fill strategy", FILL_STRATEGIES, self.strategy)

    def _fit(self, rows: DataFrame) -> ImputerModel:
        columns = self.columns or feature_columns(rows)
        if self.strategy == "zero":
            return ImputerModel({name: [0.0] for name in columns})
        profile = profile_missing_values(with_fold(rows), columns, ["fold"]).select(
            "fold", "position", "mode_value"
        )
        return ImputerModel(
            by_column(
                columns,
                [[row.mode_value for row in fold] for fold in collect_by_fold(profile)],
            )
        )
