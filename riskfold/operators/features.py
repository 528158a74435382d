"""Stateless, row-level feature engineering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskfold.columns import (
    CATEGORICAL_COLUMNS,
    COMMON_INPUTS,
    RATIOS,
    RAW_COUNTS,
    metadata_columns,
    require_columns,
)
from riskfold.functions.numeric import finite_or_zero, safe_ratio
from riskfold.functions.sql import alias_expressions, quoted
from riskfold.operators.steps import FittedStep

RATIO_FEATURES = {
    name: safe_ratio(numerator, denominator) + ("" if factor == 1 else f" * {factor}")
    for name, (numerator, denominator, factor) in RATIOS.items()
}

_APPLICANTS_PER_PLACE = safe_ratio("qt_inscrito_total", "qt_vg_total")

# Flags, size buckets and composite ratios that let a tree capture useful patterns in a single split.
TREE_FEATURES = {
    "ead_predominante": "int(proporcao_ead > 0.5)",
    "financ_alto": "int(indice_financiamento > 0.7)",
    "curso_pequeno": "int(qt_ing < 50)",
    "razao_fem_18_24": safe_ratio("proporcao_fem", "proporcao_18_24 + 0.1"),
    "tamanho_categoria": """CASE WHEN qt_ing > 300 THEN 3 WHEN qt_ing > 100 THEN 2
        WHEN qt_ing > 30 THEN 1 WHEN qt_ing > 0 THEN 0 ELSE -1 END""",
    "razao_financ_ead": safe_ratio("indice_financiamento", "proporcao_ead + 0.1"),
    "taxa_preenchimento": safe_ratio("qt_ing", "qt_vg_total"),
    "razao_inscritos_vagas": _APPLICANTS_PER_PLACE,
    "curso_competitivo": f"int({_APPLICANTS_PER_PLACE} > 2)",
}
_TREE_INPUTS = (
    "qt_ing",
    "qt_vg_total",
    "qt_inscrito_total",
    "proporcao_ead",
    "indice_financiamento",
    "proporcao_18_24",
    "proporcao_fem",
)


def unfilled_feature(name: str) -> str:
    """Build SQL for a ratio or census column directly from a raw record, treating invalid values as 0."""
    return (
        f"({RATIO_FEATURES[name]})"
        if name in RATIO_FEATURES
        else finite_or_zero(quoted(name))
    )


@dataclass(eq=False)
class CommonFeatures(FittedStep):
    """Projects census records to the 21 common features: eight categorical columns, four counts and nine ratios."""

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, COMMON_INPUTS, "the common features")
        return df.selectExpr(
            *metadata_columns(df),
            *CATEGORICAL_COLUMNS,
            *RAW_COUNTS,
            *alias_expressions(RATIO_FEATURES),
        )


@dataclass(eq=False)
class TreeFeatures(FittedStep):
    """Adds the decision tree's nine extra features to the common ones."""

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, _TREE_INPUTS, "the tree features")
        return df.selectExpr("*", *alias_expressions(TREE_FEATURES))
