"""Column names for the census data and its derived features."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

CATEGORICAL_COLUMNS = (
    "tp_organizacao_academica",
    "tp_rede",
    "tp_categoria_administrativa",
    "tp_grau_academico",
    "tp_modalidade_ensino",
    "tp_dimensao",
    "in_gratuito",
    "co_cine_area_geral",
)

# Counts used directly as features: entrants, enrolled students, available places and applicants.
RAW_COUNTS = ("qt_ing", "qt_mat", "qt_vg_total", "qt_inscrito_total")

# Counts used to derive the label: withdrawn and suspended students.
DROPOUT_COLUMNS = ("qt_sit_desvinculado", "qt_sit_trancada")

# Course ratios as (numerator, denominator, scale factor).
RATIOS = {
    "taxa_conclusao": ("qt_conc", "qt_mat", 100),
    "razao_ing_mat": ("qt_ing", "qt_mat", 1),
    "proporcao_ead": ("qt_vg_total_ead", "qt_vg_total", 1),
    "proporcao_noturno": ("qt_vg_total_noturno", "qt_vg_total", 1),
    "indice_financiamento": ("qt_mat_financ", "qt_mat", 1),
    "proporcao_fies": ("qt_ing_fies", "qt_ing", 1),
    "proporcao_prounip": ("qt_ing_prounip", "qt_ing", 1),
    "proporcao_18_24": ("qt_ing_18_24", "qt_ing", 1),
    "proporcao_fem": ("qt_ing_fem", "qt_ing", 1),
}

COMMON_FEATURES = (*CATEGORICAL_COLUMNS, *RAW_COUNTS, *RATIOS)

# Census columns required to compute the common features.
COMMON_INPUTS = tuple(
    dict.fromkeys(
        (*CATEGORICAL_COLUMNS, *RAW_COUNTS, *(ratio[0] for ratio in RATIOS.values()))
    )
)

# Columns that identify a row and describe how it is used. They are never used as features.
METADATA_COLUMNS = (
    "row_id",
    "file_id",
    "line_no",
    "nu_ano_censo",
    "is_training",
    "label",
    "fold",
    "split_name",
)

# For tree node tables: the sentinel child index of a leaf, and the predicate for a node with both children.
LEAF = -1
IS_INTERNAL_NODE = f"left_no != {LEAF} AND right_no != {LEAF}"


def metadata_columns(df: DataFrame) -> list[str]:
    """Return the metadata columns present in ``df``, in schema order."""
    return [name for name in df.columns if name in METADATA_COLUMNS]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df``, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns of ``df``, excluding metadata columns."""
    return [name for name in numeric_columns(df) if name not in METADATA_COLUMNS]


def require_columns(df: DataFrame, required: Iterable[str], purpose: str) -> None:
    """Raise a ``ValueError`` listing all missing columns if ``df`` lacks any required column."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(
            f"Columns needed for {purpose} are absent: {', '.join(missing)}"
        )
