"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskfold.functions.sql import alias_expressions, names, quoted

_EXPRESSIONS_PER_METHOD = 16
_TERMS_PER_METHOD = 11


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Replaced columns keep their position."""
    existing_cols = {name: quoted(name) for name in df.columns}
    return df.selectExpr(*alias_expressions({**existing_cols, **expressions}))


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Force downstream expressions into a separate generated Java method, leaving the data unchanged.

    Whole-stage codegen fuses consecutive projections into one method, and the JVM does not JIT-compile methods over
    8,000 bytes. A few steps over a few dozen features exceed that limit. A generator starts a new method.
    """
    return df.selectExpr("*", "stack(1, 0) AS _apart").drop("_apart")


def with_many_columns(
    df: DataFrame,
    expressions: Mapping[str, str],
    batch_size: int = _EXPRESSIONS_PER_METHOD,
) -> DataFrame:
    """Apply ``with_columns`` in batches, one per generated method. No expression may reference another's column.

    Use a smaller ``batch_size`` for long expressions (see ``split_codegen_stage``).
    """
    for batch in batched(expressions.items(), batch_size):
        df = with_columns(split_codegen_stage(df), dict(batch))
    return df


def with_long_sum(df: DataFrame, output_col: str, terms: Sequence[str]) -> DataFrame:
    """Add a column that sums many terms. As in ``with_columns_evaluated_once``, it is evaluated once per row."""
    df = df.selectExpr("*", f"0D AS {output_col}")
    for batch in batched(terms, _TERMS_PER_METHOD):
        df = df.selectExpr(
            f"* EXCEPT ({output_col})",
            f"stack(1, {' + '.join((output_col, *batch))}) AS {output_col}",
        )
    return df


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Predicate pushdown moves a filter below a projection by inlining the projected expression. The optimiser cannot
    do that with the output of a generator.
    """
    return df.selectExpr(
        "*", f"stack(1, {', '.join(expressions.values())}) AS ({names(expressions)})"
    )


def aggregate(
    df: DataFrame, group_cols: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(expr, alias_expressions(expressions)))


def deduplicate(df: DataFrame, id_col: str | None, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and, if ``id_col`` is given, include it and drop exact duplicates.

    Columns are pruned first so that only the required ones are shuffled.
    """
    if id_col is None:
        return df.selectExpr(*columns)
    return df.selectExpr(id_col, *columns).distinct()
