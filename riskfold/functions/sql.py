"""Literals and identifiers for generated SQL.

Wide tables need one expression per feature. Passing these to Spark as SQL strings takes one JVM call per
expression, whereas the Column API takes several per operator.
"""

import math
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def string(value: str) -> str:
    """Return a string literal. Dollar signs are Unicode-escaped to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Return a comma-separated list of string literals."""
    return ", ".join(map(string, values))


def double(value: float | None) -> str:
    """Return a double literal that round-trips to exactly ``value``."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[float | None], element_type: str = "double") -> str:
    """Return an array literal. The values are encoded as a single string token so that long arrays parse quickly."""
    text = ",".join(map(str, values))
    return f"try_cast(split('{text}', ',') AS array<{element_type}>)"
