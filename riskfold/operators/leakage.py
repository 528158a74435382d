"""Rules for excluding columns from the features to prevent data leakage. They depend only on the schema."""

from collections.abc import Iterable

# Record identifiers, which a model would memorise instead of learning a pattern.
IDENTIFIERS = "identificadores"
# Columns used to compute the label, and aliases of the label.
TARGET_SOURCES = "origem_do_alvo"
# Features derived from the dropout rate itself.
DERIVED_FROM_TARGET = "features_derivadas_vazadas"
# Enrolment and completion counts, which are proxies for dropout counts. Only strict preparation removes them.
ENROLMENT = "prefixos_matricula_conclusao"

# Each group's exact column names and name prefixes.
_RULES = {
    IDENTIFIERS: (
        ("nu_ano_censo", "co_ies", "co_curso", "sg_uf", "co_cine_rotulo"),
        ("no_",),
    ),
    TARGET_SOURCES: (("qt_evadidos", "taxa_evasao", "alto_risco_evasao"), ("qt_sit",)),
    DERIVED_FROM_TARGET: (("razao_conclusao_evasao",), ()),
    ENROLMENT: ((), ("qt_mat", "qt_conc")),
}


def removal_group(column: str) -> str | None:
    """Return the column's leakage group, or ``None`` if it is safe. Matching is case-insensitive."""
    name = column.lower()
    matches = (
        group
        for group, (exact, prefixes) in _RULES.items()
        if name in exact or name.startswith(prefixes)
    )
    return next(matches, None)


def leaking_columns(
    columns: Iterable[str], drop_enrolment: bool = True
) -> dict[str, list[str]]:
    """Return the sorted columns to drop, keyed by leakage group."""
    groups = {column: removal_group(column) for column in sorted(columns)}
    reasons = [group for group in _RULES if drop_enrolment or group != ENROLMENT]
    return {
        reason: [column for column, group in groups.items() if group == reason]
        for reason in reasons
    }
