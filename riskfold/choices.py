"""Validation for settings restricted to a fixed set of values."""

from collections.abc import Collection


def validate_choices(setting_name: str, choices: Collection[str], *values: str) -> None:
    """Raise a ``ValueError`` listing the valid choices if any of ``values`` is not in ``choices``."""
    unknown = [value for value in values if value not in choices]
    if unknown:
        raise ValueError(
            f"Unknown {setting_name} {', '.join(map(repr, unknown))}; choose from {', '.join(choices)}"
        )
