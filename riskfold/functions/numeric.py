"""Arithmetic SQL expressions that never produce NaN or raise an error."""

from collections.abc import Sequence


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({value})) < double('inf'), {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Cast to double, replacing null, non-finite and non-numeric values with 0."""
    return f"coalesce({finite_or_null(f'try_cast({value} AS double)')}, 0D)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, yielding 0 if the numerator is null or the denominator is not positive."""
    return f"IF({denominator} > 0, coalesce(double({numerator}), 0D) / double({denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def log_loss(log_odds: str, target: str) -> str:
    """Compute numerically stable cross-entropy from log odds and a target in [0, 1]."""
    return f"(greatest({log_odds}, 0D) + log1p(exp(-abs({log_odds}))) - ({target}) * ({log_odds}))"


def total(terms: Sequence[str]) -> str:
    """Sum the terms, yielding 0 if there are none."""
    return f"({' + '.join(terms)})" if terms else "0D"


def interpolated_quantile(sorted_values: str, probability: float) -> str:
    """Compute the linearly interpolated quantile of a non-empty array sorted in ascending order."""
    position = f"({probability}D * (size({sorted_values}) - 1))"
    low, high = (
        f"{sorted_values}[int({round_fn}({position}))]"
        for round_fn in ("floor", "ceil")
    )
    return f"({low} + ({position} - floor({position})) * ({high} - {low}))"


def deterministic_uniform(salt: str, seed: int, *keys: str) -> str:
    """Hash the salt, seed and keys to a pseudo-random number in [0, 1) that is stable across task retries."""
    return f"(shiftrightunsigned(xxhash64('{salt}', {seed}L, {', '.join(keys)}), 11) / {2**53}D)"
