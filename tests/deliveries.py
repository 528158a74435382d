"""Helpers for building synthetic census deliveries in tests."""

import csv
from datetime import UTC, datetime
from pathlib import Path

from riskfold.sources.deliveries import REQUIRED_COLUMNS

HEADER = ";".join(REQUIRED_COLUMNS).upper()
_BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)


def make_csv_line(**overrides: object) -> str:
    """Build a CSV data line matching ``HEADER``; unspecified columns default to 1."""
    return ";".join(str(overrides.get(name, 1)) for name in REQUIRED_COLUMNS)


def make_census_file_rows(
    file_id: int, *lines: str, received: datetime = _BASE_TIMESTAMP
) -> list[dict]:
    """Build the ``census_lines`` rows for one file."""
    metadata = {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "received_at": received,
    }
    return [
        {**metadata, "line_no": i, "raw_line": line.encode("latin-1")}
        for i, line in enumerate(lines, 1)
    ]


def write_census_csv(path: Path, records: list[dict]) -> str:
    """Write records in the published census format (semicolon-delimited Latin-1) and return the path."""
    with path.open("w", encoding="latin-1", errors="replace", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [map(str.upper, records[0]), *map(dict.values, records)]
        )
    return str(path)
