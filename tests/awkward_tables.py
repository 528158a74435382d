"""Generate a test copy of the input tables with extra nulls, invalid values, duplicates and skewed keys."""

import random
from pathlib import Path

from riskfold.sources.tables import SCHEMAS
from tests.helpers import read_table_rows, write_table

_NON_NULL_COLUMNS = ("row_id", "nu_ano_censo", "co_ies", "co_curso")
_INVALID_VALUES = (None, float("nan"), float("inf"), float("-inf"))


def write_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, adding skew so that one institution, run or duplicated row makes up a third of its table."""
    tables = {name: read_table_rows(source_dir, name) for name in SCHEMAS}
    rng = random.Random(7)
    _perturb_census(tables["course_census"], rng)
    _perturb_predictions(tables["predictions"], rng)
    _perturb_fold_results(tables["fold_results"], rng)
    for name in ("census_lines", "predictions", "fold_results", "search_trials"):
        tables[name] += [rng.choice(tables[name])] * (len(tables[name]) // 2)
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(target_dir, name, rows[::2])
        write_table(target_dir, name, rows[1::2])
    return str(target_dir)


def _perturb_census(records: list[dict], rng: random.Random) -> None:
    for record in records:
        record.update(
            {
                name: None
                for name in record
                if name not in _NON_NULL_COLUMNS and rng.random() < 0.05
            }
        )
        record["tp_dimensao"] = None
        if rng.random() < 0.1:
            record["qt_inscrito_total"] = rng.choice(_INVALID_VALUES)
        if rng.random() < 0.1:
            record[
                rng.choice(["qt_mat", "qt_ing", "qt_vg_total", "qt_sit_desvinculado"])
            ] = rng.choice([0, -1])
        if rng.random() < 1 / 3:
            record["co_ies"] = 1


def _perturb_predictions(predictions: list[dict], rng: random.Random) -> None:
    overrides_by_id: dict[int, dict] = {}
    for row in predictions:
        overrides = (
            {"run_id": 1, "model_name": "crowded", "fold": 1}
            if rng.random() < 1 / 3
            else {}
        )
        if rng.random() < 0.05:
            overrides |= {
                "score": rng.choice(_INVALID_VALUES),
                "margin": rng.choice(_INVALID_VALUES),
            }
        elif rng.random() < 0.1:
            overrides["score"] = rng.choice([0.0, 0.2, 0.5, 0.8, 1.0])
        row.update(overrides_by_id.setdefault(row["prediction_id"], overrides))


def _perturb_fold_results(folds: list[dict], rng: random.Random) -> None:
    """Add a large run with two copies of every model to create ties, plus one malformed fold result."""
    for row in list(folds):
        for suffix in "ab":
            folds.append(
                row
                | {
                    "run_id": 1,
                    "model_name": f"{row['model_name']} {row['run_id']} {suffix}",
                }
            )
    folds.append(
        rng.choice(folds)
        | {
            "run_id": 2,
            "model_name": " ",
            "threshold_criterion": "fallback",
            "tp": None,
        }
    )
