"""Test sanity checks, rankings and the Wilcoxon signed-rank test on synthetic fold results."""

import itertools
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskfold.operators.sanity import BASELINE_FLAG, CHECKS
from riskfold.operators.significance import signed_rank_test
from riskfold.operators.skew import HotGroups
from riskfold.plans import audit, reports
from tests.helpers import as_tuples, make_dataframe, published, write_table

IMPLAUSIBLE, DEGENERATE, EXTREME, PATTERN, INFLATED = CHECKS

VALID_FOLD = {
    "run_id": 1,
    "model_name": "a",
    "fold": 1,
    "threshold": 0.5,
    "threshold_criterion": "youden_j_constrained",
    "n_rows": 100,
    "n_positive": 50,
    **dict.fromkeys(("accuracy", "prec", "recall", "f1", "roc_auc"), 0.8),
    **{"tp": 40, "fp": 10, "fn": 10, "tn": 40},
}


def write_fold_results(tmp_path: Path, overrides: list[dict]) -> str:
    return write_table(
        tmp_path, "fold_results", [VALID_FOLD | override for override in overrides]
    )


def test_each_sanity_check_sets_its_flag(spark, tmp_path):
    cases = [
        ({}, []),
        ({"tp": None, "roc_auc": float("nan")}, []),
        ({"tp": 51, "tn": 29}, [IMPLAUSIBLE]),
        ({"accuracy": 0.83}, [IMPLAUSIBLE]),
        ({"recall": 0.995, "prec": 0.6}, [DEGENERATE]),
        ({"threshold": 0.2}, [EXTREME]),
        ({"recall": 0.99, "roc_auc": 0.7}, [DEGENERATE, PATTERN, INFLATED]),
        ({"recall": 1.0, "threshold_criterion": "trivial"}, [BASELINE_FLAG]),
    ]
    data_dir = write_fold_results(
        tmp_path,
        [override | {"fold": fold} for fold, (override, _) in enumerate(cases)],
    )
    results = sorted(
        audit.sanity_checks(spark, data_dir, str(tmp_path / "out")).collect()
    )
    assert [row.flags for row in results] == [";".join(flags) for _, flags in cases]
    assert not any(row.model_passed for row in results)
    written = published(tmp_path / "out", "sanity").set_index("fold").loc[2]
    assert (written["flags"], written.tp, written[IMPLAUSIBLE], written[EXTREME]) == (
        IMPLAUSIBLE,
        51,
        True,
        False,
    )


def test_implied_counts_round_half_to_even_and_are_capped_at_class_size(
    spark, tmp_path
):
    rates = [
        {"recall": 0.25, "prec": 0.5},
        {"recall": 0.75, "prec": 0.1},
        {"recall": 0.0, "prec": 0.0},
    ]
    data_dir = write_fold_results(
        tmp_path,
        [
            {"fold": fold, "tn": None, **fold_rates}
            for fold, fold_rates in enumerate(rates)
        ],
    )
    implied = as_tuples(audit.implied_confusion(spark, data_dir))
    assert [row[3:7] for row in implied] == [
        (12, 12, 38, 38),
        (38, 50, 12, 0),
        (0, 0, 50, 50),
    ]


def test_composite_ranking_prioritises_recall_and_breaks_ties_by_name(spark, tmp_path):
    models = [
        {"model_name": "precise", "prec": 1.0},
        *({"model_name": name, "recall": 0.9} for name in "ÁZ"),
    ]
    ranked_df = audit.audited_ranking(
        spark, write_fold_results(tmp_path, models), str(tmp_path / "out")
    )
    assert as_tuples(ranked_df.select("place", "model_name")) == [
        (1, "Z"),
        (2, "Á"),
        (3, "precise"),
    ]
    assert list(published(tmp_path / "out", "ranking").score) == pytest.approx(
        [0.845, 0.845, 0.83]
    )


def test_published_tables_are_sorted_and_listed_in_manifest(spark, tiny_data, tmp_path):
    validation_df = audit.final_validation(spark, tiny_data, str(tmp_path))
    audit.audited_ranking(spark, tiny_data, str(tmp_path))
    manifest = published(tmp_path, "manifest")
    assert (manifest["n_models"], manifest["n_validated"]) == (
        validation_df.count(),
        validation_df.where("validated").count(),
    )
    assert all(Path(path).is_dir() for path in manifest["outputs"].values())
    for name, sort_col, sign in (
        ("validated_ranking", "place", 1),
        ("ranking", "place", 1),
        ("comparison", "recall", -1),
    ):
        table = published(tmp_path, name)
        sort_keys = list(
            zip(table.run_id, sign * table[sort_col].round(12), strict=True)
        )
        assert sort_keys == sorted(sort_keys)


def test_comparison_table_includes_std_only_for_requested_metric(
    spark, tiny_data, tmp_path
):
    audit.model_comparison_table(spark, tiny_data, "recall", str(tmp_path))
    assert [
        name for name in published(tmp_path, "comparison") if name.endswith("_std")
    ] == ["recall_std"]
    with pytest.raises(ValueError, match="Unknown metric 'luck'"):
        audit.model_comparison_table(spark, tiny_data, "luck")


def test_reconciliation_publishes_both_sources(spark, tiny_data, tmp_path):
    found_in = pd.Series(
        [
            row.found_in
            for row in reports.audit_reconciliation(
                spark, tiny_data, str(tmp_path)
            ).collect()
        ]
    )
    source_counts = published(tmp_path, "metrics_by_source").source.value_counts()
    assert (source_counts["pre"], source_counts["post"]) == (
        (found_in != "post_only").sum(),
        (found_in != "pre_only").sum(),
    )


def test_signed_rank_p_value_matches_brute_force_enumeration(spark, any_group_size):
    rng = np.random.default_rng(0)
    samples = [
        np.array([1, -2, -3, 4, 5]),
        np.zeros(3),
        *(rng.integers(-3, 6, size) for size in range(1, 16)),
    ]
    folds = np.arange(len(samples)).repeat(list(map(len, samples)))
    pairs_df = make_dataframe(spark, fold=folds, difference=np.concatenate(samples))
    results = sorted(
        signed_rank_test(pairs_df, HotGroups.find(pairs_df, ["fold"])).collect()
    )
    assert [(row.statistic, row.p_value) for row in results[:2]] == [
        (5, 0.625),
        (None, None),
    ]
    for row, sample in zip(results, samples, strict=True):
        nonzero = sample[sample != 0]
        assert (row.n_pairs, row.n_used) == (len(sample), len(nonzero))
        if len(nonzero):
            ranks = pd.Series(np.abs(nonzero)).rank().to_numpy()
            rank_sums = (
                np.array(list(itertools.product((0, 1), repeat=len(nonzero)))) @ ranks
            )
            assert row.statistic == min(
                ranks[nonzero > 0].sum(), ranks[nonzero < 0].sum()
            )
            assert row.p_value == pytest.approx(
                min(2 * (rank_sums <= row.statistic).mean(), 1)
            )


def test_signed_rank_p_value_is_exact_for_over_1000_pairs(spark):
    pairs_df = make_dataframe(
        spark, fold=[1] * 1001, difference=[1.0] * 532 + [-1.0] * 469
    )
    p_value = (
        signed_rank_test(pairs_df, HotGroups.find(pairs_df, ["fold"])).first().p_value
    )
    assert p_value == pytest.approx(
        sum(math.comb(1001, n) for n in range(470)) / 2**1000, rel=1e-12
    )
    assert round(p_value, 6) == 0.049985


def test_beating_guessing_baseline_requires_statistical_significance(spark, tmp_path):
    cases = [
        (100, 50, 0.59),
        (100, 50, 0.58),
        (10_000, 5_000, 0.51),
        (1_000, 100, 0.9),
        (20, 16, 1.0),
    ]
    rows = [
        {"fold": i, "n_rows": n, "n_positive": p, "accuracy": accuracy}
        for i, (n, p, accuracy) in enumerate(cases)
    ]
    results = sorted(
        audit.guessing_comparison(spark, write_fold_results(tmp_path, rows)).collect()
    )
    assert [row.beats_guessing for row in results] == [True, False, True, False, True]
    assert results[4][3:7] == pytest.approx(
        (0.8, 32 / 36, 0.8, 20 / (20 + 1.644854**2))
    )
    assert results[3][3:6] == pytest.approx((0.1, 2 / 11, 0.9))


def test_wilcoxon_is_skipped_for_models_without_common_folds(spark, tmp_path):
    data_dir = write_fold_results(
        tmp_path, [{}, {"model_name": "b", "fold": 2}, {"run_id": 2}]
    )
    assert as_tuples(audit.wilcoxon_top_two(spark, data_dir)) == [
        (1, "a", "b", 0, 0, None, None, False)
    ]
