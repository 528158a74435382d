"""Paired Wilcoxon signed-rank test (Wilcoxon, 1945), with exact p-values even when ranks are tied."""

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskfold.functions.metrics import COMPOSITE_SCORE
from riskfold.operators.frames import aggregate
from riskfold.operators.ordering import running_sums
from riskfold.operators.ranking import MEAN_RATES, round_for_ranking
from riskfold.operators.sanity import IS_BASELINE, MODEL_KEY
from riskfold.operators.skew import HotGroups

SIGNIFICANCE_LEVEL = 0.05


def signed_rank_test(pairs_df: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Compute pair counts, the test statistic and its two-sided p-value per group of paired ``difference`` values.

    Zero differences are excluded. Ranks are doubled throughout so that the average ranks of ties are integers.
    """
    group_keys = list(hot_groups.groups)
    abs_diffs_df = pairs_df.selectExpr("*", "abs(difference) AS size")
    count_aggs = {
        "n": "count(*)",
        "used": "count_if(difference != 0)",
        "positive": "count_if(difference > 0)",
    }
    counts_df = hot_groups.slicer(abs_diffs_df, "size")(
        aggregate(abs_diffs_df, [*group_keys, "size"], count_aggs)
    )
    ranked_df = running_sums(
        counts_df, group_keys, "size", {"seen": "used"}
    ).selectExpr("*", "2 * seen - used + 1 AS rank")
    summary_aggs = {
        "n_pairs": "int(sum(n))",
        "n_used": "int(sum(used))",
        "smaller_sum": "least(sum(double(rank) * positive), sum(double(rank) * (used - positive)))",
        "ties": "sort_array(collect_list(IF(used > 0, array(rank, used), NULL)))",
    }
    p_value = arrow_udf(_p_values, "double")(
        expr("IF(n_used > 0, to_json(struct(ties, smaller_sum)), NULL)")
    )
    results_df = aggregate(ranked_df, group_keys, summary_aggs).withColumn(
        "p_value", p_value
    )
    return results_df.selectExpr(
        *group_keys,
        "n_pairs",
        "n_used",
        "CASE WHEN n_used > 0 THEN smaller_sum / 2 END AS statistic",
        "p_value",
        f"coalesce(p_value < {SIGNIFICANCE_LEVEL}D, false) AS significant",
    )


def compare_top_two(fold_results: DataFrame) -> DataFrame:
    """Test whether the top two non-baseline models of each run differ in recall across their common folds."""
    non_baseline_df = fold_results.filter(f"NOT {IS_BASELINE}")
    hot_groups = HotGroups.find(non_baseline_df, ["run_id"])
    # Spark also applies the top-2 window limit before the shuffle, so no run sends all its models to one task.
    rank_expr = f"row_number() OVER (PARTITION BY run_id ORDER BY {round_for_ranking(COMPOSITE_SCORE)} DESC, model_name)"
    top_two_df = (
        aggregate(non_baseline_df, MODEL_KEY, MEAN_RATES)
        .selectExpr(*MODEL_KEY, f"{rank_expr} AS place")
        .filter("place <= 2")
    )

    def value_at_rank(rank: int, column: str) -> str:
        return f"max(IF(place = {rank}, {column}, NULL))"

    recalls_df = hot_groups.join(
        non_baseline_df.select(*MODEL_KEY, "fold", "recall"),
        top_two_df,
        "fold",
        also_on=["model_name"],
    )
    diff_expr = round_for_ranking(
        f"{value_at_rank(1, 'recall')} - {value_at_rank(2, 'recall')}"
    )
    pairs_df = aggregate(
        recalls_df, ["run_id", "fold"], {"difference": diff_expr}
    ).filter("difference IS NOT NULL")
    model_name_aggs = {
        "model_a": value_at_rank(1, "model_name"),
        "model_b": value_at_rank(2, "model_name"),
    }
    model_pairs_df = aggregate(top_two_df, ["run_id"], model_name_aggs).filter(
        "model_b IS NOT NULL"
    )
    results_df = model_pairs_df.join(
        signed_rank_test(pairs_df, hot_groups), "run_id", "left"
    )
    return results_df.fillna({"n_pairs": 0, "n_used": 0, "significant": False})


def _p_values(cases: pa.Array) -> pa.Array:
    """Compute p-values once per distinct case. Runs have few folds, so a batch contains few distinct cases."""
    encoded_cases = cases.dictionary_encode()
    p_values = [
        _p_value(**json.loads(case)) for case in encoded_cases.dictionary.to_pylist()
    ]
    return pa.array(p_values, pa.float64()).take(encoded_cases.indices)


def _p_value(ties: Sequence[Sequence[int]], smaller_sum: float) -> float:
    """Compute the two-sided p-value by convolving one binomial distribution per (rank, pair count) in ``ties``."""
    rank_gcd = math.gcd(*(rank for rank, _ in ties))
    pmf = np.zeros(int(smaller_sum) // rank_gcd + 1)
    pmf[0] = 1.0
    for rank, n_tied in ties:
        prev_pmf = pmf
        pmf = np.zeros_like(pmf)
        binomial_coeff = 1
        for n_positive, shift in zip(
            range(n_tied + 1), range(0, len(prev_pmf), rank // rank_gcd), strict=False
        ):
            pmf[shift:] += (
                binomial_coeff / 2**n_tied * prev_pmf[: len(prev_pmf) - shift]
            )
            binomial_coeff = binomial_coeff * (n_tied - n_positive) // (n_positive + 1)
    return min(2 * float(pmf.sum()), 1.0)
