"""Model rankings within each run, and comparisons between rankings."""

from pyspark.sql import DataFrame

from riskfold.functions.metrics import COMPOSITE_SCORE, EQUAL_WEIGHT_SCORE, RATES
from riskfold.functions.sql import string
from riskfold.operators.frames import aggregate, with_columns
from riskfold.operators.ordering import with_ranks
from riskfold.operators.sanity import FOLD_PASSED, IS_BASELINE, MODEL_KEY
from riskfold.operators.skew import HotGroups
from riskfold.operators.summaries import recalculate_from_counts

MEAN_RATES = {rate: f"avg({rate})" for rate in RATES}

# Keywords that identify a model family in a lower-cased model name.
FAMILY_KEYWORDS = {
    "Regressão Logística": ("regress", "logist"),
    "Árvore de Decisão": ("arvore", "decis", "tree"),
    "SVM": ("svm", "support vector"),
    "Naive Bayes": ("naive", "bayes"),
    "Rede Neural": ("rede", "neural", "mlp"),
}

_TRIAL_SETTINGS = ("alpha", "binarize", "var_smoothing", "norm")
_TRIAL_METRICS = ("recall", "f1", "roc_auc", "recall_std")


def round_for_ranking(score: str) -> str:
    """Return SQL that rounds ``score`` to nine decimals, so floating-point summation order cannot break ties."""
    return f"round({score}, 9)"


def score_models(fold_results: DataFrame) -> DataFrame:
    """Compute mean rates, threshold stability, sanity status and composite ``score`` per model. Supports streaming."""
    stability_aggs = {
        "threshold_mean": "avg(threshold)",
        "threshold_std": "round(stddev_samp(threshold), 9)",
        "tn_mean": "avg(tn)",
        "passed": f"bool_and({FOLD_PASSED})",
    }
    return aggregate(
        fold_results, MODEL_KEY, {**MEAN_RATES, **stability_aggs}
    ).selectExpr("*", f"{COMPOSITE_SCORE} AS score")


def composite_ranking(fold_results: DataFrame) -> DataFrame:
    """Rank models and baselines by the recall-weighted composite score, adding the rank as ``place``."""
    return with_ranks(
        score_models(fold_results), ["run_id"], round_for_ranking("score"), "model_name"
    )


def validated_ranking(fold_results: DataFrame) -> DataFrame:
    """Validate non-baseline models against their confusion counts and rank them by the equal-weight score."""
    validated_df = recalculate_from_counts(
        fold_results.filter(f"NOT {IS_BASELINE}"), MODEL_KEY
    )
    scored_df = validated_df.selectExpr("*", f"{EQUAL_WEIGHT_SCORE} AS validated_score")
    return with_ranks(
        scored_df, ["run_id"], round_for_ranking("validated_score"), "model_name"
    )


def self_reported_ranking(self_reported_df: DataFrame) -> DataFrame:
    """Rank self-reported results by composite score. Tied reports get the same ``place``."""
    ranked_df = with_ranks(
        self_reported_df, ["run_id"], round_for_ranking("score"), "file_id", shared=True
    )
    return ranked_df.selectExpr(*self_reported_df.columns, "shared_place AS place")


def leaders(scored_models_df: DataFrame) -> DataFrame:
    """Return each run's top model from ``score_models`` among those whose folds all passed, if any."""
    sort_key = f"(-{round_for_ranking('score')}, model_name)"
    summary_aggs = {
        "n_models": "count(*)",
        "n_passing": "count_if(passed)",
        "leader": f"min_by(model_name, {sort_key}) FILTER (WHERE passed)",
        "leader_score": f"min_by(score, {sort_key}) FILTER (WHERE passed)",
    }
    return aggregate(scored_models_df, ["run_id"], summary_aggs)


def rank_each_metric(fold_results: DataFrame) -> DataFrame:
    """Rank non-baseline models on each metric. Ties share a rank, but only the first by name is ``best``."""
    means_df = aggregate(
        fold_results.filter(f"NOT {IS_BASELINE}"), MODEL_KEY, MEAN_RATES
    )
    long_df = means_df.unpivot(list(MODEL_KEY), list(RATES), "metric", "mean_value")
    ranked_df = with_ranks(
        long_df,
        ["run_id", "metric"],
        round_for_ranking("mean_value"),
        "model_name",
        shared=True,
    )
    return ranked_df.selectExpr(
        *long_df.columns, "shared_place AS place", "place = 1 AS best"
    )


def rank_changes(
    validated_df: DataFrame, audited_df: DataFrame, self_reported_df: DataFrame
) -> DataFrame:
    """Return each validated model's rank in the validated, composite and self-reported rankings.

    Self-reported names are free text, so they are matched on the first word of the validated model's name.
    """
    first_word_expr = "substring_index(trim(model_name), ' ', 1) AS word"
    models_df = validated_df.selectExpr(
        *MODEL_KEY, "validated_score", "place AS validated_place", first_word_expr
    )
    return (
        models_df.join(
            audited_df.selectExpr(*MODEL_KEY, "place AS audited_place"), list(MODEL_KEY)
        )
        .join(
            _best_rank_by_keyword(self_reported_df, models_df),
            ["run_id", "word"],
            "left",
        )
        .drop("word")
    )


def _best_rank_by_keyword(
    self_reported_df: DataFrame, keywords_df: DataFrame
) -> DataFrame:
    """Return the best rank per run and ``word`` among the reports whose model name contains that word.

    Names are exploded into substrings with the same lengths as the run's keywords. This turns the substring match
    into an equi-join and avoids a cross join between a run's keywords and its reports.
    """
    lengths_df = aggregate(
        keywords_df, ["run_id"], {"lengths": "collect_set(length(word))"}
    )
    reports_df = HotGroups.find(self_reported_df, ["run_id"]).join(
        self_reported_df, lengths_df, "file_id"
    )
    substrings_df = (
        reports_df.selectExpr(
            "run_id", "place", "lengths", "explode(split(model_name, ' ')) AS token"
        )
        .selectExpr(
            "*", "explode(filter(lengths, size -> size <= length(token))) AS size"
        )
        .selectExpr("*", "explode(sequence(1, length(token) - size + 1)) AS start")
        .selectExpr("run_id", "substr(token, start, size) AS word", "place")
    )
    return aggregate(
        substrings_df, ["run_id", "word"], {"pre_audit_place": "min(place)"}
    )


def stack_sources(fold_results: DataFrame, self_reported_df: DataFrame) -> DataFrame:
    """Union ``pre`` and ``post`` audit metrics into one row per model and ``source``.

    Reports with the same model name are deduplicated, keeping the top-ranked one.
    """
    top_report_aggs = {
        rate: f"min_by({rate}, (-{round_for_ranking('score')}, file_id))"
        for rate in RATES
    }
    pre_audit_df = aggregate(self_reported_df, MODEL_KEY, top_report_aggs).selectExpr(
        "'pre' AS source", "*"
    )
    return pre_audit_df.unionByName(
        aggregate(fold_results, MODEL_KEY, MEAN_RATES).selectExpr(
            "'post' AS source", "*"
        )
    )


def reconcile(stacked_df: DataFrame) -> DataFrame:
    """Pivot the output of ``stack_sources`` into pre-audit, post-audit and delta columns per model."""
    pivot_aggs = {"found_in": "IF(count(*) = 2, 'both', concat(max(source), '_only'))"}
    for rate in RATES:
        pre, post = (
            f"max(IF(source = '{source}', {rate}, NULL))" for source in ("pre", "post")
        )
        pivot_aggs |= {
            f"{rate}_pre": pre,
            f"{rate}_post": post,
            f"{rate}_delta": f"{post} - {pre}",
        }
    return aggregate(stacked_df, MODEL_KEY, pivot_aggs)


def family_profiles(self_reported_df: DataFrame) -> DataFrame:
    """Return the highest-recall model per run and ``family``, with its recall profile and high-precision flag."""
    match_exprs = ", ".join(
        f"IF(lower(model_name) RLIKE {string('|'.join(keywords))}, {string(family)}, NULL)"
        for family, keywords in FAMILY_KEYWORDS.items()
    )
    members_df = self_reported_df.selectExpr(
        "*", f"explode(array_compact(array({match_exprs}))) AS family"
    )
    best_df = aggregate(
        members_df,
        ["run_id", "family"],
        {"best": "min_by((model_name, recall, prec), (-recall, file_id))"},
    )
    return best_df.selectExpr("run_id", "family", "best.*").selectExpr(
        "*",
        """CASE WHEN recall >= 0.9D THEN 'detection' WHEN recall >= 0.8D THEN 'compromise'
            ELSE 'conservative' END AS recall_profile""",
        "prec >= 0.85D AS high_precision",
    )


def best_trials(trials_df: DataFrame) -> DataFrame:
    """Return the best trial per run and model type by recall, F1, ROC AUC, then lowest recall standard deviation.

    Trials with a missing recall count as failed. Missing values sort last in every tiebreaker.
    """
    double_columns = [
        name for name in (*_TRIAL_SETTINGS, *_TRIAL_METRICS) if name != "norm"
    ]
    columns = ("trial_id", *_TRIAL_SETTINGS, *_TRIAL_METRICS)
    deduped_df = with_columns(
        trials_df, {name: f"nanvl({name}, NULL)" for name in double_columns}
    )
    deduped_df = deduped_df.selectExpr("run_id", "model_type", *columns).distinct()
    sort_key = "-recall, f1 IS NULL, -f1, roc_auc IS NULL, -roc_auc, recall_std IS NULL, recall_std, trial_id"
    summary_aggs = {
        "best": f"min_by(({', '.join(columns)}), ({sort_key})) FILTER (WHERE recall IS NOT NULL)",
        "n_trials": "count(*)",
        "n_failed": "count_if(recall IS NULL)",
    }
    best_df = aggregate(deduped_df, ["run_id", "model_type"], summary_aggs).filter(
        "best IS NOT NULL"
    )
    return best_df.selectExpr(
        "run_id", "model_type", "best.*", "n_trials", "n_failed"
    ).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY run_id ORDER BY {sort_key}) = 1 AS overall_best",
    )
