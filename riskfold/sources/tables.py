"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or folder in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions.numeric import finite_or_null

SCHEMAS = {
    "course_census": """
        row_id bigint, nu_ano_censo int, co_ies bigint, co_curso bigint, no_curso string, no_regiao string,
        no_uf string, sg_uf string, no_municipio string, co_cine_rotulo string, no_cine_rotulo string,
        no_cine_area_geral string, no_cine_area_especifica string, no_cine_area_detalhada string,
        co_regiao int, co_uf int, co_municipio int, in_capital int, tp_organizacao_academica int,
        tp_rede int, tp_categoria_administrativa int, tp_grau_academico int, tp_modalidade_ensino int,
        tp_dimensao int, in_gratuito int, co_cine_area_geral int, tp_nivel_academico int, qt_curso bigint,
        qt_vg_total bigint, qt_vg_total_diurno bigint, qt_vg_total_noturno bigint, qt_vg_total_ead bigint,
        qt_inscrito_total double, qt_ing bigint, qt_ing_fem bigint, qt_ing_masc bigint, qt_ing_18_24 bigint,
        qt_ing_fies bigint, qt_ing_prounip bigint, qt_mat bigint, qt_mat_fem bigint, qt_mat_financ bigint,
        qt_conc bigint, qt_conc_fem bigint, qt_sit_trancada bigint, qt_sit_desvinculado bigint,
        qt_sit_transferido bigint, qt_sit_falecido bigint""",
    "census_lines": "file_id bigint, line_no bigint, file_name string, received_at timestamp, raw_line binary",
    "predictions": """
        prediction_id bigint, run_id bigint, model_name string, fold int, split_name string, row_id bigint,
        y_true int, y_pred int, score double, margin double, scored_at timestamp""",
    "fold_results": """
        run_id bigint, model_name string, fold int, threshold double, threshold_criterion string,
        n_rows bigint, n_positive bigint, accuracy double, prec double, recall double, f1 double,
        roc_auc double, pr_auc double, tp bigint, fp bigint, fn bigint, tn bigint, finished_at timestamp""",
    "metric_files": "file_id bigint, run_id bigint, file_path string, file_text string",
    "search_trials": """
        trial_id bigint, run_id bigint, model_type string, alpha double, binarize double,
        var_smoothing double, norm boolean, accuracy double, prec double, recall double, f1 double,
        roc_auc double, recall_std double""",
    "tree_nodes": """
        tree_id bigint, run_id bigint, fold int, node_no int, left_no int, right_no int, feature string,
        split_value double, n_rows bigint, weight_0 double, weight_1 double, impurity double""",
    "saved_models": "model_id bigint, kind string, threshold double, intercept double",
    "model_terms": """
        model_id bigint, feature string, vocabulary array<string>, center double, spread double,
        weight double""",
    "model_nodes": """
        model_id bigint, node_no int, left_no int, right_no int, feature string, split_value double,
        weight_0 double, weight_1 double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without deduplicating."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream. As with a batch read, a missing table raises an error."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a plain path to a single file, so use a glob that matches a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census with the schema inferred from its files, so that jobs can report missing columns."""
    return spark.read.parquet(f"{data_dir}/course_census.parquet")


def clean_predictions(predictions_df: DataFrame) -> DataFrame:
    """Rename prediction columns to the library's conventions and replace non-finite scores and margins with null."""
    return predictions_df.selectExpr(
        "* EXCEPT (y_true, y_pred, score, margin)",
        "y_true AS label",
        "y_pred AS predicted",
        f"{finite_or_null('score')} AS score",
        f"{finite_or_null('margin')} AS margin",
    )


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read predictions from recent runs. Duplicates are kept: deduplicate after selecting the required columns."""
    return clean_predictions(read_table(spark, data_dir, "predictions"))


def clean_fold_results(fold_results_df: DataFrame) -> DataFrame:
    """Deduplicate fold results and replace NaN (unavailable) AUC values with null."""
    metrics_df = fold_results_df.selectExpr(
        "* EXCEPT (roc_auc, pr_auc, finished_at)",
        "nanvl(roc_auc, NULL) AS roc_auc",
        "nanvl(pr_auc, NULL) AS pr_auc",
    )
    # The rest of the key determines the criterion. Including it leaves only numeric non-key columns, avoiding a sort.
    return metrics_df.dropDuplicates(
        ["run_id", "model_name", "fold", "threshold_criterion"]
    )


def read_fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated per-fold metrics of archived runs."""
    return clean_fold_results(read_table(spark, data_dir, "fold_results"))
