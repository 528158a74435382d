"""Read and consolidate the small CSV metric files written by each model in a run."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.functions import delimited
from riskfold.functions.metrics import COMPOSITE_SCORE, RATES
from riskfold.functions.numeric import finite_or_null
from riskfold.functions.sql import alias_expressions, string, string_literals
from riskfold.operators.frames import aggregate, with_columns_evaluated_once
from riskfold.runtime import ensure_parallelism
from riskfold.sources.files import FileSystem

# Accepted aliases for each metric, after normalisation.
METRIC_NAMES = {
    "accuracy": ("accuracy", "acuracia", "acurácia"),
    "prec": ("precision", "precisao"),
    "recall": ("recall", "revocacao", "sensibilidade"),
    "f1": ("f1",),
}

# Accepted headers for the name and value columns of the long layout, after normalisation.
NAME_HEADERS = ("metric", "metrica", "metricas")
VALUE_HEADERS = ("mean", "media", "valor", "value")

# File name substrings that identify files other than model summaries.
NOT_SUMMARIES = (
    "por_fold",
    "per_fold",
    "feature_importance",
    "all_experiments",
    "confusion_matrix",
    "benchmark",
    "hiperparametr",
    "hyperparam",
    "best_params",
    "metrics_by_fold",
)

# Display names for common model folders.
FOLDER_NAMES = {
    "naive_bayes": "Naive Bayes",
    "regressao_logistica": "Regressão Logística",
    "logistic_regression": "Regressão Logística",
    "arvore_de_decisao": "Árvore de Decisão",
    "decision_tree": "Árvore de Decisão",
    "svm": "SVM",
    "redes_neurais": "Rede Neural",
    "neural_network": "Rede Neural",
}

_MIN_METRICS = 3
_FOLDER = "split_part(file_path, '/', 2) AS folder"
_FILE_NAME = "lower(substring_index(file_path, '/', -1))"

# Heuristic score for how likely a file is to be its model's summary.
_RELEVANCE = f"""3 * int({_FILE_NAME} RLIKE '5fold|summary|resultados')
    + 5 * int(contains({_FILE_NAME}, 'metrics_summary'))
    + 1 * int(contains(lower(file_path), 'artifacts'))"""


def read_metric_folder(spark: SparkSession, path: str, run_id: int = 0) -> DataFrame:
    """Recursively read the CSV files in a run's model folders, using the columns of the ``metric_files`` table."""
    prefix = FileSystem(spark, path).qualified(path)
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.selectExpr(
        f"concat('models', substr(path, {len(prefix) + 1})) AS file_path",
        "xxhash64(file_path) AS file_id",
        f"{run_id}L AS run_id",
        "try_validate_utf8(string(content)) AS file_text",
    )


def parse_metric_files(files_df: DataFrame) -> DataFrame:
    """Parse each CSV file into one row with its ``layout``, model name and metrics, or an error code in ``problem``.

    The long layout has one record per metric; the wide layout has one column per metric, read from the first data
    record. If a metric appears more than once, the last valid value is used.
    """
    layout_cases = " ".join(
        f"WHEN well_formed AND size(array_distinct({layout}.metric)) >= {_MIN_METRICS} THEN '{layout}'"
        for layout in ("long", "wide")
    )
    entries = "CASE layout WHEN 'long' THEN long WHEN 'wide' THEN wide END"
    output_exprs = {
        "modelo": "nullif(get(get(body, 0), int(array_position(get(records, 0), 'modelo')) - 1), '')",
        **{
            name: f"try_element_at(filter({entries}, e -> e.metric = '{name}'), -1).value"
            for name in METRIC_NAMES
        },
        "problem": """CASE WHEN file_text IS NULL THEN 'unreadable' WHEN well_formed IS NOT TRUE THEN 'unparsable'
            WHEN layout IS NULL THEN 'no_metrics' END""",
    }
    parsed_df = _with_records(
        ensure_parallelism(files_df.filter("endswith(file_path, '.csv')"), "file_id")
    )
    classified_df = _with_entries(parsed_df).selectExpr(
        "*", f"CASE {layout_cases} END AS layout"
    )
    return classified_df.selectExpr(
        "file_id", "run_id", "file_path", "layout", *alias_expressions(output_exprs)
    )


def consolidate(files_df: DataFrame) -> DataFrame:
    """Return the metrics and composite ``score`` from the most relevant summary for each run and model folder.

    A folder is excluded if its most relevant summary is missing a metric.
    """
    candidates_df = files_df.filter(
        f"{_FILE_NAME} NOT RLIKE {string('|'.join(NOT_SUMMARIES))}"
    )
    summaries_df = (
        parse_metric_files(candidates_df)
        .filter("layout IS NOT NULL")
        .selectExpr("*", _FOLDER)
    )
    best_summary = (
        f"min_by((file_id, modelo, {', '.join(RATES)}), (-({_RELEVANCE}), file_id))"
    )
    display_name = f"map({string_literals(text for pair in FOLDER_NAMES.items() for text in pair)})[lower(folder)]"
    words = f"split(replace(folder, '_', ' '), {string(r'(?<=\P{L})')})"
    model_name = f"coalesce(modelo, {display_name}, array_join(transform({words}, word -> initcap(word)), ''))"
    return (
        aggregate(summaries_df, ["run_id", "folder"], {"best": best_summary})
        .selectExpr("run_id", "folder", "best.*")
        .selectExpr(
            "run_id",
            "folder",
            "file_id",
            f"{model_name} AS model_name",
            *RATES,
            f"{COMPOSITE_SCORE} AS score",
        )
        .filter("score IS NOT NULL")
    )


def find_skipped_folders(files_df: DataFrame, consolidated_df: DataFrame) -> DataFrame:
    """Return the model folders for which ``consolidate`` found no usable summary."""
    return (
        files_df.selectExpr("run_id", _FOLDER)
        .distinct()
        .join(consolidated_df, ["run_id", "folder"], "anti")
    )


def _with_records(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``records``, its normalised ``header``, its ``body`` and a ``well_formed`` flag."""
    records_expr = f"transform({delimited.records('file_text', ',')}, record -> {delimited.cells('record', ',')})"
    derived_exprs = {
        "header": f"transform(get(records, 0), name -> {_normalise_name('name')})",
        "body": "filter(records, (record, at) -> at > 0)",
        "well_formed": "forall(records, record -> size(record) <= size(records[0]))",
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files_df, {"records": records_expr}), derived_exprs
    )


def _with_entries(df: DataFrame) -> DataFrame:
    """Add ``long`` and ``wide`` columns with the (metric, value) entries parsed under each layout."""
    name, value = (
        f"get(record, {_last_header_in(headers)})"
        for headers in (NAME_HEADERS, VALUE_HEADERS)
    )
    entries = {
        "long": f"transform(body, record -> {_entry(_normalise_name(name), value)})",
        "wide": f"zip_with(header, get(body, 0), (name, cell) -> {_entry('name', 'cell')})",
    }
    is_valid = "e -> e.metric IS NOT NULL AND e.value IS NOT NULL"
    return with_columns_evaluated_once(
        df, {layout: f"filter({expr}, {is_valid})" for layout, expr in entries.items()}
    )


def _normalise_name(name: str) -> str:
    return (
        f"regexp_replace(translate(lower(trim({name})), '- óãçé', '__oace'), '_+', '_')"
    )


def _last_header_in(headers: tuple[str, ...]) -> str:
    return f"array_max(transform(header, (name, at) -> IF(name IN ({string_literals(headers)}), at, NULL)))"


def _entry(normalised_name: str, cell: str) -> str:
    aliases = string_literals(
        text
        for metric, names in METRIC_NAMES.items()
        for name in names
        for text in (name, metric)
    )
    stem = f"regexp_replace({normalised_name}, '(_score)?(_media)?(_mean)?$', '')"
    return f"struct(map({aliases})[{stem}] AS metric, {finite_or_null(delimited.decimal_number(cell))} AS value)"
