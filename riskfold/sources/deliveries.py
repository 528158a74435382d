"""Parsing and validation of delivered census files: semicolon-delimited Latin-1 text whose header varies by file."""

from pyspark.sql import DataFrame, SparkSession

from riskfold.columns import CATEGORICAL_COLUMNS
from riskfold.functions import delimited
from riskfold.functions.sql import alias_expressions, string_literals
from riskfold.operators.frames import aggregate, with_columns_evaluated_once
from riskfold.operators.skew import HotGroups
from riskfold.runtime import checkpoint
from riskfold.sources.tables import read_table

COURSE_NAME = "no_curso"

# Columns required in every delivery. All except the course name are integers.
REQUIRED_COLUMNS = (
    "nu_ano_censo",
    "co_ies",
    "co_curso",
    "co_municipio",
    COURSE_NAME,
    *CATEGORICAL_COLUMNS,
    "qt_ing",
    "qt_mat",
    "qt_conc",
    "qt_sit_desvinculado",
    "qt_sit_trancada",
    "qt_vg_total",
    "qt_vg_total_ead",
    "qt_vg_total_noturno",
    "qt_ing_fem",
    "qt_ing_18_24",
    "qt_inscrito_total",
    "qt_mat_financ",
    "qt_ing_fies",
    "qt_ing_prounip",
)
LINE_COLUMNS = ("file_id", "line_no", "received_at", "raw_line")

# Records are keyed by year, course and municipality. The latest version by DELIVERY_ORDER takes precedence.
RECORD_KEY = ("nu_ano_censo", "co_curso", "co_municipio")
DELIVERY_ORDER = ("received_at", "file_id", "line_no")

# Shard records by year and course code range, so that each delivery touches few shards.
RECORD_SHARD = ("nu_ano_censo", "co_curso div 100000")

# Parsing outcomes for a line.
LOADED, NOT_DATA = "loaded", "not_data"
NO_HEADER = "no_header"
MISSING_COLUMNS = "missing_columns"
OPEN_QUOTE = "open_quote"
FIELD_COUNT = "field_count"

_NUMERIC_COLUMNS = tuple(name for name in REQUIRED_COLUMNS if name != COURSE_NAME)
_CELLS = delimited.cells("text", ";")
_TEXT = "decode(raw_line, 'ISO-8859-1') AS text"


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` into the ``census_lines`` schema, preserving each line's raw bytes.

    Large files are split across tasks. Each task numbers the lines in its own block, and ``line_no`` is derived by
    adding an offset based on the line counts of the preceding blocks.
    """
    numbered_lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS number",
        "_metadata.file_name",
        "_metadata.file_modification_time AS received_at",
        "binary(value) AS raw_line",
    )
    lines = checkpoint(numbered_lines)
    block_keys = ["file_id", "block"]
    offsets = aggregate(
        lines, block_keys, {"n_lines": "count(*)", "last": "max(number)"}
    ).selectExpr(
        *block_keys,
        "sum(n_lines) OVER (PARTITION BY file_id ORDER BY block) - last AS offset",
    )
    return lines.join(offsets, block_keys).selectExpr(
        "file_id", "number + offset AS line_no", "file_name", "received_at", "raw_line"
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``census_lines`` table and parse each line against its file's header."""
    return split_lines(read_table(spark, data_dir, "census_lines"))


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the field count, required column positions and missing columns for each file with a header."""
    headers = (
        lines.filter("line_no = 1")
        .select("file_id", "raw_line")
        .distinct()
        .selectExpr("file_id", _TEXT)
    )
    parsed_headers = headers.selectExpr(
        "file_id",
        f"transform(coalesce({_CELLS}, array()), name -> lower(name)) AS names",
    )
    return parsed_headers.selectExpr(
        "file_id",
        "size(names) AS n_fields",
        f"transform(array({string_literals(_NUMERIC_COLUMNS)}), name -> int(array_position(names, name)) - 1) AS numbers_at",
        f"int(array_position(names, '{COURSE_NAME}')) - 1 AS name_at",
        f"array_join(array_except(array({string_literals(sorted(REQUIRED_COLUMNS))}), names), ',') AS missing_columns",
    )


def split_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Deduplicate lines, split them into ``cells``, and add their header metadata and parsing ``outcome``.

    Headers are read from ``lines`` unless provided. The join key is salted for very large files to mitigate skew.
    """
    headers = read_headers(lines) if headers is None else headers
    distinct_lines = lines.selectExpr(*LINE_COLUMNS).distinct()
    joined = HotGroups.find(lines, ["file_id"]).join(
        distinct_lines, headers, "line_no", "left"
    )
    outcome = f"""CASE
        WHEN line_no = 1 OR text = '' THEN '{NOT_DATA}'
        WHEN missing_columns IS NULL THEN '{NO_HEADER}'
        WHEN missing_columns != '' THEN '{MISSING_COLUMNS}'
        WHEN cells IS NULL THEN '{OPEN_QUOTE}'
        WHEN size(cells) != n_fields THEN '{FIELD_COUNT}'
        ELSE '{LOADED}' END"""
    parsed_lines = with_columns_evaluated_once(
        joined.selectExpr("*", _TEXT), {"cells": _CELLS}
    )
    return parsed_lines.selectExpr("* EXCEPT (text)", f"{outcome} AS outcome")


def loaded_records(parsed_lines: DataFrame) -> DataFrame:
    """Convert each well-formed line to a typed record. Invalid integers become null."""
    numbers_expr = f"transform(numbers_at, at -> {delimited.whole_number('cells[at]')})"
    value_exprs = {
        name: f"get(numbers, {index})" for index, name in enumerate(_NUMERIC_COLUMNS)
    }
    value_exprs[COURSE_NAME] = "nullif(cells[name_at], '')"
    typed_lines = with_columns_evaluated_once(
        parsed_lines.filter(f"outcome = '{LOADED}'"), {"numbers": numbers_expr}
    )
    ordered_exprs = {name: value_exprs[name] for name in REQUIRED_COLUMNS}
    return typed_lines.selectExpr(
        "file_id", "line_no", "received_at", *alias_expressions(ordered_exprs)
    )


def quarantined_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected data lines in raw form, each with its rejection ``reason``."""
    return parsed_lines.filter(f"outcome NOT IN ('{LOADED}', '{NOT_DATA}')").selectExpr(
        *LINE_COLUMNS, "outcome AS reason"
    )


def file_report(parsed_lines: DataFrame) -> DataFrame:
    """Report each file's validation status, missing columns, line counts and invalid cell count."""
    is_invalid_cell = (
        f"trim(cells[at]) != '' AND {delimited.whole_number('cells[at]')} IS NULL"
    )
    counts = {
        "data_lines": f"count_if(outcome != '{NOT_DATA}')",
        "loaded_lines": f"count_if(outcome = '{LOADED}')",
        "malformed_lines": f"count_if(outcome IN ('{OPEN_QUOTE}', '{FIELD_COUNT}'))",
        "bad_cells": f"sum(IF(outcome = '{LOADED}', size(filter(numbers_at, at -> {is_invalid_cell})), 0))",
    }
    status_exprs = {
        "status": f"""CASE WHEN missing_columns IS NULL THEN '{NO_HEADER}'
            WHEN missing_columns != '' THEN '{MISSING_COLUMNS}'
            WHEN loaded_lines = 0 THEN 'empty' ELSE 'ok' END""",
        "missing_columns": "coalesce(missing_columns, '')",
    }
    return aggregate(parsed_lines, ["file_id", "missing_columns"], counts).selectExpr(
        "file_id", *alias_expressions(status_exprs), *counts
    )
