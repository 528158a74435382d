"""Tests for cross-site boilerplate removal, checked against exact counts."""

import pytest

from riskfold.llm import jobs
from riskfold.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from riskfold.llm.definitions import BOILERPLATE_REMOVAL_SQL
from tests.helpers import as_tuples, assert_same_table
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    uses_python_workers,
    run_duckdb_table_query,
    with_clashing_columns,
)


def test_job_matches_sql_definition(spark, small_data, any_join):
    expected = run_duckdb_table_query(BOILERPLATE_REMOVAL_SQL, small_data, "documents")
    assert sum(expected["n_removed"].to_pylist()) > 100
    assert_same_table(jobs.boilerplate_removal(spark, small_data).toArrow(), expected)


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = spark.createDataFrame(
        [(n,) for n in (*range(980, 1020), 10, 5000)], "line_hash bigint"
    )
    occurrences = site_counts.selectExpr(
        "*", "explode(sequence(line_hash * 10000, line_hash * 10001 - 1)) AS site"
    )
    *near_threshold, (frequent_hash, estimate, is_exact) = as_tuples(
        find_boilerplate_lines(occurrences.union(occurrences), 1000, sketch_bits=7)
    )
    assert near_threshold == [(n, n, True) for n in range(1000, 1020)]
    assert (frequent_hash, is_exact) == (5000, False) and estimate == pytest.approx(
        5000, rel=0.3
    )


def test_only_distinct_non_null_sites_count_toward_threshold(spark, any_join):
    cases = [
        ((1, "menu\nfirst\n\nmenu", "en", "a"), ("first\n", 4, 2)),
        ((1, "other text\nmenu", "en", "a"), ("other text", 2, 1)),
        ((2, " menu\t\r\n\ntwo sites", None, "b"), ("\ntwo sites", 3, 1)),
        ((None, "menu", "en", "c"), ("", 1, 1)),
        ((4, "two sites\n\n \nMenu", "en", "c"), ("two sites\n\n \nMenu", 4, 0)),
        ((5, "two sites\nmenu", "en", None), ("two sites", 2, 1)),
        *[((6, "one site", "en", "a"), ("one site", 1, 0))] * 20,
        ((7, None, "en", "a"), (None, 0, 0)),
        ((8, "", "en", "a"), ("", 1, 0)),
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    actual = cleaned_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((row[0], *expected) for row, expected in cases), key=str
    )
    assert preserves_clashing_columns(cleaned_df)
    assert not uses_python_workers(cleaned_df) and not uses_python_workers(
        extract_line_occurrences(docs)
    )


def test_removes_all_boilerplate_from_long_document(spark):
    content_lines = [f"line {i}" for i in range(100_000)]
    docs = documents(
        spark, [(1, "\nmenu\n".join(content_lines), "en", "a"), (2, "menu", "en", "b")]
    )
    assert remove_boilerplate(docs, min_sites=2).filter(
        "doc_id = 1"
    ).first().text == "\n".join(content_lines)


def test_empty_input_returns_empty_result(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
