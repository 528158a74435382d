"""Tests for benchmark template matching, using synthetic questions and a brute-force search of the tables."""

import re
from unittest.mock import Mock

import pytest

from riskfold.llm import decontamination, jobs
from riskfold.llm.decontamination import (
    MatchRules,
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from riskfold.runtime import create_local_frame
from tests.helpers import as_tuples, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to school and {} walks {} {} to the park. After that {} meets {} at the gate, "
    "so how much farther has {} walked than {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Bob", 2, "km", "Ann", "Bob", "Ann", "Bob"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", "1,200.5", "yards", "Li", "seven", "yards", "Zoë", "Li", "Zoë", "Li"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Zoë", 8, "yards", "Li", 7, "hours", "Max", "Eva", "Tom", "Ida"
)
SHORT_QUESTION = "what is the capital of France"
NUMERIC_QUESTION = "sum 11 12 13 14 15 16 17 18 19"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    return with_clashing_columns(
        create_local_frame(spark, [*items, (None, generate_text(7, 20))], ITEMS_SCHEMA)
    )


def test_flags_copies_and_consistent_variants(spark, benchmark, any_join):
    cases = {
        f"{generate_text(0, 50)} {ORIGINAL_QUESTION}\n{generate_text(1, 50)}": (
            [1],
            False,
        ),
        ORIGINAL_QUESTION.upper(): ([1], False),
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"): ([1], False),
        " ".join(ORIGINAL_QUESTION.split()[5:18]): ([1], False),
        CONSISTENT_VARIANT: ([1], True),
        CONSISTENT_VARIANT.replace("Zoë", "Mary Jane").replace("seven", "twenty-one"): (
            [1],
            True,
        ),
        f"{CONSISTENT_VARIANT} {ORIGINAL_QUESTION} So what is the capital of Peru?": (
            [1, 2],
            True,
        ),
        NUMERIC_QUESTION: ([3], False),
        " ".join(ORIGINAL_QUESTION.split()[5:17]): ([], False),
        INCONSISTENT_VARIANT: ([], False),
        QUESTION_TEMPLATE.format(
            "Li", 3, "km", "Li", 2, "miles", "Li", "Li", "Max", "Li"
        ): ([], False),
        "sum 21 22 23 24 25 26 27 28 29": ([], False),
        "too short": ([], False),
        generate_text(2, 300): ([], False),
    }
    flagged_df = flag_contamination(documents(spark, enumerate(cases)), benchmark)
    actual = as_tuples(
        flagged_df.select("doc_id", "item_ids", "reparameterised", "contaminated")
    )
    assert [row[1:] for row in actual] == [
        (*expected, bool(expected[0])) for expected in cases.values()
    ]


def test_numbers_need_anchor_words_and_copies_match_case_insensitively(spark):
    def make_number_sequence(start: int) -> str:
        return ", ".join(map(str, range(start, start + 11)))

    prompt = "Find the mean and the median of"
    long_prompt = generate_text(3, 14)
    items = [
        (1, f"{prompt} {make_number_sequence(10)}"),
        (2, ORIGINAL_QUESTION),
        (3, f"{long_prompt} 1 2 3 4 5 {'6 ' * 6}"),
        (4, SHORT_QUESTION),
    ]
    cases = {
        f"{prompt} {make_number_sequence(40)}": (1, 18, True),
        ORIGINAL_QUESTION.title(): (2, len(ORIGINAL_QUESTION.split()), False),
        "What is the Capital of France": (4, 6, False),
        f"{long_prompt} {make_number_sequence(40)}": (3, 19, True),
        f"Rainfall by month {make_number_sequence(40)} {make_number_sequence(60)}": None,
        f"{prompt} the rainfall below {make_number_sequence(40)}": None,
    }
    matches = find_benchmark_matches(
        documents(spark, enumerate(cases)),
        create_local_frame(spark, items, ITEMS_SCHEMA),
    )
    actual = as_tuples(
        matches.select("doc_id", "item_id", "matched_tokens", "reparameterised")
    )
    assert actual == [
        (doc_id, *match) for doc_id, match in enumerate(cases.values()) if match
    ]


def test_matches_names_and_numbers_with_different_token_counts(spark):
    apples_template = "{} has {} apples and gives {} to {}. How many apples does {} have left in the basket?"
    eggs_template = "{} sold {} eggs to {} at the market"
    items = [
        (1, apples_template.format("Tom", 5, 2, "Ann", "Tom")),
        (2, eggs_template.format("Mary Jane", "twenty-one", "Bob Lee")),
    ]
    cases = {
        apples_template.format("Mary Jane", 5, 2, "Bob Lee", "Mary Jane"): (
            1,
            19,
            True,
            [(0, 22)],
        ),
        apples_template.format(
            "Tom", "two hundred and forty-one", "a dozen", "Ann", "Tom"
        ): (1, 19, True, [(0, 24)]),
        "Exercise: "
        + apples_template.format("Mary Jane", 5, 2, "Li", "Mary Jane"): (
            1,
            19,
            True,
            [(1, 22)],
        ),
        eggs_template.format("Li", 7, "Eva"): (2, 12, True, [(0, 9)]),
        f"Exercise: {items[1][1]}": (2, 12, False, [(1, 13)]),
        items[1][1].removeprefix("Mary "): (2, 11, False, [(0, 11)]),
        eggs_template.format("Li", 7, "Li"): None,
        apples_template.format("Tom", "5 6 7", "two three", "Bob Lee", "Tom"): (
            1,
            13,
            True,
            [(9, 23)],
        ),
    }
    matches = find_benchmark_matches(
        documents(spark, enumerate(cases)),
        create_local_frame(spark, items, ITEMS_SCHEMA),
    ).collect()
    actual = [
        (
            m.doc_id,
            m.item_id,
            m.matched_tokens,
            m.reparameterised,
            list(map(tuple, m.spans)),
        )
        for m in matches
    ]
    assert sorted(actual) == [
        (doc_id, *match) for doc_id, match in enumerate(cases.values()) if match
    ]


def test_minimum_item_length_is_configurable(spark, benchmark):
    matches = find_benchmark_matches(
        documents(spark, [(1, "far too short")]),
        benchmark,
        MatchRules(min_item_tokens=1),
    )
    assert as_tuples(matches.select("doc_id", "item_id")) == [(1, 4)]


def test_matches_report_spans_and_token_counts(spark, benchmark):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text(0, 100_000)} {ORIGINAL_QUESTION} and {CONSISTENT_VARIANT}",
            )
        ]
        * 2,
    )
    (match,) = find_benchmark_matches(docs, benchmark).collect()
    n = len(ORIGINAL_QUESTION.split())
    assert match[:5] == (1, 1, n, n, True)
    assert list(map(tuple, match.spans)) == [
        (100_000, 100_000 + n),
        (100_001 + n, 100_001 + 2 * n),
    ]


def test_inconsistent_variant_matches_when_slot_conflicts_are_allowed(spark, benchmark):
    assert (
        find_benchmark_matches(
            documents(spark, [(1, INCONSISTENT_VARIANT)]),
            benchmark,
            MatchRules(max_conflict_share=1),
        ).count()
        == 1
    )


def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark, benchmark):
    clean_rows = [
        (None, "fine"),
        (1, None, None, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *clean_rows,
                (None, CONSISTENT_VARIANT),
                (3, ORIGINAL_QUESTION),
                (4, generate_text(7, 20)),
            ],
        )
    )
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns and preserves_clashing_columns(cleaned_df)
    assert as_tuples(cleaned_df.select("doc_id", "text")) == [
        row[:2] for row in clean_rows
    ]


def test_common_phrase_does_not_generate_candidate_pairs(spark, monkeypatch, any_join):
    phrase = "which of the following statements about this passage is true"
    monkeypatch.setattr(
        decontamination,
        "_consistent_runs",
        runs_spy := Mock(wraps=decontamination._consistent_runs),
    )
    items = [(i, f"{phrase} {generate_text(i, 20, 'fi')}") for i in range(200)]
    docs = [
        (i, f"{generate_text(i, 10)} {phrase} {generate_text(-i, 10)}")
        for i in range(1, 300)
    ]
    docs.append((0, " ".join(items[7][1].split()[:14])))
    matches = find_benchmark_matches(
        documents(spark, docs), create_local_frame(spark, items, ITEMS_SCHEMA)
    )
    assert as_tuples(matches.select("doc_id", "item_id", "matched_tokens")) == [
        (0, 7, 14)
    ]
    candidates = runs_spy.call_args.args[0]
    assert as_tuples(
        candidates.selectExpr("key.id AS doc_id", "item.id AS item_id").distinct()
    ) == [(0, 7)]


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]),
            create_local_frame(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_job_matches_brute_force_13_gram_overlap(spark, small_data):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = {
        item["item_id"]: extract_ngrams(item["text"])
        for item in read_table_rows(small_data, "benchmark")
    }
    doc_ngrams = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_table_rows(small_data, "documents")
    }
    expected = sorted(
        (doc_id, sorted(item for item in item_ngrams if item_ngrams[item] & ngrams))
        for doc_id, ngrams in doc_ngrams.items()
    )
    assert sum(bool(item_ids) for _, item_ids in expected) > 10
    assert (
        as_tuples(
            jobs.benchmark_contamination(spark, small_data).select("doc_id", "item_ids")
        )
        == expected
    )
