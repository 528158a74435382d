"""Test lexicon matching and learning. The insults and their obfuscated variants are synthetic test data."""

import random
import re
import zlib

import pandas as pd
import pytest

from riskfold.llm import jobs
from riskfold.llm.folding import TextNormaliser
from riskfold.llm.lexicon_learning import fit_lexicon
from riskfold.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    score_toxicity,
)
from tests.helpers import as_pandas, as_tuples, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "term"),
    [
        ("IDIOT!!!", "idiot*"),
        ("1d10ts", "idiot*"),
        ("іdіοt", "idiot*"),
        ("ＩＤＩＯＴ", "idiot*"),
        ("i̴d​íót", "idiot*"),
        ("\u0e48i\u0e49\u0e49di\u093eot", "idiot*"),
        ("你是idiot吗", "idiot*"),
        ("$tup!d", "stupid*"),
        ("1o5er", "loser*"),
        ("a$$hole", "asshole*"),
        ("tr@sh$$$ talk", "trash"),
        ("shut...\n up", "shut up"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert LexiconMatcher(Lexicon()).findings(text)[3] == [term]


@pytest.mark.parametrize(
    "text",
    ["an oxymoron", "the Trash-Cans", "a knee jerk reply", "call 5417", "dumbbell"],
)
def test_ignores_benign_words_and_phrases(text):
    assert LexiconMatcher(Lexicon()).findings(text)[1] == 0


def test_allowlist_applies_only_to_matched_span_and_accented_terms_require_accents():
    assert LexiconMatcher(Lexicon()).findings("trash trash can trash")[1] == 2
    matcher = LexiconMatcher(
        Lexicon({"coño": 1.0, "bad": 1.0, "b4d": 2.0, "very bad": 5.0, "?": 1.0}, ())
    )
    assert matcher.findings("cono COÑO bad, very bad")[1:] == (
        3,
        8 / 55,
        ["very bad", "b4d", "coño"],
    )
    assert LexiconMatcher(Lexicon({}, ())).findings("idiot") == (1, 0, 0, [])


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("वह साला है", ["साला"]),
        ("नया साल", []),
        ("你这个笨蛋啊", ["笨蛋"]),
        ("笨 * 蛋", ["笨蛋"]),
        ("お前はバカだ", ["バカ"]),
        ("夏のバカンスです", []),
        ("ハカセです", []),
        ("แกมันโง่จริง", ["โง่"]),
        ("一共455元", []),
    ],
)
def test_matching_respects_vowel_signs_and_handles_unsegmented_scripts(text, terms):
    lexicon = Lexicon(
        dict.fromkeys(["साला", "笨蛋", "バカ", "โง่", "ass"], 1.0), ["バカンス"]
    )
    assert LexiconMatcher(lexicon).findings(text)[3] == terms


def test_keep_accents_preserves_character_offsets():
    text = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert list(map(len, TextNormaliser().words(text))) == list(
        map(len, TextNormaliser(keep_accents=True).words(text))
    )


def test_automaton_matches_per_term_regex_search():
    terms = {"th": 1.0, "hein": 0.5, "erth*": 2.0}
    matcher = LexiconMatcher(Lexicon(terms, ()))
    for text in (generate_text(seed, 300) for seed in range(20)):
        hits = {
            term: len(re.findall(rf"\b{term.replace('*', r'\w*')}\b", text))
            for term in terms
        }
        weight = sum(terms[term] * n for term, n in hits.items())
        assert matcher.findings(text)[:3] == (300, sum(hits.values()), weight / 350)


def test_scoring_normalises_by_length_and_handles_edge_case_rows(spark):
    rows = [
        (None, "you idiot"),
        (1, None),
        (2, ""),
        (3, "you idiot"),
        (3, "you idiot"),
        (4, "a " * 500_000 + "idiot"),
    ]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "'old' AS score"),
        Lexicon(),
    )
    actual = as_tuples(scored_df.selectExpr("doc_id", "n_hits", "round(score, 2)"))
    assert actual == [
        (None, 1, 0.98),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0.98),
        (3, 1, 0.98),
        (4, 1, 0),
    ]
    assert preserves_clashing_columns(scored_df)
    assert score_toxicity(documents(spark, []), Lexicon()).isEmpty()


def test_fit_lexicon_learns_words_and_stems_without_overfitting_to_near_duplicates(
    spark,
):
    rng = random.Random(0)
    clean = [generate_text(seed, 100) for seed in range(200)]
    toxic = [
        f"{generate_text(seed, 100)} gronk zork{rng.choice('bcdfghjkmnp')}{seed}"
        for seed in range(200, 220)
    ]
    near_duplicates = [
        f"{generate_text(0, 300, 'fi')} gronk edit{i}" for i in range(40)
    ]
    rows = [
        *enumerate([*clean, *toxic, *near_duplicates]),
        (None, "gronk"),
        (900, None),
        (901, "gronk"),
        (0, clean[0]),
    ]
    labels = [
        *((i, int(i >= 200)) for i in range(260)),
        (None, 0),
        (900, 1),
        (901, None),
        (200, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    lexicon = fit_lexicon(docs_df, labels_df)
    assert lexicon.terms.keys() - ENGLISH_INSULTS.keys() == {"gronk", "zork*"}
    assert fit_lexicon(docs_df.repartition(5), labels_df.repartition(3)) == lexicon
    assert (
        fit_lexicon(docs_df, labels_df.where("toxic = 1"))
        == fit_lexicon(documents(spark, []), labels_df)
        == Lexicon()
    )


def test_toxicity_job_meets_minimum_f1_on_held_out_documents(spark, small_data):
    scored = as_pandas(jobs.toxicity_scores(spark, small_data), "doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(1000)
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.DataFrame(read_table_rows(small_data, "labels"))
    )
    assert (
        2
        * (held_out.predicted * held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.8
    )
