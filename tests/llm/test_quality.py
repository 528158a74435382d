"""Test the sharded Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskfold.llm import jobs, kneser_ney
from riskfold.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, fit_kneser_ney
from riskfold.llm.ngrams import NgramCoder, pack_keys, unpacked_keys
from riskfold.llm.quality import compute_perplexities, with_quality_flag
from tests.helpers import as_pandas, as_tuples, read_table_rows
from tests.llm.corpus import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-\x7f]+", text or "")


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.known = {token for text in texts for token in tokenize(text)}
        counts = Counter(
            ngram for text in texts if tokenize(text) for ngram in self.ngrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            counts_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            self.discounts[length] = (
                0,
                *discounts([counts_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == ("<s>",) else 1
            counts = lower_order_counts

    def ngrams(self, text: str) -> list[tuple[str, ...]]:
        tokens = (
            ["<s>"] * (self.order - 1)
            + [t if t in self.known else "<unk>" for t in tokenize(text)]
            + ["</s>"]
        )
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.known) + 2)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        order_discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - order_discounts[min(ngram_count, 3)]
            + backoff_mass * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float | None:
        if not tokenize(text):
            return None
        counts = Counter(self.ngrams(text))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )


TRUSTED_TEXTS = [
    *(generate_text(seed, 60) + "." for seed in range(60)),
    generate_text(0, 60) + ".",
    generate_text(0, 80, "de"),
    None,
    "",
    "he",
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(TRUSTED_TEXTS, 3)
    for context in (("<s>", "<s>"), ("th", "he"), ("</s>", "th")):
        assert sum(
            model.probability((*context, t)) for t in {*model.known, "<unk>", "</s>"}
        ) == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 30, 15]) == pytest.approx((0.5, 1.1, 2.0))
    assert (
        discounts([100, 50, 0, 0]) == discounts([100, 1, 50, 1]) == FALLBACK_DISCOUNTS
    )


def test_token_hash_depends_on_every_byte_at_any_length():
    # Synthetic words with a single "b" at each possible position.
    words = [
        b"a" * i + b"b" + b"a" * (size - i)
        for size in range(20)
        for i in range(size + 1)
    ]
    (hashes,), doc_indices = NgramCoder(1, 1).ngrams(
        pa.array([b" ".join(words), b",".join(words)])
    )
    assert len(set(hashes[doc_indices == 0][:-1])) == len(words)
    assert (hashes[doc_indices == 0][:-1] == hashes[doc_indices == 1][::2]).all()


def test_packing_round_trips_64_bit_keys():
    keys = np.sort(
        np.random.default_rng(0).integers(2**64, size=1000, dtype=np.uint64)
    ).repeat(2)
    assert (unpacked_keys(pa.scalar(pack_keys(keys))) == keys).all()


@pytest.mark.parametrize(
    ("order", "passes", "lane_ngrams", "shards_per_salt"),
    [(2, 1, 10**6, 99), (3, 2, 300, 5), (4, 1, 10**6, 99)],
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, order, passes, lane_ngrams, shards_per_salt
):
    monkeypatch.setattr(kneser_ney, "_SHARDS_PER_SALT", shards_per_salt)
    texts = [
        *(generate_text(seed, 30) for seed in range(50, 250)),
        None,
        "",
        " \n",
        "$$$ NEW!!",
        "ü",
        generate_text(1, 500) * 600,
    ]
    rows = [(None, texts[0]), (0, texts[0]), *enumerate(texts)]
    model = fit_kneser_ney(
        with_clashing_columns(documents(spark, enumerate(TRUSTED_TEXTS))),
        order,
        shard_tokens=300,
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = as_tuples(
        compute_perplexities(docs_df, model, passes=passes, lane_ngrams=lane_ngrams)
    )
    reference_model = ReferenceNgramModel(TRUSTED_TEXTS, order)
    assert [row[:2] for row in actual] == [
        (doc_id, len(tokenize(text))) for doc_id, text in rows
    ]
    expected = [reference_model.perplexity(text) for _, text in rows]
    assert [row[2] for row in actual] == [
        value and pytest.approx(value, rel=1e-4) for value in expected
    ]


@pytest.mark.parametrize("order", [3, 5])
def test_large_vocabulary_retains_counts_for_rare_and_long_words(spark, order):
    # Synthetic words: a large vocabulary and one very long token.
    large_vocab_text = " ".join(f"w{i}" for i in range(70_000))
    long_word = "x" * 200
    trusted_texts = [large_vocab_text, large_vocab_text, f"once {long_word}"]
    texts = ["unheard", "w69999", "once", long_word, "w7 w8 w9", "w9 w8 w7"]
    model = fit_kneser_ney(documents(spark, enumerate(trusted_texts)), order)
    actual = [
        row[2]
        for row in as_tuples(
            compute_perplexities(documents(spark, enumerate(texts)), model, passes=1)
        )
    ]
    assert actual[0] > max(actual[1:4]) and actual[4] < actual[5]
    assert actual == pytest.approx(
        list(map(ReferenceNgramModel(trusted_texts, order).perplexity, texts)), rel=1e-4
    )


def test_unpruned_model_uses_under_ten_bytes_per_training_token(spark):
    # Synthetic words, sampled so that almost every bigram is unique.
    words = np.random.default_rng(0).integers(2_000, size=(400, 1_000))
    model = fit_kneser_ney(
        documents(
            spark, enumerate(" ".join(f"w{word}" for word in text) for text in words)
        )
    )
    size_bytes = sum(
        len(cell)
        for row in model.shards.collect()
        for cell in row
        if isinstance(cell, bytes | bytearray)
    )
    assert 0 < size_bytes < 10 * words.size


def test_empty_input_yields_uniform_model_and_empty_scores(spark):
    empty_df = documents(spark, [])
    model = fit_kneser_ney(empty_df)
    assert compute_perplexities(
        documents(spark, [(1, "a b")]), model, passes=1
    ).first().perplexity == pytest.approx(2, 1e-4)
    assert with_quality_flag(
        compute_perplexities(empty_df, model, ("lang",), passes=1)
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 2"):
        fit_kneser_ney(empty_df, order=1)


def test_perplexity_threshold_is_per_language_and_includes_ties(spark, any_join):
    perplexities = {
        "en": [10, 20, 30, 40, None],
        "de": [100, 200, 200, 200],
        None: [5, 6],
        "fr": [None],
    }
    rows = [
        (lang, value and float(value))
        for lang, values in perplexities.items()
        for value in values
    ]
    scored_df = with_clashing_columns(
        spark.createDataFrame(rows, "lang string, perplexity double")
    )
    flagged_df = with_quality_flag(scored_df, keep_share=0.5)
    retained_rows = as_tuples(flagged_df.where("keep").select("lang", "perplexity"))
    assert retained_rows == [
        (None, 5),
        ("de", 100),
        *[("de", 200)] * 3,
        ("en", 10),
        ("en", 20),
    ]
    assert flagged_df.where("NOT keep").count() == 5 and preserves_clashing_columns(
        flagged_df
    )
    assert flagged_df.where("lang = 'en'").first().max_perplexity == pytest.approx(
        math.sqrt(20 * 30), rel=1e-3
    )


def test_quality_job_separates_low_and_high_quality_documents(spark, small_data):
    flagged = as_pandas(jobs.perplexity_quality(spark, small_data), "doc_id")
    labelled = flagged.merge(pd.DataFrame(read_table_rows(small_data, "labels")))
    assert list(flagged.doc_id) == list(range(1000))
    quantiles = np.exp(
        np.log(flagged.perplexity).groupby(flagged.lang).transform("quantile", 0.9)
    )
    assert np.allclose(flagged.max_perplexity, quantiles, rtol=1e-3)
    assert (flagged.keep == (flagged.perplexity <= flagged.max_perplexity)).all()
    assert flagged.trusted.sum() == labelled.quality.sum()
    assert labelled[labelled.quality == 1].keep.all()
    assert labelled[labelled.quality == 0].keep.mean() < 0.4
