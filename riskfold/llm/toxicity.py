"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalised the same way (see ``folding``), and one Aho-Corasick automaton matches all terms and
exception phrases in a single pass. The total match weight is divided by the text length, so one insult makes a short
comment toxic, but not a book. Scoring is a row-wise map with no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, try_divide
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.llm.folding import TextNormaliser
from riskfold.llm.rows import to_record_batch, decode_utf8, unused_column_name, to_utf8

# Caps the size of the lexicon, which is serialised to every task. Exceeding it raises an error.
MAX_ENTRIES = 500_000

# A starter list of English insults and their weights. A trailing asterisk matches any suffix.
ENGLISH_INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "clown": 0.4,
    "cretin*": 1.0,
    "disgusting": 0.5,
    "dumb": 0.5,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser*": 0.7,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum*": 0.9,
    "shit*": 0.7,
    "shut up": 0.6,
    "stupid*": 0.8,
    "trash": 0.4,
    "worthless": 0.6,
}

# Allowlist of harmless phrases that contain one of the terms above.
ENGLISH_EXCEPTIONS = (
    "bastard sword*",
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

# Smoothing term added to every word count, to bound the effect of a single match in a very short text.
_PRIOR_WORDS = 50
_MAX_TOP_TERMS = 5
_MATCH_STATS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hits": pa.int64(),
        "density": pa.float64(),
        "top_terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, the ``exceptions`` that suppress them, and the parameters of the density-to-score curve.

    An entry is one or more whole words with an optional trailing ``*`` wildcard. Unaccented entries match regardless
    of accents; accented entries require exactly those accents, which often distinguish a harmless word from an
    insult. In scripts without spaces, entries match as substrings, so harmless words that contain one should be
    listed as exceptions. The score is ``1 / (1 + (midpoint / density) ** slope)``.
    """

    terms: Mapping[str, float] = field(default_factory=ENGLISH_INSULTS.copy)
    exceptions: Sequence[str] = ENGLISH_EXCEPTIONS
    midpoint: float = 0.005
    slope: float = 3.0

    def __post_init__(self):
        if len(self.terms) + len(self.exceptions) > MAX_ENTRIES:
            raise ValueError(f"More than {MAX_ENTRIES} lexicon entries")
        if not all(
            0 < value < math.inf
            for value in (self.midpoint, self.slope, *self.terms.values())
        ):
            raise ValueError("Weights, midpoint and slope must be positive")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the supporting ``n_words``, ``n_hits``, ``density`` and ``top_terms``.

    Texts are searched in full. Matches inside a longer term or an exception are ignored. If several terms normalise to
    the same form, the highest weight is used. Texts without matches, including null and empty ones, score 0. The score
    depends only on the row's text, so duplicate rows get identical results. Empty input gives an empty result.
    """

    @arrow_udf(from_arrow_schema(_MATCH_STATS_SCHEMA))
    def compute_match_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield to_record_batch(
                map(matcher.findings, decode_utf8(texts)), _MATCH_STATS_SCHEMA
            ).to_struct_array()

    stats_col = unused_column_name(docs)
    stats = {name: col(stats_col)[name] for name in _MATCH_STATS_SCHEMA.names}
    score = 1 / (
        1 + F.pow(try_divide(lit(lexicon.midpoint), stats["density"]), lexicon.slope)
    )
    stats_df = docs.withColumn(stats_col, compute_match_stats(to_utf8(text_column)))
    return stats_df.withColumns({"score": coalesce(score, lit(0.0)), **stats}).drop(
        stats_col
    )


class LexiconMatcher:
    """Aho-Corasick matcher for a lexicon. Exceptions are zero-weight entries that suppress the terms they contain."""

    def __init__(self, lexicon: Lexicon):
        self.plain = TextNormaliser()
        self.accented = TextNormaliser(keep_accents=True)
        entries_by_pattern: dict[str, dict[str, tuple[str, float]]] = defaultdict(dict)
        sorted_terms = sorted(lexicon.terms.items(), key=lambda item: item[::-1])
        for entry, weight in [
            *sorted_terms,
            *((phrase, 0.0) for phrase in lexicon.exceptions),
        ]:
            plain, accented = (
                _join_and_pad(normaliser.words(entry))
                for normaliser in (self.plain, self.accented)
            )
            if plain.strip():
                end = -1 if entry.endswith("*") else None
                entries_by_pattern[plain[:end]][accented[:end]] = entry, weight
        self.automaton = ahocorasick.Automaton()
        for pattern, entries in entries_by_pattern.items():
            self.automaton.add_word(pattern, (pattern, entries))
        self.automaton.make_automaton()

    def findings(self, text: str) -> tuple[int, int, float, list[str]]:
        """Return a text's word count, match count, match weight per word and top contributing terms."""
        words = self.plain.words(text)
        weights = Counter()
        n_hits = 0
        max_stop = 0
        for _, stop, entry, weight in sorted(
            self._spans(text, words), key=lambda span: (span[0], -span[1])
        ):
            if stop > max_stop and weight:
                weights[entry] += weight
                n_hits += 1
            max_stop = max(max_stop, stop)
        top_terms = [entry for entry, _ in weights.most_common(_MAX_TOP_TERMS)]
        return (
            len(words),
            n_hits,
            weights.total() / (len(words) + _PRIOR_WORDS),
            top_terms,
        )

    def _spans(
        self, text: str, words: list[str]
    ) -> Iterator[tuple[int, int, str, float]]:
        matches = (
            list(self.automaton.iter(_join_and_pad(words)))
            if len(self.automaton)
            else []
        )
        accented = _join_and_pad(self.accented.words(text)) if matches else ""
        for end_index, (pattern, entries) in matches:
            start = end_index + 1 - len(pattern)
            stop = end_index + 1
            if matched_entry := entries.get(accented[start:stop]) or entries.get(
                pattern
            ):
                yield start, stop, *matched_entry


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "
