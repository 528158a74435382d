"""Extend a toxicity lexicon from labelled documents in any language.

A word or stem is added if it is far more frequent in toxic documents than in clean ones and the difference is
statistically significant. The curve that maps hit density to a score is then calibrated against the labels.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskfold.llm.folding import TextNormaliser
from riskfold.llm.rows import column, decode_utf8, to_utf8
from riskfold.llm.simhash import shingle_hashes
from riskfold.llm.toxicity import Lexicon, score_toxicity
from riskfold.operators.frames import aggregate
from riskfold.runtime import SEED, checkpoint

_SHORTEST_STEM, _LONGEST_WORD = 4, 40
# Toxic-to-clean frequency ratios a term needs to be included, and to get the full weight of 1.
_MIN_RATIO, _FULL_RATIO = 15, 100
# G-test threshold, reached by chance for fewer than one in a million terms.
_MIN_EVIDENCE = 25
# A single text in a rare language can use a stem in many words, so a term must also occur in this many toxic examples.
_MIN_TOXIC_SUPPORT = 3
_COPY_BANDS, _COPY_SHINGLE_WORDS = 6, 5
# Regularisation strength towards the initial curve, which matters when the labels are few or separable.
_CALIBRATION_PENALTY = 1.0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon | None = None,
    max_examples_per_label: int = 20_000,
    max_new_terms: int = 20_000,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Extend ``start`` (by default the English starter lexicon) with terms learned from documents labelled 0 or 1.

    At most ``max_examples_per_label`` ids are used per label. They are sampled by hash, so the lexicon does not depend
    on row order or partitioning. Duplicates and near-duplicates count once; otherwise every rare word in a heavily
    duplicated toxic text would look toxic. Null ids, labels and texts are ignored, and an id with both labels counts as
    toxic. If either label has no examples, ``start`` is returned unchanged. Learned terms are in normalised form.
    """
    start = start or Lexicon()
    sampled_ids = _sample_ids_per_label(
        labels.select(column(id_column), column(label_column).cast("int")),
        max_examples_per_label,
    )
    texts = docs.select(
        column(id_column).alias("id"), to_utf8(text_column).alias("text")
    ).filter("length(text) > 0")
    examples = _deduplicate_by_minhash(
        texts.join(broadcast(sampled_ids), "id").select("label", "text")
    )
    partial_counts = examples.mapInArrow(
        _count_word_occurrences,
        "term string, clean bigint, toxic bigint, witnesses bigint",
    )
    word_counts = checkpoint(_aggregate_by_term(partial_counts))
    totals = _WordTotals(*word_counts.agg(F.sum("clean"), F.sum("toxic")).first())
    if not (totals.clean and totals.toxic):
        return start
    extended = replace(
        start,
        terms={
            **start.terms,
            **_select_discriminative_terms(word_counts, totals, max_new_terms),
        },
    )
    scored = score_toxicity(examples, extended).select("density", "label").toArrow()
    return _calibrate_lexicon(
        extended, scored.sort_by([("density", "ascending"), ("label", "ascending")])
    )


@dataclass(frozen=True)
class _WordTotals:
    """Total word counts in clean and toxic examples. A word counts once per example that contains it."""

    clean: int
    toxic: int

    def weight(self, clean: int, toxic: int) -> float:
        """Return the weight of a term with these counts, or 0 if its frequency ratio or G statistic is too low."""
        ratio = (toxic / self.toxic) / ((clean + 0.5) / self.clean)
        if ratio < _MIN_RATIO:
            return 0.0
        pooled_rate = (clean + toxic) / (self.clean + self.toxic)
        cells = ((clean, self.clean), (toxic, self.toxic))
        g_statistic = 2 * sum(
            count * math.log(count / (pooled_rate * total))
            for count, total in cells
            if count
        )
        return (
            min(math.log(ratio, _FULL_RATIO), 1.0)
            if g_statistic >= _MIN_EVIDENCE
            else 0.0
        )

    @property
    def least_toxic_uses(self) -> float:
        """Minimum toxic count needed for significance, even for a term that occurs in no clean example."""
        return _MIN_EVIDENCE / (2 * math.log(1 + self.clean / self.toxic))


def _sample_ids_per_label(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.toDF("id", "label").filter(
        "id IS NOT NULL AND label IN (0, 1)"
    )
    resolved = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    clean, toxic = (
        resolved.filter(col("label") == label).orderBy(xxhash64("id")).limit(limit)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, keeping the examples that rank first in all of their MinHash bands."""
    multipliers = (
        np.random.default_rng(SEED).integers(
            2**63, size=(_COPY_BANDS, 2), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        shingles = (shingle_hashes(text.as_py(), _COPY_SHINGLE_WORDS) for text in texts)
        signatures = (
            [
                np.outer(pair, hashes).min(axis=1, initial=2**64 - 1)
                for pair in multipliers
            ]
            for hashes in shingles
        )
        return pa.array(
            [np.sum(signature, axis=1).view(np.int64) for signature in signatures],
            pa.list_(pa.int64()),
        )

    row_id = struct(xxhash64("text"), monotonically_increasing_id())
    hashed = checkpoint(
        examples.withColumns({"number": row_id, "bands": compute_bands("text")})
    )
    banded = hashed.select("number", "label", explode("bands").alias("band"))
    is_first = col("number") == F.min("number").over(
        Window.partitionBy("label", "band")
    )
    duplicate_ids = (
        banded.withColumn("leads", is_first)
        .filter("NOT leads")
        .select("number")
        .distinct()
    )
    return hashed.join(broadcast(checkpoint(duplicate_ids)), "number", "anti").select(
        "label", "text"
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the clean and toxic examples that contain each word.

    Each toxic example sets one bit in the ``witnesses`` bitmask, which is cheap to merge. Its bit count is a lower
    bound on the number of distinct toxic examples.
    """
    normaliser = TextNormaliser(keep_accents=True)

    def build_count_batch(
        word_counts: Counter, label: int, support_mask: int
    ) -> pa.RecordBatch:
        counts = np.fromiter(word_counts.values(), np.int64)
        columns = {
            "clean": counts * (1 - label),
            "toxic": counts * label,
            "witnesses": np.full_like(counts, support_mask),
        }
        return pa.record_batch(
            {"term": pa.array(list(word_counts), pa.string()), **columns}
        )

    for batch in batches:
        clean_counts, toxic_batches = Counter(), []
        for label, text in zip(
            batch["label"].tolist(), decode_utf8(batch["text"]), strict=True
        ):
            if label:
                toxic_batches.append(
                    build_count_batch(
                        Counter(set(normaliser.words(text))),
                        1,
                        1 << zlib.crc32(text.encode()) % 63,
                    )
                )
            else:
                clean_counts.update(set(normaliser.words(text)))
        yield pa.concat_batches([build_count_batch(clean_counts, 0, 0), *toxic_batches])


def _aggregate_by_term(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts,
        ["term"],
        {
            "clean": "sum(clean)",
            "toxic": "sum(toxic)",
            "witnesses": "bit_or(witnesses)",
        },
    )


def _select_discriminative_terms(
    word_counts: DataFrame, totals: _WordTotals, limit: int
) -> dict[str, float]:
    """Select and weight words, then stems from longest to shortest, excluding counts covered by longer selected terms."""
    stems = f"transform(sequence({_SHORTEST_STEM}, length(term)), n -> left(term, n) || '*')"
    with_stems = expr(
        f"explode(array(term) || IF(length(term) < {_SHORTEST_STEM}, array(), {stems}))"
    )
    terms = _aggregate_by_term(
        word_counts.filter(F.length("term") <= _LONGEST_WORD).withColumn(
            "term", with_stems
        )
    )
    supported = terms.filter(bit_count("witnesses") >= _MIN_TOXIC_SUPPORT).drop(
        "witnesses"
    )
    min_count = greatest(
        lit(totals.least_toxic_uses),
        col("clean") * (_MIN_RATIO * totals.toxic / totals.clean),
    )
    candidates = (
        supported.filter(col("toxic") >= min_count)
        .orderBy(desc("toxic"), "term")
        .limit(limit)
        .collect()
    )
    residual_counts = {
        term: np.array([clean, toxic]) for term, clean, toxic in candidates
    }
    weights = {}
    for term in sorted(
        residual_counts, key=lambda term: (term.endswith("*"), -len(term), term)
    ):
        term_counts = residual_counts.pop(term)
        if weight := totals.weight(*term_counts.tolist()):
            weights[term] = weight
            for stem in {
                f"{term[:length]}*" for length in range(len(term) + 1)
            } & residual_counts.keys():
                residual_counts[stem] -= term_counts
    return weights


def _calibrate_lexicon(lexicon: Lexicon, scored: pa.Table) -> Lexicon:
    """Fit the midpoint by penalised likelihood. Examples without hits always score 0, so they are excluded."""
    densities = scored["density"].to_numpy()
    labels = scored["label"].to_numpy()
    logits = lexicon.slope * np.log(densities[densities > 0] / lexicon.midpoint)
    low, high = -50.0, 50.0
    while high - low > 1e-9:
        shift = (low + high) / 2
        gradient = (
            labels[densities > 0] - 1 / (1 + np.exp(-logits - shift))
        ).sum() - _CALIBRATION_PENALTY * shift
        low, high = (shift, high) if gradient > 0 else (low, shift)
    return replace(lexicon, midpoint=lexicon.midpoint * math.exp(-low / lexicon.slope))
