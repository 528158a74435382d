"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language's examples are
clustered with spherical k-means, so that its scripts, spellings and registers each get a centroid. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low. Short
texts score low against every centroid, so thresholds are learned per language and length from excerpts of the examples.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.llm.rows import (
    to_record_batch,
    column,
    decode_utf8,
    unused_column_name,
    to_utf8,
)
from riskfold.runtime import SEED, checkpoint, collect_at_most, create_local_frame

UNDETERMINED = "und"
# Limits the size of the model, which is collected and broadcast. Exceeding it raises an error.
MAX_CENTROIDS = 2_048

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
_OTHER, _LETTER, _MARK = range(3)
# No script has combining marks beyond the first two planes of Unicode.
_MARKS_END = 0x20000
_EXCERPT_LENGTHS = (4, 16, 64, 256, 1_024)
_TYPICAL_QUANTILE = 0.05
_MAX_ITERATIONS = 20

_VECTOR_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "draw": pa.int64(),
        "excerpt": pa.int32(),
        "features": pa.list_(pa.int16()),
        "weights": pa.list_(pa.float32()),
    }
)
_PROFILE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "centroids": pa.list_(pa.float32()),
        "typical": pa.list_(pa.float64()),
    }
)
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length ``centroids`` (one per column), their ``languages`` and each language's baseline similarities.

    For each of ``_EXCERPT_LENGTHS``, ``typical`` holds the cosine similarity that 95% of a language's excerpts reach.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    typical: dict[str, list[float]]


def fit_languages(
    examples: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1_000,
    lang_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model on full texts labelled by language, using at most ``max_examples_per_language`` for each.

    Examples are sampled by hash, so the model does not depend on row order or partitioning. Duplicate texts count once.
    Rows with a null language or no letters are ignored; if no rows remain, the model has no languages.
    """
    if min(centroids_per_language, max_examples_per_language) < 1:
        raise ValueError("A language needs at least one centroid and one example")
    projected = examples.select(
        column(lang_column).cast("string"), column(id_column), to_utf8(text_column)
    )
    labelled = projected.toDF("lang", "id", "text").where("lang IS NOT NULL")
    sample = _sample_per_language(
        labelled, max_examples_per_language, MAX_CENTROIDS // centroids_per_language
    )
    vectors = checkpoint(
        sample.mapInArrow(_vectorise_examples, from_arrow_schema(_VECTOR_SCHEMA))
    )

    doc_vectors = vectors.where("excerpt = 0")
    feature_counts = (
        doc_vectors.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequencies = np.bincount(
        feature_counts["feature"].to_numpy(),
        feature_counts["count"].to_numpy(),
        _N_FEATURES,
    )
    idf = (1 + np.log((1 + doc_vectors.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_group(rows: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                [_fit_profile(rows.sort_by("draw"), idf, centroids_per_language)],
                _PROFILE_SCHEMA,
            )
        )

    profiles = (
        vectors.groupBy("lang")
        .applyInArrow(fit_group, from_arrow_schema(_PROFILE_SCHEMA))
        .toArrow()
        .sort_by("lang")
    )
    languages = profiles["lang"].to_pylist()
    centroids = [
        flat.values.to_numpy().reshape(-1, _N_FEATURES)
        for flat in profiles["centroids"]
    ]
    return LanguageModel(
        idf,
        np.vstack([np.empty((0, _N_FEATURES), np.float32), *centroids]).T.copy(),
        tuple(
            lang
            for lang, lang_centroids in zip(languages, centroids, strict=True)
            for _ in lang_centroids
        ),
        dict(zip(languages, profiles["typical"].to_pylist(), strict=True)),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its cosine similarity (``score``) and a ``rejected`` flag.

    A text is rejected if its score is below ``tolerance`` times the baseline for that language and length. Texts are
    scored in full and independently, with no shuffle, so duplicate rows get equal results and empty input stays empty.
    Null texts and texts without letters are labelled ``und``, score 0 and are rejected, as are all texts if the model
    has no languages. Ties go to the language that sorts first. Composed and decomposed accents give the same result.
    """
    temp_column = unused_column_name(docs)
    predicted = docs.withColumn(
        temp_column, _prediction_column(docs, model, tolerance, text_column)
    )
    return predicted.withColumns(
        {name: col(temp_column)[name] for name in _PREDICTION_SCHEMA.names}
    ).drop(temp_column)


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.where(
        ~_prediction_column(docs, model, tolerance, text_column)["rejected"]
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, tolerance: float, text_column: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf(from_arrow_schema(_PREDICTION_SCHEMA))
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        char_classes = _build_char_class_table()
        for texts in batches:
            predictions = (
                _predict_language(
                    local_model, _normalise_code_points(text, char_classes), tolerance
                )
                for text in decode_utf8(texts)
            )
            yield to_record_batch(predictions, _PREDICTION_SCHEMA).to_struct_array()

    return nearest_language(to_utf8(text_column))


def _predict_language(
    model: LanguageModel, code_points: np.ndarray, tolerance: float
) -> tuple[str, float, bool]:
    if len(code_points) == 1 or not model.languages:
        return UNDETERMINED, 0.0, True
    features, weights = _term_frequencies(code_points)
    similarities = _l2_normalise(weights * model.idf[features]) @ model.centroids.take(
        features, axis=0
    )
    language = model.languages[similarities.argmax()]
    score = min(float(similarities.max()), 1.0)
    baseline = np.interp(
        np.log(len(code_points)), np.log(_EXCERPT_LENGTHS), model.typical[language]
    )
    return language, score, bool(score < tolerance * baseline)


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or other."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    char_classes[
        np.strings.isalpha(np.arange(len(char_classes), dtype=np.uint32).view("U1"))
    ] = _LETTER
    char_classes[
        [
            code
            for code in range(_MARKS_END)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = _MARK
    return char_classes


def _normalise_code_points(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Return the code points of a text's lower-cased words, separated and padded by single spaces.

    A combining mark, such as a vowel sign, inherits the class of its base character.
    """
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), "<u4"
    )
    classes = char_classes.take(code_points)
    if not (is_base := classes != _MARK).all():
        classes = classes[is_base][np.cumsum(is_base) - 1]
    keep_mask = classes == _LETTER
    normalised = np.where(keep_mask, code_points, _SPACE)
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return normalised[keep_mask]


def _term_frequencies(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram features present and their sublinear term frequencies, ``1 + log(count)``."""
    counts = np.zeros(_N_FEATURES, np.int64)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> 32 - _FEATURE_BITS, minlength=_N_FEATURES)
    features = np.flatnonzero(counts > 0)
    return features, 1 + np.log(counts[features].astype(np.float32))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _sample_per_language(
    labelled: DataFrame, limit: int, max_languages: int
) -> DataFrame:
    """Downsample each language to about twice the limit before shuffling, then take the first distinct texts by hash."""
    sizes = labelled.groupBy("lang").agg(
        approx_count_distinct("id") + count_if(isnull("id"))
    )
    rates = [
        (lang, 2 * limit / max(size, 1))
        for lang, size in collect_at_most(sizes, max_languages, "languages")
    ]
    with_rates = labelled.join(
        broadcast(
            create_local_frame(
                labelled.sparkSession, rates, "lang string, share double"
            )
        ),
        "lang",
    )
    sampled = with_rates.where(
        pmod(xxhash64("id", "text"), lit(2**52)) < col("share") * 2**52
    )
    deduplicated = (
        sampled.select("lang", "text").distinct().withColumn("draw", xxhash64("text"))
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        deduplicated.withColumn("place", row_number)
        .where(col("place") <= limit)
        .drop("place")
    )


def _vectorise_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term frequencies for each full example (``excerpt`` 0) and for one excerpt of each length that fits."""
    char_classes = _build_char_class_table()
    for batch in batches:
        rows, texts = [], decode_utf8(batch["text"])
        for lang, text_hash, text in zip(
            batch["lang"].tolist(), batch["draw"].tolist(), texts, strict=True
        ):
            code_points = _normalise_code_points(text, char_classes)
            if len(code_points) > 1:
                rows.append((lang, text_hash, 0, *_term_frequencies(code_points)))
            for length in (
                length for length in _EXCERPT_LENGTHS if length <= len(code_points)
            ):
                start = text_hash % (len(code_points) - length + 1)
                rows.append(
                    (
                        lang,
                        text_hash,
                        length,
                        *_term_frequencies(code_points[start : start + length]),
                    )
                )
        yield to_record_batch(rows, _VECTOR_SCHEMA)


def _fit_profile(
    rows: pa.Table, idf: np.ndarray, n_centroids: int
) -> tuple[str, np.ndarray, list[float]]:
    """Fit one language's centroids and baselines. A length with no excerpts uses the next shorter length's baseline."""
    vectors: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {
        length: [] for length in (0, *_EXCERPT_LENGTHS)
    }
    for length, features, weights in zip(
        rows["excerpt"].to_pylist(), rows["features"], rows["weights"], strict=True
    ):
        idx = features.values.to_numpy()
        vectors[length].append(
            (idx, _l2_normalise(weights.values.to_numpy() * idf[idx]))
        )
    matrix = np.zeros((len(vectors[0]), _N_FEATURES), np.float32)
    for row, (features, weights) in zip(matrix, vectors[0], strict=True):
        row[features] = weights
    centroids = _spherical_kmeans(matrix, n_centroids)
    baselines = [0.0]
    for length in _EXCERPT_LENGTHS:
        similarities = [
            (centroids[:, features] @ weights).max()
            for features, weights in vectors[length]
        ]
        baselines.append(
            float(np.quantile(similarities, _TYPICAL_QUANTILE))
            if similarities
            else baselines[-1]
        )
    return rows["lang"][0].as_py(), centroids.ravel(), baselines[1:]


def _spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """Cluster unit vectors using k-means++ initialisation and return up to ``k`` unit-length centroids."""
    rng = np.random.default_rng(SEED)
    centroids = vectors[:1]
    for _ in range(k - 1):
        distances = np.maximum(
            1 - (vectors @ centroids.T).max(axis=1).astype(float), 1e-12
        )
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    assignments = None
    for _ in range(_MAX_ITERATIONS):
        previous = assignments
        assignments = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous, assignments):
            break
        centroids = _l2_normalise(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
    return centroids
