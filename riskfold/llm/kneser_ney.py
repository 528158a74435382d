"""Sharded training of an interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

    P(word | context) = (count - discount) / count of the context + backoff(context) * P(word | shorter context)

Highest-order n-grams use raw counts. Lower orders use continuation counts (the number of distinct preceding tokens),
unless they start a text. Each order has three discounts, for counts of 1, 2 and 3+.

Only the highest-order n-grams are stored, sharded by their last two tokens. Each shard therefore also holds their
suffixes and can count them locally. Word and context statistics span all shards, so each is aggregated on its home
shard and sent back to the contributing shards. These small integers take far less disk space than keys and
probabilities, which are computed when a shard is loaded. Only a few totals are collected to the driver, so the
vocabulary size is unbounded.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.llm.ngrams import (
    END,
    START,
    NgramCoder,
    group_by_shard,
    rebatch_by_size,
    hash_ngrams,
    pack_array,
    pack_keys,
    pack_ngrams,
    run_starts,
    sum_by_key,
    sum_by_ngram,
    token_count,
    unpack_array,
    unpacked_keys,
    unpack_ngrams,
)
from riskfold.llm.rows import to_record_batch, to_utf8
from riskfold.runtime import checkpoint, eager_shuffle_cleanup

# Log values are quantised to integer multiples of this unit, so their sums do not depend on summation order.
LOG_UNIT = 2.0**-16
# Used when there are too few n-grams to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Limits each task to aggregating partial counts from this many shards' worth of text.
_SHARDS_PER_SALT = 256
# Number of n-grams a task buffers before merging them.
_MAX_UNMERGED_NGRAMS = 1_500_000
# Partial counts are larger than merged counts, so the shards are counted in this many sequential passes.
_COUNTING_PASSES = 2
# Context stats hold the number of counts of 1, 2 and 3+, and their excess over 3. These factors give the total count.
_CONTEXT_STAT_FACTORS = np.array([1, 2, 3, 1])
_NGRAM_BATCH_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "words": pa.binary(),
        "ngrams": pa.binary(),
        "values": pa.binary(),
    }
)
_COUNT_HISTOGRAMS_FIELD = pa.field("spectra", pa.map_(pa.int32(), pa.list_(pa.int64())))
_COUNTS_SCHEMA = _NGRAM_BATCH_SCHEMA.append(_COUNT_HISTOGRAMS_FIELD)
_CONTEXT_STATS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "length": pa.int32(),
        "sender": pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_AGGREGATED_STATS_SCHEMA = _CONTEXT_STATS_SCHEMA.append(_COUNT_HISTOGRAMS_FIELD)


@dataclass(frozen=True)
class _OrderStats:
    """Statistics for one n-gram order: number of n-grams, discounts by count, total discount and total count."""

    n_ngrams: int
    by_count: np.ndarray
    freed: float
    seen: int

    @property
    def uniform(self) -> float:
        """Uniform unigram probability over all observed words, the end-of-text token and one unknown word."""
        return 1 / (max(self.n_ngrams, 1) + 1)


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the unigram log probability of an ``unseen`` word, all ``shards`` and per-order ``totals``."""

    coder: NgramCoder
    unseen: int
    shards: DataFrame
    totals: dict[int, _OrderStats]


class Shard:
    """Lookup table of n-gram weights for one shard, built from that shard's model rows."""

    def __init__(
        self, rows: pa.Table, coder: NgramCoder, totals: dict[int, _OrderStats]
    ):
        terms = {length: [] for length in totals}
        for length, keys, factors in _factors(rows, coder, totals):
            terms[length].append((keys, _quantise_logs(np.log(factors))))
        self.weights = {
            length: sum_by_key(*map(np.concatenate, zip(*parts, strict=True)))
            for length, parts in terms.items()
        }

    def log_ratios(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to a text's log probability, relative to unseen words, in ``LOG_UNIT``.

        This is the gain for its last token plus its backoff weight as the next token's context, or 0 if the n-gram is
        unseen. The ratios telescope when summed over all orders, so each n-gram can be looked up independently.
        """
        return _lookup_values(*self.weights[length], keys)


def fit_kneser_ney(
    trusted: DataFrame,
    order: int = 3,
    shard_tokens: int = 2_000_000,
    text_column: str = "text",
) -> NgramModel:
    """Count all n-grams in the trusted corpus, without pruning, and estimate the model.

    The vocabulary includes every trusted token, however rare or long. Out-of-vocabulary tokens get only a uniform share
    of the discounted mass. Texts without tokens, such as nulls, are ignored; duplicate rows count each time. An empty
    corpus gives a uniform model.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = trusted.sparkSession
    texts = trusted.select(to_utf8(text_column).alias("text"))
    with eager_shuffle_cleanup(spark):
        n_tokens = (
            texts.select(token_count(col("text")).alias("n")).agg(F.sum("n")).first()[0]
            or 0
        )
        coder = NgramCoder(
            order,
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(n_tokens / shard_tokens),
            ),
        )
        passes = _COUNTING_PASSES if n_tokens > shard_tokens else 1
        pass_counts = [
            checkpoint(
                _merge_shard_counts(
                    _count_ngram_batches(texts, coder, i, passes), coder
                )
            )
            for i in range(passes)
        ]
        counts = reduce(DataFrame.union, pass_counts)
        shards = counts.unionByName(
            checkpoint(_aggregate_context_stats(counts, coder)),
            allowMissingColumns=True,
        )
        totals = _collect_order_stats(shards, order)
    unigram_totals = totals[1]
    unseen_prob = unigram_totals.uniform * (
        unigram_totals.freed / unigram_totals.seen if unigram_totals.seen else 1
    )
    return NgramModel(
        coder,
        int(_quantise_logs(math.log(unseen_prob))),
        shards.drop("spectra"),
        totals,
    )


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _count_ngram_batches(
    texts: DataFrame, coder: NgramCoder, pass_index: int, passes: int
) -> DataFrame:
    """Return partial counts of the highest-order n-grams, with one row per text batch and shard in this pass."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            ngrams, text_indices = coder.ngrams(batch["text"])
            has_tokens = np.bincount(text_indices) > 1
            ngrams = ngrams.compress(
                has_tokens[text_indices] & (coder.homes(ngrams) % passes == pass_index),
                axis=1,
            )
            # Sort primarily by the last token, which is enough to group duplicates and to compress well.
            keys = hash_ngrams(ngrams)
            sort_order = np.argsort(ngrams[-1] >> 32 << 32 | keys >> 32)
            starts = run_starts(keys[sort_order])
            ngrams, counts = ngrams.take(sort_order[starts], axis=1), np.diff(
                starts, append=len(keys)
            )
            by_shard = group_by_shard(coder.homes(ngrams))
            rows = (
                (shard, *pack_ngrams(ngrams.take(idx, axis=1)), pack_array(counts[idx]))
                for shard, idx in by_shard
            )
            yield to_record_batch(rows, _NGRAM_BATCH_SCHEMA)

    return texts.mapInArrow(count_partition, from_arrow_schema(_NGRAM_BATCH_SCHEMA))


def _decode_ngrams(rows: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    parts = (
        unpack_ngrams(*data, length)
        for data in zip(rows["words"], rows["ngrams"], strict=True)
    )
    return np.hstack([np.empty((length, 0), np.uint64), *parts])


def _decode_counts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *(unpack_array(data, np.int64) for data in rows["values"]),
        ]
    )


def _decode_keys(rows: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(unpacked_keys, rows["keys"])])


def _decode_context_stats(rows: pa.Table) -> np.ndarray:
    parts = (
        unpack_array(data, np.int64).reshape(len(_CONTEXT_STAT_FACTORS), -1)
        for data in rows["values"]
    )
    return np.hstack([np.empty((len(_CONTEXT_STAT_FACTORS), 0), np.int64), *parts])


def _merge_shard_counts(partial_counts: DataFrame, coder: NgramCoder) -> DataFrame:
    """Sum the partial counts of each shard.

    Frequent bigrams cause skew: their shards receive large partial counts from every text batch. Counts are therefore
    merged incrementally and, for large corpora, pre-aggregated with a salted key.
    """

    def merge_buffer(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.hstack, zip(*buffer, strict=True))
        buffer.clear()
        return sum_by_ngram(ngrams, counts)

    def merge_group(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_size(batches, "ngrams"):
            if sum(len(counts) for _, counts in buffer[1:]) >= _MAX_UNMERGED_NGRAMS:
                buffer = [merge_buffer(buffer)]
            buffer.append((_decode_ngrams(batch, coder.order), _decode_counts(batch)))
        ngrams, counts = merge_buffer(buffer)
        histograms = [
            (len(grams), _count_histogram(freqs))
            for grams, freqs in _counts_by_order(ngrams, counts)[1:]
        ]
        yield to_record_batch(
            [(shard[0].as_py(), *pack_ngrams(ngrams), pack_array(counts), histograms)],
            _COUNTS_SCHEMA,
        )

    if (n_salts := math.ceil(coder.n_shards / _SHARDS_PER_SALT)) > 1:
        salted = partial_counts.withColumn("salt", spark_partition_id() % n_salts)
        partial_counts = salted.groupBy("shard", "salt").applyInArrow(
            merge_group, from_arrow_schema(_COUNTS_SCHEMA)
        )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_group, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _counts_by_order(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a shard's n-grams and counts for every order, lowest first. Unigram counts are only partial."""
    if len(ngrams) == 1:
        return [(ngrams, counts)]
    starts = run_starts(hash_ngrams(ngrams[1:]))
    increments = np.where(ngrams[1] == START, counts, 1)
    return [
        *_counts_by_order(
            ngrams[1:].take(starts, axis=1), np.add.reduceat(increments, starts)
        ),
        (ngrams, counts),
    ]


def _count_histogram(counts: np.ndarray) -> list[int]:
    """Return the sum of the counts, followed by how many of them are 1, 2, 3, 4 and 5+."""
    return [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:].tolist(),
    ]


def _collect_order_stats(shards: DataFrame, order: int) -> dict[int, _OrderStats]:
    sums = (
        shards.select(explode("spectra"))
        .groupBy("key")
        .agg(*(F.sum(get("value", i)) for i in range(6)))
    )
    sums_by_order = {length: values for length, *values in sums.collect()}
    totals = {}
    for length in range(1, order + 1):
        total_count, *histogram = sums_by_order.get(length, [0] * 6)
        by_count = np.array([0, *discounts(histogram[:4])])
        totals[length] = _OrderStats(
            sum(histogram),
            by_count,
            float(by_count[[1, 2, 3, 3, 3]] @ histogram),
            total_count,
        )
    return totals


def _index_contexts(
    ngrams: np.ndarray, coder: NgramCoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted context keys, their home shards and each n-gram's context index. A unigram is its own context."""
    contexts = ngrams[:-1] if len(ngrams) > 1 else ngrams
    keys, positions = np.unique(hash_ngrams(contexts), return_inverse=True)
    context_shards = coder.homes(contexts)
    home_shards = np.empty(len(keys), context_shards.dtype)
    home_shards[positions] = context_shards
    return keys, home_shards, positions


def _aggregate_context_stats(counts: DataFrame, coder: NgramCoder) -> DataFrame:
    """Aggregate the statistics of each word and context on its home shard.

    Each contributing shard gets the totals back in the order it sent the keys. The home shard stores all its totals in
    a row with a null sender, but only stores unigram keys: longer contexts can be derived from its own n-grams.
    """

    def sum_by_position(
        positions: np.ndarray, stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.array([np.bincount(positions, values) for values in stats], np.int64)

    def emit_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            for ngrams, freqs in _counts_by_order(
                _decode_ngrams(row, coder.order), _decode_counts(row)
            ):
                keys, home_shards, positions = _index_contexts(ngrams, coder)
                sums = sum_by_position(
                    positions,
                    [freqs == 1, freqs == 2, freqs > 2, np.maximum(freqs - 3, 0)],
                )
                rows = (
                    (
                        home_shard,
                        len(ngrams),
                        row["shard"][0].as_py(),
                        pack_keys(keys[idx]),
                        pack_array(sums[:, idx].ravel()),
                    )
                    for home_shard, idx in group_by_shard(home_shards)
                )
                yield to_record_batch(rows, _CONTEXT_STATS_SCHEMA)

    def merge_partial_stats(partial_stats: pa.Table) -> pa.Table:
        home_shard = partial_stats["shard"][0].as_py()
        length = partial_stats["length"][0].as_py()
        sender_keys = list(map(unpacked_keys, partial_stats["keys"]))
        keys, positions = np.unique(np.concatenate(sender_keys), return_inverse=True)
        sums = sum_by_position(positions, _decode_context_stats(partial_stats))
        histograms = (
            [(1, _count_histogram(_CONTEXT_STAT_FACTORS @ sums))] if length == 1 else []
        )
        rows = [
            (
                home_shard,
                length,
                None,
                pack_keys(keys) if length <= 2 else None,
                pack_array(sums.ravel()),
                histograms,
            )
        ]
        by_sender = zip(
            partial_stats["sender"].to_pylist(),
            np.split(positions, np.cumsum(list(map(len, sender_keys)))[:-1]),
            strict=True,
        )
        rows += [
            (
                sender,
                length,
                home_shard,
                None,
                pack_array(sums.take(idx, axis=1).ravel()),
                [],
            )
            for sender, idx in by_sender
        ]
        return pa.table(to_record_batch(rows, _AGGREGATED_STATS_SCHEMA))

    by_home_shard = counts.mapInArrow(
        emit_partial_stats, from_arrow_schema(_CONTEXT_STATS_SCHEMA)
    ).groupBy("shard", "length")
    return by_home_shard.applyInArrow(
        merge_partial_stats, from_arrow_schema(_AGGREGATED_STATS_SCHEMA)
    )


def _factors(
    rows: pa.Table, coder: NgramCoder, totals: dict[int, _OrderStats]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a shard's gains and backoff weights as tuples of n-gram length, keys and factors."""

    def compute_unigram_gains(stats: np.ndarray) -> np.ndarray:
        counts = _CONTEXT_STAT_FACTORS @ stats
        return 1 + (counts - unigram_totals.by_count[np.minimum(counts, 3)]) / (
            unigram_totals.freed * unigram_totals.uniform
        )

    def load_context_stats(
        ngrams: np.ndarray,
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        stat_rows = rows.filter(pc.equal(rows["length"], len(ngrams))).sort_by("sender")
        _, home_shards, positions = _index_contexts(ngrams, coder)
        stat_indices = np.empty(len(home_shards), np.int64)
        stat_indices[np.argsort(home_shards, kind="stable")] = np.arange(
            len(home_shards)
        )
        is_local = stat_rows["sender"].is_null()
        return (
            stat_rows.filter(is_local),
            _decode_context_stats(stat_rows.filter(pc.invert(is_local))),
            stat_indices[positions],
        )

    def compute_mass_and_backoffs(
        stats: np.ndarray, discount_by_count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        discounted_mass = discount_by_count[1:] @ stats[:3]
        return discounted_mass, discounted_mass / (_CONTEXT_STAT_FACTORS @ stats)

    count_rows = rows.filter(rows["ngrams"].is_valid())
    unigram_totals = totals[1]
    (lower_ngrams, _), *higher_orders = _counts_by_order(
        _decode_ngrams(count_rows, coder.order), _decode_counts(count_rows)
    )
    local_rows, stats, stat_indices = load_context_stats(lower_ngrams)
    yield 1, _decode_keys(local_rows), compute_unigram_gains(
        _decode_context_stats(local_rows)
    )
    probs = (
        compute_unigram_gains(stats)[stat_indices]
        * unigram_totals.freed
        / unigram_totals.seen
        * unigram_totals.uniform
    )
    for ngrams, counts in higher_orders:
        length, discount_by_count = len(ngrams), totals[len(ngrams)].by_count
        local_rows, stats, stat_indices = load_context_stats(ngrams)
        contexts = (
            _decode_keys(local_rows)
            if length == 2
            else _context_keys(lower_ngrams, coder, rows["shard"][0].as_py())
        )
        yield length - 1, contexts, compute_mass_and_backoffs(
            _decode_context_stats(local_rows), discount_by_count
        )[1]
        discounted_mass, backoffs = compute_mass_and_backoffs(stats, discount_by_count)
        lower_probs = np.repeat(
            probs, np.diff(run_starts(hash_ngrams(ngrams[1:])), append=len(counts))
        )
        gains = 1 + (counts - discount_by_count[np.minimum(counts, 3)]) / (
            discounted_mass[stat_indices] * lower_probs
        )
        yield length, hash_ngrams(ngrams), gains
        lower_ngrams = ngrams
        probs = gains * backoffs[stat_indices] * lower_probs


def _context_keys(ngrams: np.ndarray, coder: NgramCoder, shard: int) -> np.ndarray:
    """Return a shard's sorted context keys: n-grams not ending in ``END``, plus the ``START`` context if it owns it."""
    start_context = np.full((len(ngrams), 1), START)
    keys = np.sort(
        np.append(
            hash_ngrams(ngrams)[ngrams[-1] != END],
            hash_ngrams(start_context)[coder.homes(start_context) == shard],
        )
    )
    return keys[run_starts(keys)]


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    idx = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[idx] == wanted, values[idx], 0)


def _quantise_logs(log_values: np.ndarray | float) -> np.ndarray:
    return np.rint(np.divide(log_values, LOG_UNIT)).astype(np.int32)
