"""Document quality scoring by perplexity under an n-gram model of a reference corpus (Wenzek et al., 2020).

The model grows with the reference corpus and is never broadcast. Instead, the n-grams of each block of documents are
joined with the model shards, and the lookup results are summed per block. Texts are not shuffled. A skewed shard that
gets too many lookups for one task, because it holds a frequent word or a heavily duplicated passage, is replicated
across several salt buckets (the ``lane`` column).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    lit,
    log,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskfold.llm.kneser_ney import LOG_UNIT, NgramModel, Shard
from riskfold.llm.ngrams import (
    START,
    NgramCoder,
    group_by_shard,
    rebatch_by_size,
    hash_ngrams,
    pack_array,
    pack_keys,
    pack_ngrams,
    run_starts,
    token_count,
    unpack_array,
    unpacked_keys,
    unpack_ngrams,
)
from riskfold.llm.rows import join_as_struct, to_record_batch, column, to_utf8
from riskfold.operators.skew import MAX_SLICES
from riskfold.runtime import (
    SEED,
    checkpoint,
    materialise_locally,
    eager_shuffle_cleanup,
)

_REQUEST_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "shard": pa.int32(),
        "block": pa.int64(),
        "n_ngrams": pa.int64(),
        "owners": pa.binary(),
        "values": pa.binary(),
        "repeats": pa.binary(),
        "words": pa.binary(),
        "prefixes": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "owners": pa.binary(), "values": pa.binary()}
)
_SALTED_SHARD_KEY = ("shard", "lane")
# Number of unigram lookups that cost a task as much as one highest-order n-gram lookup.
_WORDS_PER_NGRAM = 4
# Requests are larger than the shards they query, so each pass splits a large corpus into this many parts.
_CORPUS_PARTS = 2
_SKEW_SAMPLE_FRACTION = 0.02
# Resolution of the histogram used to approximate quantiles, in bins per unit of log perplexity.
_BINS_PER_UNIT = 1_000


def compute_perplexities(
    docs: DataFrame,
    model: NgramModel,
    carry: tuple[str, ...] = (),
    passes: int = 4,
    lane_ngrams: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, the pass-through columns in ``carry``, ``n_tokens`` and ``perplexity``.

    Every token of the text is scored, as is the end-of-text marker. The shards are joined in ``passes`` sequential
    groups: each pass rescans the texts but uses only its share of the scratch disk. Neither ``passes`` nor
    ``lane_ngrams``, the target n-gram count per task, affects the result. A null or blank text has no tokens and a
    null perplexity. Duplicate rows get identical results, ids may be null, and empty input gives an empty result.
    """
    if min(passes, lane_ngrams) < 1:
        raise ValueError("Passes and the size of a lane must be positive")
    row_id = xxhash64(column(id_column), to_utf8(text_column)).alias("row")
    text = to_utf8(text_column)
    texts = docs.select(row_id, text.alias("text"))
    passthrough = struct(*map(column, (id_column, *carry))).alias("carried")
    doc_stats = checkpoint(
        docs.select(row_id, passthrough, token_count(text).alias("n_tokens"))
    )
    n_parts = (
        _CORPUS_PARTS
        if (doc_stats.agg(F.sum("n_tokens")).first()[0] or 0) > passes * lane_ngrams
        else 1
    )
    parts = [texts.where(pmod("row", lit(n_parts)) == part) for part in range(n_parts)]
    salts = _estimate_salt_buckets(texts, model.coder, lane_ngrams * n_parts)
    with eager_shuffle_cleanup(docs.sparkSession):
        sums = [
            checkpoint(_context_sums(part, model, salts, i, passes))
            for i in range(passes)
            for part in parts
        ]
    # Duplicate rows share a row id. They scale both sums by the same factor, so the mean is unaffected.
    unseen_baseline = doc_stats.selectExpr(
        "row", f"(n_tokens + 1) * {model.unseen} AS total", "n_tokens + 1 AS n"
    )
    terms = [unseen_baseline, *(df.selectExpr("*", "0L") for df in sums)]
    means = (
        reduce(DataFrame.union, terms)
        .groupBy("row")
        .agg(expr("sum(total) / sum(n) AS mean"))
    )
    perplexity = when(col("n_tokens") > 0, exp(-col("mean") * LOG_UNIT))
    return doc_stats.join(checkpoint(means), "row").select(
        "carried.*", "n_tokens", perplexity.alias("perplexity")
    )


def with_quality_flag(
    scored_df: DataFrame, keep_share: float = 0.9, lang_column: str = "lang"
) -> DataFrame:
    """Add a per-language ``max_perplexity`` threshold and a ``keep`` flag for rows with ``perplexity`` at or below it.

    The threshold is the ``keep_share`` quantile over all rows of the language, accurate to 0.1%. It is computed from
    a histogram with map-side aggregation, which avoids sorting a language in a single task. Tied rows get the same
    flag, and a null language forms its own group. Rows with a null perplexity are excluded from the quantile and get
    ``keep = false``. Empty input gives an empty result.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1")
    lang_key = struct(column(lang_column).alias("lang"))
    bin_id = floor(log("perplexity") * _BINS_PER_UNIT) + 1
    histogram = scored_df.groupBy(lang_key.alias("key"), bin_id.alias("bin")).count()
    quantile = exp(percentile("bin", keep_share, col("count")) / _BINS_PER_UNIT)
    joined_df, threshold_col = join_as_struct(
        scored_df, lang_key, histogram.groupBy("key").agg(quantile.alias("at"))
    )
    keep = coalesce(col("perplexity") <= col(threshold_col)["at"], lit(False))
    return joined_df.withColumns(
        {"max_perplexity": col(threshold_col)["at"], "keep": keep}
    ).drop(threshold_col)


def _build_lookup_requests(
    texts: DataFrame, coder: NgramCoder, pass_index: int = 0, passes: int = 1
) -> DataFrame:
    """Build a unigram and an n-gram request per block of texts and shard in this pass, with each entry's text index.

    An n-gram is encoded as the key of its last two tokens plus the preceding tokens, which also covers its suffixes.
    One extra row per block, with null ``owners``, holds the row ids of its texts. An arbitrary shard forwards it.
    """
    relay_shards = range(pass_index, max(coder.n_shards, passes), passes)
    is_in_pass = np.arange(coder.n_shards) % passes == pass_index

    def encode_payloads(
        block_id: int, ngrams: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[tuple]:
        keys = hash_ngrams(ngrams[-2:])
        length = min(len(ngrams), 2)
        selected = np.flatnonzero(is_in_pass.take(coder.shards(keys)))
        selected = selected[np.argsort(keys[selected])]
        keys = keys[selected]
        row_indices = row_indices[selected]
        prefixes = ngrams[:-2].take(selected, axis=1)
        for shard, idx in group_by_shard(coder.shards(keys)):
            starts = run_starts(keys[idx])
            cost = len(idx) // _WORDS_PER_NGRAM if length == 1 else len(idx)
            suffix_data = pack_keys(keys[idx[starts]]), pack_array(
                np.diff(starts, append=len(idx)).astype(np.int32)
            )
            prefix_data = (
                pack_ngrams(prefixes.take(idx, axis=1), ordered=False)
                if len(prefixes)
                else (None, None)
            )
            yield length, shard, block_id, cost, pack_array(
                row_indices[idx]
            ), *suffix_data, *prefix_data

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            ngrams, rows = coder.ngrams(batch["text"])
            # The context of a text's first token is the only one that does not end at a token.
            ngrams = np.hstack([ngrams, np.full((coder.order, len(batch)), START)])
            rows = np.append(rows, np.arange(len(batch), dtype=np.int32))
            row_ids = pack_array(batch["row"].to_numpy())
            block = (
                xxhash.xxh64_intdigest(row_ids, TaskContext.get().partitionId()) >> 1
            )
            header = (
                coder.order,
                relay_shards[block % len(relay_shards)],
                block,
                0,
                None,
                row_ids,
                None,
                None,
                None,
            )
            requests = [
                header,
                *encode_payloads(block, ngrams[-1:], rows),
                *encode_payloads(block, ngrams, rows),
            ]
            yield to_record_batch(requests, _REQUEST_SCHEMA)

    return texts.mapInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA))


def _estimate_salt_buckets(
    texts: DataFrame, coder: NgramCoder, lane_ngrams: int
) -> DataFrame:
    """Estimate salt bucket counts for the hottest shards from a sample. This affects the plan, never the result."""
    sampled = _build_lookup_requests(
        texts.sample(_SKEW_SAMPLE_FRACTION, SEED), coder
    ).groupBy("shard")
    salt_counts = sampled.agg(
        ceil(F.sum("n_ngrams") / _SKEW_SAMPLE_FRACTION / lane_ngrams).alias("n_lanes")
    )
    hot_shards = (
        salt_counts.where("n_lanes > 1").orderBy(desc("n_lanes")).limit(MAX_SLICES)
    )
    return broadcast(materialise_locally(hot_shards, MAX_SLICES, "busy shards"))


def _context_sums(
    texts: DataFrame, model: NgramModel, salts: DataFrame, pass_index: int, passes: int
) -> DataFrame:
    """Compute the ``total`` that the shards in this pass contribute to each row's log probability."""
    coder, model_totals = model.coder, model.totals

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(salts, "shard", "left").selectExpr(
            "* EXCEPT (n_lanes)", f"{salt_expr} AS lane"
        )

    def query_shard(requests: pa.Table, shard_data: pa.Table) -> pa.Table:
        row_ids, payloads = _split_row_ids_and_payloads(requests)
        row_ids = row_ids.select(_RESPONSE_SCHEMA.names)
        if not len(shard_data) or not len(payloads):
            return row_ids
        shard = Shard(shard_data, coder, model_totals)
        results = []
        for i in range(len(payloads)):
            payload = {name: payloads[name][i] for name in _REQUEST_SCHEMA.names}
            totals = _sum_by_row(
                unpack_array(payload["owners"], np.int32),
                _compute_log_ratios(shard, payload, coder.order),
            )
            idx = np.flatnonzero(totals)
            results.append(
                (
                    payload["block"].as_py(),
                    pack_keys(idx.astype(np.uint64)),
                    pack_array(totals[idx]),
                )
            )
        return pa.concat_tables(
            [
                row_ids.cast(_RESPONSE_SCHEMA),
                pa.table(to_record_batch(results, _RESPONSE_SCHEMA)),
            ]
        )

    requests = add_salt(
        _build_lookup_requests(texts, coder, pass_index, passes),
        "pmod(block, coalesce(n_lanes, 1))",
    )
    pass_shards = model.shards.where(col("shard") % passes == pass_index)
    shards = add_salt(pass_shards, "explode(sequence(0, coalesce(n_lanes, 1) - 1))")
    responses = (
        requests.groupBy(*_SALTED_SHARD_KEY)
        .cogroup(shards.groupBy(*_SALTED_SHARD_KEY))
        .applyInArrow(query_shard, from_arrow_schema(_RESPONSE_SCHEMA))
    )
    return responses.groupBy("block").applyInArrow(
        _sum_block_responses, "row bigint, total bigint"
    )


def _compute_log_ratios(
    shard: Shard, payload: dict[str, pa.Scalar], order: int
) -> np.ndarray:
    """Compute the log-probability term of each unigram in a payload, or each n-gram with suffixes down to bigrams."""
    keys = unpacked_keys(payload["values"])
    run_lengths = unpack_array(payload["repeats"], np.int32)
    ratios = shard.log_ratios(payload["length"].as_py(), keys).repeat(run_lengths)
    if payload["prefixes"].is_valid:
        prefixes = unpack_ngrams(
            payload["words"], payload["prefixes"], order - 2, ordered=False
        )
        keys = keys.repeat(run_lengths)
        for length, tokens in enumerate(reversed(prefixes), start=3):
            keys = hash_ngrams([tokens, keys])
            sort_order = np.argsort(keys)
            ratios[sort_order] += shard.log_ratios(length, keys[sort_order])
    return ratios


def _split_row_ids_and_payloads(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.filter(table["owners"].is_null()), table.filter(
        table["owners"].is_valid()
    )


def _sum_block_responses(answers: pa.Table) -> pa.Table:
    headers, payloads = _split_row_ids_and_payloads(answers)
    row_ids = unpack_array(headers["values"][0], np.int64)
    totals = np.zeros_like(row_ids)
    for packed_indices, packed_totals in zip(
        payloads["owners"], payloads["values"], strict=True
    ):
        totals[unpacked_keys(packed_indices)] += unpack_array(packed_totals, np.int64)
    return pa.table({"row": row_ids, "total": totals})


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(row_indices, values).astype(np.int64)
