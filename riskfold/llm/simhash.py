"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact copies add no matching cost.
The distinct fingerprints are joined on their fuzzy keys, each candidate pair is verified by Hamming distance, and
only a spanning forest of the edges is passed to the connected components step.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnull,
    lower,
    lpad,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from riskfold.llm.components import connected_components, merged
from riskfold.llm.golay import MAX_DISTANCE, bit_masks, fuzzy_keys
from riskfold.llm.rows import join_as_struct, join_lookup, row_key, to_utf8
from riskfold.runtime import checkpoint

SHINGLE_SEED = 42

_HASH_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` as 16 hex digits and the minimum id in its group (``component_id``).

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group. No
    matching pair is missed. Null, empty and blank texts have fingerprint zero, which is matched like any other; long
    texts are not truncated. Duplicate rows each get a result. Rows with a null id are matched normally, and
    ``component_id`` is null only if every id in the group is null. Empty input gives an empty result.
    """
    groups_df = _with_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return groups_df.select(
        col("key.id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept, nulls last. Ties, such as between duplicate rows, are broken by content hash.
    """
    groups_df = _with_canonical_keys(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_counts = groups_df.groupBy("key", expr("key = keeper AS stays")).count()
    duplicate_keys = checkpoint(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    joined_df, match_col = join_as_struct(
        docs, row_key(id_column, text_column), duplicate_keys
    )
    unique_df = joined_df.filter(isnull(match_col)).drop(match_col)
    if duplicate_keys.filter("stays").isEmpty():
        return unique_df
    tied_df = joined_df.filter(col(match_col)["stays"]).select(struct("*").alias("row"))
    deduped_df = tied_df.groupBy(f"row.{match_col}").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*").drop(match_col))


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each ASCII-lowercased shingle. A text shorter than ``shingle_words`` is a single shingle."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint. Each bit is set if it is set in more than half of the shingle hashes."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        majority_bits = np.zeros((len(texts), 64), bool)
        for i, text in enumerate(texts):
            hashes = shingle_hashes(text.as_py(), shingle_words)
            majority_bits[i] = 2 * _count_set_bits(hashes) > len(hashes)
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return simhash(to_utf8(text_column))


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges that transitively connect distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be from 0 to {MAX_DISTANCE}")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, values in fuzzy_keys(
                batch["fingerprint"].to_numpy().view(np.uint64), max_distance
            ):
                yield pa.record_batch(
                    {
                        "bucket": keys.view(np.int64),
                        "fingerprint": values.view(np.int64),
                    }
                )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _rebatch_by_bucket(batches):
            indices = roots = np.arange(len(values))
            for left, right in _find_near_pairs(
                buckets, values.view(np.uint64), max_distance
            ):
                roots = merged(roots, left, right)
            yield pa.record_batch({"a": values, "b": values[roots]}).filter(
                roots != indices
            )

    keyed_df = fingerprints.select("fingerprint").mapInArrow(
        assign_buckets, "bucket bigint, fingerprint bigint"
    )
    return (
        keyed_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def _with_canonical_keys(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's canonical row (``keeper``)."""
    fingerprints = checkpoint(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(isnull(key.id), key)) AS own")
        )
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    connected_nodes = checkpoint(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_keys = connected_nodes.groupBy("component").agg(F.min("own").alias("first"))
    matches = join_lookup(connected_nodes, min_keys, "component", "fingerprint").select(
        "fingerprint", "first"
    )
    canonical_keys = nodes.join(matches, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first, own).key AS keeper"
    )
    return join_lookup(fingerprints, canonical_keys, "fingerprint", "key")


def _count_set_bits(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return counts


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Align sorted batches to bucket boundaries. Bucket size is bounded by the Golay code, not the corpus size."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_near_pairs(
    buckets: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return the index pairs of fingerprints that share a bucket and are within ``max_distance`` bits.

    When a bucket has more members than a fingerprint has possible neighbours, probing for those neighbours is cheaper
    than pairwise comparison. This bounds the work per fingerprint regardless of bucket size.
    """
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    is_large = sizes > sum(
        math.comb(64, distance) for distance in range(max_distance + 1)
    )
    ends = np.repeat(np.where(is_large, starts, starts + sizes), sizes)
    large_buckets = zip(starts[is_large], sizes[is_large], strict=True)
    probed_pairs = (
        _probe_neighbours(values, start, start + size, max_distance)
        for start, size in large_buckets
    )
    return chain(_compare_pairwise(values, ends, max_distance), *probed_pairs)


def _compare_pairwise(
    values: np.ndarray, ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    left, offset = np.arange(len(values)), 1
    while len(left := left[left + offset < ends[left]]):
        matches = left[
            np.bitwise_count(values[left] ^ values[left + offset]) <= max_distance
        ]
        yield matches, matches + offset
        offset += 1


def _probe_neighbours(
    values: np.ndarray, start: int, end: int, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    indices = start + np.argsort(values[start:end])
    members = values[indices]
    varying_bits = int(np.bitwise_or.reduce(members ^ members[0]))
    for mask in bit_masks(
        [bit for bit in range(64) if varying_bits >> bit & 1], max_distance
    )[1:]:
        candidates = np.searchsorted(members, members ^ mask) % len(members)
        is_match = members[candidates] == members ^ mask
        yield indices[is_match], indices[candidates[is_match]]
