"""Integer encoding of n-grams and their serialisation into shuffle payloads.

Each token is encoded as the 64-bit hash of its bytes, so tasks do not need a shared vocabulary. N-grams are stored as
the columns of an array with one row per token position. When the individual tokens are not needed, an n-gram is
identified by its *key*, a single 64-bit hash of its context and word.

A corpus has several n-grams per word, so one row per n-gram would be many times larger than the source text. Instead,
each task packs all its data for a shard into a single row that is sorted, delta-encoded and compressed.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Tokens never mix letters and symbols, so input text cannot produce these sentinels.
START, END = (
    np.uint64(xxhash.xxh3_64_intdigest(marker)) for marker in (b"<s>", b"</s>")
)

_BLOCK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_BLANK, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    _BLANK if byte <= 32 else _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL
    for byte in range(256)
)


@dataclass(frozen=True)
class NgramCoder:
    """Extracts n-grams from texts and partitions their hashes into shards."""

    order: int
    n_shards: int

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-gram ending at each token and end-of-text marker, and the index of its text."""
        data, starts, ends, token_counts = tokenise(texts)
        ngrams = np.empty((self.order, len(starts) + len(texts)), np.uint64)
        ngrams[-1] = np.insert(
            _hash_tokens(data, starts, ends), np.cumsum(token_counts), END
        )
        text_starts = np.cumsum(token_counts + 1) - token_counts - 1
        for position in range(self.order - 2, -1, -1):
            ngrams[position, 1:] = ngrams[position + 1, :-1]
            ngrams[position, text_starts] = START
        return ngrams, np.repeat(
            np.arange(len(texts), dtype=np.int32), token_counts + 1
        )

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key. Range partitioning keeps the deltas between keys small."""
        return ((keys >> 32) * self.n_shards >> 32).astype(
            np.min_scalar_type(self.n_shards)
        )

    def homes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram. N-grams with the same last two tokens are co-located."""
        return self.shards(hash_ngrams(ngrams[-2:]))


def hash_ngrams(ngrams: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram to its key. Hashing runs right to left, so a suffix's key can replace its tokens."""
    keys = ngrams[-1]
    for tokens in reversed(ngrams[:-1]):
        mixed = (keys ^ keys >> 32) * _HASH_MULTIPLIER
        keys = (mixed ^ mixed >> 29) + tokens
    return keys


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct shard ids in ascending order, each with its sorted indices in ``shards``."""
    sort_order = np.argsort(shards, kind="stable")
    starts = run_starts(shards[sort_order])
    return zip(
        shards[sort_order[starts]].tolist(),
        np.split(sort_order, starts)[1:],
        strict=True,
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column_name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into a few megabytes of a binary column each, to bound derived array sizes."""
    for batch in batches:
        starts = run_starts(
            np.cumsum(pc.binary_length(batch[column_name]).to_numpy(), dtype=np.int64)
            // _BLOCK_BYTES
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def tokenise(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 texts, the start and end offsets of each token, and the token count per text.

    A token is a case-sensitive word or a run of ASCII symbols. The buffer is padded with eight trailing spaces.
    """
    data = b" ".join([b"", *texts.to_pylist(), b" " * 7])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    run_offsets = run_starts(byte_classes)
    token_runs = np.flatnonzero(byte_classes.take(run_offsets) != _BLANK)
    starts = run_offsets.take(token_runs)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    return (
        data,
        starts,
        run_offsets[1:].take(token_runs),
        np.diff(np.searchsorted(starts, text_ends), prepend=0),
    )


def _hash_tokens(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each token. Nearly all tokens fit in one or two 64-bit integers and take a vectorised fast path."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        for shift in (32, 29):
            values *= _HASH_MULTIPLIER
            values ^= values >> shift
        return values

    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sizes = ends - starts
    hashes = mix_bits(windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    over_8_bytes = np.flatnonzero(sizes > 8)
    second_chunks = windows[starts[over_8_bytes] + 8] & _LOW_BYTE_MASKS.take(
        sizes[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = mix_bits(hashes[over_8_bytes] + second_chunks)
    over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
    spans = map(slice, starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[span]) for span in spans), np.uint64
    )
    return hashes


def token_count(text: Column) -> Column:
    """Count the tokens in each value of a UTF-8 text column."""

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = (
            tokenise(batch["text"])[-1]
            for batch in rebatch_by_size([pa.record_batch({"text": texts})])
        )
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count(text)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    sort_order = np.argsort(keys)
    starts = run_starts(keys[sort_order])
    return keys[sort_order[starts]], np.add.reduceat(
        values[sort_order], starts, dtype=values.dtype
    )


def sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in suffix order (last token first) and the sum of the values for each n-gram."""
    vocabulary, token_ids = _dictionary_encode(ngrams)
    ranks = np.zeros(len(values), np.int64)
    for ids_at_position in reversed(token_ids):
        if (int(ranks.max(initial=0)) + 1) * len(vocabulary) >= 2**63:
            ranks = np.unique(ranks, return_inverse=True)[1]
        ranks = ranks * len(vocabulary) + ids_at_position
    sort_order = np.argsort(ranks)
    starts = run_starts(ranks[sort_order])
    return ngrams.take(sort_order[starts], axis=1), np.add.reduceat(
        values[sort_order], starts
    )


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of ``ngrams`` and the n-grams encoded as indices into it."""
    encoded = pc.dictionary_encode(pa.array(ngrams.ravel()))
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return vocabulary, inverse.astype(np.int32)[encoded.indices.to_numpy()].reshape(
        ngrams.shape
    )


def pack_array(values: np.ndarray) -> bytes:
    """Split a numeric array into byte planes, drop the unused high-order planes and compress the rest."""
    bit_width = int(
        np.bitwise_or.reduce(values.view(f"u{values.itemsize}"))
    ).bit_length()
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(-1, values.itemsize).T[: -(-bit_width // 8) or 1]
    )
    return bytes([len(planes)]) + zstandard.compress(planes.ravel(), 1)


def unpack_array(data: pa.Scalar, dtype: type) -> np.ndarray:
    """Decode an array serialised by ``pack_array``."""
    buffer = data.as_buffer()
    planes = np.frombuffer(zstandard.decompress(buffer[1:]), np.uint8).reshape(
        buffer[0], -1
    )
    values = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for i, plane in enumerate(planes):
        values[:, i] = plane
    return values.view(dtype).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys that are sorted in ascending order."""
    return pack_array(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: pa.Scalar) -> np.ndarray:
    """Decode keys serialised by ``pack_keys``."""
    return np.cumsum(unpack_array(data, np.uint64))


def pack_ngrams(ngrams: np.ndarray, ordered: bool = True) -> tuple[bytes, bytes]:
    """Serialise n-grams as a vocabulary and indices into it, which are smaller than token hashes."""
    vocabulary, token_ids = _dictionary_encode(ngrams)
    if ordered:
        token_ids[-1] = np.diff(token_ids[-1], prepend=0)
    return pack_keys(vocabulary), pack_array(token_ids.ravel())


def unpack_ngrams(
    packed_vocabulary: pa.Scalar,
    packed_ids: pa.Scalar,
    length: int,
    ordered: bool = True,
) -> np.ndarray:
    """Decode n-grams of ``length`` tokens serialised by ``pack_ngrams``."""
    ids = unpack_array(packed_ids, np.int32).reshape(length, -1)
    return unpacked_keys(packed_vocabulary).take(
        np.vstack([ids[:-1], np.cumsum(ids[-1])]) if ordered else ids
    )
