"""Fuzzy hash keys for 64-bit fingerprints from the binary Golay code.

The code is perfect: every 23-bit word lies within three bits of exactly one of 4,096 codewords. Decoding a word and
its 23 one-bit neighbours gives either one or six codeword indices. Words that differ in at most two bits have a
neighbour in common, so they share an index (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments. Every distribution of differing bits across the segments is covered by a
*layout*, which keeps error-free segments unchanged, replaces those with one or two errors by a codeword index, and
omits any with more. Hamming distance two needs three layouts and at most 33 keys of about 45 bits, so unrelated
fingerprints rarely collide even among tens of billions.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, product

import numpy as np

MAX_DISTANCE = 8

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_EXACT, _DECODED, _LEFT_OUT = range(3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bit_masks(bits: Sequence[int], max_set_bits: int) -> np.ndarray:
    """Return every mask that sets at most ``max_set_bits`` of the given bits, starting with zero."""
    subsets = (
        subset
        for size in range(max_set_bits + 1)
        for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build the XOR masks from a word's top twelve bits to its six indices. By linearity, one row per syndrome suffices."""
    errors = bit_masks(range(_WORD_BITS), 3)
    errors = errors[np.argsort(_syndromes(errors))]
    neighbours = errors[:, None] ^ bit_masks(range(_WORD_BITS), 1)
    indices = (neighbours ^ errors[_syndromes(neighbours)]) >> _CHECK_BITS
    distinct = np.array(
        [np.resize(sorted(set(row)), 6) for row in indices.tolist()], np.uint64
    )
    return (distinct ^ errors[:, None] >> _CHECK_BITS).astype(np.uint16)


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first. If a word has only one index, it is repeated."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_syndromes(words)]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (keys, fingerprints) arrays such that fingerprints within Hamming distance ``max_distance`` share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    segment_encodings = [
        {
            _EXACT: segment[:, None],
            _DECODED: nearby_indices(segment),
            _LEFT_OUT: np.zeros_like(segment)[:, None],
        }
        for segment in segments
    ]
    for layout_id, layout in enumerate(_segment_layouts(max_distance)):
        key_parts = [
            encodings[mode]
            for encodings, mode in zip(segment_encodings, layout, strict=True)
        ]
        for indices in product(*(range(part.shape[1]) for part in key_parts)):
            # Both fingerprints generate neighbouring keys, so each only needs to cover half of the bit errors.
            if np.count_nonzero(indices) > (max_distance + 1) // 2:
                continue
            keys = np.full_like(fingerprints, layout_id)
            is_distinct = np.ones(len(fingerprints), bool)
            for part, index in zip(key_parts, indices, strict=True):
                keys = keys * _HASH_MULTIPLIER + part[:, index]
                if index:
                    is_distinct &= part[:, index] != part[:, 0]
            yield keys[is_distinct], fingerprints[is_distinct]


def _segment_layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return the segment modes for every distribution of bit errors, excluding layouts subsumed by a looser one."""
    distributions = (
        errors
        for errors in product(range(max_distance + 1), repeat=3)
        if sum(errors) == max_distance
    )
    layouts = {
        tuple(_EXACT if n == 0 else _DECODED if n <= 2 else _LEFT_OUT for n in errors)
        for errors in distributions
    }
    redundant = {
        layout
        for layout in layouts
        for other in layouts - {layout}
        if np.less_equal(layout, other).all()
    }
    return sorted(layouts - redundant)
