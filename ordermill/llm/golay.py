"""Fuzzy keys based on the binary Golay code, such that similar 64-bit fingerprints share a key.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word at distance 3 is also at distance 4 from five others. Two words that differ in at
most 2 bits always share one of these nearby codewords (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into three segments. By the pigeonhole principle, similar fingerprints
differ in few bits in at least one segment, whose nearby codewords then form a shared key.
"""

import itertools

import numpy as np

#: The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Above this Hamming distance, all three segments could differ in more than 2 bits.
MAX_DISTANCE = 8

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101

#: Sentinel tolerance for a segment that is excluded from the key.
_ANY_DISTANCE = 3


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map syndromes to error patterns of up to 4 bits, lowest weight first and padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in itertools.combinations(range(_LENGTH), weight)
    ]
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    pattern_counts = [0] * len(table)
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)), strict=True
    ):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


_ERROR_TABLE = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within 4 bits of each 23-bit word, nearest first.

    Each word has either one or six such codewords. Rows are padded with -1.
    """
    errors = _ERROR_TABLE[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def build_key_plans(max_distance: int, segments_per_key: int) -> list[tuple[int, ...]]:
    """Build the key plans, each specifying the Hamming distance tolerated per segment.

    Every distribution of ``max_distance`` differing bits across the segments is covered by some
    plan. Using more segments per key gives smaller buckets but more keys.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    if not 1 <= segments_per_key <= len(SEGMENTS):
        raise ValueError(f"a key has 1 to {len(SEGMENTS)} segments")
    plans = set()
    for errors in itertools.product(range(max_distance + 1), repeat=len(SEGMENTS)):
        if sum(errors) == max_distance:
            key_segments = sorted(range(len(SEGMENTS)), key=errors.__getitem__)[
                :segments_per_key
            ]
            plans.add(
                tuple(
                    min(e, _ANY_DISTANCE) if s in key_segments else _ANY_DISTANCE
                    for s, e in enumerate(errors)
                )
            )

    def is_covered(plan: tuple[int, ...]) -> bool:
        return any(other != plan and all(np.less_equal(plan, other)) for other in plans)

    return sorted(plan for plan in plans if not is_covered(plan))


def generate_fuzzy_keys(
    fingerprints: np.ndarray, plans: list[tuple[int, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys and, for each key, the index of its source fingerprint."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    parts = [_build_key_parts(segment) for segment in segments]
    all_keys, all_indices = [], []
    for plan_index, plan in enumerate(plans):
        fingerprint_indices = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprint_indices), np.int64)
        for (_, width), by_tolerance, tolerance in zip(
            SEGMENTS, parts, plan, strict=True
        ):
            if tolerance != _ANY_DISTANCE:
                candidates = by_tolerance[tolerance][fingerprint_indices]
                rows, columns = np.nonzero(candidates >= 0)
                keys = (
                    keys[rows] << (_INDEX_BITS if tolerance else width)
                    | candidates[rows, columns]
                )
                fingerprint_indices = fingerprint_indices[rows]
        all_keys.append(keys * len(plans) + plan_index)
        all_indices.append(fingerprint_indices)
    return np.concatenate(all_keys), np.concatenate(all_indices)


def _build_key_parts(values: np.ndarray) -> list[np.ndarray]:
    """Return a segment's key parts for tolerances of 0, 1 and 2 bits; -1 marks unused entries.

    At distance 1, each word's nearest codeword is also near the other word. Both can match on the
    lower of the two indices, so neither needs to emit an index above that of its nearest codeword.
    """
    nearby = find_nearby_codewords(values)
    return [values[:, None], np.where(nearby <= nearby[:, :1], nearby, -1), nearby]
