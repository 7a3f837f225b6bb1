"""Learned 64-bit binary codes for vectors, and multi-index hashing to search them per shard."""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import concat_ranges

CODE_BITS = 64

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Encoder:
    """Encodes vectors so that a large inner product corresponds to a small Hamming distance.

    Each indexed vector is augmented with an extra component that brings its norm to ``max_norm``,
    reducing maximum inner product search to angular search (Neyshabur and Srebro, 2015). A code
    holds the sign bits of the augmented vector's projections.
    """

    max_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int = 0) -> "Encoder":
        """Learn a rotation of the sample's principal components that minimises quantisation error.

        Uses iterative quantisation (ITQ; Gong and Lazebnik, 2011).
        """
        augmented = _augment_vectors(sample / max_norm)
        centre = augmented.mean(axis=0)
        centred = augmented - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ axes
        cross_covariance = np.random.default_rng(seed).normal(
            size=(axes.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = projected.T @ np.sign(projected @ rotation)
        return cls(max_norm, centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._signs(_augment_vectors(vectors / self.max_norm))

    def encode_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalise and encode query vectors. A query's norm does not affect the ranking."""
        return self._signs(
            _augment_vectors(queries / np.linalg.norm(queries, axis=1, keepdims=True))
        )

    def _signs(self, augmented: np.ndarray) -> np.ndarray:
        sign_bits = (augmented - self.centre) @ self.projection > 0
        return np.packbits(sign_bits, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Finds every code within a Hamming radius (Norouzi, Punjani and Fleet, 2012).

    Codes are split into ``m`` substrings, each with its own hash table. If two codes differ in at
    most ``m * r + a`` bits, then one of the first ``a + 1`` substrings differs in at most ``r``, or
    one of the others in fewer. Probing each table to that radius gives no false negatives.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # Substrings of about log2(n) bits keep both empty and oversized buckets rare.
        width = min(max(len(codes).bit_length() - 1, 4), 16)
        bounds = (
            np.linspace(0, CODE_BITS, -(-CODE_BITS // width) + 1).astype(int).tolist()
        )
        self._tables = [
            _SubstringTable(codes, low, high - low)
            for low, high in zip(bounds, bounds[1:])
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted positions of codes within Hamming distance ``radius`` of ``code``."""
        probe_radius, remainder = divmod(radius, len(self._tables))
        is_candidate = np.zeros(len(self._codes), bool)
        for i, table in enumerate(self._tables):
            is_candidate[table.probe(code, probe_radius - (i > remainder))] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates.compress(
            np.bitwise_count(self._codes[candidates] ^ code) <= radius
        )


class _SubstringTable:
    """Hash table of code positions, bucketed by the value of one substring."""

    def __init__(self, codes: np.ndarray, low_bit: int, width: int):
        self._low, self._mask = low_bit, (1 << width) - 1
        values = (codes >> low_bit & self._mask).astype(np.int64)
        self._positions = np.argsort(values, kind="stable")
        self._sizes = np.bincount(values, minlength=1 << width)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._flips = np.argsort(np.bitwise_count(np.arange(1 << width)), kind="stable")
        self._flipped_bits = np.bitwise_count(self._flips).astype(np.int64)

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        flip_masks = self._flips[
            : np.searchsorted(self._flipped_bits, radius, side="right")
        ]
        buckets = flip_masks ^ (int(code) >> self._low & self._mask)
        return self._positions[
            concat_ranges(self._starts[buckets], self._sizes[buckets])
        ]


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    residual = np.maximum(1 - np.square(vectors).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(residual)])
