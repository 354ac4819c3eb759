"""Binary vector quantisation and Hamming-radius search without a full scan.

Codes come from iterative quantisation (Gong and Lazebnik, 2011), and are searched by multi-index
hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwise.llm import ragged
from tillwise.llm.tasks import BoundedCache

ROTATION_STEPS = 20


@dataclass(frozen=True)
class Quantiser:
    """Encodes normalised vectors as binary codes, with one sign bit per hyperplane in `planes`."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> Quantiser:
        """Fit a rotation of the principal axes that minimises quantisation error on the sample.

        If `bits` exceeds the vector dimension, several rotations are fitted and concatenated.
        """
        unit_vectors = _l2_normalise(sample)
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1]
        rng, planes = np.random.default_rng(0), []
        for bit_offset in range(0, bits, len(axes)):
            top_axes = axes[:, : bits - bit_offset]
            projected = centred @ top_axes
            rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2)).Q
            for _ in range(ROTATION_STEPS):
                u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vt
            planes.append(top_axes @ rotation)
        return cls(centre, np.hstack(planes))

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector as a row of booleans."""
        return (_l2_normalise(vectors) - self.centre) @ self.planes > 0


class MultiIndex:
    """An index that splits binary codes into `substrings` parts, with one hash table per part."""

    def __init__(self, bits: np.ndarray, substrings: int) -> None:
        self._substrings = substrings
        self._width = bits.shape[1] // substrings
        self._words = _pack_bits(bits).T.copy()
        keys = self._keys(bits).ravel()
        self._rows = np.argsort(keys, kind="stable") // substrings
        self._counts = np.bincount(keys, minlength=substrings << self._width)
        self._starts = ragged.lengths_to_offsets(self._counts)
        self._probes = BoundedCache(self._probes_for)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of exactly the codes within Hamming distance `radius` of `code`."""
        probe_counts, flip_masks = self._probes[radius]
        keys = np.repeat(self._keys(code[None])[0], probe_counts) ^ flip_masks
        is_candidate = np.zeros(self._words.shape[1], bool)
        is_candidate[
            self._rows[ragged.concat_ranges(self._starts[keys], self._counts[keys])]
        ] = True
        candidates = np.flatnonzero(is_candidate)
        distances = np.zeros(len(candidates), np.int32)
        for stored_words, query_word in zip(
            self._words, _pack_bits(code[None])[0], strict=True
        ):
            distances += np.bitwise_count(stored_words[candidates] ^ query_word)
        return candidates[distances <= radius]

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        parts = bits.reshape(len(bits), self._substrings, self._width)
        return parts @ (1 << np.arange(self._width)) + (
            np.arange(self._substrings) << self._width
        )

    def _probes_for(self, radius: int) -> tuple[list[int], np.ndarray]:
        """Return the number of probes per table and their concatenated bit-flip masks.

        The per-table radii, each plus one, sum to more than `radius`. By the pigeonhole
        principle, a code within `radius` is within the search radius of at least one table.
        """
        popcounts = np.bitwise_count(np.arange(1 << self._width)).astype(np.int64)
        table_radii = [
            (radius - table) // self._substrings for table in range(self._substrings)
        ]
        flip_masks = [
            np.flatnonzero(popcounts <= table_radius) for table_radius in table_radii
        ]
        return list(map(len, flip_masks)), np.concatenate(flip_masks)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1).view(
        np.uint64
    )
