"""Locality-sensitive keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's nearby
codewords (at most six) are those decoded from the word itself or from any single-bit flip of it. If two words differ
in at most one bit, each word's nearest codeword is therefore among the other's nearby codewords.

Each fingerprint is split into three segments. Three differing bits either leave one segment identical and another
within one bit, or fall one per segment. Each case has its own key layout of 33 to 36 bits.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the check and index bits per codeword.
_GENERATOR = 0b110001110101
_CHECK_BITS = 11
_INDEX_BITS = 12
_WORD_BITS = _CHECK_BITS + _INDEX_BITS

# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


class GolayCode:
    """Decodes arrays of 23-bit words to 12-bit codeword indices."""

    def __init__(self) -> None:
        bit_masks = [1 << bit for bit in range(_WORD_BITS)]
        error_patterns = np.array(
            [
                sum(bits)
                for weight in range(4)
                for bits in combinations(bit_masks, weight)
            ]
        )
        self._error = error_patterns[np.argsort(_syndrome(error_patterns))]
        # By linearity, XOR offsets to nearby indices depend only on the syndrome. Short rows are padded by repetition.
        neighbours = self._error[:, None] ^ np.array([0, *bit_masks])
        self._steps = np.array(
            [np.resize(np.unique(row), 6) for row in self.nearest(neighbours)]
        )

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the codeword within Hamming distance 3 of each word."""
        return (words ^ self._error[_syndrome(words)]) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six nearby codeword indices per word, possibly with duplicates."""
        return self.nearest(words)[:, None] ^ self._steps[_syndrome(words)]

    def keys(
        self, fingerprints: np.ndarray, probing: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel fingerprint and key arrays: about 11 index keys each, or about 60 probe keys if `probing`.

        A fingerprint's probe keys include at least one index key of every fingerprint within `MAX_DISTANCE` bits.
        """
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        nearest = [self.nearest(segment)[:, None] for segment in segments]
        nearby = [self.nearby(segment) for segment in segments]
        primary_indices, alternate_indices = (
            (nearby, nearest) if probing else (nearest, nearby)
        )

        layouts = [
            _concat_indices(segments[exact][:, None], primary_indices[fuzzy])
            for exact, fuzzy in permutations(range(3), 2)
        ]
        # Expand one segment on the index side to reduce the number of probes from 216 to 36.
        layouts.append(
            _concat_indices(
                _concat_indices(primary_indices[0], primary_indices[1]),
                alternate_indices[2],
            )
        )
        keys = np.sort(
            np.hstack(
                [layout << 3 | layout_id for layout_id, layout in enumerate(layouts)]
            )
        )
        distinct_mask = np.diff(keys, prepend=-1) != 0
        return np.repeat(fingerprints, distinct_mask.sum(axis=1)), keys[distinct_mask]


def _concat_indices(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Concatenate the bits of each pair in the row-wise Cartesian product of `prefixes` and `indices`."""
    return (prefixes[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(
        -1, prefixes.shape[1] * indices.shape[1]
    )


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (_GENERATOR << shift)
    return words
