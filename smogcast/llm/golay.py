"""Fuzzy keys for 64-bit fingerprints from the extended binary Golay code.

The code has 4,096 words of 24 bits, any two of them at least 8 bits apart. A 24-bit segment
lies within 3 bits of one codeword, or exactly 4 bits from six. If two segments differ in one
bit, one of them has odd weight and so a single nearest codeword, and that codeword is also
among the nearest ones of the other. Equal segments trivially share theirs.

A fingerprint is cut into segments of 24, 24 and 16 bits. If two fingerprints differ in at most
3 bits, then after removing the segment with most differences each of the other two has at most
one. So the fingerprints share a key made of one nearest codeword from each of two segments.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the binary Golay polynomial
SEGMENTS = ((40, 24), (16, 24), (0, 16))  # shift and width
MAX_DISTANCE = 3  # the keys find every pair up to this many differing bits


def _parities() -> np.ndarray:
    """The 12 check bits of each 12-bit message."""
    out = np.zeros(4096, dtype=np.int32)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        out[message] = rest << 1 | (message.bit_count() + rest.bit_count()) & 1
    return out


def _nearest_patterns(parities: np.ndarray) -> np.ndarray:
    """For each syndrome, the message bits of its lightest error patterns; -1 fills the six places."""
    table = np.full((4096, 6), -1, dtype=np.int32)
    filled = np.zeros(4096, dtype=np.int32)
    lightest = np.full(4096, 99)
    for weight in range(5):
        for places in combinations(range(24), weight):
            error = sum(1 << p for p in places)
            syndrome = error & 0xFFF ^ parities[error >> 12]
            if weight <= lightest[syndrome]:
                lightest[syndrome] = weight
                table[syndrome, filled[syndrome]] = error >> 12
                filled[syndrome] += 1
    return table


PARITIES = _parities()
PATTERNS = _nearest_patterns(PARITIES)


def nearest_codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each 24-bit segment, six columns, -1 where fewer."""
    message = segments >> 12
    patterns = PATTERNS[segments & 0xFFF ^ PARITIES[message]]
    return np.where(patterns < 0, -1, patterns ^ message[:, None])


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (uint64): the row numbers and the keys, one entry per key."""
    codes = [nearest_codewords((fingerprints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64))
             for shift, width in SEGMENTS]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        first, second = codes[i][:, :, None], codes[j][:, None, :]
        row, a, b = np.nonzero((first >= 0) & (second >= 0))
        rows.append(row)
        keys.append(pair << 24 | codes[i][row, a].astype(np.int64) << 12 | codes[j][row, b])
    return np.concatenate(rows), np.concatenate(keys)
