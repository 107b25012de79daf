"""Word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from rapport.llm.text import mix, span_hashes

SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Weights that make the order of words count.
_PLACES = np.random.default_rng(7).integers(1, 2**63, SHINGLE_WORDS + 1).astype(np.uint64) | np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 63-bit hash of every run of five words, A to Z in lower case, repeats included.

    A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    rows = len(offsets) - 1
    data = _LOWER[data]
    word = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.append(False, word[:-1])))
    ends = np.flatnonzero(word & (edge[1:] | ~np.append(word[1:], False))) + 1
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.append(span_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS, np.uint64))
    row = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(row, minlength=rows)
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    left = counts[row] - (np.arange(len(row)) - np.repeat(first, counts[counts > 0]))  # words from here to the end
    short = counts[row] < SHINGLE_WORDS
    chosen = np.flatnonzero((left >= SHINGLE_WORDS) | (short & (left == counts[row])))
    length = np.minimum(left[chosen], SHINGLE_WORDS)
    total = length.astype(np.uint64) * _PLACES[SHINGLE_WORDS]
    for place in range(SHINGLE_WORDS):
        total += np.where(place < length, words[chosen + place] * _PLACES[place], np.uint64(0))
    return row[chosen], mix(total) >> np.uint64(1)


def distinct_by_row(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of all rows, sorted within each row, and where each row starts."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
    row, hashes = row[new], hashes[new]
    return hashes, np.searchsorted(row, np.arange(rows + 1))
