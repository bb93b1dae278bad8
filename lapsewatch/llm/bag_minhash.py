"""BagMinHash: signatures of weighted sets whose agreement is their Jaccard similarity.

A text is the multiset of its five-word shingles. The weight of a shingle is
cut into the ranges 0-1, 1-2, 2-4, 4-8 and so on. Each range of each shingle has
its own random process of points in time, faster for longer ranges, and every
point falls on a weight within the range and on one register of the
signature. A register keeps the earliest point whose weight the text reaches.
Two texts that share a weight share its points, so they agree on a register
with a probability of exactly min-weights over max-weights. Points later than
all registers cannot matter, so a frequent shingle costs a few ranges and a
long text little more than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
_DOC_BITS = 12


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def slices(texts: list[str | None], most_chars: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts small enough to be worked on at once; a longer text is a range by itself."""
    start = chars = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and (chars + size > most_chars or i - start >= 1 << _DOC_BITS):
            yield start, i
            start, chars = i, 0
        chars += size
    if texts:
        yield start, len(texts)


def shingle_bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) keys in order, and their multiplicities.

    A key holds the text's number above 52 bits of the shingle's hash. Words
    are whatever stands between white space. A text of fewer than five words
    is one shingle; empty and null texts are one and the same.
    """
    words: list[str] = []
    lengths = []
    for text in texts:
        own = text.split() if text else []
        own += [""] * (SHINGLE_WORDS - len(own))
        words += own
        lengths.append(len(own))
    hashes = pd.util.hash_array(np.array(words, dtype=object))
    n = len(hashes) - SHINGLE_WORDS + 1
    shingle = hashes[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        shingle = _mix(shingle * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    keys = (text_of[:n] << np.uint64(64 - _DOC_BITS)) | (shingle >> np.uint64(_DOC_BITS))
    keys = keys[text_of[:n] == text_of[SHINGLE_WORDS - 1 :]]  # not across two texts
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(np.append(first, len(keys)))


def text_number(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _DOC_BITS)).astype(np.int64)


def signatures(n: int, keys: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """An ``n`` x ``registers`` array of earliest points for bags numbered 0 to n - 1, none of them empty."""
    # One item per shingle and range of weights that its multiplicity reaches.
    ranges = np.ceil(np.log2(weights)).astype(np.int64) + 1
    level = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    length = np.maximum(low, 1.0)
    reach = (np.repeat(weights, ranges) - low) / length  # share of the range below the weight
    text = np.repeat(text_number(keys), ranges)
    state = _mix((np.repeat(keys, ranges) << np.uint64(_DOC_BITS)) + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    time = np.zeros(len(state))
    earliest = np.full((n, registers), np.inf)
    flat, latest = earliest.reshape(-1), np.full(n, np.inf)
    while len(state):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / length
        early = time < latest[text]
        state, time, text, length, reach = state[early], time[early], text[early], length[early], reach[early]
        place = _mix(state ^ np.uint64(0xA0761D6478BD642F))
        register = (place % np.uint64(registers)).astype(np.int64)
        counts = (reach >= 1) | (_uniform(_mix(place)) < reach)
        np.minimum.at(flat, (text * registers + register)[counts], time[counts])
        latest = earliest.max(axis=1)
    return earliest


def band_keys(earliest: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each ``rows`` registers in turn; different bands never share one by design."""
    bits = earliest.view(np.uint64).reshape(len(earliest), -1, rows)
    key = np.broadcast_to(np.arange(1, bits.shape[1] + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(rows):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return key.view(np.int64)


def overlaps(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    (a, n), (b, m) = shingle_bags(left), shingle_bags(right)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    size = len(left)
    shared = np.bincount(text_number(a[i]), weights=np.minimum(n[i], m[j]), minlength=size)
    total = np.bincount(text_number(a), weights=n, minlength=size) + np.bincount(text_number(b), weights=m, minlength=size)
    return shared / (total - shared)


def all_overlaps(left: list[str | None], right: list[str | None], columns: int = 1 << 14) -> np.ndarray:
    """Exact weighted Jaccard similarity of each text on the left with each on the right, 4,096 texts at most.

    The n-th copy of a shingle counts as an item of its own, so shared items
    are a product of two matrices of zeros and ones, taken in slices.
    """
    keys, weights = shingle_bags([*left, *right])
    text = np.repeat(text_number(keys), weights)
    copy = np.arange(len(text)) - np.repeat(np.cumsum(weights) - weights, weights)
    _, item, times = np.unique(_mix(np.repeat(keys << np.uint64(_DOC_BITS), weights) + copy.astype(np.uint64)), return_inverse=True, return_counts=True)
    total = np.bincount(text, minlength=len(left) + len(right))
    common = times > 1
    column, text = (np.cumsum(common) - 1)[item[common[item]]], text[common[item]]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    shared = np.zeros((len(left), len(right)))
    n = int(common.sum())
    for start in range(0, n, columns):
        a, b = np.searchsorted(column, [start, start + columns])
        has = np.zeros((len(total), min(columns, n - start)), np.float32)
        has[text[a:b], column[a:b] - start] = 1
        shared += has[: len(left)] @ has[len(left) :].T
    return shared / (total[: len(left), None] + total[None, len(left) :] - shared)
