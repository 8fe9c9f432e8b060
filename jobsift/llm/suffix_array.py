"""Two-stage suffix sorting with numpy.

A suffix is either smaller or larger than the one that starts a byte later. The
first stage sorts only the smaller ones, by comparing their bytes. The second
stage scans the buckets of equal first bytes in ascending order and places each
remaining suffix behind the sorted suffix that follows it.
"""

from __future__ import annotations

import numpy as np


def _words(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers in the bytes' order."""
    rows = np.lib.stride_tricks.sliding_window_view(padded, 8)[at]
    return np.ascontiguousarray(rows).view(">u8").ravel().astype(np.uint64)


def _sorted_directly(padded: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` ordered by the first ``depth`` bytes from each position on."""
    key = _words(padded, at)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])[: len(at)]
    for shift in range(8, depth, 8):
        alone = new & np.concatenate([new[1:], [True]])[: len(at)]
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        group, key = np.cumsum(new)[tied], _words(padded, at[tied] + shift)
        order = np.lexsort((key, group))
        at[tied], key = at[tied][order], key[order]
        new[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, ordered by their first ``depth`` bytes."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    steps = np.diff(text.astype(np.int16), append=-1)
    turn = np.where(steps != 0, np.arange(n), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    larger = steps[turn] < 0

    direct = _sorted_directly(padded, np.flatnonzero(~larger), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(before: np.ndarray) -> None:
        """Put suffixes at the end of what their first byte's bucket holds so far."""
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        byte, first = np.unique(text[before], return_index=True)
        for b, part in zip(byte, np.split(before, first[1:]), strict=True):
            waiting[b].append(part)

    place(np.array([n - 1]))
    out = []
    for byte in range(256):
        layer = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(layer):
            out.append(layer)
            before = layer[layer > 0] - 1
            before = before[larger[before]]
            same = text[before] == byte
            if not same.all():
                place(before[~same])
            layer = before[same]
        layer = direct[cuts[byte] : cuts[byte + 1]]
        if len(layer):
            out.append(layer)
            before = layer[layer > 0] - 1
            before = before[larger[before]]
            if len(before):
                place(before)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common prefix length, up to ``limit``, of each suffix in ``order`` and the one before it."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    length = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    rows = np.lib.stride_tricks.sliding_window_view(padded, 8)
    for shift in range(0, limit, 8):
        if not len(open_):
            break
        same = rows[order[open_] + shift] == rows[order[open_ - 1] + shift]
        length[open_] += np.where(same.all(1), 8, same.argmin(1))
        open_ = open_[same.all(1)]
    room = len(text) - np.maximum(order[1:], order[:-1])
    length[1:] = np.minimum(np.minimum(length[1:], room), limit)
    return length
