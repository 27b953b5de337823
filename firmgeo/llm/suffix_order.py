"""Sorted suffixes of byte strings, by sorting some and deriving the rest.

A suffix that is smaller than the one after it is sorted directly.  Every
other one is greater than its successor, so going through the order from the
smallest suffix up, each suffix shows where its predecessor belongs: next in
the bucket of the predecessor's first byte.
"""

from __future__ import annotations

import numpy as np


def _windows(data: np.ndarray, at: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` bytes from each place, filled with zeros after the end of its string."""
    padded = np.append(data, np.zeros(depth, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[at]
    short = np.flatnonzero(ends - at < depth)
    rows[short] = np.where(np.arange(depth) < (ends - at)[short, None], rows[short], 0)
    return rows


def suffix_order(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places in the order of the suffixes that start there.

    ``data`` holds strings one after the other; ``ends`` gives for every place
    the end of its string.  Suffixes that agree in ``depth`` bytes may stand in
    any order among themselves.
    """
    n = len(data)
    last = ends == np.arange(n) + 1
    change = np.append(data[1:], 0).astype(np.int16) - data
    # A run of one byte is decided where it ends; a string's end counts as a fall.
    change[last] = -1
    decided = np.where(change != 0, np.arange(n), n)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    rising = change[decided] > 0
    # What is derived needs its successors, up to one that is sorted directly.
    direct = rising | last
    stop = np.minimum.accumulate(np.where(direct, np.arange(n), n)[::-1])[::-1]
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, wanted, 1)
    np.add.at(cover, stop[wanted] + 1, -1)
    used = np.cumsum(cover[:-1]) > 0
    sorted_ones = np.flatnonzero(used & rising)
    keys = np.ascontiguousarray(_windows(data, sorted_ones, ends[sorted_ones], depth)).view(f"S{depth}").reshape(-1)
    sorted_ones = sorted_ones[np.argsort(keys, kind="stable")]
    bounds = np.searchsorted(data[sorted_ones], np.arange(257))
    single = np.flatnonzero(used & last)
    single = single[np.argsort(data[single], kind="stable")]
    single_bounds = np.searchsorted(data[single], np.arange(257))
    derived = used & ~direct
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def predecessors(places: np.ndarray) -> np.ndarray:
        before = places[places > 0] - 1
        return before[derived[before]]

    for byte in range(256):
        turn = np.concatenate([single[single_bounds[byte] : single_bounds[byte + 1]], *waiting[byte]])
        found = []
        while len(turn):
            order.append(turn)
            before = predecessors(turn)
            same = data[before] == byte
            found.append(before[~same])
            turn = before[same]
        own = sorted_ones[bounds[byte] : bounds[byte + 1]]
        order.append(own)
        found = np.concatenate([*found, predecessors(own)])
        found = found[np.argsort(data[found], kind="stable")]
        first = data[found]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(found, cuts) if len(found) else []:
            waiting[data[part[0]]].append(part)
    asked = np.zeros(n, bool)
    asked[wanted] = True
    order = np.concatenate(order)
    return order[asked[order]]


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, at most ``depth``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 50_000):
        own = order[at - 1 : at + 50_000]
        rows = _windows(data, own, ends[own], depth)
        differs = rows[1:] != rows[:-1]
        shared[at : at + 50_000] = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    return np.minimum(shared, np.minimum(ends[order] - order, np.append(0, (ends[order] - order)[:-1])))
