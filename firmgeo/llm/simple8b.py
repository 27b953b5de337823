"""Word-aligned coding of integers below 2**60 in 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is.  Values are coded in blocks of ``BLOCK``; the index of each block's first
word is kept, so blocks can be read on their own and all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# Values per word, by selector; each has 60 // count bits.  The last is the escape: one value of any width.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words, and the index of the first word of each block."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(COUNTS[0])), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(values)] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    if len(values) and int(padded.max()) >> 60:
        raise ValueError("values must be below 2**60")
    # For each position, the selector that takes the most values from there on.
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    widest, reach = bits.copy(), 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        while reach < COUNTS[selector]:
            widest[:, : -reach or None] = np.maximum(widest[:, : -reach or None], bits[:, reach:])
            reach += 1
        fits = widest[:, :BLOCK] <= WIDTHS[selector]
        if not fits.any():  # then no longer run of narrower values fits either
            break
        choice[fits] = selector
    # All blocks advance together, one word at a time.
    at, rows, chosen, starts = np.zeros(blocks, np.int64), np.arange(blocks), [], []
    while len(rows):
        selector = choice[rows, at]
        chosen.append((rows, selector))
        starts.append(at)
        at = at + COUNTS[selector]
        rows, at = rows[at < BLOCK], at[at < BLOCK]
    if not chosen:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row, selector, start = (np.concatenate(x) for x in ([r for r, _ in chosen], [s for _, s in chosen], starts))
    order = np.argsort(row, kind="stable")
    row, selector, start = row[order], selector[order], start[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[own] |= padded[row[own], start[own] + k] << np.uint64(k * WIDTHS[s])
    return words, np.searchsorted(row, np.arange(blocks))


def decode(words: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(words))))
    at = before - before[firsts][block]
    out = np.zeros((len(firsts), BLOCK + int(COUNTS[0])), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[block[own], at[own] + k] = words[own] >> np.uint64(k * WIDTHS[s]) & mask
    return out[:, :BLOCK].reshape(-1)[:n]
