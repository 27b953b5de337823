"""Fast encoding of many texts with a ``tokenizers`` vocabulary file.

Byte-pair vocabularies split a text into words before merging, so a word has
the same ids wherever it stands.  Each batch is cut at places where such a
split is certain, each distinct piece is encoded once by the library, and the
ids are put together per text.  Texts with rare kinds of white space go to the
library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np

from firmgeo.llm.byte_words import blocks, joined, piece_hashes

# White space beyond tab to carriage return and space; splitting rules around it differ between libraries.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# A place inside a long text where it can be cut: a letter, then one space, then a letter.
_SAFE_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
_SEGMENT_CHARS = 1_000_000
_KEPT_PIECES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,!?;:"]] = True


def segments(text: str, size: int = _SEGMENT_CHARS) -> list[str]:
    """The text in parts of about ``size`` characters, cut only between plain words."""
    parts, at = [], 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if not cut:
            break
        parts.append(text[at:cut.start()])
        at = cut.start()
    parts.append(text[at:])
    return parts


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    first = offsets[:-1][np.diff(offsets) > 0]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    after[first[1:] - 1] = True
    start = space & ~after  # the last white space before a word; a space joins the word
    start[1:] |= space[1:] & ~space[:-1]
    start[1:] |= ~space[1:] & space[:-1] & (data[:-1] != 32)
    start[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    start[first] = True
    return np.flatnonzero(start)


class WordEncoder:
    """Encodes texts with one vocabulary file; keeps the ids of pieces it has seen."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True  # their spelling in a text is ordinary text
        self._forget()

    def _forget(self) -> None:
        # Piece hash to its row; a row's ids are _ids[_first[row] : _first[row] + _count[row]].
        self._row: dict[int, int] = {}
        self._ids, self._n_ids = np.zeros(1 << 16, np.uint32), 0
        self._first = np.zeros(_KEPT_PIECES * 2, np.int32)
        self._count = np.zeros(_KEPT_PIECES * 2, np.int32)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found = self._whole(pieces)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        while self._n_ids + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        rows = slice(len(self._row), len(self._row) + len(found))
        if rows.stop > len(self._count):
            self._first, self._count = (np.concatenate([x, np.zeros(rows.stop, np.int32)]) for x in (self._first, self._count))
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._count[rows] = counts
        self._first[rows] = self._n_ids + np.cumsum(counts) - counts
        self._n_ids += len(ids)
        self._row.update(zip(hashes, range(rows.start, rows.stop), strict=True))

    def _block(self, texts: list[bytes]) -> list[np.ndarray]:
        data, offsets = joined(texts)
        if not len(data):
            return [np.zeros(0, np.uint32) for _ in texts]
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        distinct, example, which = np.unique(piece_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._row) > _KEPT_PIECES:
            self._forget()
        hashes = distinct.tolist()
        rows = np.fromiter(map(self._row.get, hashes, repeat(-1)), np.int64, len(hashes))
        if len(new := np.flatnonzero(rows < 0)):
            held = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            rows[new] = np.arange(len(self._row), len(self._row) + len(new))
            self._learn(distinct[new].tolist(), [held[a:b].decode() for a, b in spans])
        rows = rows[which]
        lengths = self._count[rows]
        ends_at = np.cumsum(lengths, dtype=np.int64)
        into = np.repeat(self._first[rows] - (ends_at - lengths), lengths)
        into += np.arange(len(into))
        bounds = np.append(0, ends_at)[np.searchsorted(starts, offsets)]
        return np.split(self._ids[into], bounds[1:-1])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; a missing text counts as empty."""
        parts, owner, rare = [], [], {}
        for i, text in enumerate(texts):
            if text and _RARE_SPACE.search(text):
                rare[i] = np.array(self._whole([text])[0], np.uint32)
            else:
                own = segments(text or "")
                parts += [p.encode() for p in own]
                owner += [i] * len(own)
        ready: dict[int, list[np.ndarray]] = {}
        at = 0

        def finish(upto: int) -> Iterator[np.ndarray]:
            nonlocal at
            while at < upto:
                own = ready.pop(at, None)
                yield rare.pop(at) if own is None else own[0] if len(own) == 1 else np.concatenate(own)
                at += 1

        for first, block in blocks(parts):
            for k, ids in enumerate(self._block(block)):
                ready.setdefault(owner[first + k], []).append(ids)
            yield from finish(owner[first + len(block) - 1])
        yield from finish(len(texts))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per process and file, so that what it has seen serves later tasks too."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of vocabulary files or set TOKENIZER_DIR")
    return os.path.join(folder, name)
