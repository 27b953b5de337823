"""Byte-pair encoding by backtracking over longest matches, and decoding by table.

Merging pairs in their listed order is the definition of a byte-pair code, but
it revisits a word once per merge.  Here an Aho-Corasick automaton finds all
tokens inside the words in one pass.  A word is then covered from left to
right, longest token first, and a token is accepted only if it can stand after
the one before it.  That holds if merging the two tokens' text leaves exactly
these two, and a code in which all neighbours pass is the code that merging
gives.  Where no token fits, the last choice is taken back and a shorter one is
tried; no position is tried twice once it led nowhere.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import table_path
from firmgeo.llm.tokenizing import WordEncoder, vocabulary_path

# Marks the end of a word; byte-level vocabularies spell white space differently, so it is free.
_END = "\n"
_KEPT_PAIRS = 500_000
_KEPT_WORDS = 200_000
_ROWS_AT_ONCE = 1000


class MergeCode:
    """The tokens and merges of one vocabulary, applied to words in the vocabulary's own alphabet."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end_of_word: str | None) -> None:
        self._suffix = end_of_word or ""
        self._rank = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._rank[self._marked(left), self._marked(right)] = rank
        self._tokens = ahocorasick.Automaton()
        self._text = {}
        for token, number in vocabulary.items():
            if text := self._marked(token):
                self._text[number] = text
                self._tokens.add_word(text, (len(text), number))
        self._tokens.make_automaton()
        # The longest token that a token begins with, other than itself.
        self._shorter = {}
        for number, text in self._text.items():
            prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
            self._shorter[number] = next((self._tokens.get(x) for x in prefixes if self._tokens.exists(x)), None)
        self._edges: dict[int, tuple[bool, list, list]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}

    def _marked(self, token: str) -> str:
        return token.removesuffix(self._suffix) + _END if self._suffix and token.endswith(self._suffix) else token

    def _token_edges(self, token: int) -> tuple[bool, list, list]:
        """Whether merging gives the token itself, and what stood at its left and right edge up to which merge."""
        if token not in self._edges:
            text = self._text[token]
            parts = [*text[:-2], text[-2:]] if text.endswith(_END) else [*text]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self._rank.get(pair, math.inf), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == math.inf:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._edges[token] = len(parts) == 1, [*left, (parts[0], math.inf)], [*right, (parts[-1], math.inf)]
        return self._edges[token]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether the two tokens stay apart when their joined text is merged; the answers form a table."""
        if before is None:
            return self._token_edges(token)[0]
        if (known := self._compatible.get((before, token))) is None:
            whole, starts, _ = self._token_edges(token)
            # A merge across the border wins if it comes before those that use up the parts next to it;
            # among equal ones the leftmost is done first.
            known = whole and not any(
                (rank := self._rank.get((x, y), math.inf)) < until_x and rank <= until_y
                for x, until_x in self._token_edges(before)[2] for y, until_y in starts
            )
            if len(self._compatible) >= _KEPT_PAIRS:
                self._compatible.clear()
            self._compatible[before, token] = known
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        mark = _END if self._suffix else ""
        codes = []
        for word in words:
            longest: list[tuple[int, int] | None] = [None] * (len(word) + len(mark))
            for last, match in self._tokens.iter(word + mark):  # matches with the same start come shortest first
                longest[last + 1 - match[0]] = match
            codes.append(self._cover(longest))
        return codes

    def _cover(self, longest: list[tuple[int, int] | None]) -> list[int]:
        """Tokens for a whole word, from the longest match at each of its places."""
        code, starts, closed = [], [], set()
        at, end, match = 0, len(longest), longest[0]
        while at < end:
            while match and (at + match[0] in closed or not self._fits(code[-1] if code else None, match[1])):
                match = self._shorter[match[1]]
            if match:
                code.append(match[1])
                starts.append(at)
                at += match[0]
                match = longest[at] if at < end else None
            elif code:
                closed.add(at)
                at, match = starts.pop(), self._shorter[code.pop()]
            else:
                raise ValueError("the vocabulary lacks a character of the text")
        return code


class MergeEncoder(WordEncoder):
    """Encodes texts as the vocabulary file says: its normalising and splitting, then ``MergeCode`` for the words."""

    def __init__(self, path: str, special_tokens: bool = True) -> None:
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self._code = MergeCode(model["vocab"], model["merges"], model.get("end_of_word_suffix"))
        self._special = {x["content"]: x["id"] for x in content["added_tokens"]} if special_tokens else {}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = re.compile("|".join(map(re.escape, longest_first))) if self._special else None
        self._words: dict[str, tuple[int, ...]] = {}

    def _whole(self, texts: list[str]) -> list[list[int]]:
        normal, split = self._library.normalizer, self._library.pre_tokenizer.pre_tokenize_str
        words = [[w for w, _ in split(normal.normalize_str(t) if normal else t)] for t in texts]
        if len(self._words) > _KEPT_WORDS:
            self._words.clear()
        if new := list({w for own in words for w in own if w not in self._words}):
            self._words.update(zip(new, map(tuple, self._code.encode_words(new)), strict=True))
        return [[i for w in own for i in self._words[w]] for own in words]

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; a missing text counts as empty."""
        parts, specials = [], []
        for text in texts:
            found = self._special_text.findall(text) if text and self._special_text else []
            specials.append([self._special[x] for x in found])
            parts += self._special_text.split(text) if found else [text]
        codes = super().encode(parts)
        for own in specials:
            ids = [next(codes)]
            for special in own:
                ids += [np.array([special], np.uint32), next(codes)]
            yield ids[0] if len(ids) == 1 else np.concatenate(ids)


class TokenTable:
    """The spelling of all tokens in one run of bytes, with the offset of each."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["decoder"] is not None:
            raise ValueError("only vocabularies whose tokens are joined by spaces can be decoded")
        spelled = content["model"]["vocab"] | {x["content"]: x["id"] for x in content["added_tokens"]}
        tokens = [b""] * (max(spelled.values()) + 1)
        for token, number in spelled.items():
            tokens[number] = token.encode() + b" "
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._length = np.array([len(t) for t in tokens], np.int64)
        self._first = np.cumsum(self._length) - self._length

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a run of ids in UTF-8: their spelling with a space between two."""
        length = self._length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self._first[ids] - (ends - length), length)
        at += np.arange(len(at))
        return self._bytes[at[:-1]].tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str, special_tokens: bool) -> MergeEncoder:
    return MergeEncoder(path, special_tokens)


@lru_cache(maxsize=2)
def _table(path: str) -> TokenTable:
    return TokenTable(path)


def encode_documents(docs: DataFrame, vocabulary: str, special_tokens: bool = True, with_text: bool = False) -> DataFrame:
    """``doc_id, token_ids`` (little-endian unsigned 32-bit integers) of every document.

    A missing or empty text has no ids.  With ``special_tokens``, their
    spelling inside a text stands for them; otherwise it is ordinary text.
    Repeated rows and rows without an id are encoded like any other; further
    columns are left out.  ``with_text`` adds ``text``, as decoded from the ids.
    """
    schema = "doc_id long, token_ids binary" + ", text string" * with_text

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), _ROWS_AT_ONCE)):
            codes = list(_encoder(vocabulary, special_tokens).encode(batch["text"].to_pylist()))
            columns = [batch["doc_id"], pa.array([x.astype("<u4").tobytes() for x in codes], pa.binary())]
            if with_text:
                columns.append(_decoded(codes, vocabulary))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "text"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def _decoded(codes: list[np.ndarray], vocabulary: str) -> pa.Array:
    return pa.array([_table(vocabulary).decode(x) for x in codes], pa.binary()).cast(pa.string())


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``text``, the decoded ``token_ids``, to the result of ``encode_documents``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x, "<u4") for x in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], _decoded(codes, vocabulary)], ["doc_id", "token_ids", "text"])

    own = encoded.select("doc_id", "token_ids")
    return own.mapInArrow(decode, "doc_id long, token_ids binary, text string")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs, vocabulary = spark.read.parquet(table_path(tables_dir, "documents")), vocabulary_path("word_bpe_49k.json")
    return encode_documents(docs, vocabulary, with_text=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
