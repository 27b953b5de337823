"""Find credentials in texts: by their known forms, and by how badly they compress.

Known forms are assignments to telling names, cloud access keys and long
hexadecimal strings.  Besides these, a string that stands near a telling word
is measured against what surrounds it: a compressor that already holds a
dictionary of common identifiers and the surrounding text is asked how many
bytes the string adds.  Names, paths and prose add few; random strings add
nearly their full length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import table_path

KINDS = ("assign", "access", "hex", "novel")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Words near which a string may be a credential, and what such a string looks like.
_TELLING = re.compile(r"(?:pass|pwd|secret|token|auth|bearer|credential|private|signature|api.?key|access.?key)", re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NEAR_CHARS = 48
CONTEXT_CHARS = 256
# Bytes added per character from which a string counts as random; hexadecimal digits carry half a byte each.
LEAST_NOVELTY = 0.6

# Identifiers and phrases common in code and configuration.
_IDENTIFIERS = (
    "function return import export default class public private protected static const string number boolean "
    "username password passwd secret token api_key apikey access_key access_token refresh_token client_id client_secret "
    "authorization bearer credentials signature certificate private_key public_key session_id user_id request_id "
    "config settings environment production development localhost example http://www. https:// .com .org .json .yaml "
    "application/json content-type charset=utf-8 BEGIN PRIVATE KEY END PUBLIC KEY 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def known_forms(text: str) -> list[Span]:
    """Spans of assignments, access keys and hexadecimal strings."""
    spans = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        spans += [Span(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return spans + [Span(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


class NoveltyMeter:
    """Bytes that a string adds to its surroundings, per character."""

    def __init__(self, dictionary: bytes = _IDENTIFIERS) -> None:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False).compress

    def __call__(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]).encode()
        own = text[start:end].encode()
        return (len(self._compress(around + b"\n" + own)) - len(self._compress(around))) / len(own)


def novel_strings(text: str, known: list[Span], novelty: NoveltyMeter) -> list[Span]:
    """Random-looking strings shortly after a telling word that no known form covers."""
    spans, done = [], 0
    for word in _TELLING.finditer(text):
        for m in _CANDIDATE.finditer(text, max(done, word.end()), word.end() + NEAR_CHARS):
            # The search stops at a distance, the string doesn't.
            whole = _CANDIDATE.match(text, m.start())
            done = whole.end()
            mixed = any(c.isdigit() for c in whole[0]) and any(c.isalpha() for c in whole[0])
            if mixed and not any(s.start < whole.end() and whole.start() < s.end for s in known):
                if novelty(text, *whole.span()) >= LEAST_NOVELTY:
                    spans.append(Span(*whole.span(), "novel"))
    return spans


def find_secrets(text: str | None, novelty: NoveltyMeter) -> list[Span]:
    """All spans of a text, by start and then kind; positions count characters, the end is exclusive."""
    known = known_forms(text or "")
    return sorted(known + novel_strings(text or "", known, novelty), key=lambda s: (s.start, KINDS.index(s.kind)))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, counts ``n_assign, n_access, n_hex, n_novel``, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end``, joined by commas; ``base_sha256`` is the
    SHA-256 of the same list without the novel strings.  Missing and empty
    texts have none.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = NoveltyMeter()
        for batch in batches:
            found = [find_secrets(t, novelty) for t in batch["text"]]
            base = [_joined([s for s in spans if s.kind != "novel"]) for spans in found]
            counts = {f"n_{k}": [sum(s.kind == k for s in spans) for spans in found] for k in KINDS}
            digests = [hashlib.sha256(b.encode()).hexdigest() for b in base]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **counts, "base_sha256": digests, "spans": [_joined(s) for s in found]})

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, schema)


def redact_secrets(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; other rows and columns stay as they are."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        novelty = NoveltyMeter()

        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for s in find_secrets(text, novelty):
                if s.start >= at:
                    parts += [text[at : s.start], mark]
                at = max(at, s.end)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", redact("text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials found in every document."""
    return scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
