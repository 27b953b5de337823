"""Turn documents into fill-in-the-middle examples, cut between lines.

A document is cut twice, and its parts are written so that the middle comes
last.  To find the cuts, texts are divided where a rolling hash of the last
bytes has a certain value, so passages that documents share fall into equal
chunks.  A chunk's line ends are counted once and remembered under its content;
running sums over a document's chunks then lead to the chunk that holds a cut.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmgeo.config import table_path
from firmgeo.llm.byte_words import blocks, joined, mix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_WINDOW = 16  # bytes that decide whether a chunk ends
_CHUNK_BITS = 9  # chunks have 2^9 bytes on average
_NEAREST = 64  # of places closer together than this, only the first ends a chunk
_KEPT_BYTES = 64_000_000
_CUTS = T.StructType([T.StructField(x, T.LongType()) for x in ("lines", "first", "second")])
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # every byte of a UTF-8 character but its first
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts start; equal passages are cut alike but for their ends."""
    rolling, width = _BYTE_VALUES[data], 1
    while width < _WINDOW:  # the hash of 2n bytes from those of its halves
        rolling[width:] += rolling[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
        width *= 2
    places = np.flatnonzero(rolling >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    places = places[np.diff(places, prepend=-_NEAREST) >= _NEAREST]
    texts = offsets[:-1][np.diff(offsets) > 0]
    # A window that reaches into the text before says nothing about this one.
    places = places[(places - texts[np.searchsorted(texts, places, "right") - 1] >= _WINDOW) & (places < len(data))]
    return np.union1d(texts, places)


class LineCounts:
    """Characters up to each line end of a chunk and in all of it, remembered by the chunk's content."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._size = 0

    def of(self, chunk: bytes) -> tuple[int, ...]:
        if (found := self._known.get(chunk)) is None:
            lines = chunk.translate(None, _INSIDE_CHARACTER).split(b"\n")
            *ends, last = accumulate(len(x) + 1 for x in lines)
            found = (*ends, last - 1)
            if self._size > _KEPT_BYTES:
                self._known.clear()
                self._size = 0
            self._known[chunk] = found
            self._size += len(chunk)
        return found


_COUNTS = LineCounts()


def line_cuts(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of lines, and the characters before each cut.

    Of n lines, a cut comes after the remainder of its number by n + 1.
    """
    data, offsets = joined(texts)
    held, starts = data.tobytes(), chunk_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
    chunks = [_COUNTS.of(held[a:b]) for a, b in zip(starts, np.append(starts[1:], len(data)), strict=True)]
    ends = np.cumsum([0, *(len(c) - 1 for c in chunks)])  # line ends before each chunk
    chars = np.cumsum([0, *(c[-1] for c in chunks)])
    text = np.searchsorted(starts, offsets)  # first chunk of each text
    own_ends, own_chars = np.diff(ends[text]), np.diff(chars[text])
    sizes = np.diff(offsets)
    open_line = sizes > 0
    open_line[open_line] = data[offsets[1:][open_line] - 1] != 10
    lines = own_ends + open_line

    def place(number: np.ndarray) -> np.ndarray:
        after = number % (lines + 1)
        at = np.where(after > own_ends, own_chars, 0)
        inside = np.flatnonzero((after > 0) & (after <= own_ends))
        wanted = ends[text[inside]] + after[inside]
        chunk = np.searchsorted(ends, wanted) - 1
        within = [chunks[c][k] for c, k in zip(chunk, wanted - ends[chunk] - 1, strict=True)]
        at[inside] = chars[chunk] - chars[text[inside]] + np.array(within, np.int64)
        return at

    a, b = place(first), place(second)
    return lines, np.minimum(a, b), np.maximum(a, b)


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    first, second = first.to_numpy(), second.to_numpy()
    parts = []
    for at, block in blocks(text.cast(pa.binary()).to_pylist()):
        own = slice(at, at + len(block))
        parts.append(line_cuts(block, first[own], second[own]))
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], _CUTS.names)


def infilling_examples(docs: DataFrame, seed: int = 7, percent: int = 100, percent_suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``n`` counts the lines.  Of the documents, ``percent`` are cut, and of
    those ``percent_suffix_first`` take the form ``spm`` (suffix, prefix,
    middle), the others ``psm``.  A document that is empty, missing or holds
    one of the marks stays ``plain``.  All choices follow from the seed and
    ``doc_id``, so repeated rows come out alike; rows without an id share one
    choice.  Further columns are left out.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring("key", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    text, cuts = F.col("text"), F.col("cuts")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (number[2] % 100 >= percent), "plain").when(
        number[3] % 100 < percent_suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), F.arrow_udf(_cuts, _CUTS)("text", number[0], number[1]).alias("cuts"))
    cut = F.col("form") != "plain"
    prefix = F.substring(text, F.lit(1), cuts["first"].cast("int"))
    middle = F.substring(text, (cuts["first"] + 1).cast("int"), (cuts["second"] - cuts["first"]).cast("int"))
    suffix = F.substring(text, (cuts["second"] + 1).cast("int"), F.length(text))
    output = F.when(~cut, text).when(
        F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    ).otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    return rows.select(
        "doc_id", cuts["lines"].alias("n"), "form", F.when(cut, cuts["first"]).alias("prefix_chars"),
        F.when(cut, cuts["second"] - cuts["first"]).alias("middle_chars"), output.alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut, with digests of the example and of the text put together again."""
    examples = infilling_examples(spark.read.parquet(table_path(tables_dir, "documents")))
    restored = original_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
