"""Remove passages of 100 bytes or more that an earlier place of the corpus holds too.

Texts are cut up by content, not position: of the short grams in every
100-byte string, the one with the smallest hash is its anchor.  Equal strings
have equal anchors, so only places whose anchor occurs again can repeat.  The
text around those goes to the task of its anchor, where suffixes are sorted;
neighbours in that order with a common prefix of 100 bytes are repeats, and
all but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmgeo.config import table_path
from firmgeo.llm.byte_words import blocks, joined, piece_hashes
from firmgeo.llm.suffix_order import common_prefixes, suffix_order

REPEAT_BYTES = 100
GRAM_BYTES = 24
# Bytes of text whose suffixes are sorted together.
_SORT_BYTES = 1_000_000


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of places with one anchor: text number, first place, number of places, and the anchor's hash.

    Place ``p`` stands for the string ``[p, p + REPEAT_BYTES)`` of its text.
    """
    data, offsets = joined(texts)
    if len(data) < REPEAT_BYTES:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    places = np.arange(len(data) - GRAM_BYTES + 1)
    grams = piece_hashes(data, places, places + GRAM_BYTES)
    # Hash above, place below: the smallest is the leftmost of the smallest hashes.
    low = grams >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    reach, window = 1, REPEAT_BYTES - GRAM_BYTES + 1
    while reach < window:
        step = min(reach, window - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(low)]
    fits = np.arange(len(low)) + REPEAT_BYTES <= offsets[1:][owner]
    place = np.flatnonzero(fits)
    anchor = (low[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, (np.diff(anchor) != 0) | (np.diff(place) != 1))[: len(place)]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(place)))
    return owner[place[first]], place[first] - offsets[owner[place[first]]], count, grams[anchor[first]]


def _later_repeats(pieces: list[bytes], count: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers and places in them whose string also starts earlier in the corpus.

    Piece ``i`` begins at ``start[i]`` of document ``doc[i]``; its first ``count[i]`` places are asked for.
    """
    data, offsets = joined(pieces)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    piece = np.repeat(np.arange(len(pieces)), count)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    order = suffix_order(data, ends, offsets[piece] + within, REPEAT_BYTES)
    shared = common_prefixes(data, ends, order, REPEAT_BYTES)
    piece = np.searchsorted(offsets, order, side="right") - 1
    within = order - offsets[piece]
    age = np.empty(len(order), np.int64)
    age[np.lexsort((start[piece] + within, doc[piece]))] = np.arange(len(order))
    groups = np.flatnonzero(shared < REPEAT_BYTES)
    oldest = np.repeat(np.minimum.reduceat(age, groups), np.diff(np.append(groups, len(order)))) if len(order) else age
    later = age > oldest
    return piece[later], within[later]


def _spans(doc: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Bytes covered by the strings at these places, as spans."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(place) > REPEAT_BYTES))[: len(doc)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return pd.DataFrame({"doc_id": doc[first], "begin": place[first], "end": place[last] + REPEAT_BYTES})


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, begin, end`` of byte ranges that earlier places repeat; ranges of one document may overlap.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    """
    texts = _texts(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for k, own in blocks(t.encode() for t in batch["text"]):
                text, first, count, gram = anchors(own)
                yield pd.DataFrame({"gram": gram.view(np.int64), "doc_id": ids[k + text], "place": first * 128 + count})

    found = texts.where("doc_id is not null").mapInPandas(find, "gram long, doc_id long, place long")
    again = found.withColumn("_n", F.count("*").over(Window.partitionBy("gram"))).where("_n > 1")
    by_doc = again.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place")).alias("_at"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for doc, text, grams, places in batch[batch["gram"].notna()].itertuples(index=False):
                data, first, count = text.encode(), places // 128, places % 128
                pieces = [data[a : a + n + REPEAT_BYTES - 1] for a, n in zip(first.tolist(), count.tolist(), strict=True)]
                held.append((grams, np.full(len(grams), doc), first, count, np.array(pieces, object)))
                size += len(pieces)
                if size > 10_000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))
                    held, size = [], 0
            if held:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held, strict=True)), strict=True)))

    names = ["gram", "doc_id", "begin", "count", "piece"]
    # An outer join, as in ``remove_repeats``: both then read one and the same shuffle of the texts.
    joined_texts = texts.join(by_doc, "doc_id", "left").select("doc_id", "text", "_at.gram", "_at.place")
    pieces = joined_texts.mapInPandas(cut, "gram long, doc_id long, begin long, count long, piece binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            # Of equal pieces only the oldest is looked into: the others repeat it from end to end.
            rows = rows.sort_values(["doc_id", "begin"], ignore_index=True)
            copies = rows.duplicated(["gram", "piece"])
            own = rows[~copies]
            doc, begin = own["doc_id"].to_numpy(), own["begin"].to_numpy()
            piece, within = _later_repeats(own["piece"].tolist(), own["count"].to_numpy(), doc, begin)
            whole = rows.loc[copies, ["doc_id", "begin"]].assign(end=rows["begin"] + rows["count"] + REPEAT_BYTES - 1)
            return pd.concat([_spans(doc[piece], begin[piece] + within), whole])

        for batch in batches:
            # Rows come in order of their gram; one gram's rows are settled together.
            size += int(batch["count"].sum()) + REPEAT_BYTES * len(batch)
            held.append(batch)
            if size > _SORT_BYTES:
                rows = pd.concat(held)
                open_ones = (rows["gram"] == rows["gram"].iloc[-1]).to_numpy()
                if not open_ones.all():
                    yield settle(rows[~open_ones])
                held = [rows[open_ones]]
                size = int(held[0]["count"].sum()) + REPEAT_BYTES * len(held[0])
        if held:
            yield settle(pd.concat(held))

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = pieces.repartition(tasks, "gram").sortWithinPartitions("gram")
    return together.mapInPandas(compare, "doc_id long, begin long, end long")


def remove_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Every document without its repeated passages.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked
    for, ``kept`` (the remaining bytes of the UTF-8 text; a cut may fall inside
    a character).  Missing texts count as empty.  Documents without an id lose
    nothing and cost others nothing.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    rows = _texts(docs).join(spans, "doc_id", "left").select("doc_id", "text", "_spans.begin", "_spans.end")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, begin, end in zip(batch["text"], batch["begin"], batch["end"], strict=True):
                data, kept, n_spans = text.encode(), [], 0
                if begin is None:
                    begin = end = np.zeros(0, np.int64)
                at = 0
                order = np.argsort(begin, kind="stable")
                for b, e in zip(begin[order].tolist(), end[order].tolist(), strict=True):
                    if b > at or not n_spans:
                        kept.append(data[at:b])
                        n_spans += 1
                    at = max(at, e)
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), n_spans, hashlib.sha256(rest).hexdigest(), rest)[: 4 + with_bytes])
            yield pd.DataFrame(out, columns=names).assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *names]]

    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.mapInPandas(remove, "doc_id long, " + schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier text repeats, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")), with_bytes=False)
