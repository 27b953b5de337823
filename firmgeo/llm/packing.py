"""Pack documents into training sequences of equal capacity by the sum-of-squares rule.

Every document becomes token ids and an end id.  Only documents longer than a
sequence are cut.  A sequence with room left is open, and its room is its gap.
A piece goes where the sum over all gaps of (open sequences with that gap)²
becomes smallest, which keeps many different gaps available, so that later
pieces find one that fits exactly.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import table_path
from firmgeo.llm.tokenizing import encoder, vocabulary_path

CAPACITY = 4096
END_ID = 1
# Documents whose pieces are packed together by one task; each such group leaves a sequence or two part-filled.
GROUP_DOCUMENTS = 20_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for,
    ``token_ids`` (little-endian unsigned 32-bit integers).  A missing or
    empty text is one piece that holds the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"].tolist()), strict=True):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    own = data[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(own) // 4, zlib.crc32(own), own)[: 5 + with_ids])
                if len(rows) >= 20_000 or with_ids and len(rows) >= 1_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    schema = _PIECE + ", token_ids binary" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def place_by_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, longest placed first."""
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    shut = np.full(capacity + 1, np.iinfo(np.int64).max // 2)  # added where no sequence has the gap
    shut[capacity] = 0  # an empty sequence is always at hand and counts as none
    members: dict[int, list[int]] = defaultdict(list)
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        change = count[: capacity + 1 - n] - count[n:] + shut[n:]
        gap = n + int(change.argmin())
        if gap == capacity:
            own, used = used, used + 1
        else:
            own = members[gap].pop()
            count[gap] -= 1
            if not count[gap]:
                shut[gap] = shut[0]
        sequence[i], offset[i] = own, capacity - gap
        if left := gap - n:
            members[left].append(own)
            count[left] += 1
            shut[left] = 0
    return sequence, offset


def pack_pieces(pieces: DataFrame, n_documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random to groups that one task packs; the number of
    groups follows ``n_documents``, so a group stays small at any size.
    """
    groups = max(1, math.ceil(n_documents / GROUP_DOCUMENTS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        for group, rows in pd.concat(held).groupby("_group"):
            rows = rows.drop(columns="_group").sort_values(["doc_id", "piece"], ignore_index=True)
            sequence, offset = place_by_squares(rows["length"].to_numpy(), capacity)
            yield rows.assign(sequence_id=(int(group) << 32) + sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.withColumn("_group", group).repartition(groups, "_group").mapInPandas(pack, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per training sequence, from packed pieces that carry their ids.

    Returns ``sequence_id, length, pieces`` (in order: ``offset, doc_id,
    piece, start, length``) and ``token_ids``.
    """
    own = F.struct("offset", "doc_id", "piece", "start", "length", "token_ids")
    rows = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(own)).alias("_own"))
    joined = F.aggregate("_own", F.lit(b""), lambda done, x: F.concat(done, x["token_ids"]))
    return rows.select(
        "sequence_id", F.aggregate("_own", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("length"),
        F.transform("_own", lambda x: x.dropFields("token_ids")).alias("pieces"), joined.alias("token_ids"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place in a sequence; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, vocabulary, capacity, end_id, with_ids), docs.count(), capacity)


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"), with_ids=False)
