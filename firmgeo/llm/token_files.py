"""Token ids of a corpus in compact binary files, in document order.

A file holds whole documents in ascending ``doc_id``.  Its ids are coded by
``simple8b``; an index of documents and of blocks comes first, so that a
reader can decode any block without the ones before it.

Layout, little-endian: the four bytes ``MAGIC``; the numbers of documents,
ids, blocks and words (int64); document ids (int64); ids per document (int64);
first word of each block (int64); words (uint64).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, new_folder, table_path
from firmgeo.llm import simple8b
from firmgeo.llm.shared_files import read_file, write_new
from firmgeo.llm.tokenizing import encoder, vocabulary_path

MAGIC = b"S8T1"
SUFFIX = ".s8b"
END_ID = 2
# Ids coded at a time, a multiple of the block; ids after which a file ends; documents per task.
CHUNK_IDS = 2048 * simple8b.BLOCK
FILE_IDS = 8_000_000
TASK_DOCUMENTS = 4096


def file_bytes(doc_ids: list[int], ids: list[np.ndarray]) -> bytes:
    """One file with these documents."""
    flat, words, firsts, done = np.concatenate(ids), [], [], 0
    for at in range(0, len(flat), CHUNK_IDS):
        own, first = simple8b.encode(flat[at : at + CHUNK_IDS])
        words.append(own)
        firsts.append(first + done)
        done += len(own)
    blocks = np.concatenate(firsts)
    parts = [[len(ids), len(flat), len(blocks), done], doc_ids, [len(x) for x in ids], blocks]
    return MAGIC + b"".join(np.asarray(p, "<i8").tobytes() for p in parts) + np.concatenate(words).astype("<u8").tobytes()


def read_documents(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Document ids and token ids of a file."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    documents, n, blocks, words = np.frombuffer(data, "<i8", 4, 4).tolist()
    doc_ids = np.frombuffer(data, "<i8", documents, 36)
    ends = np.cumsum(np.frombuffer(data, "<i8", documents, 36 + 8 * documents))
    firsts = np.frombuffer(data, "<i8", blocks, 36 + 16 * documents)
    coded = np.frombuffer(data, "<u8", words, 36 + 16 * documents + 8 * blocks)
    per_chunk = CHUNK_IDS // simple8b.BLOCK
    parts = []
    for k in range(0, blocks, per_chunk):
        low, high = firsts[k], firsts[k + per_chunk] if k + per_chunk < blocks else words
        own = simple8b.decode(coded[low:high], firsts[k : k + per_chunk] - low, min(CHUNK_IDS, n - k * simple8b.BLOCK))
        parts.append(own.astype(np.uint32))
    yield from zip(doc_ids.tolist(), np.split(np.concatenate(parts), ends[:-1]), strict=True)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode all documents into files in ``folder``; returns ``name, first_doc, nth, n_ids`` per file.

    Every document ends with ``end_id``; a missing or empty text has only that.
    Rows with the same ``doc_id`` are stored one after another; rows without
    one have no place in the order and are left out.  ``nth`` orders files that
    begin with the same document.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, doc_ids, ids, size, nth = encoder(vocabulary).encode, [], [], 0, 0

        def close() -> pd.DataFrame:
            name = write_new(folder, SUFFIX, file_bytes(doc_ids, ids))
            return pd.DataFrame({"name": [name], "first_doc": [doc_ids[0]], "nth": [nth], "n_ids": [size]})

        for batch in batches:
            for doc, own in zip(batch["doc_id"].tolist(), encode(batch["text"].tolist()), strict=True):
                doc_ids.append(doc)
                ids.append(np.append(own, np.uint32(end_id)))
                size += len(own) + 1
                if size >= FILE_IDS:
                    yield close()
                    doc_ids, ids, size, nth = [], [], 0, nth + 1
        if doc_ids:
            yield close()

    tasks = max(1, math.ceil(docs.count() / TASK_DOCUMENTS))
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    ordered = known.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInPandas(write, "name string, first_doc long, nth int, n_ids long"))


def read_token_files(folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``token_ids`` of all documents in the files.

    ``start`` counts the ids of all documents before.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["name"]:
                at, rows = 0, []
                for doc, ids in read_documents(read_file(folder, name)):
                    data = ids.astype("<u4").tobytes()
                    rows.append((name, doc, at, len(ids), zlib.crc32(data), data)[: 5 + with_ids])
                    at += len(ids)
                yield pd.DataFrame(rows, columns=names)

    schema = "name string, doc_id long, _at long, n_tokens long, ids_crc32 long" + ", token_ids binary" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]
    before = Window.orderBy("first_doc", "nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_before"))
    rows = files.select("name").mapInPandas(read, schema).join(starts, "name")
    return rows.select("doc_id", (F.col("_before") + F.col("_at")).alias("start"), *names[3:])


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    folder = new_folder(spark, "token-files")
    files = write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), folder, vocabulary_path("byte_bpe_50k.json"))
    return read_token_files(folder, files, with_ids=False)
