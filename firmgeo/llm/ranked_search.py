"""Rank documents by the words they share with each query, without scoring them all.

A document's score is the sum of what each query word adds: more for rare
words, for words that it repeats, and for short documents.  Per word, a list
names the documents that hold it and what it adds there, and a range-maximum
table over the list tells the most that it adds within any run of documents.
The sum of these maxima bounds every document of the run.  The search takes the
runs with the highest bounds first, scores the document in which one word adds
most, and goes on with the runs on either side of it.  It ends when no run
can hold a better document than those found.

Tasks search shards of documents and carry the best scores from one shard to
the next, so later shards are mostly ruled out by their bounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmgeo.config import new_folder, table_path
from firmgeo.llm.byte_words import blocks, word_hashes

# Query text that one pass over the documents answers; its words go to every task.
BLOCK_BYTES = 1_000_000
SHARD_DOCUMENTS = 8192
SHARD_ENTRIES = 1_000_000
_RUNS_AT_ONCE = 256

_COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words start; only A to Z are lower-cased."""
    return word_hashes([(t or "").encode().lower() for t in texts])


def query_word_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Per document its length in words and how often it holds each of ``words`` (sorted hashes, named by position).

    Words are told apart by 64-bit hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks([(t or "").encode().lower() for t in batch["text"].to_pylist()]):
                hashes, bounds = word_hashes(texts)
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                known = np.flatnonzero(words[place] == hashes)
                owner = np.searchsorted(bounds, known, "right") - 1
                entry, counts = np.unique(owner * len(words) + place[known], return_counts=True)
                offsets = np.searchsorted(entry, np.arange(len(texts) + 1) * len(words)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.ListArray.from_arrays(offsets, (entry % len(words)).astype(np.int32)),
                    pa.ListArray.from_arrays(offsets, counts.astype(np.int64)),
                ], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _COUNTS)


class Shard:
    """What every word adds to every document of a shard, searchable by runs of documents."""

    def __init__(self, ids: np.ndarray, entries: np.ndarray, terms: np.ndarray, added: np.ndarray, n_words: int) -> None:
        """``entries`` are positions in ``ids``, which ascend; ``added`` is what the word of ``terms`` adds there."""
        order = np.lexsort((entries, terms))
        self.ids, self._document, self._added = ids, entries[order], added[order]
        self._key = terms[order].astype(np.int64) * len(ids) + self._document
        self._first = np.searchsorted(self._key, np.arange(n_words + 1, dtype=np.int64) * len(ids))
        # Row k holds, for each place, the place of the largest of the 2^k values that start there.
        longest = int(np.diff(self._first).max())
        self._largest = [np.arange(len(added), dtype=np.int32)]
        width = 1
        while 2 * width <= longest:
            left, right = self._largest[-1][:-width], self._largest[-1][width:]
            row = self._largest[-1].copy()
            row[:-width] = np.where(self._added[right] > self._added[left], right, left)
            self._largest.append(row)
            width *= 2
        self._largest = np.stack(self._largest)
        self._power = np.frexp(np.maximum(np.arange(longest + 1), 1))[1] - 1

    def _bounds(self, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each run, the most that a document can score and the document in which one word adds most."""
        size = high - low
        power = self._power[size]
        left = self._largest[power, np.minimum(low, len(self._added) - 1)]
        right = self._largest[power, np.maximum(high - (1 << power), 0)]
        place = np.where(self._added[right] > self._added[left], right, left)
        most = np.where(size > 0, self._added[place] * times, 0)
        return most.sum(axis=1), self._document[place[np.arange(len(most)), most.argmax(axis=1)]]

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given results and this shard's documents, ties to the smaller id."""
        low, high = self._first[terms][None], self._first[terms + 1][None]  # a run, as its part of each word's list
        begin = np.zeros(1, np.int64)
        bound, split = self._bounds(low, high, times)
        while True:
            least, last = (scores[-1], ids[-1]) if len(scores) == k else (0, 0)
            open_runs = np.flatnonzero((bound > least) | (bound == least) & (least > 0) & (self.ids[np.minimum(begin, len(self.ids) - 1)] < last))
            if not len(open_runs):
                return scores, ids
            if len(open_runs) > _RUNS_AT_ONCE:
                open_runs = open_runs[np.argpartition(-bound[open_runs], _RUNS_AT_ONCE)]
            now, later = np.split(open_runs, [_RUNS_AT_ONCE])
            document = split[now]
            key = terms * len(self.ids) + document[:, None]
            place = np.searchsorted(self._key, key)
            inside = np.minimum(place, len(self._key) - 1)
            held = self._key[inside] == key
            scores = np.concatenate([scores, (np.where(held, self._added[inside], 0) * times).sum(axis=1)])
            ids = np.concatenate([ids, self.ids[document]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            new_low, new_high = np.concatenate([low[now], place + held]), np.concatenate([place, high[now]])
            new_bound, new_split = self._bounds(new_low, new_high, times)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            begin = np.concatenate([begin[later], begin[now], document + 1])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def _shards(batch: pa.RecordBatch, shard_documents: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few enough documents and list entries."""
    sizes = np.diff(batch["terms"].offsets.to_numpy())
    part = np.maximum(np.cumsum(sizes) // SHARD_ENTRIES, np.arange(len(sizes)) // shard_documents)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(a, b - a)


def best_documents(counts: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                   n_documents: int, n_terms: int, k: int, shard_documents: int) -> DataFrame:
    """``query, doc_id, score``: each task's ``k`` best documents for each query (its words and how often it has them)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for part in _shards(batch, shard_documents):
                part = part.take(pa.compute.sort_indices(part["doc_id"]))
                terms = part["terms"].flatten().to_numpy()
                if not len(terms):
                    continue
                entries = np.repeat(np.arange(len(part)), np.diff(part["terms"].offsets.to_numpy()))
                often = part["counts"].flatten().to_numpy()
                length = 25 + 75 * part["n_terms"].to_numpy() * n_documents // n_terms
                added = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * length[entries]))
                shard = Shard(part["doc_id"].to_numpy(), entries, terms, added, len(weights))
                for q, (own, times) in enumerate(queries):
                    if len(own):
                        found[q] = shard.search(own, times, k, *found[q])
        query = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in found])
        scores, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def _answer(docs: DataFrame, items: list, k: int, shard_documents: int) -> DataFrame:
    """The ranking for one block of queries, whose word counts are stored between the two passes."""
    spark = docs.sparkSession
    hashes, bounds = _words([text for _, text in items])
    words, place = np.unique(hashes, return_inverse=True)
    queries = [np.unique(place[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    folder = new_folder(spark, "word-counts")
    query_word_counts(docs, words).write.parquet(folder)
    counts = spark.read.schema(_COUNTS).parquet(folder)
    size = counts.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(words), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    found = best_documents(counts.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()), queries, weights, size.documents, size.terms, k, shard_documents)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    ranked = found.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES,
                     shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for every query (``item_id, text``).

    All numbers but the words' logarithms are integers, so results don't depend
    on how the work is divided.  Documents that share no word with a query are
    not listed; missing and empty texts have no words.  Equal scores go by
    ``doc_id``.  Repeated documents count and are listed one by one; repeated
    queries are answered once, two texts under one ``item_id`` each on their
    own.  Documents without an id count in the statistics only.  Further columns are ignored.
    Queries are answered in blocks of about ``block_bytes`` of text, each in one
    pass over the documents.
    """
    spark = docs.sparkSession
    queries = queries.select(F.col("item_id").cast("long"), "text").where("text != ''").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    answers = []
    for i in range(n_blocks):
        items = [tuple(r) for r in queries.where(block == i).collect()]
        if items and len(_words([text for _, text in items])[0]):
            answers.append(_answer(docs, items, k, shard_documents))
    if not answers:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if len(answers) == 1:
        return answers[0]
    folder = new_folder(spark, "ranked")
    for i, answer in enumerate(answers):
        answer.write.parquet(f"{folder}/{i}")
    return spark.read.schema(answers[0].schema).parquet(*[f"{folder}/{i}" for i in range(len(answers))])


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
