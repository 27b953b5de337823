"""Exact top-k search by inner product, by narrowing global score histograms.

Every query is scored against every vector, block by block.  A first pass
counts scores in coarse bins, summed over all blocks; the bin that holds a
query's k-th best score is cut into finer bins for the next pass, until the
k-th score itself is known.  A last pass returns the rows that reach it.  What
a block reports is bounded by k per query, however many vectors tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, table_path

SCALE = 64
K = 20
EVERY = 20
BINS = 128
BLOCK_ROWS = 4096
_TILE_ROWS = 512


def scaled(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with whole components ``floor(scale * x)``.

    Rows without an id or a vector, and vectors that hold missing or infinite
    components or nothing, are left out.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & good)
    return usable.select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _packed(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Blocks of vectors as ``{name}, {name}_ids, {name}_data``; shorter vectors count as ending in zeros."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        data = np.zeros((len(rows), max(map(len, rows["vector"]))), "<i8")
        for i, v in enumerate(rows["vector"]):
            data[i, : len(v)] = v
        return pd.DataFrame([(rows[name].iloc[0], rows["vec_id"].to_numpy("<i8").tobytes(), data.tobytes())])

    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy(name).applyInPandas(pack, f"{name} long, {name}_ids binary, {name}_data binary")


def _tiles(row, exact: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, vector ids and their scores, some vectors at a time; a query's own score is the lowest number."""
    queries, ids = np.frombuffer(row.q_ids, "<i8"), np.frombuffer(row.c_ids, "<i8")
    a = np.frombuffer(row.q_data, "<i8").reshape(len(queries), -1)
    b = np.frombuffer(row.c_data, "<i8").reshape(len(ids), -1)
    width = min(a.shape[1], b.shape[1])
    kind = np.float64 if exact else np.int64  # doubles are exact for whole numbers below 2**53
    a, b = a[:, :width].astype(kind), b[:, :width].astype(kind)
    for at in range(0, len(ids), _TILE_ROWS):
        own = ids[at : at + _TILE_ROWS]
        scores = (a @ b[at : at + _TILE_ROWS].T).astype(np.int64)
        scores[queries[:, None] == own[None, :]] = np.iinfo(np.int64).min
        yield queries, own, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best vectors of each query: ``query_id, rank, vec_id, score``.

    Both inputs have whole-number vectors as ``scaled`` makes them.  Equal
    scores go by smaller ``vec_id``.  Vectors with the query's own id are no
    candidates; a query with fewer than ``k`` others gets them all.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    n_queries, longest_query = queries.agg(F.count("*"), F.max(norm)).first()
    bound = math.ceil((longest or 0) * (longest_query or 0)) + 1
    exact = bound < 1 << 52
    q_blocks, c_blocks = max(1, math.ceil(n_queries / BLOCK_ROWS)), max(1, math.ceil(n / BLOCK_ROWS))
    q = cut_lineage(_packed(queries, q_blocks, "q"))
    c = cut_lineage(_packed(vectors, c_blocks, "c").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))))

    def against(state: DataFrame | None) -> DataFrame:
        """Every block of queries next to every block of vectors, with what is known of the queries."""
        left = q if state is None else q.join(state, "q")
        left = left.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
        return left.join(c, ["q", "c"]).drop("q", "c")

    def known(row, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query: where the k-th score's bin begins, and how many scores lie above the bin."""
        if not hasattr(row, "state"):
            return np.full(len(queries), -bound), np.zeros(len(queries), np.int64)
        found = {s["query_id"]: (s["low"], s["above"]) for s in row.state}
        return tuple(np.array([found[i] for i in queries.tolist()], np.int64).reshape(-1, 2).T)

    def histogram(width: int, step: int):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in (r for batch in batches for r in batch.itertuples()):
                total = None
                for queries, _, scores in _tiles(row, exact):
                    if total is None:
                        low, above = known(row, queries)
                        total = np.zeros((len(queries), BINS), np.int64)
                    place = scores - low[:, None]
                    i, j = np.nonzero((place >= 0) & (place < width) & (scores > np.iinfo(np.int64).min))
                    total += np.bincount(i * BINS + place[i, j] // step, minlength=total.size).reshape(total.shape)
                # Bins below this block's own k-th score can't hold the k-th of all.
                higher = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
                i, j = np.nonzero((total > 0) & (higher < k - above[:, None]))
                yield pd.DataFrame({"query_id": queries[i], "low": low[i] + j * step, "above": above[i], "n": total[i, j]})

        return count

    state, width = None, 2 * bound + 1
    while width > 1:
        step = math.ceil(width / BINS)
        bins = against(state).mapInPandas(histogram(width, step), "query_id long, low long, above long, n long")
        bins = bins.groupBy("query_id", "low", "above").agg(F.sum("n").alias("n"))
        downward = Window.partitionBy("query_id").orderBy(F.desc("low"))
        upto = F.sum("n").over(downward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        reached = bins.withColumn("_upto", F.col("above") + upto).where(F.col("_upto") - F.col("n") < k)
        last = reached.groupBy("query_id").agg(F.min(F.struct("low", (F.col("_upto") - F.col("n")).alias("above"))).alias("_last"))
        places = queries.select(F.col("vec_id").alias("query_id")).distinct().join(last, "query_id", "left")
        place = F.struct("query_id", F.coalesce("_last.low", F.lit(-bound)).alias("low"), F.coalesce("_last.above", F.lit(0)).cast("long").alias("above"))
        block = F.pmod(F.xxhash64("query_id"), F.lit(q_blocks)).alias("q")
        state, width = cut_lineage(places.groupBy(block).agg(F.collect_list(place).alias("state"))), step

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            parts, low = [], None
            for queries, ids, scores in _tiles(row, exact):
                if low is None:
                    low, _ = known(row, queries)
                i, j = np.nonzero((scores >= low[:, None]) & (scores > np.iinfo(np.int64).min))
                parts.append(pd.DataFrame({"query_id": queries[i], "vec_id": ids[j], "score": scores[i, j]}))
                if sum(map(len, parts)) > 1_000_000:
                    parts = [_first(pd.concat(parts), k)]
            yield _first(pd.concat(parts), k)

    found = against(state).mapInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _first(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ordered.groupby("query_id").head(k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every 20th one."""
    vectors = cut_lineage(scaled(spark.read.parquet(table_path(tables_dir, "embeddings"))))
    return top_k(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
