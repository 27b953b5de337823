"""Near-duplicate vectors by cosine similarity, found on a flat proximity graph.

Equal vectors become one that weighs as much as they are many.  Very common
regions come next: a bounded sample shows their centres, and all vectors within
half the linking angle of such a centre link with each other, so they are
counted, not paired.  The others are dealt to overlapping cluster shards.  Each
shard proposes neighbours, pruned so that they point in different directions; a
vector's lists from all its shards are united, and neighbours know each other.
Searches then walk the graph from each shard's medoid and from the vector
itself, and spread while they stay within range.  Every link is verified in
double precision, and an audit against all rows measures what was found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, table_path
from firmgeo.operators.graph import connected_components

COSINE = 0.9
# Rows that show common regions, and how many of them make a centre.
SAMPLE_ROWS = 4096
CENTRE_ROWS = 8
# Vectors per shard, shards per vector, neighbours that a shard proposes.  Beyond so many clusters, their number
# and their size both grow with the root of the number of vectors.
SHARD_ROWS = 1024
OVERLAP = 3
MANY_CLUSTERS = 4096
# A shard this many times its planned size is searched for common regions of its own.
CROWDED = 8
POOL, NEIGHBOURS, SLACK = 32, 12, 1.2
AUDIT_ROWS = 200
LEAST_RECALL = 0.9
_BLOCK = 1024


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of length 1; rows without an id or a finite direction are left out."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & good)
    # The largest component first, so that squares neither vanish nor overflow.
    top = F.array_max(F.transform("vector", F.abs))
    rows = usable.select(F.col("vec_id").cast("long"), wide.alias("vector")).withColumn("_top", top).where("_top > 0")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x / F.col("_top")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return rows.withColumn("_norm", norm).select("vec_id", F.transform("vector", lambda x: x / F.col("_norm")).alias("vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _sample(units: DataFrame, n: int, width: int, seed: int) -> np.ndarray:
    """At most ``n`` rows, the same ones every time."""
    rows = units.select("vec_id", "vector").orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(n).toPandas()
    return _matrix(rows["vector"], width)


def common_centres(sample: np.ndarray, tight: float) -> np.ndarray:
    """Sampled vectors with many others of the sample close by, none close to another."""
    near = sample @ sample.T >= tight
    free, centres = np.ones(len(sample), bool), []
    for i in np.argsort(-near.sum(axis=1), kind="stable"):
        if free[i] and (near[i] & free).sum() >= CENTRE_ROWS:
            centres.append(i)
            free &= ~near[i]
    return sample[centres]


def prune(x: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Up to ``NEIGHBOURS`` of each row's pool (nearest first; -1 for none).

    A candidate goes when one already taken is clearly nearer to it than the row is.
    """
    out = np.full((len(x), NEIGHBOURS), -1)
    for at in range(0, len(x), _BLOCK):
        own = pool[at : at + _BLOCK]
        near = x[own]
        to_row = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,npd->np", x[at : at + _BLOCK], near), 0))
        left, rows = own >= 0, np.arange(len(own))
        for k in range(NEIGHBOURS):
            some = left.any(axis=1)
            first = left.argmax(axis=1)
            out[at + np.flatnonzero(some), k] = own[rows, first][some]
            to_first = np.sqrt(np.maximum(2 - 2 * np.einsum("nd,npd->np", near[rows, first], near), 0))
            left &= SLACK * to_first > to_row
            left[rows, first] = False
    return out


def propose_neighbours(x: np.ndarray) -> np.ndarray:
    """Pruned neighbour lists within a shard, as row numbers."""
    n = min(POOL, len(x) - 1)
    pools = []
    for at in range(0, len(x), _BLOCK):
        scores = x[at : at + _BLOCK] @ x.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -2
        best = np.argpartition(-scores, n - 1, axis=1)[:, :n] if n else np.zeros((len(scores), 0), int)
        pools.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1, kind="stable"), 1))
    return prune(x, np.concatenate(pools)) if n else np.full((len(x), NEIGHBOURS), -1)


def range_search(x: np.ndarray, start: np.ndarray, near: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at least this similar that a walk over the graph meets.

    Row i has the neighbours ``near[start[i] : start[i + 1]]``.
    """
    n, rows, degree = len(x), np.arange(len(x)), np.diff(start)

    def neighbours(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given rows each neighbour belongs to, and the neighbour."""
        owner = np.repeat(np.arange(len(of)), degree[of])
        return owner, near[np.repeat(start[of] - np.cumsum(degree[of]) + degree[of], degree[of]) + np.arange(len(owner))]

    at = np.full(n, int((x @ x.sum(axis=0)).argmax()))  # the medoid
    best = np.einsum("nd,nd->n", x, x[at])
    moving = rows
    while len(moving):
        owner, nearby = neighbours(at[moving])
        scores = np.einsum("nd,nd->n", x[moving[owner]], x[nearby])
        order = np.lexsort((scores, owner))
        top = order[np.flatnonzero(np.diff(owner[order], append=len(moving)))]  # the last of each owner
        top = top[scores[top] > best[moving[owner[top]]] + 1e-12]
        moving, nearby, scores = moving[owner[top]], nearby[top], scores[top]
        at[moving], best[moving] = nearby, scores
    seen = np.unique(np.concatenate([rows * n + rows, (rows * n + at)[best >= cosine]]))
    fresh = seen
    while len(fresh):
        owner, nearby = neighbours(fresh % n)
        codes = np.setdiff1d(np.unique(fresh[owner] // n * n + nearby), seen, assume_unique=True)
        close = [np.einsum("nd,nd->n", x[c // n], x[c % n]) >= cosine for c in np.array_split(codes, len(codes) // 500_000 + 1)]
        fresh = codes[np.concatenate(close)]
        seen = np.union1d(seen, fresh)
    return seen // n, seen % n


def _clusters(n: int) -> int:
    planned = math.ceil(n / SHARD_ROWS)
    return max(1, planned if planned <= MANY_CLUSTERS else math.ceil(MANY_CLUSTERS * math.sqrt(planned / MANY_CLUSTERS)))


def _dealt(free: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector with the shards of the nearest centres."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                rows = batch.iloc[at : at + _BLOCK]
                k = min(overlap, len(centres))
                nearest = np.argpartition(-(_matrix(rows["vector"], centres.shape[1]) @ centres.T), k - 1, axis=1)[:, :k]
                yield rows.loc[rows.index.repeat(k)].assign(shard=nearest.reshape(-1))

    return free.select("vec_id", "n", "vector").mapInPandas(deal, "vec_id long, n long, vector array<double>, shard long")


def _graph_links(free: DataFrame, width: int, cosine: float, overlap: int) -> DataFrame:
    """Verified links ``a < b`` with the weights ``n_a, n_b``, among vectors of which none is very common."""
    sharded = cut_lineage(_dealt(free, _sample(free, _clusters(free.count()), width, 1), overlap))

    def propose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, lists = rows["vec_id"].to_numpy(), propose_neighbours(_matrix(rows["vector"], width))
        i, k = np.nonzero(lists >= 0)
        return pd.DataFrame({"vec_id": ids[i], "near": ids[lists[i, k]]})

    edges = sharded.groupBy("shard").applyInPandas(propose, "vec_id long, near long")
    united = edges.union(edges.select("near", "vec_id")).groupBy("vec_id").agg(F.collect_set("near").alias("near"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        ids, n = rows["vec_id"].to_numpy(), rows["n"].to_numpy()
        owner = np.repeat(np.arange(len(ids)), rows["near"].map(len))
        near = np.concatenate(rows["near"].to_list()).astype(np.int64)
        place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        here = ids[place] == near
        start = np.searchsorted(owner[here], np.arange(len(ids) + 1))
        a, b = range_search(_matrix(rows["vector"], width), start, place[here], cosine)
        a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        return pd.DataFrame({"a": ids[a], "b": ids[b], "n_a": n[a], "n_b": n[b]}).drop_duplicates()

    found = sharded.join(united, "vec_id").groupBy("shard").applyInPandas(search, "a long, b long, n_a long, n_b long")
    return found.distinct()


def _common_links(attached: DataFrame, balls: pd.DataFrame, centres: np.ndarray, width: int, cosine: float) -> DataFrame:
    """``vec_id, ball, links``: weight that each vector links with among the members of common centres other than its own.

    The angles to the centre decide for all members at once, or members are compared one by one.
    """
    angle = math.acos(cosine)
    radius, size = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    radius[balls["ball"]], size[balls["ball"]] = balls["radius"], balls["size"]

    def relate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.arccos(np.clip(_matrix(batch["vector"], width) @ centres.T, -1, 1))
            apart[np.arange(len(batch))[batch["ball"] >= 0], batch["ball"][batch["ball"] >= 0]] = np.inf
            i, j = np.nonzero(apart - radius <= angle + 1e-9)
            whole = apart[i, j] + radius[j] <= angle - 1e-9
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[i], "n": batch["n"].to_numpy()[i], "free": batch["ball"].to_numpy()[i] < 0,
                                "ball": j, "links": np.where(whole, size[j], -1), "vector": batch["vector"].to_numpy()[i]})

    related = cut_lineage(attached.mapInPandas(relate, "vec_id long, n long, free boolean, ball long, links long, vector array<double>"))
    members = attached.where("ball >= 0").withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, int(size.max() // _BLOCK)))))
    members = members.groupBy("ball", "_part").agg(F.collect_list(F.struct("vec_id", "n", "vector")).alias("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            scores = _matrix(pd.Series([m["vector"] for m in row.members]), width) @ _matrix(pd.Series([row.vector]), width)[0]
            hit = [m for m, s in zip(row.members, scores, strict=True) if s >= cosine]
            back = [m["vec_id"] for m in hit] if row.free else []
            yield pd.DataFrame({"vec_id": [row.vec_id] * bool(hit) + back, "ball": [row.ball] * (bool(hit) + len(back)),
                                "links": [sum(m["n"] for m in hit)] * bool(hit) + [row.n] * len(back)})

    counted = related.where("links < 0").join(members, "ball").mapInPandas(compare, "vec_id long, ball long, links long")
    clear = related.where("links >= 0")
    # What links with all members of a centre adds its weight to each of them.
    back = clear.where("free").groupBy("ball").agg(F.sum("n").alias("links"))
    back = attached.where("ball >= 0").select("vec_id", "ball").join(back, "ball").select("vec_id", "ball", "links")
    return clear.select("vec_id", "ball", "links").unionByName(counted).unionByName(back)


def _attached(units: DataFrame, width: int, tight: float) -> tuple[DataFrame, np.ndarray]:
    """Vectors with the common centre they belong to (``ball``, -1 for none) and the angle to it; and the centres.

    Shards that would still be crowded are looked at again, so a common region
    shows at any size of the table.
    """
    centres, sample = np.zeros((0, width)), _sample(units, SAMPLE_ROWS, width, 0)
    while True:
        found = common_centres(sample, tight) if len(sample) else sample
        centres = np.concatenate([centres, found])

        def attach(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            for batch in batches:
                scores = _matrix(batch["vector"], width) @ centres.T if len(centres) else np.full((len(batch), 1), -2.0)
                near = scores.max(axis=1)
                yield batch.assign(ball=np.where(near >= tight, scores.argmax(axis=1), -1), apart=np.arccos(np.clip(near, -1, 1)))

        attached = cut_lineage(units.mapInPandas(attach, "vec_id long, n long, vector array<double>, ball long, apart double"))
        free = attached.where("ball < 0")
        n = free.count()
        if n <= SAMPLE_ROWS or not len(found):
            return attached, centres
        planned = n / _clusters(n)
        dealt = _dealt(free, _sample(free, _clusters(n), width, 1), 1)
        crowded = dealt.groupBy("shard").count().where(F.col("count") > CROWDED * planned)
        sample = _sample(dealt.join(F.broadcast(crowded), "shard"), SAMPLE_ROWS, width, len(centres))
        if not len(sample):
            return attached, centres


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, overlap: int = OVERLAP) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other vectors with at least this cosine similarity
    that were found, ``component_id`` is the smallest id that links reach, and
    ``kept`` says that it is the row's own.  Missing vectors, zero vectors and
    those with missing or infinite components link with nothing.  Shorter
    vectors count as ending in zeros.  Equal rows count once.
    """
    units = unit_vectors(vectors)
    keys = {"key": F.xxhash64("vector"), "other_key": F.xxhash64(F.lit(1), "vector")}
    units = cut_lineage(units.withColumns(keys).dropDuplicates(["vec_id", *keys]))
    same = units.groupBy(*keys).agg(F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("n"))
    same = cut_lineage(same.select(*keys, "first.*", "n"))
    width = same.agg(F.max(F.size("vector"))).first()[0] or 1
    attached, centres = _attached(same.select("vec_id", "n", "vector"), width, math.cos(math.acos(cosine) / 2 - 1e-7))
    links = cut_lineage(_graph_links(attached.where("ball < 0"), width, cosine, overlap))
    counts = links.select(F.col("a").alias("vec_id"), F.col("n_b").alias("links")).union(links.select("b", "n_a"))
    links = links.select("a", "b")
    if len(centres):
        members = attached.where("ball >= 0").groupBy("ball")
        balls = members.agg(F.sum("n").alias("size"), F.max("apart").alias("radius"), F.min("vec_id").alias("first")).toPandas()
        first = attached.sparkSession.createDataFrame(balls[["ball", "size", "first"]])
        own = attached.where("ball >= 0").join(first, "ball")
        other = cut_lineage(_common_links(attached, balls, centres, width, cosine))
        counts = counts.union(own.select("vec_id", F.col("size") - F.col("n"))).union(other.select("vec_id", "links"))
        links = links.union(own.select("vec_id", "first")).union(other.join(first, "ball").select("vec_id", "first"))
    counts = counts.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "vec_id")
    found = same.drop("vector").join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        *keys, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    found = units.select("vec_id", *keys).join(found, [*keys]).groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    out = vectors.select("vec_id").join(found, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      component.eqNullSafe(F.col("vec_id")).alias("kept"))


def audit_recall(vectors: DataFrame, found: DataFrame, cosine: float = COSINE, rows: int = AUDIT_ROWS) -> float:
    """Mean share of a vector's true links that ``found`` counts, over some components and some unlinked vectors.

    One vector speaks for each component, so a large group can't hide what is
    missing elsewhere.  A bounded number of vectors is compared with all rows.
    """
    units = unit_vectors(vectors)
    linked = found.where("n_links > 0").groupBy("component_id").agg(F.min_by(F.struct("vec_id", "n_links"), F.xxhash64("vec_id")).alias("r")).select("r.*")
    others = found.where("n_links = 0").select("vec_id", "n_links")
    chosen = [x.orderBy(F.xxhash64("vec_id")).limit(rows) for x in (linked, others)]
    chosen = units.join(F.broadcast(chosen[0].union(chosen[1])), "vec_id").toPandas()
    if not len(chosen):
        return 1.0
    width = int(chosen["vector"].map(len).max())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = _matrix(chosen["vector"], width)
        for batch in batches:
            hits = asked @ _matrix(batch["vector"].map(lambda v: v[:width]), width).T >= cosine
            yield pd.DataFrame({"vec_id": chosen["vec_id"], "n": hits.sum(axis=1)})

    true = units.mapInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")).toPandas()
    both = chosen.merge(true, on="vec_id")
    both["n"] -= 1
    both = both[both["n"] > 0]
    return float((both["n_links"] / both["n"]).clip(upper=1).mean()) if len(both) else 1.0


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all vectors; shards overlap more until the audit finds enough of the links."""
    vectors, overlap = spark.read.parquet(table_path(tables_dir, "embeddings")), OVERLAP
    while True:
        found = cut_lineage(near_duplicate_vectors(vectors, overlap=overlap))
        if (recall := audit_recall(vectors, found)) >= LEAST_RECALL:
            return found
        if overlap > 8 * OVERLAP:
            raise RuntimeError(f"only {recall:.2f} of the links are found")
        overlap *= 2
