"""Near-duplicate documents by weighted min-wise sketches.

A document is the bag of its five-word shingles, each weighing as often as it
occurs; similarity is the weighted Jaccard measure.  The sketch throws darts:
every unit of weight of every shingle owns a strip of the plane, and hashes
alone decide which darts land there and at which height.  A document keeps the
darts in its own strips below a height chosen so that about the same number
remains for short and long texts.  Each dart also names a coordinate of the
sketch, which holds the lowest dart that names it.  Two documents agree in a
coordinate with a probability equal to their similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, new_folder, table_path
from firmgeo.llm.byte_words import blocks, mix, word_hashes
from firmgeo.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share a band with probability 1 - (1 - 0.8**5)**20 = 0.9996.
BANDS = 20
BAND_ROWS = 5
# Members of a band that are compared at once, and partners of each that are tried before all others.
BLOCK_ROWS = 1024
BLOCK_HUBS = 256
FIRST_PARTNERS = 8

_PLACE = np.uint64(44)
_UNIT = (np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def _as_words(texts: list[str]) -> list[bytes]:
    return [t.lower().encode() for t in texts]


def shingle_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of weight of a block of texts: owner, hash, and a digest of each text's words.

    The n-th occurrence of a shingle in a text is a unit of its own, so equal
    units of two texts are what the texts have in common.  Units are sorted by
    owner and hash.  A text of fewer than five words is a single shingle; one
    without words has no units.
    """
    words, bounds = word_hashes(texts)
    per_text = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(words)) - bounds[owner]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place.astype(np.uint64) * _UNIT[1]), out=sums[1:])
    digest = mix(sums[bounds[1:]] - sums[bounds[:-1]] + per_text.astype(np.uint64))
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    left = per_text[owner] - place
    shingle = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle += np.where(left > k, padded[k : len(words) + k], np.uint64(0)) * _UNIT[k]
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    key = np.sort(owner[whole].astype(np.uint64) << _PLACE | mix(shingle[whole]) >> np.uint64(64 - 44))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    nth = np.arange(len(key)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(key) else np.zeros(0, np.int64)
    own = key >> _PLACE
    unit = mix((key ^ own << _PLACE) + nth.astype(np.uint64) * _UNIT[2])
    return own.astype(np.int64), unit, digest


def _poisson(mean: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... darts in an area of this size."""
    return np.cumsum([math.exp(-mean) * mean**k / math.factorial(k) for k in range(16)])


# Heights at which strips are cut, below 1; above, every height of 1 is a cell.
_CELLS = ((0.0, 0.25, _poisson(0.25)), (0.25, 0.25, _poisson(0.25)), (0.5, 0.5, _poisson(0.5)))
_WHOLE_CELL = _poisson(1.0)


def _fraction(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def lowest_darts(owner: np.ndarray, unit: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Height of the lowest dart per text and coordinate; infinite for texts without units."""
    weight = np.bincount(owner, minlength=n_texts)
    top = size * (math.log(size) + 3) / np.maximum(weight, 1)
    sketch = np.full((n_texts, size), np.inf)
    pending = weight > 0
    while pending.any():
        use = pending[owner]
        own, hashes = owner[use], unit[use]
        cells = [(own, hashes, low, width, chances) for low, width, chances in _CELLS]
        extra = np.maximum(np.ceil(top[own]) - 1, 0).astype(np.int64)
        high = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1.0
        cells.append((np.repeat(own, extra), np.repeat(hashes, extra), high, 1.0, _WHOLE_CELL))
        for who, what, low, width, chances in cells:
            seen = top[who] > low
            who, what, low = who[seen], what[seen], np.broadcast_to(low, seen.shape)[seen]
            cell = mix(what + (low * 4).astype(np.uint64) * _UNIT[3])
            darts = np.searchsorted(chances, _fraction(cell))
            some = darts > 0
            darts, who, cell, low = darts[some], who[some], cell[some], low[some]
            nth = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(np.repeat(cell, darts) + (nth + 1).astype(np.uint64) * _UNIT[4])
            who, height = np.repeat(who, darts), np.repeat(low, darts) + width * _fraction(dart)
            kept = height < top[who]
            coordinate = (mix(dart[kept]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(sketch.reshape(-1), who[kept] * size + coordinate, height[kept])
        # A text that left a coordinate empty throws again, twice as high.
        pending &= np.isinf(sketch).any(axis=1)
        top[pending] *= 2
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One hash per band of coordinates."""
    rows = np.ascontiguousarray(sketch).view(np.uint64).reshape(len(sketch), BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * _UNIT[0]
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, :, k])
    return keys.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, more, bands, brief`` of every text; equal words in equal order give equal digests.

    ``brief`` has one byte per coordinate of the sketch.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in blocks(_as_words(batch["text"].tolist())):
                owner, unit, digest = shingle_units(texts)
                wordless = np.bincount(owner, minlength=len(texts)) == 0
                sketch = lowest_darts(owner, unit, len(texts), BANDS * BAND_ROWS)
                bands = band_keys(sketch)
                brief = (mix(sketch.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                more = mix(bands[:, 0].view(np.uint64) + digest).view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(), "digest": digest.view(np.int64), "more": more,
                    "bands": [None if w else b for w, b in zip(wordless.tolist(), bands, strict=True)],
                    "brief": [b.tobytes() for b in brief],
                })

    found = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return found.mapInPandas(work, "doc_id long, digest long, more long, bands array<long>, brief binary")


def _held(units: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which of the units are among those of ``by``, which are sorted."""
    return by[np.minimum(np.searchsorted(by, units), len(by) - 1)] == units if len(by) else np.zeros(len(units), bool)


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (``a, b``, each once) whose texts in ``docs`` are at least this similar, counted exactly.

    Pairs are dealt to blocks, and a text goes to each block once.  Of a pair,
    the document with more partners is the hub; hubs and partners are dealt
    apart, so a few hubs with many partners don't multiply the partners' texts.
    """
    degrees = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).groupBy("doc_id").agg(F.count("*").alias("n"))
    degree = lambda c: degrees.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"))
    ranked = pairs.join(degree("a"), "a").join(degree("b"), "b")
    first = F.col("n_a") >= F.col("n_b")
    ranked = cut_lineage(ranked.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("other")))
    sizes = ranked.agg(F.count_distinct("hub").alias("hub"), F.count_distinct("other").alias("other")).first()
    block = [F.pmod(F.xxhash64(c), F.lit(max(1, math.ceil(sizes[c] / n)))).alias(f"{c}_block") for c, n in (("hub", BLOCK_HUBS), ("other", BLOCK_ROWS))]
    blocked, keys = ranked.select("hub", "other", *block), ["hub_block", "other_block"]
    wanted = blocked.select(*keys, F.explode(F.array("hub", "other")).alias("doc_id")).distinct()
    # New names, as both sides of the comparison come from the same pairs.
    wanted = wanted.select("doc_id", *[F.col(k).alias(f"text_{k}") for k in keys])
    texts = docs.where("text is not null").select("doc_id", "text").join(wanted, "doc_id")

    def compare(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        units: dict[int, list[np.ndarray]] = {}
        for at, own in blocks(_as_words(texts["text"].tolist())):
            owner, unit, _ = shingle_units(own)
            for i, x in enumerate(np.split(unit, np.searchsorted(owner, np.arange(1, len(own))))):
                units.setdefault(int(texts["doc_id"].iloc[at + i]), []).append(np.sort(x))
        found = []
        for hub, others in pairs.groupby("hub")["other"]:
            others = others[others.isin(units.keys())]
            # A document that stands in several rows is similar to another if one of its texts is.
            versions = [(other, x) for other in others.tolist() for x in units[other]]
            length = np.array([len(x) for _, x in versions], np.int64)
            theirs = np.concatenate([np.zeros(0, np.uint64), *(x for _, x in versions)])
            for mine in units.get(hub, []):
                same = _held(theirs, mine)
                both = np.bincount(np.repeat(np.arange(len(length)), length)[same], minlength=len(length))
                linked = both >= similarity * (len(mine) + length - both) - 1e-9
                found += [(hub, versions[i][0]) for i in np.flatnonzero(linked)]
        out = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": out.min(axis=1, initial=np.iinfo(np.int64).max), "b": out.max(axis=1, initial=np.iinfo(np.int64).min)})

    return blocked.groupBy(*keys).cogroup(texts.groupBy(*[f"text_{k}" for k in keys])).applyInPandas(compare, "a long, b long")


def likeliest_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs to compare first: each document with the centre that it shares most bands with.

    Edited copies fall into the large bands of their original, and out of them
    where an edit hits.  So the original is the member whose bands are largest
    in sum, and that member is the centre of a band.  A large group of copies
    thus meets around its original.  There is at most one pair per document;
    all other pairs are for ``open_pairs``.
    """
    rows = sketched.select("doc_id", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    rows = cut_lineage(rows.join(sizes, "band"))
    weight = rows.groupBy("doc_id").agg(F.struct(F.sum("n").alias("n"), F.xxhash64("doc_id").alias("h"), "doc_id").alias("_rank"))
    centres = rows.join(weight, "doc_id").groupBy("band").agg(F.max("_rank")["doc_id"].alias("other"))
    shared = rows.join(centres, "band").where("doc_id <> other").groupBy("doc_id", "other").agg(F.count("*").alias("n"))
    best = shared.groupBy("doc_id").agg(F.max(F.struct("n", F.xxhash64("other").alias("h"), "other"))["other"].alias("other"))
    return best.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def open_pairs(sketched: DataFrame, classes: DataFrame, similarity: float, most: int | None = None) -> DataFrame:
    """Pairs ``a, b`` that share a band but no class yet, and whose sketches don't rule out this similarity.

    ``most`` keeps only the likeliest partners of each document.  The largest
    class of a band is never compared with itself, so a group of copies that
    has come together costs one comparison per member and outsider.
    """
    classed = sketched.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = classed.select("doc_id", "component", F.explode("bands").alias("band"))
    parts = rows.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = parts.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("_main"), F.count("*").alias("parts"))
    blocks_of = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    bands = bands.where("parts > 1").select("band", F.col("_main.component").alias("main"), blocks_of(F.col("n")).alias("across"),
                                                     blocks_of(F.col("n") - F.col("_main.n")).alias("down"))
    rows = cut_lineage(rows.join(bands, "band").join(sketched.select("doc_id", "brief"), "doc_id"))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int").alias(n)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(n)
    columns = ["band", "doc_id", "component", "brief"]
    asking = rows.where("component <> main").select(*columns, F.lit(True).alias("asks"), own("down"), every("across"))
    asked = rows.select(*columns, F.lit(False).alias("asks"), every("down"), own("across"))
    # Five deviations below: of a million pairs this similar, about one agrees less often.
    size = BANDS * BAND_ROWS
    least = size * similarity - 5 * math.sqrt(size * similarity * (1 - similarity))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        one, other = block[block["asks"]], block[~block["asks"]]
        left, right = (np.frombuffer(b"".join(x["brief"]), np.uint8).reshape(len(x), size).T for x in (one, other))
        equal = np.zeros((len(one), len(other)), np.uint8)
        for x, y in zip(left, right, strict=True):
            equal += x[:, None] == y
        found = (equal >= least) & (one["component"].to_numpy()[:, None] != other["component"].to_numpy())
        if most is not None and most < len(other):
            best = np.argpartition(-np.where(found, equal, 0).astype(np.int16), most - 1, axis=1)[:, :most]
            chosen = np.zeros_like(found)
            np.put_along_axis(chosen, best, True, axis=1)
            found &= chosen
        i, j = np.nonzero(found)
        a, b = one["doc_id"].to_numpy()[i], other["doc_id"].to_numpy()[j]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return asking.unionByName(asked).groupBy("band", "down", "across").applyInPandas(compare, "a long, b long").distinct()


def _links(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts are similar."""
    # Files, because a checkpoint keeps the estimated size, which multiplies with every join until planning stalls.
    path = new_folder(docs.sparkSession, "links")
    similar_pairs(pairs, docs, similarity).write.parquet(path)
    return docs.sparkSession.read.schema("a long, b long").parquet(path).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, kept``.

    Documents are in one class if links of at least ``similarity`` connect
    them; ``class_id`` is the smallest ``doc_id`` of the class, and ``kept``
    says that it is the document's own.  Letter case and punctuation don't
    count.  Texts without words match only texts of the same kind; missing
    texts and missing ids match nothing.  Rows with the same ``doc_id`` are
    taken as one document.
    """
    sketched = cut_lineage(sketches(docs))
    same = sketched.groupBy("digest", "more").agg(F.min(F.struct("doc_id", "bands", "brief")).alias("_first"))
    distinct = cut_lineage(same.select("digest", "more", "_first.*"))
    worded = distinct.where("bands is not null")
    links = _links(docs, cut_lineage(likeliest_pairs(worded)), similarity)
    classes = connected_components(links)
    # The likeliest partners bring most of a class together; then whatever is still apart is compared.
    for most in (FIRST_PARTNERS, None):
        pairs = cut_lineage(open_pairs(worded, classes, similarity, most))
        if pairs.isEmpty():
            break
        more = _links(docs, pairs, similarity)
        if not more.isEmpty():
            links = links.union(more)
            classes = connected_components(links)
    classes = classes.withColumnRenamed("node", "first")
    members = sketched.select("doc_id", "digest", "more").join(distinct.select("digest", "more", F.col("doc_id").alias("first")), ["digest", "more"])
    found = members.join(classes, "first", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
    out = docs.select("doc_id").join(found, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return out.withColumn("kept", F.col("class_id").eqNullSafe(F.col("doc_id")))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
