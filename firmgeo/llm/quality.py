"""Score documents by quality with two classifiers that teach each other.

One view is what a text says (its words), the other how the page looks (its
source, language, length and make-up of characters).  Both start from labelled
documents.  In each round, every other document for which one view is sure
becomes a lesson for the other one, so words that no labelled document holds
are learned too.  Labelled documents that neither has seen calibrate the two
views and their combination, and decide how much of a lesson is kept.

All fitting is done in tasks.  A task takes its documents in groups, corrects
the current weights by each group, and the corrections are averaged, each
feature's by the number of documents that have it.  The driver only ever holds
the weights.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, table_path
from firmgeo.llm.byte_words import blocks, hash_sums, piece_hashes, word_ranges

log = logging.getLogger(__name__)

# Most labelled documents that are learned from; all others take part as unlabelled ones.
LABELLED_ROWS = 20_000
ROUNDS = 2
SURE = 0.98
THRESHOLD = 0.5

WORD_BITS = 18
_NAMES = 1024
# Quantiles between which a number of the page is one feature; finer at the ends, where odd pages are.
_QUANTILES = np.array([0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 0.97, 0.98, 0.99, 0.995])
_BUCKETS = len(_QUANTILES) + 1
# Limits of a view's score when views are combined: however good a page is to one of them, the other may object.
_LOW, _HIGH = -8.0, 3.0
# A feature is corrected if this many documents of a group have it and they are misjudged by more than chance allows.
_LEAST_DOCUMENTS = 4
# Bytes of a word's beginning that count as a feature of their own, so that inflected forms share what is learned.
_BEGINNINGS = (4, 5, 6)
# Shares of a correction that are tried out on held-out documents.
_STEPS = (0.0, 0.1, 0.25, 0.5, 1.0)
# By how much a lesson may raise the loss there: relative to it, and per document.
_HARM = 0.1, 0.002
# Documents, and features of documents, that one correction is worked out from.
GROUP_DOCUMENTS, _GROUP_FEATURES = 8192, 12_000_000


@dataclass
class View:
    """Sets of feature numbers, one set per document, in one array."""

    owner: np.ndarray
    feature: np.ndarray
    size: int

    def score(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.owner, weights[self.feature], self.size)


def _together(views: list[View]) -> View:
    sizes = np.cumsum([0, *(v.size for v in views)])
    owner = np.concatenate([v.owner + at for v, at in zip(views, sizes, strict=False)]).astype(np.int32)
    return View(owner, np.concatenate([v.feature for v in views]), int(sizes[-1]))


def word_view(texts: list[bytes]) -> View:
    """The distinct words of each text and their beginnings, as hash buckets."""
    data, starts, ends, bounds = word_ranges([t.lower() for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds)).astype(np.uint64)
    codes, sums = [], hash_sums(data)
    for length in (*_BEGINNINGS, None):
        own = slice(None) if length is None else ends - starts > length
        upto = ends if length is None else starts[own] + length
        codes.append(owner[own] << np.uint64(WORD_BITS) | piece_hashes(data, starts[own], upto, sums) >> np.uint64(64 - WORD_BITS))
    codes = _distinct(np.concatenate(codes))
    return View((codes >> np.uint64(WORD_BITS)).astype(np.int32), (codes & np.uint64((1 << WORD_BITS) - 1)).astype(np.int32), len(texts))


def _distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])[: len(codes)]]


_KINDS = np.array([np.isin(np.arange(256), [*map(ord, chars)]) for chars in
                   ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-", "!?", "#$%&*+/<=>@[\\]^_`{|}~", " \t", "\n\r")])
_NUMBERS = len(_KINDS) + 3


def page_numbers(texts: list[bytes]) -> np.ndarray:
    """Per text: its length, the shares of kinds of characters, word length and share of distinct words."""
    size = np.maximum([len(t) for t in texts], 1)
    columns = [np.log(size)]
    bytes_of = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(-1, 256)
    columns += [bytes_of[:, kind].sum(axis=1) / size for kind in _KINDS]
    data, starts, ends, bounds = word_ranges(texts)
    words = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), words).astype(np.uint64)
    distinct = _distinct(owner << np.uint64(40) | piece_hashes(data, starts, ends) >> np.uint64(24)) >> np.uint64(40)
    distinct = np.bincount(distinct.astype(np.int64), minlength=len(texts))
    return np.column_stack([*columns, words / size, distinct / np.maximum(words, 1)])


def page_view(numbers: np.ndarray, names: pd.DataFrame, edges: np.ndarray) -> View:
    """Each number's quantile, and the names of source and language as hash buckets."""
    n, width = numbers.shape
    features = [k * _BUCKETS + np.searchsorted(edges[k], numbers[:, k]) for k in range(width)]
    for c in names:
        features.append(width * _BUCKETS + names[c].map(lambda x, c=c: zlib.crc32(f"{c}:{x}".encode()) % _NAMES).to_numpy(np.int64))
    return View(np.tile(np.arange(n, dtype=np.int32), len(features)), np.concatenate(features).astype(np.int32), n)


def _share(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class _Sums:
    """Adds up the values of equal numbers; they are put in order once, so that many sums over them are fast."""

    def __init__(self, numbers: np.ndarray, others: np.ndarray, size: int) -> None:
        codes = np.sort(numbers.astype(np.uint64) << np.uint64(32) | others.astype(np.uint64))
        numbers, self.size = codes >> np.uint64(32), size
        self.others = (codes & np.uint64(0xFFFFFFFF)).astype(np.intp)
        self.firsts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
        self.present = numbers[self.firsts].astype(np.intp)
        self.values = np.zeros(len(numbers))

    def of(self, values: np.ndarray) -> np.ndarray:
        """Per number, the sum of the values that its ``others`` have."""
        np.take(values, self.others, out=self.values, mode="clip")
        return np.bincount(self.present, np.add.reduceat(self.values, self.firsts), self.size)


def correction(view: View, good: np.ndarray, weights: np.ndarray, penalty: float = 0.3, steps: int = 400) -> np.ndarray:
    """What to add to the weights of a logistic model so that it fits these documents; the last is the intercept.

    Only features whose documents are misjudged by more than chance allows are
    corrected, and large corrections cost more than small ones.
    """
    n, width = view.size, len(weights) - 1
    start = view.score(weights)
    expected = _share(start)
    having = np.bincount(view.feature, minlength=width)
    missed = np.bincount(view.feature, (good - expected)[view.owner], width)
    spread = np.sqrt(np.maximum(np.bincount(view.feature, (expected * (1 - expected))[view.owner], width), 1e-9))
    common = having >= _LEAST_DOCUMENTS
    # The largest of so many differences would stay below this many deviations if all were chance.
    used = common & (np.abs(missed) >= spread * np.sqrt(2 * np.log(max(common.sum(), 2))))
    number = np.cumsum(used) - 1
    kept = used[view.feature]
    owner, feature, m = view.owner[kept], number[view.feature[kept]], int(used.sum())
    by_document, by_feature = _Sums(owner, feature, n), _Sums(feature, owner, m)
    # Accelerated gradient steps; a feature's step is safe if it divides by the features of all documents that have it.
    load = np.bincount(owner, minlength=n) + 1.0
    rates = 1 / (np.append(by_feature.of(load), load.sum()) / 4 + penalty)
    found = ahead = np.zeros(m + 1)
    for step in range(steps):
        miss = _share(start + ahead[-1] + by_document.of(ahead)) - good
        new = ahead - rates * np.append(by_feature.of(miss) + penalty * ahead[:-1], miss.sum())
        ahead = new + step / (step + 3) * (new - found)
        if np.abs(new - found).max() < 1e-4:
            found = new
            break
        found = new
    out = np.zeros(width + 1)
    out[:-1][used], out[-1] = found[:-1], found[-1]
    return out


@dataclass
class QualityModel:
    """The weights of both views, the limits of the page's numbers, and how to read the views alone and together."""

    weights: tuple[np.ndarray, np.ndarray]
    edges: np.ndarray
    alone: tuple[np.ndarray, np.ndarray]
    combine: np.ndarray

    def views(self, texts: list[bytes], names: pd.DataFrame) -> tuple[View, View]:
        return word_view(texts), page_view(page_numbers(texts), names, self.edges)

    def score(self, texts: list[bytes], names: pd.DataFrame) -> np.ndarray:
        """The chance that each document is good; 0 for texts without words."""
        views = self.views(texts, names)
        chance = _chance(np.column_stack([v.score(w) for v, w in zip(views, self.weights, strict=True)]), self.combine)
        return np.where(np.bincount(views[0].owner, minlength=len(texts)) > 0, chance, 0.0)


def _chance(scores: np.ndarray, combine: np.ndarray) -> np.ndarray:
    return _share(np.clip(scores, _LOW, _HIGH) @ combine[:-1] + combine[-1])


def _calibrate(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the scores and an intercept, fitted to held-out labels; never negative for a score."""
    x = np.column_stack([np.clip(scores, _LOW, _HIGH), np.ones(len(good))])
    start = weights = np.append(np.ones(scores.shape[1]), 0.0)
    bend = x.T @ x / 4 + np.eye(len(start))  # no logistic loss curves more than this, so every step goes down
    for _ in range(500):
        weights = weights - np.linalg.solve(bend, x.T @ (_share(x @ weights) - good) + weights - start)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _texts(column: pd.Series) -> list[bytes]:
    return [(t or "").encode() for t in column]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows with their texts as bytes, in parts of bounded size."""
    for batch in batches:
        for first, own in blocks(_texts(batch["text"])):
            yield batch.iloc[first : first + len(own)], own


_WEIGHTS = "part int, place long, value double"


def _collected(rows: DataFrame, sizes: list[int]) -> list[np.ndarray]:
    """Arrays of known sizes from rows of ``part, place, value``."""
    found, out = rows.toPandas(), [np.zeros(n) for n in sizes]
    for part, own in found.groupby("part"):
        out[part][own["place"].to_numpy()] = own["value"].to_numpy()
    return out


def _first_model(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views and the page's limits, learned in one task from the labelled documents."""
    sizes = [(1 << WORD_BITS) + 1, _NUMBERS * _BUCKETS + _NAMES + 1, _NUMBERS * len(_QUANTILES)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(rows[["source", "lang", "label"]], word_view(texts), page_numbers(texts)) for rows, texts in _parts(batches)]
        if not parts:
            return
        seen, numbers = pd.concat([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
        good = seen["label"].to_numpy(float)
        edges = np.quantile(numbers, _QUANTILES, axis=0).T
        views = _together([p[1] for p in parts]), page_view(numbers, seen[["source", "lang"]], edges)
        del parts
        for part, view in enumerate(views):
            weights = np.zeros(sizes[part])
            weights[-1] = np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))
            weights += correction(view, good, weights)
            place = np.flatnonzero(weights)
            yield pd.DataFrame({"part": part, "place": place, "value": weights[place]})
        yield pd.DataFrame({"part": 2, "place": np.arange(edges.size), "value": edges.ravel()})

    *weights, edges = _collected(rows.coalesce(1).mapInPandas(learn, _WEIGHTS), sizes)
    return weights, edges.reshape(_NUMBERS, -1)


def _judged(held_out: DataFrame, weights: list[np.ndarray], changes: list[np.ndarray], edges: np.ndarray) -> QualityModel:
    """The model with as much of the changes as held-out documents favour, calibrated on them."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _parts(batches):
            views = word_view(texts), page_view(page_numbers(texts), rows[["source", "lang"]], edges)
            scores = [v.score(w) for pair in (weights, changes) for v, w in zip(views, pair, strict=True)]
            yield pd.DataFrame(dict(zip(columns, scores, strict=True))).assign(label=rows["label"].to_numpy())

    columns = ["said", "looks", "said_change", "looks_change"]
    seen = held_out.mapInPandas(judge, ", ".join(f"{c} double" for c in columns) + ", label int").toPandas()
    scores, moved, good = seen[columns[:2]].to_numpy(), seen[columns[2:]].to_numpy(), seen["label"].to_numpy(float)
    tried = []
    for steps in product(_STEPS if any(c.any() for c in changes) else [0.0], repeat=2):
        combine = _calibrate(scores + moved * steps, good)
        chance = np.clip(_chance(scores + moved * steps, combine), 1e-6, 1 - 1e-6)
        tried.append((steps, combine, -np.log(np.where(good == 1, chance, 1 - chance))))
    # Held-out documents can't show the use of words that only others have, so as much is kept as does no clear harm.
    least = min((loss for _, _, loss in tried), key=lambda loss: loss.sum())
    harmless = [t for t in tried if t[2].sum() <= least.sum() * (1 + _HARM[0]) + _HARM[1] * len(good)]
    steps, combine, loss = max(harmless, key=lambda t: (sum(t[0]), -t[2].sum()))
    alone = tuple(_calibrate((scores + moved * steps)[:, [i]], good) for i in (0, 1))
    log.info("quality: share of each view's lessons that is kept %s, loss on held-out documents %.4f", steps, loss.sum() / max(len(good), 1))
    return QualityModel(tuple(w + c * s for w, c, s in zip(weights, changes, steps, strict=True)), edges, alone, combine)


def _exchanged(rows: DataFrame, model: QualityModel) -> list[np.ndarray]:
    """What each view's weights should gain from what the other one is sure of, over all ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def lessons(rows: list[pd.DataFrame], said: list[View], pages: list[View]) -> Iterator[pd.DataFrame]:
        own, label = shared.value, np.concatenate([r["label"].to_numpy() for r in rows])
        views = _together(said), _together(pages)
        scores = [v.score(w) for v, w in zip(views, own.weights, strict=True)]
        chance = [_chance(s[:, None], a) for s, a in zip(scores, own.alone, strict=True)]
        for part, view in enumerate(views):
            other = chance[1 - part]
            # Where the other view is unsure, a document is to keep its score; that holds the weights in place.
            target = np.where(np.abs(other - 0.5) >= SURE - 0.5, other > 0.5, _share(scores[part]))
            change = correction(view, np.where(label >= 0, label, target), own.weights[part])
            count = np.append(np.bincount(view.feature, minlength=len(change) - 1), view.size)
            place = np.flatnonzero(count >= _LEAST_DOCUMENTS)
            yield pd.DataFrame({"part": part, "place": place, "n": count[place], "change": change[place] * count[place]})

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group: tuple[list, list, list] = [], [], []
        for own, texts in _parts(batches):
            said, page = shared.value.views(texts, own[["source", "lang"]])
            for held, new in zip(group, (own[["label"]], said, page), strict=True):
                held.append(new)
            if sum(v.size for v in group[1]) >= GROUP_DOCUMENTS or sum(len(v.feature) for v in group[1]) >= _GROUP_FEATURES:
                yield from lessons(*group)
                group = [], [], []
        if group[0]:
            yield from lessons(*group)

    changes = rows.mapInPandas(teach, "part int, place long, n long, change double")
    mean = changes.groupBy("part", "place").agg((F.sum("change") / F.sum("n")).alias("value"))
    return _collected(mean, [len(w) for w in model.weights])


def train_quality_model(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, rounds: int = ROUNDS) -> QualityModel | None:
    """Learn from ``labels`` and from all documents; without a labelled document there is no model.

    Low quality and toxicity both make a document bad.  A row that lacks the
    label which would decide counts as unlabelled.  Of a document labelled more
    than once, the worst label counts.  At most ``labelled_rows`` labels are
    used, chosen by a hash of the document's id; a quarter of them is held out.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    marks = labels.select("doc_id", F.when(bad, 0).when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).alias("label"))
    marks = marks.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = cut_lineage(marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id", "left")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    labelled = cut_lineage(rows.where("label is not null"))
    if labelled.isEmpty():
        return None
    weights, edges = _first_model(labelled.where(~held_out))
    tested = labelled.where(held_out)
    model = _judged(tested, weights, [np.zeros_like(w) for w in weights], edges)
    rest = rows.where(F.col("label").isNull() | ~held_out).withColumn("label", F.coalesce("label", F.lit(-1)))
    for _ in range(rounds):
        before, model = model, _judged(tested, list(model.weights), _exchanged(rest, model), edges)
        if all(np.array_equal(a, b) for a, b in zip(before.weights, model.weights, strict=True)):
            break  # another exchange would say the same
    return replace(model, weights=tuple(w.astype(np.float32) for w in model.weights))


def quality_score(spark: SparkSession, model: QualityModel | None) -> Column:
    """The chance that a document is good, from its ``text``, ``source`` and ``lang``; NULL without a model."""
    if model is None:
        return F.lit(None).cast("double")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        names, texts = pd.DataFrame({"source": source, "lang": lang}), _texts(text)
        parts = [shared.value.score(own, names.iloc[k : k + len(own)]) for k, own in blocks(texts)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score("text", "source", "lang")


def score_documents(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``quality_score`` and ``good``, which replace columns of these names.

    Missing texts and texts without words score 0.  Without a model both are NULL.
    """
    scored = docs.withColumn("quality_score", quality_score(docs.sparkSession, model))
    return scored.withColumn("good", F.col("quality_score") >= threshold)


def good_documents(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that aren't rejected, as they are; without a model, all of them."""
    return docs if model is None else docs.where(quality_score(docs.sparkSession, model) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return score_documents(docs, train_quality_model(docs, labels)).select("doc_id", "quality_score", "good")
