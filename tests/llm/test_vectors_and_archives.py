"""Vector search, vector duplicates and web archives against brute force, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from firmgeo.llm import embedding_dedup, topk_search, warc
from firmgeo.operators.graph import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, vector int, n int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions, a large group of near copies, a few pairs, exact ties and odd rows."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:300] = x[100] + 0.02 * rng.normal(size=(200, 16))
    x[400:420] = x[420:440] * 2
    rows = [(i, v.tolist(), None, 1, 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(600 + i, v, 0, 1, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), x


def test_top_k_equals_brute_force(vectors):
    df, x = vectors
    usable = topk_search.scaled(df)
    rows = topk_search.top_k(usable, usable.where("vec_id % 50 = 0"), 7).collect()
    whole = np.vstack([np.floor(64 * x.astype(float)), np.zeros(16)]).astype(np.int64)
    ids, want = np.append(np.arange(600), 602), set()
    for q, query in zip(ids, whole, strict=True):
        if q % 50 == 0:
            scores = whole @ query
            best = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:7]
            want |= {(int(q), r + 1, int(ids[k]), int(scores[k])) for r, k in enumerate(best)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == want


def test_vector_links_against_brute_force(vectors):
    df, x = vectors
    found = embedding_dedup.near_duplicate_vectors(df)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = {r.vec_id: r for r in found.collect()}
    got = np.array([rows[i].n_links for i in range(600)])
    assert len(rows) == 606 and (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert {rows[i].component_id for i in range(100, 300)} == {100} and rows[420].component_id == 400
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(600, 606))
    assert embedding_dedup.audit_recall(df, found) >= 0.9


@pytest.mark.parametrize("centre_rows", [8, 100_000])
def test_groups_of_equal_and_almost_equal_vectors(spark, monkeypatch, centre_rows):
    # Invented vectors: groups of 20, 100 and 300, once equal and once slightly apart, among loners; with and without common centres.
    monkeypatch.setattr(embedding_dedup, "CENTRE_ROWS", centre_rows)
    monkeypatch.setattr(embedding_dedup, "SHARD_ROWS", 200)
    rng = np.random.default_rng(6)
    parts = [rng.normal(size=(1200, 32))]
    for size in (20, 100, 300):
        for noise in (0, 0.03):
            parts.append(rng.normal(size=32) + noise * rng.normal(size=(size, 32)))
    x = np.concatenate(parts)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, rows[1300]], "vec_id long, embedding array<double>").repartition(3)
    found = embedding_dedup.near_duplicate_vectors(df).collect()
    assert len(found) == len(x) + 1
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (n - 1, int(near[i].argmax())) for i, n in enumerate(near.sum(axis=1))}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in rows} == {(i, 0) for i in range(51)} | {(i, 100) for i in range(100, 150)}


def test_archives_round_trip(spark, tmp_path):
    html = {0: "<p>a</p>", 1: "<p>é\r\n\r\nb</p>", 2: "<p>a</p>", 3: None, 4: "", 5: "<p>a</p>"}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x.example/a b\n{i}", h, 1) for i, h in html.items()],
                                  "page_id long, url string, html string, payload int").repartition(3)
    files = warc.write_archives(pages, str(tmp_path))
    rows = {r.page_id: r for r in warc.read_archives(str(tmp_path), files).collect()}
    first: dict[bytes, int] = {}
    for i, h in html.items():
        data = (h or "").encode()
        original = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        got = rows[i]
        assert (got.payload_bytes, got.payload_digest) == (len(data), digest)
        assert (got.record_type, got.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert got.payload == (data if original == i else None)
    assert warc.resolve_revisits(pages, 3).where("refers_to is not null").count() == 2


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert topk_search.top_k(topk_search.scaled(none), topk_search.scaled(none)).count() == 0
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(str(tmp_path), warc.write_archives(pages, str(tmp_path))).count() == 0
