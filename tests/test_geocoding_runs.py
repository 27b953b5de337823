"""Laws of the geocoding runs on the regular tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from firmgeo.functions.geo import pending
from firmgeo.operators import geocode as G
from firmgeo.operators import requests as R
from firmgeo.plans import locate_jobs
from firmgeo.sources import tables as T
from firmgeo.sources.cache import start_cache

from .rows import by_id


def test_second_resolve_with_extended_cache_asks_nothing(spark, sf001):
    reg = T.registry(spark, sf001)
    reqs = R.address_requests(reg.filter(pending() & F.col("cidade").isin(T.target_cities(spark, sf001))),
                              "gazetteer")
    cache = start_cache(spark, T.read_table(spark, sf001, "geocode_cache"), tempfile.mkdtemp(prefix="cache-"))
    gaz = T.read_table(spark, sf001, "gazetteer")
    first = G.resolve_requests(reqs, cache.read(), gaz)
    n = first.count()
    assert n > 0
    cache.append(first.select("cache_key", "value_json"))
    assert G.resolve_requests(reqs, cache.read(), gaz).count() == 0


def _located(df):
    return {k: (r["latitude"], r["longitude"]) for k, r in by_id(df).items()
            if r["latitude"] is not None and r["longitude"] is not None}


def test_runs_never_move_located_rows(spark, sf001):
    before = _located(T.registry(spark, sf001))
    for job in (locate_jobs.geocode_by_postcode, locate_jobs.geocode_by_address,
                locate_jobs.locate_from_responses, locate_jobs.geocode_single_line):
        out = by_id(job(spark, sf001))
        assert len(out) == T.registry(spark, sf001).count()
        for k, pt in before.items():
            assert (out[k]["latitude"], out[k]["longitude"]) == pt, job.__name__


def test_postcode_run_points_come_from_the_gazetteer(spark, sf001):
    out = locate_jobs.geocode_by_postcode(spark, sf001)
    hits = out.filter(F.col("geocoding_origem") == "gazetteer_cep")
    assert hits.count() > 0
    gaz = T.read_table(spark, sf001, "gazetteer").select("latitude", "longitude").distinct()
    assert hits.select("latitude", "longitude").distinct().join(gaz, ["latitude", "longitude"], "left_anti").count() == 0


def test_address_run_counts_every_sampled_row(spark, sf001):
    out = locate_jobs.geocode_by_address(spark, sf001, limit=150, batch=100)
    exact = out.filter(F.col("geocoding_origem") == "gazetteer").count()
    assert 0 < exact <= 150


def test_address_run_with_group_samplers_and_propagation(spark, sf001):
    before = _located(T.registry(spark, sf001))
    for sample in ("postcode", "popular_neighbourhood"):
        out = locate_jobs.geocode_by_address(spark, sf001, sample=sample, limit=60, batch=30, max_batches=2,
                                             propagate=True)
        rows = by_id(out)
        assert len(rows) == T.registry(spark, sf001).count()
        for k, pt in before.items():
            assert (rows[k]["latitude"], rows[k]["longitude"]) == pt
        exact = [r for r in rows.values() if r["geocoding_origem"] == "gazetteer"]
        assert 0 < len(exact) <= 60
