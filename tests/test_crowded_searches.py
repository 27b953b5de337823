"""Searches over crowded places meet little more than the rows that they return.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmgeo.operators import search as S
from firmgeo.plans import report_jobs, search_jobs

from .rows import registry
from .test_plans import plan

ASKED = "request_id long, _clat double, _clon double, _km double, _limit int, _term string"


@pytest.fixture(scope="module")
def city(spark):
    """A grid of 60 by 60 companies about 100 m apart, and 300 companies at one place."""
    grid = [{"id": 60 * i + j, "cnpj": f"{60 * i + j:014d}", "latitude": -24.0 + i / 1000, "longitude": -50.0 + j / 1000,
             "cnae_principal": str((i + j) % 7)} for i in range(60) for j in range(60)]
    centre = [{"id": 5000 + i, "cnpj": f"{9000 - i:014d}", "latitude": -23.97, "longitude": -49.97, "cnae_principal": str(i % 3)}
              for i in range(300)]
    return registry(spark, grid + centre).localCheckpoint()


def test_wide_searches_look_no_further_than_their_limit_needs(spark, city):
    asked = spark.createDataFrame([(1, -24.0, -50.0, 200.0, 20, ""), (2, -23.95, -49.95, 50.0, 5, "")], ASKED).withColumn("_topic", F.lit(""))
    cut = S.within_reach(city.withColumn("_topic", F.lit("")), asked)
    pairs = S.radius_candidates(city, cut.drop("_topic")).groupBy("request_id").count().collect()
    assert {r["request_id"] for r in pairs} == {1, 2}
    assert all(r["count"] <= 80 for r in pairs)


@pytest.mark.parametrize("term", [None, "3", "0"])
def test_crowded_answers_equal_the_single_search(spark, city, term):
    places = [(-24.0, -50.0, 200.0, 20), (-23.97, -49.97, 50.0, 7), (-23.97, -49.97, 50.0, 400), (-23.96, -49.99, 0.3, 500)]
    asked = spark.createDataFrame([(i, *p, term) for i, p in enumerate(places)], ASKED)
    joined = S.radius_join(city, asked).orderBy("request_id", "rank").collect()
    for i, (lat, lon, km, limit) in enumerate(places):
        single = [r["id"] for r in S.radius_search(city, lat, lon, km, limit, term).collect()]
        assert [r["id"] for r in joined if r["request_id"] == i] == single


def test_equal_searches_share_one_ranking(spark, city, monkeypatch):
    asked = spark.createDataFrame([(i, -24.0, -50.0, 3.0, 5 + i, None) for i in range(40)], ASKED)
    met, candidates = [], S.radius_candidates

    def counted(reg, centres, *more):
        met.append(centres.count())
        return candidates(reg, centres, *more)

    monkeypatch.setattr(S, "radius_candidates", counted)
    rows = S.radius_join(city, asked).collect()
    assert met == [1]
    first = [r["id"] for r in S.radius_search(city, -24.0, -50.0, 3.0, 44).collect()]
    for i in (0, 17, 39):
        assert [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["request_id"] == i] == first[:5 + i]


@pytest.mark.parametrize(("limit", "km", "in_parts"), [(7, 1.0, ["_spot"]), (400, 50.0, [])])
def test_rows_move_once_unless_a_place_is_crowded(spark, city, monkeypatch, limit, km, in_parts):
    ranked, top = [], S.top_per_request

    def noted(*args, key="request_id", **more):
        ranked.append(key)
        return top(*args, key=key, **more)

    monkeypatch.setattr(S, "top_per_request", noted)
    rows = S.radius_join(city, spark.createDataFrame([(1, -23.97, -49.97, km, limit, None)], ASKED)).orderBy("rank").collect()
    assert ranked == in_parts
    assert [r["id"] for r in rows] == [r["id"] for r in S.radius_search(city, -23.97, -49.97, km, limit).collect()]


def test_searches_that_find_far_more_than_their_limit_are_ranked_in_parts(spark, monkeypatch):
    # 200 companies within a few metres of each other, none at the position of another.
    near = registry(spark, [{"id": i, "cnpj": f"{i:014d}", "latitude": -24.0 + i * 1e-7, "longitude": -50.0} for i in range(200)])
    asked = [(1, -24.0, -50.0, 15.0, 5, None), (2, -24.0, -50.0, 15.0, 150, None)]
    ranked, top = [], S.top_per_request
    monkeypatch.setattr(S, "top_per_request", lambda *args, **more: ranked.append(1) or top(*args, **more))
    rows = S.radius_join(near, spark.createDataFrame([(i, a + i / 1e7, *rest) for i, a, *rest in asked], ASKED)).collect()
    assert ranked == [1]
    for i, lat, lon, km, limit, _ in asked:
        single = [r["id"] for r in S.radius_search(near, lat + i / 1e7, lon, km, limit).collect()]
        assert [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["request_id"] == i] == single


@pytest.mark.parametrize(("filtered", "asked"), [(True, [1, 3, 4]), (False, [1, 3])])
def test_requests_that_ask_the_same_share_a_view(spark, filtered, asked):
    rows = [(1, "São Jorge", "pr", None, "todos", None), (2, "SAO JORGE", " PR", None, "todos", ""),
            (3, "São Jorge", "PR", "47", "todos", None), (4, "São Jorge", "PR", None, "email", None)]
    requests = spark.createDataFrame(rows, "request_id long, cidade string, uf string, term string, contact string, q string").withColumns(
        {"km": F.lit(None).cast("double"), "limit_rows": F.lit(5), "latitude": F.lit(None).cast("double"), "longitude": F.lit(None).cast("double")})
    met = []

    def view(some):
        met.extend(sorted(r["request_id"] for r in some.collect()))
        return some.select("request_id", F.col("request_id").alias("of"))

    found = {r["request_id"]: r["of"] for r in S.for_all_alike(view, requests, filtered).collect()}
    assert met == asked
    assert found == {1: 1, 2: 1, 3: 3, 4: 4 if filtered else 1}


JOBS = [
    report_jobs.export_search_excel,
    report_jobs.kpi_summary,
    report_jobs.map_layer,
    report_jobs.paginate,
    report_jobs.tag_activity_rank,
    report_jobs.top_activities,
    report_jobs.map_extent,
    search_jobs.search_companies,
    report_jobs.sort_results,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_answers_are_ranked_without_their_details(spark, sf0001, job):
    stored = [line for line in plan(job(spark, sf0001)).splitlines() if "ExistingRDD" in line]
    assert stored and not any("razao_social" in line for line in stored)
