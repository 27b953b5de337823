"""Physical plans: filters reach the scan, joins stay equi-joins, Python stays out."""

from __future__ import annotations

from firmgeo.operators import search as S
from firmgeo.plans import ingest_jobs, locate_jobs, report_jobs, search_jobs
from firmgeo.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_box_reaches_the_scan(spark, sf001):
    p = plan(search_jobs.radius_search(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in p
    assert "LessThanOrEqual(longitude" in p
    assert "TakeOrderedAndProject" in p


def test_search_city_branch_broadcasts_requests(spark, sf001):
    p = plan(search_jobs.search_companies(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_pending_filters_reach_the_scan(spark, sf001):
    p = plan(locate_jobs.fill_postcode_mean(spark, sf001))
    assert "PushedFilters: [Or(IsNull(latitude),IsNull(longitude))]" in p


def test_release_filter_reaches_the_scan(spark, sf001):
    p = plan(ingest_jobs.build_registry(spark, sf001))
    assert "EqualTo(release,2026-05)" in p and "GreaterThanOrEqual(n_fields,30)" in p


def test_no_python_in_registered_jobs(spark, sf001):
    jobs = [search_jobs.radius_search, search_jobs.radius_join, search_jobs.search_companies,
            report_jobs.kpi_summary, report_jobs.map_layer, report_jobs.spread_points,
            report_jobs.activity_density, report_jobs.company_cards, ingest_jobs.build_registry,
            ingest_jobs.release_changes, locate_jobs.fill_same_address, locate_jobs.address_requests,
            locate_jobs.cache_lookup, locate_jobs.best_candidate, locate_jobs.refine_locations,
            locate_jobs.locate_from_responses]
    for job in jobs:
        p = plan(job(spark, sf001))
        assert not any(n in p for n in PYTHON_NODES), job.__name__


def test_column_pruning_on_narrow_reports(spark, sf001):
    p = plan(report_jobs.classify_precision(spark, sf001))
    assert "ReadSchema: struct<id:bigint,geocoding_nivel:string>" in p
    p2 = plan(S.filter_region(T.registry(spark, sf001)).select("id"))
    assert "ReadSchema: struct<id:bigint,latitude:double,longitude:double>" in p2
