"""Searches at the edges of the map and of the pattern rules, and jobs that continue from each other.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmgeo.config import new_folder, read_if_present
from firmgeo.functions.text import fold
from firmgeo.operators import search as S
from firmgeo.plans import ingest_jobs, locate_jobs, search_jobs
from firmgeo.schemas import REGISTRY
from firmgeo.sources import tables as T
from firmgeo.sources.exports import export_csv


def registry(spark, points):
    rows = [(i, f"{i:014d}", lat, lon) for i, (lat, lon) in enumerate(points)]
    slim = spark.createDataFrame(rows, "id long, cnpj string, latitude double, longitude double")
    return slim.select(*[F.col(f.name) if f.name in slim.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REGISTRY.fields])


@pytest.mark.parametrize("km", [15.0, 900.0, 19_000.0])
@pytest.mark.parametrize("centre", [(0.0, 179.99), (0.0, -179.99), (89.95, 10.0), (-24.1, -50.6)])
def test_radius_join_equals_the_single_search(spark, km, centre):
    reg = registry(spark, [(0.0, 179.95), (0.0, -179.95), (89.9, 100.0), (89.9, -80.0), (-24.1, -50.5), (-24.2, -50.6), (30.0, 30.0), (5.0, 180.0)])
    asked = spark.createDataFrame([(1, *centre, km, 5000)], "request_id long, _clat double, _clon double, _km double, _limit int")
    single = [r.id for r in S.radius_search(reg, *centre, km, 5000).collect()]
    joined = sorted(S.radius_join(reg, asked).collect(), key=lambda r: r["rank"])
    assert [r.id for r in joined] == single and len(single) >= 1


def test_backslashes_and_accents_in_terms(spark):
    df = spark.createDataFrame([("1", "a 50%\\x b"), ("2", "a 50 b")], "cnae_principal string, descricao_cnae string")
    assert [r.cnae_principal for r in S.filter_activity(df, "50%\\x").collect()] == ["1"]
    assert spark.range(1).select(fold(F.lit("Ẽrê ção"))).first()[0] == "ERE CAO"


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), REGISTRY).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"deliberately not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "bad"), REGISTRY).count()


def test_csv_keeps_empty_and_missing_apart(spark, tmp_path):
    reg = registry(spark, [(1.0, 1.0), (2.0, 2.0)]).withColumn("bairro", F.when(F.col("id") == 0, F.lit("")))
    assert [r.bairro for r in export_csv(reg, str(tmp_path / "out.csv")).collect()] == ["", None]


def test_jobs_continue_from_stored_results(spark, sf001):
    loaded, located, cache, runs = (new_folder(spark, n) for n in ("loaded", "located", "cache", "runs"))
    before = {r.cnpj for r in T.registry(spark, sf001).where("cnpj is not null").select("cnpj").collect()}
    ingest_jobs.ingest_release(spark, sf001, save_to=loaded)
    assert {r.cnpj for r in T.registry(spark, sf001, loaded).collect()} >= before
    for _ in range(2):
        found = locate_jobs.geocode_by_postcode(spark, sf001, registry_path=loaded, cache_path=cache, runs_path=runs,
                                                save_to=located if _ == 0 else None)
    assert found.where("latitude is not null").count() > T.registry(spark, sf001, loaded).where("latitude is not null").count()
    answers = read_if_present(spark, cache, T.TABLE_SCHEMAS["geocode_cache"], recursiveFileLookup=True)
    assert answers.count() == answers.select("cache_key").distinct().count()  # the second run asked nothing
    assert search_jobs.radius_join(spark, sf001, registry_path=located).count() > search_jobs.radius_join(spark, sf001, registry_path=loaded).count()
