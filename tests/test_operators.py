"""Hand-worked cases for the operators, on small rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from firmgeo.operators import geocode as G
from firmgeo.operators import impute as I
from firmgeo.operators import reports as RP
from firmgeo.operators import requests as R
from firmgeo.operators import sampling as SM
from firmgeo.operators import search as S
from firmgeo.schemas import ESTABLISHMENT_FIELDS, ESTABLISHMENT_RECORDS, PROVIDER_RESPONSES

from .rows import by_id, registry

AS_OF = dt.datetime(2026, 6, 1)
CITY = "VALE DOURADO"


def est_record(spark, recs):
    rows = []
    for r in recs:
        fields = {f: "" for f in ESTABLISHMENT_FIELDS}
        fields.update(r)
        rows.append(tuple([fields.pop("release", "2026-05"), fields.pop("file_name", "E0.zip"),
                           fields.pop("record_no", 0), fields.pop("n_fields", 30)]
                          + [fields[f] for f in ESTABLISHMENT_FIELDS]))
    return spark.createDataFrame(rows, ESTABLISHMENT_RECORDS)


def mun(spark):
    return spark.createDataFrame([("0001", CITY, 1), ("0002", "OUTRA", 2)],
                                 "codigo string, descricao string, record_no long")


def test_activity_modes(spark):
    reg = registry(spark, [{"id": 1, "cnae_principal": "4711302", "descricao_cnae": "Comércio varejista"},
                           {"id": 2, "cnae_principal": None, "descricao_cnae": None}])

    def ids(df):
        return sorted(by_id(df))

    assert ids(S.filter_activity(reg, "comércio", "auto")) == []
    assert ids(S.filter_activity(reg, "comércio", "folded")) == [1]
    assert ids(S.filter_activity(reg, "", "prefix")) == [1]
    assert ids(S.filter_activity(reg, "", "either")) == [1, 2]
    assert ids(S.filter_activity(reg, "47 - Comércio", "either")) == [1]
    assert ids(S.filter_activity(reg, "4_11%", "prefix")) == [1]
    assert ids(S.filter_activity(reg, "VAREJ", "either")) == [1]


def test_company_card_mask(spark):
    reg = registry(spark, [{"id": 1, "cnpj": "191000105", "razao_social": "X", "logradouro": "Rua A b",
                            "cidade": CITY}])
    r = RP.company_cards(reg).first()
    assert r["masked"] == "00.000.191/0001-05"
    assert r["name"] == "X"
    assert r["maps_url"] == "https://www.google.com/maps/search/Rua%20A%20b%2C%20VALE%20DOURADO"


def test_same_address_takes_separate_minima(spark):
    base = {"cidade": CITY, "uf": "PR", "cep": "84000-001", "logradouro": "Rua X ", "numero": "1"}
    reg = registry(spark, [dict(base, id=1, latitude=-23.40, longitude=-51.95),
                           dict(base, id=2, latitude=-23.42, longitude=-51.93),
                           dict(base, id=3, logradouro="rua x", cep="84000001")])
    out = by_id(I.fill_same_address(reg, [CITY], AS_OF))
    assert (out[3]["latitude"], out[3]["longitude"]) == (-23.42, -51.95)
    assert out[3]["geocoding_nivel"] == "mesmo_endereco" and out[3]["geocoding_origem"] == "banco"
    assert out[3]["geocoding_atualizado_em"] == AS_OF
    assert out[1]["latitude"] == -23.40


def test_postcode_mean_needs_two_donors(spark):
    base = {"cidade": CITY, "uf": "PR", "cep": "84000001"}
    one = registry(spark, [dict(base, id=1, latitude=-24.0, longitude=-50.0), dict(base, id=9)])
    assert by_id(I.fill_postcode_mean(one, [CITY], AS_OF))[9]["latitude"] is None
    two = registry(spark, [dict(base, id=1, latitude=-24.0, longitude=-50.0),
                           dict(base, id=2, latitude=-24.2, longitude=-50.2), dict(base, id=9)])
    got = by_id(I.fill_postcode_mean(two, [CITY], AS_OF))[9]
    assert got["latitude"] == pytest.approx(-24.1) and got["geocoding_nivel"] == "cep"


def test_neighbourhood_mean_needs_three_donors(spark):
    base = {"cidade": CITY, "uf": "PR", "bairro": "Centro"}
    rows = [dict(base, id=i, latitude=-24.0 - i / 10, longitude=-50.0) for i in (1, 2)]
    assert by_id(I.fill_neighbourhood_mean(registry(spark, rows + [dict(base, id=9)]), [CITY], AS_OF))[9][
        "latitude"] is None
    rows.append(dict(base, id=3, bairro=" centro ", latitude=-24.3, longitude=-50.0))
    got = by_id(I.fill_neighbourhood_mean(registry(spark, rows + [dict(base, id=9)]), [CITY], AS_OF))[9]
    assert got["latitude"] == pytest.approx(-24.2) and got["geocoding_nivel"] == "bairro"


def test_cascade_fills_become_donors(spark):
    base = {"cidade": CITY, "uf": "PR", "cep": "84000001", "logradouro": "RUA A", "numero": "1"}
    reg = registry(spark, [dict(base, id=1, latitude=-24.0, longitude=-50.0),
                           dict(base, id=2), dict(base, id=3, numero="2")])
    centres = spark.createDataFrame([(CITY, "PR", -24.15, -50.64)], "cidade string, uf string, latitude double, longitude double")
    out = by_id(I.impute_cascade(reg, centres, [CITY], AS_OF, ["same_address", "postcode"], checkpoint=False))
    assert out[2]["geocoding_nivel"] == "mesmo_endereco"
    assert out[3]["geocoding_nivel"] == "cep" and out[3]["latitude"] == pytest.approx(-24.0)
    assert out[1]["geocoding_nivel"] == "legado"


def test_fills_never_move_located_rows_and_are_idempotent(spark, sf001):
    from firmgeo.sources import tables as T
    reg = T.registry(spark, sf001)
    centres = T.city_centres(spark, sf001)
    cities = T.target_cities(spark, sf001)
    once = I.impute_cascade(reg, centres, cities, AS_OF, I.STEP_ORDER)
    twice = I.impute_cascade(once, centres, cities, AS_OF, I.STEP_ORDER)
    a, b = by_id(once), by_id(twice)
    assert a == b
    before = by_id(reg)
    for k, r in before.items():
        if r["latitude"] is not None and r["longitude"] is not None:
            assert (a[k]["latitude"], a[k]["longitude"]) == (r["latitude"], r["longitude"])


def test_postcode_sample_prefers_complete_address(spark):
    base = {"cidade": CITY, "uf": "PR", "cep": "84000001", "logradouro": "RUA A"}
    reg = registry(spark, [dict(base, id=1), dict(base, id=2, numero="10")])
    assert [r["id"] for r in SM.sample_by_postcode(reg, [CITY]).collect()] == [2]


def test_unseeded_postcodes_skip_seeded_ones(spark):
    base = {"cidade": CITY, "uf": "PR"}
    reg = registry(spark, [dict(base, id=1, cep="84000001", latitude=-24.0, longitude=-50.0),
                           dict(base, id=2, cep="84000-001"), dict(base, id=3, cep="84000002"),
                           dict(base, id=4, cep="84000002")])
    got = [(r["id"], r["cep"]) for r in SM.unseeded_postcodes(reg, [CITY]).collect()]
    assert got == [(3, "84000002")]


def test_address_ladder_sizes(spark):
    base = {"cidade": CITY, "uf": "PR"}
    reg = registry(spark, [dict(base, id=1, logradouro="Rua A", numero="1", cep="84000001"),
                           dict(base, id=2, logradouro="Rua A", cep="84000001"),
                           dict(base, id=3)])
    counts = {r["id"]: r["count"] for r in R.address_requests(reg).groupBy("id").count().collect()}
    assert counts == {1: 4, 2: 3, 3: 1}
    key = R.address_requests(reg).filter("id = 3").first()["cache_key"]
    assert key == '{"CONSULTA": {"Q": "VALE DOURADO, PR, BRASIL"}, "PROVIDER": "NOMINATIM"}'


def test_best_candidate_takes_first_inside_the_box(spark):
    body = '[{"lat": "-23.0", "lon": "-50.5"}, {"lat": "-23.90", "lon": "-50.35", "display_name": "edge"}]'
    g_ok = ('{"status": "OK", "results": [{"formatted_address": "no loc"}, {"formatted_address": "G",'
            ' "geometry": {"location": {"lat": -24.1, "lng": -50.6}, "location_type": "ROOFTOP"}}]}')
    rows = [(1, "nominatim", "k1", 1, 200, body, AS_OF),
            (2, "nominatim", "k2", 1, 200, "<html>", AS_OF),
            (3, "google", "k3", 1, 200, g_ok, AS_OF),
            (4, "google", "k4", 1, 200, '{"status": "ZERO_RESULTS", "results": []}', AS_OF),
            (5, "google", "k5", 1, 200, '{"status": "OVER_QUERY_LIMIT"}', AS_OF),
            (6, "nominatim", "k6", 1, 500, "[]", AS_OF),
            (7, "nominatim", "k7", 1, 200, "[]", AS_OF)]
    df = spark.createDataFrame(rows, PROVIDER_RESPONSES)
    got = {r["response_id"]: r for r in G.best_candidate(df).collect()}
    assert (got[1]["status"], got[1]["candidate"], got[1]["display_name"]) == ("hit", 2, "edge")
    assert got[2]["status"] == "error"
    assert (got[3]["status"], got[3]["candidate"], got[3]["location_type"]) == ("hit", 2, "ROOFTOP")
    assert got[4]["status"] == "miss" and got[5]["status"] == "error"
    assert got[6]["status"] == "error" and got[7]["status"] == "miss"


def test_radius_search_distances_between_centres(spark, sf001):
    from firmgeo.sources import tables as T
    centres = T.city_centres(spark, sf001)
    pts = centres.select(F.monotonically_increasing_id().alias("id"), F.col("cidade").alias("cnpj"),
                         "latitude", "longitude", "cidade", "uf")
    reg = registry(spark, [{"id": r["id"], "cnpj": r["cnpj"], "latitude": r["latitude"],
                            "longitude": r["longitude"], "cidade": r["cidade"]} for r in pts.collect()])
    lat, lon = T.first_centre(spark, sf001)
    got = [r["distancia_km"] for r in S.radius_search(reg, lat, lon, 15.0).collect()]
    assert got[0] == 0.0 and got == sorted(got) and all(d <= 15.0 for d in got)


def test_search_falls_back_to_city_list(spark):
    reg = registry(spark, [{"id": 1, "cnpj": "A", "cidade": CITY, "uf": "PR", "latitude": -24.3,
                            "longitude": -50.9}, {"id": 2, "cnpj": "B", "cidade": CITY, "uf": "PR"}])
    centres = spark.createDataFrame([(CITY, "PR", -24.0, -50.4)], "cidade string, uf string, latitude double, longitude double")
    reqs = spark.createDataFrame([(1, "Vale Dourado", " pr", None, 1.0, None, "todos", None, None, None, AS_OF)],
                                 "request_id long, cidade string, uf string, term string, km double, limit_rows int, "
                                 "contact string, q string, latitude double, longitude double, requested_at timestamp")
    got = S.search_companies(reg, reqs, centres).collect()
    assert sorted(r["id"] for r in got) == [1, 2] and all(r["distancia_km"] is None for r in got)
