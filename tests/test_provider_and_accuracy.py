"""Geocoding in rounds and the accuracy of the fills against plain-Python versions of their rules."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from firmgeo.functions.geo import pending
from firmgeo.operators import accuracy
from firmgeo.operators import geocode as G
from firmgeo.operators import provider as P
from firmgeo.operators import requests as R
from firmgeo.plans import locate_jobs
from firmgeo.schemas import REGISTRY
from firmgeo.sources import tables as T


@pytest.mark.parametrize("provider", ["nominatim", "google"])
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_provider_is_asked_step_by_step(spark, tables, provider, request):
    tables_dir, folder = request.getfixturevalue(tables), tempfile.mkdtemp(prefix="provider-")
    reg = locate_jobs.impute_cascade(spark, tables_dir)
    todo = reg.where(pending() & F.col("cidade").isin(T.target_cities(spark, tables_dir)))
    reqs = R.address_requests(todo, provider)
    cached = {r.cache_key: r.status for r in G.cache_lookup(reqs, T.read_table(spark, tables_dir, "geocode_cache")).collect()}
    answers = {}
    responses = T.read_table(spark, tables_dir, "provider_responses").where(F.col("provider") == provider)
    order = {r.response_id: (r.received_at, r.response_id) for r in responses.collect()}
    for r in sorted(G.best_candidate(responses).collect(), key=lambda r: order[r.response_id]):
        answers[r.request_key] = r
    ladders = defaultdict(list)
    for r in reqs.collect():
        ladders[r.id].append((r.step, r.cache_key))
    asked, located = defaultdict(set), set()
    for row, ladder in ladders.items():
        for _, key in sorted(ladder):
            status = cached[key]
            if status == "unknown":
                asked[key].add(row)
                status = answers[key].status if key in answers else "error"
            if status == "hit":
                located.add(row)
                break
    runs = [locate_jobs.geocode_with_provider(spark, tables_dir, provider, cache_path=f"{folder}/cache", save_to=f"{folder}/{i}").collect()
            for i in range(2)]
    assert {r.cache_key: r.rows for r in runs[0]} == {k: len(v) for k, v in asked.items()}
    assert len(runs[0]) == len(asked)
    for r in runs[0]:
        a = answers.get(r.cache_key)
        assert (r.status, r.latitude, r.longitude) == ((a.status, a.latitude, a.longitude) if a else ("error", None, None))
    failed = {r.cache_key for r in runs[0] if r.status == "error"}
    assert {r.cache_key for r in runs[1]} == failed
    exact = T.registry(spark, tables_dir, f"{folder}/0").where((F.col("geocoding_nivel") == "exato") & (F.col("geocoding_origem") == provider))
    assert located <= {r.id for r in exact.collect()}


def test_an_outside_provider_gets_each_request_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="calls-")

    def service(request: dict) -> dict | None:
        # A made-up service: it keeps a note of every call, knows some places, and fails for one city.
        with open(tempfile.mktemp(dir=folder), "w") as note:
            note.write(repr(sorted(request.items())))
        text = repr(request)
        if "ARAUNA" in text:
            raise OSError("no answer")
        return {"latitude": -24.1, "longitude": -50.6, "display_name": "there"} if "1" in text else None

    asked = locate_jobs.geocode_with_provider(spark, sf001, ask=lambda todo: G.call_provider(todo, service, partitions=2, delay=0)).collect()
    calls = [open(os.path.join(folder, name)).read() for name in os.listdir(folder)]
    assert len(calls) == len(set(calls)) == len(asked)
    assert {r.status for r in asked} == {"hit", "miss", "error"}


def vincenty_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Length of the geodesic on the WGS84 spheroid."""
    if (lat1, lon1) == (lat2, lon2):
        return 0.0
    a, f = 6378137.0, 1 / 298.257223563
    b, u1, u2 = a * (1 - f), *(math.atan((1 - f) * math.tan(math.radians(x))) for x in (lat1, lat2))
    lam = wanted = math.radians(lon2 - lon1)
    for _ in range(100):
        sin_s = math.hypot(math.cos(u2) * math.sin(lam), math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        cos_s = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        s, sin_a = math.atan2(sin_s, cos_s), math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_s
        cos2_a = 1 - sin_a**2
        mid = cos_s - 2 * math.sin(u1) * math.sin(u2) / cos2_a if cos2_a else 0.0
        c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
        before, lam = lam, wanted + (1 - c) * f * sin_a * (s + c * sin_s * (mid + c * cos_s * (2 * mid**2 - 1)))
        if abs(lam - before) < 1e-13:
            break
    k = cos2_a * (a * a - b * b) / (b * b)
    big_a = 1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))
    big_b = k / 1024 * (256 + k * (-128 + k * (74 - 47 * k)))
    turn = big_b * sin_s * (mid + big_b / 4 * (cos_s * (2 * mid**2 - 1) - big_b / 6 * mid * (4 * sin_s**2 - 3) * (4 * mid**2 - 3)))
    return b * big_a * (s - turn) / 1000


def digits(x) -> str:
    return re.sub("[^0-9]", "", x or "")


def clean(x) -> str:
    return (x or "").strip().upper()


def accuracy_by_hand(registry: list, centres: dict) -> dict:
    located = [r for r in registry if r.latitude is not None and r.longitude is not None]

    def others(row, key):
        return [r for r in located if r is not row and key(r) == key(row)]

    def address(row):
        if not clean(row.logradouro) or not clean(row.numero):
            return None
        near = others(row, lambda r: (r.cidade, r.uf, digits(r.cep), clean(r.logradouro), clean(r.numero)))
        return (min(r.latitude for r in near), min(r.longitude for r in near)) if near else None

    def mean(part, least):
        def place(row):
            near = others(row, lambda r: (r.cidade, r.uf, part(r))) if part(row) else []
            return tuple(sum(x) / len(near) for x in zip(*((r.latitude, r.longitude) for r in near), strict=True)) if len(near) >= least else None
        return place

    methods = {"same_address": address, "postcode": mean(lambda r: digits(r.cep), 2), "neighbourhood": mean(lambda r: clean(r.bairro), 3),
               "city": lambda r: centres[r.cidade]}
    errors = defaultdict(list)
    for row in located:
        if (row.geocoding_nivel or "").lower() == "exato" and row.cidade in centres:
            for method, place in methods.items():
                given = place(row)
                errors[method, row.cidade].append(given and vincenty_km(row.latitude, row.longitude, *given))
    out = {}
    for key, found in errors.items():
        placed = [x for x in found if x is not None]
        middle = float(Decimal(median(placed)).quantize(Decimal("0.001"), ROUND_HALF_UP)) if placed else None
        out[key] = (len(found), len(placed), sum(x <= 1 for x in placed), middle)
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_fill_accuracy_equals_placing_each_row_alone(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    centres = {r.cidade: (r.latitude, r.longitude) for r in T.city_centres(spark, tables_dir).collect()}
    want = accuracy_by_hand(T.registry(spark, tables_dir).collect(), centres)
    found = {(r.method, r.cidade): (r["rows"], r.placed, r.within_1km, r.median_km) for r in locate_jobs.fill_accuracy(spark, tables_dir).collect()}
    assert want
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, abs=0.00101), key


def test_rows_that_share_a_smallest_position_keep_it(spark):
    # Invented companies: three share an address, two of them the smallest latitude.
    rows = [(i, "ARAUNA", "PR", "RUA A", "1", lat, -50.8, "EXATO") for i, lat in enumerate([-24.1, -24.1, -24.0])]
    own = spark.createDataFrame(rows, "id long, cidade string, uf string, logradouro string, numero string, latitude double, longitude double, geocoding_nivel string")
    reg = own.select(*[c if c in own.columns else F.lit(None).cast(REGISTRY[c].dataType).alias(c) for c in REGISTRY.names])
    centres = spark.createDataFrame([("ARAUNA", "PR", -24.1, -50.8)], "cidade string, uf string, latitude double, longitude double")
    found = {r.method: r for r in accuracy.fill_accuracy(reg, centres).collect()}
    assert (found["same_address"].placed, found["same_address"].within_1km, found["same_address"].median_km) == (3, 2, 0.0)
    assert (found["postcode"].placed, found["neighbourhood"].placed, found["city"].placed) == (0, 0, 3)


def test_exact_median_over_bins(spark):
    values = {"a": [5.0], "b": [1.0, 2.0], "c": [0.1] * 5 + [0.2] * 5, "d": [3.0, 1.0, 2.0001, 2.0002, None], "e": [None], "f": [7.0] * 9 + [1.0]}
    rows = spark.createDataFrame([(g, v) for g, own in values.items() for v in own], "g string, v double")
    found = {r.g: r["median"] for r in accuracy.exact_median(rows, ["g"], "v", 0.001).collect()}
    assert found == {g: pytest.approx(median([v for v in own if v is not None])) for g, own in values.items() if g != "e"}


def test_no_requests_ask_nothing(spark, sf001):
    cache = locate_jobs._work_cache(spark, sf001)
    none = R.address_requests(T.registry(spark, sf001).limit(0), "nominatim")
    asked, states = P.ask_in_rounds(none, cache, P.recorded_provider(T.read_table(spark, sf001, "provider_responses"), "nominatim"))
    assert asked.count() == states.count() == 0
