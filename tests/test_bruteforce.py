"""Jobs without reference SQL checked against plain-Python versions of their rules."""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pyspark.sql import functions as F
from firmgeo.operators import search as S
from firmgeo.plans import locate_jobs, report_jobs
from firmgeo.sources import tables as T

APPROX = {"cep", "bairro", "cidade", "temporario"}


def norm(v):
    return re.sub(r"\s+", " ", str(v or "").strip().upper())


def key_of(request: dict, provider: str) -> str:
    return norm(json.dumps({"provider": provider, "consulta": request}, sort_keys=True, ensure_ascii=False))


def pos5(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))


def string_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-le")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "little")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def spread(row, n):
    lat, lon = row["latitude"], row["longitude"]
    approx = str(row["geocoding_nivel"] or "").lower() in APPROX
    if not approx and n <= 1:
        return lat, lon, False
    key = row["cnpj"] or row["razao_social"] or f"{lat!r},{lon!r}"
    h = abs(string_hash(key))
    angle = (h % 360) * math.pi / 180
    r = min(0.006, (0.0009 if approx else 0.00045) + (h % 13) * 0.00016 + min(n, 80) * 0.000025)
    return lat + math.sin(angle) * r, lon + math.cos(angle) * r, True


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_postcode_requests_match_python_json_keys(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    items = locate_jobs.unseeded_postcodes(spark, sf001).collect()
    got = {(r["id"], r["step"]): r for r in locate_jobs.postcode_requests(spark, sf001).collect()}
    expected = {}
    for it in items:
        p, c, u, street = it["cep"], it["cidade"], it["uf"], it["logradouro"]
        ladder = []
        if street:
            ladder.append((1, {"street": street, "city": c, "state": u, "country": "Brasil", "postalcode": p}))
        ladder.append((2, {"q": f"{p[:5]}-{p[5:]}, {c}, {u}, Brasil"}))
        ladder.append((3, {"q": f"{p}, {c}, {u}, Brasil"}))
        for step, req in ladder:
            expected[(it["id"], step)] = key_of(req, "nominatim")
    assert set(got) == set(expected)
    for k, key in expected.items():
        assert got[k]["cache_key"] == key


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_address_request_keys_match_python_json(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    got = locate_jobs.address_requests(spark, sf001).collect()
    assert got
    for r in got:
        if r["q"] is not None:
            req = {"q": r["q"]}
        else:
            req = {"street": r["street"], "city": r["city"], "state": r["state"], "country": "Brasil",
                   "postalcode": r["postalcode"]}
        assert r["cache_key"] == key_of(req, "nominatim")


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_spread_points_match_python(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    cities = T.target_cities(spark, sf001)
    reg = T.registry(spark, sf001).filter(F.col("cidade").isin(cities)).collect()
    pts = [r for r in reg if r["latitude"] is not None and r["longitude"] is not None]
    counts = {}
    for r in pts:
        k = (pos5(r["latitude"]), pos5(r["longitude"]))
        counts[k] = counts.get(k, 0) + 1
    got = {r["id"]: r for r in report_jobs.spread_points(spark, sf001).collect()}
    assert set(got) == {r["id"] for r in pts}
    for r in pts:
        lat, lon, moved = spread(r, counts[(pos5(r["latitude"]), pos5(r["longitude"]))])
        g = got[r["id"]]
        assert g["moved"] == moved
        assert abs(g["display_latitude"] - lat) < 1e-12 and abs(g["display_longitude"] - lon) < 1e-12


BOX = (-24.40, -23.90, -50.95, -50.35)


def in_box(lat, lon):
    return BOX[0] <= lat <= BOX[1] and BOX[2] <= lon <= BOX[3]


def parse_hit(value):
    """(lat, lon) of a cached value with numeric coordinates, 'miss' for NULL, else None."""
    if value is None:
        return "miss"
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    lat, lon = obj.get("latitude"), obj.get("longitude")
    ok = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (lat, lon))
    return (float(lat), float(lon)) if ok else None


def single_line(r):
    parts = [str(r[c]).strip() for c in ("logradouro", "numero", "bairro", "cidade", "uf", "cep") if r[c]]
    return ", ".join(parts + ["Brasil"])


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_refine_locations_match_python(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    cities = T.target_cities(spark, sf001)
    rows = T.registry(spark, sf001).filter(F.col("cidade").isin(cities)).collect()
    cache = {r["cache_key"]: r["value_json"] for r in T.read_table(spark, sf001, "geocode_cache").collect()}
    gaz = {}
    for g in sorted(T.read_table(spark, sf001, "gazetteer").filter("kind = 'cep'").collect(),
                    key=lambda g: g["place_id"]):
        gaz.setdefault((g["cep"], norm(g["cidade"])), (g["latitude"], g["longitude"]))
    located = [r for r in rows if r["latitude"] is not None and r["longitude"] is not None]
    counts = {}
    for r in located:
        k = (pos5(r["latitude"]), pos5(r["longitude"]))
        counts[k] = counts.get(k, 0) + 1
    cands = [r for r in rows if r["latitude"] is None or r["longitude"] is None
             or counts[(pos5(r["latitude"]), pos5(r["longitude"]))] > 1]
    got = {r["id"]: r for r in locate_jobs.refine_locations(spark, sf001).collect()}
    assert set(got) == {r["id"] for r in cands}
    for r in cands:
        q = single_line(r)
        key = q.strip().upper()
        point = None
        if key in cache:
            hit = parse_hit(cache[key])
            if hit == "miss":
                point = None
            elif hit is not None:
                point = hit
            else:
                key = None
        if key is None or key not in cache:
            parts = q.split(",")
            first = re.sub(r"[^0-9]", "", parts[0])
            second = norm(parts[1]) if len(parts) > 1 else ""
            p = gaz.get((first, second)) if len(first) == 8 else None
            point = p if p and in_box(*p) else None
        g = got[r["id"]]
        if point:
            assert (g["latitude"], g["longitude"], g["geocoding_nivel"], g["refined"]) == (
                point[0], point[1], "temporario", True)
        else:
            assert (g["latitude"], g["longitude"], g["refined"]) == (r["latitude"], r["longitude"], False)


def classify(resp):
    """(status, lat, lon) of one recorded answer, by the provider's rules."""
    if resp["http_status"] != 200:
        return ("error", None, None)
    try:
        body = json.loads(resp["body"])
    except ValueError:
        return ("error", None, None)
    if resp["provider"] == "google":
        if not isinstance(body, dict):
            return ("error", None, None)
        st = body.get("status")
        if st == "ZERO_RESULTS":
            return ("miss", None, None)
        if st != "OK":
            return ("error", None, None)
        for item in body.get("results") or []:
            loc = ((item or {}).get("geometry") or {}).get("location") or {}
            if loc.get("lat") is None or loc.get("lng") is None:
                continue
            if in_box(float(loc["lat"]), float(loc["lng"])):
                return ("hit", float(loc["lat"]), float(loc["lng"]))
        return ("miss", None, None)
    if not isinstance(body, list):
        return ("error", None, None)
    for item in body:
        try:
            lat, lon = float(item["lat"]), float(item["lon"])
        except (TypeError, ValueError, KeyError):
            continue
        if in_box(lat, lon):
            return ("hit", lat, lon)
    return ("miss", None, None)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_locate_from_responses_matches_python(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    reqs = locate_jobs.address_requests(spark, sf001).collect()
    latest = {}
    for r in T.read_table(spark, sf001, "provider_responses").filter("provider = 'nominatim'").collect():
        k = r["request_key"]
        if k not in latest or (r["received_at"], r["response_id"]) > (latest[k]["received_at"], latest[k]["response_id"]):
            latest[k] = r
    best = {}
    for q in sorted(reqs, key=lambda q: q["step"]):
        if q["id"] in best or q["cache_key"] not in latest:
            continue
        st, lat, lon = classify(latest[q["cache_key"]])
        if st == "hit":
            best[q["id"]] = (lat, lon)
    before = {r["id"]: r for r in T.registry(spark, sf001).collect()}
    out = {r["id"]: r for r in locate_jobs.locate_from_responses(spark, sf001).collect()}
    assert set(out) == set(before)
    for i, r in out.items():
        if i in best:
            assert (r["latitude"], r["longitude"], r["geocoding_nivel"], r["geocoding_origem"]) == (
                *best[i], "exato", "nominatim")
        else:
            assert (r["latitude"], r["longitude"], r["geocoding_nivel"]) == (
                before[i]["latitude"], before[i]["longitude"], before[i]["geocoding_nivel"])


def gazetteer_maps(spark, tables_dir):
    streets, ceps = {}, {}
    for g in sorted(T.read_table(spark, tables_dir, "gazetteer").collect(), key=lambda g: g["place_id"]):
        if g["kind"] == "logradouro":
            streets.setdefault((norm(g["cidade"]), norm(g["nome"])), (g["latitude"], g["longitude"]))
        elif g["kind"] == "cep":
            ceps.setdefault((g["cep"], norm(g["cidade"])), (g["latitude"], g["longitude"]))
    return streets, ceps


def gazetteer_answer(req, streets, ceps, region=True):
    if req.get("q") is None:
        p = streets.get((norm(req["city"]), norm(req["street"])))
    else:
        parts = req["q"].split(",")
        first = re.sub(r"[^0-9]", "", parts[0])
        p = ceps.get((first, norm(parts[1]) if len(parts) > 1 else "")) if len(first) == 8 else None
    if p is None or (region and not in_box(*p)):
        return None
    return p


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_resolve_requests_match_python(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    streets, ceps = gazetteer_maps(spark, sf001)
    cache = {r["cache_key"]: r["value_json"] for r in T.read_table(spark, sf001, "geocode_cache").collect()}
    reg = T.registry(spark, sf001)
    from firmgeo.functions.geo import pending
    from firmgeo.operators import requests as R
    reqs = R.address_requests(reg.filter(pending() & F.col("cidade").isin(T.target_cities(spark, sf001))),
                              "gazetteer").collect()
    expected = {}
    for q in reqs:
        k = q["cache_key"]
        if k in cache and parse_hit(cache[k]) is not None:
            continue
        expected[k] = gazetteer_answer(q.asDict(), streets, ceps)
    got = {r["cache_key"]: r for r in locate_jobs.resolve_requests(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, p in expected.items():
        g = got[k]
        if p is None:
            assert g["status"] == "miss" and g["latitude"] is None
        else:
            assert g["status"] == "hit" and (g["latitude"], g["longitude"]) == p


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_single_line_run_matches_python(spark, tables, request):
    sf001 = request.getfixturevalue(tables)
    streets, ceps = gazetteer_maps(spark, sf001)
    cache = {r["cache_key"]: r["value_json"] for r in T.read_table(spark, sf001, "geocode_cache").collect()}
    cities = T.target_cities(spark, sf001)
    before = {r["id"]: r for r in T.registry(spark, sf001).collect()}
    todo = sorted((r for r in before.values() if r["cidade"] in cities
                   and (r["latitude"] is None or r["longitude"] is None)),
                  key=lambda r: (r["cidade"], r["id"]))[:1000]
    expected = {}
    for r in todo:
        q = single_line(r)
        key = q.strip().upper()
        hit = parse_hit(cache[key]) if key in cache else None
        if hit == "miss":
            continue
        p = hit if hit is not None else gazetteer_answer({"q": q}, streets, ceps, region=False)
        if p is not None:
            expected[r["id"]] = p
    out = {r["id"]: r for r in locate_jobs.geocode_single_line(spark, sf001).collect()}
    for i, r in out.items():
        b = before[i]
        want = expected.get(i, (b["latitude"], b["longitude"]))
        assert (r["latitude"], r["longitude"]) == want
        assert (r["geocoding_nivel"], r["geocoding_origem"]) == (b["geocoding_nivel"], b["geocoding_origem"])


def chord_km(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    e2 = f * (2 - f)

    def xyz(lat, lon):
        p, l_ = math.radians(lat), math.radians(lon)
        n = a / math.sqrt(1 - e2 * math.sin(p) ** 2)
        return n * math.cos(p) * math.cos(l_), n * math.cos(p) * math.sin(l_), n * (1 - e2) * math.sin(p)

    p1, p2 = xyz(lat1, lon1), xyz(lat2, lon2)
    chord = math.sqrt(sum((u - v) ** 2 for u, v in zip(p1, p2)))
    return 2 * 6371008.8 * math.asin(min(1.0, chord / (2 * 6371008.8))) / 1000.0


def test_radius_join_wide_and_narrow_requests_match_python(spark, sf001):
    reg = T.registry(spark, sf001)
    centres = spark.createDataFrame(
        [(1, -24.15, -50.64, 3.0, 50), (2, -24.15, -50.64, 900.0, 20000), (3, -24.0, -50.5, 0.5, 5)],
        "request_id long, _clat double, _clon double, _km double, _limit int")
    got = {(r["request_id"], r["id"]): r["distancia_km"] for r in S.radius_join(reg, centres).collect()}
    pts = [r for r in reg.collect() if r["latitude"] is not None and r["longitude"] is not None]
    expected = {}
    for rid, clat, clon, km, lim in centres.collect():
        cand = []
        for r in pts:
            d = chord_km(clat, clon, r["latitude"], r["longitude"])
            if d <= km:
                cand.append((float(Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)),
                             r["cnpj"] is None, r["cnpj"] or "", r["id"]))
        for dist, _, _, i in sorted(cand)[:lim]:
            expected[(rid, i)] = dist
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
