"""Column rules checked on small rows built here, including odd ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from firmgeo.functions import geo, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_key_is_padded_never_truncated(spark):
    df = spark.createDataFrame([("191", "1", "5"), ("123456789", "12345", "1"), (None, "", "x")],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(text.cnpj_from_parts("a", "b", "c")).collect()]
    assert got == ["00000191000105", "1234567891234501", "00000000000000"]


def test_strip_removes_unicode_white_space_like_python(spark):
    raw = " \t pr 　\x1f"
    assert one(spark, text.strip(F.col("v")), raw) == raw.strip()


def test_norm_collapses_runs(spark):
    assert one(spark, text.norm(F.col("v")), "  rua   das\tflores ") == "RUA DAS FLORES"
    assert one(spark, text.norm(F.col("v")), None) == ""


def test_fold_drops_accents(spark):
    assert one(spark, text.fold(F.col("v")), " Pôrto Anil ") == "PORTO ANIL"
    assert one(spark, text.fold(F.col("v")), "Araúna") == "ARAUNA"


def test_json_string_escapes(spark):
    assert one(spark, text.json_string(F.col("v")), 'a"b\\c') == '"a\\"b\\\\c"'
    assert one(spark, text.json_string(F.col("v")), None) == "null"


def test_round_half_up_uses_exact_binary_value(spark):
    # 0.015625 is exact in binary and a true half at 5 places.
    assert one(spark, geo.round_half_up(F.col("v"), 5), 0.015625, "v double") == 0.01563
    # 1.005 is stored just below the half, so it rounds down at 2 places.
    assert one(spark, geo.round_half_up(F.col("v"), 2), 1.005, "v double") == 1.0
    assert one(spark, geo.round_half_up(F.col("v"), 2), -2.675, "v double") == -2.67
    assert one(spark, geo.round_half_up(F.col("v"), 1), 0.25, "v double") == 0.3
    assert one(spark, geo.round_half_up(F.col("v"), 2), None, "v double") is None


def test_string_hash_matches_the_usual_string_hash(spark):
    def java_hash(s):
        h = 0
        for ch in s.encode("utf-16-le").decode("utf-16-le"):
            for unit in ([ord(ch)] if ord(ch) < 0x10000 else
                         [0xD800 + ((ord(ch) - 0x10000) >> 10), 0xDC00 + ((ord(ch) - 0x10000) & 0x3FF)]):
                h = (31 * h + unit) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h

    for s in ["12345678000195", "Açaí Ltda", "", "x😀y"]:
        assert one(spark, geo.string_hash32(F.col("v")), s) == java_hash(s)
    assert java_hash("12345678000195") == -1444404127


def test_spread_offset_example(spark):
    # An approximate point stacked three times moves by radius 0.002575 at 247 degrees.
    df = spark.createDataFrame([("12345678000195", -24.0, -50.5, True, 3)],
                               "k string, lat double, lon double, a boolean, n int")
    dlat, dlon, moved = geo.spread_offset(F.col("k"), F.col("lat"), F.col("lon"), F.col("a"), F.col("n"))
    r = df.select(dlat.alias("y"), dlon.alias("x"), moved.alias("m")).first()
    angle = math.radians(247)
    assert r["m"] is True
    assert abs(r["y"] - (-24.0 + math.sin(angle) * 0.002575)) < 1e-12
    assert abs(r["x"] - (-50.5 + math.cos(angle) * 0.002575)) < 1e-12


def test_distance_between_city_centres(spark):
    # Two points about 6.37 km apart (Vincenty 6,371.425 m).
    df = spark.createDataFrame([(-23.4205, -51.9331, -23.4436, -51.8760)], "a double, b double, c double, d double")
    m = df.select(geo.distance_m("a", "b", "c", "d")).first()[0]
    assert abs(m - 6371.425) < 0.01


def test_box_never_drops_a_point_in_range():
    lat, lon, km = -24.1, -50.6, 15.0
    lat_min, lat_max, lon_min, lon_max = geo.box_around(lat, lon, km)
    # 15 km due north/east on the sphere is inside the box.
    assert lat_min < lat - km / 111.2 and lat + km / 111.2 < lat_max
    assert lon_min < lon - km / (111.3 * math.cos(math.radians(lat))) < lon_max
