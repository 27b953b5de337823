"""The external-provider path, driven by an injected function (no network)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from firmgeo.operators import geocode as G
from firmgeo.sources.cache import answer_value, start_cache


def fake_geocoder(request: dict):
    """Made-up provider: a point for one street, an error for another, else nothing."""
    text = request.get("street") or request.get("q") or ""
    if "RUA A" in text:
        return {"latitude": -24.1, "longitude": -50.6, "display_name": "Rua A"}
    if "RUA B" in text:
        return {"latitude": -10.0, "longitude": -40.0, "display_name": "far away"}
    if "BROKEN" in text:
        raise RuntimeError("provider failed")
    return None


def test_external_answers_errors_are_not_cached(spark):
    todo = spark.createDataFrame(
        [("k1", "RUA A", None), ("k2", "RUA B", None), ("k3", None, "BROKEN, X"), ("k4", None, "NOWHERE")],
        "cache_key string, street string, q string").select(
        "cache_key", "street", F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("postalcode"), "q")
    ans = {r["cache_key"]: r for r in G.call_provider(todo, fake_geocoder, partitions=2, delay=0).collect()}
    assert ans["k1"]["status"] == "hit" and ans["k1"]["latitude"] == -24.1
    assert ans["k2"]["status"] == "miss"          # outside the region box
    assert ans["k3"]["status"] == "error"
    assert ans["k4"]["status"] == "miss"
    cache = start_cache(spark, spark.createDataFrame([], "cache_key string, value_json string"),
                        tempfile.mkdtemp(prefix="ext-cache-"))
    answers = G.call_provider(todo, fake_geocoder, partitions=2, delay=0).filter(F.col("status") != "error")
    cache.append(answers.withColumn("value_json", answer_value(F.col("latitude"), F.col("longitude"),
                                                               F.col("display_name"))))
    stored = {r["cache_key"]: r["value_json"] for r in cache.read().collect()}
    assert set(stored) == {"k1", "k2", "k4"} and stored["k2"] is None
    requests = todo.withColumn("id", F.lit(1).cast("long")).withColumn("step", F.lit(1))
    assert [r["cache_key"] for r in G.unknown_requests(requests, cache.read()).collect()] == ["k3"]
