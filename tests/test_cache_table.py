"""The cache table keeps one answer per key, on rows made up for the tests."""

from __future__ import annotations

from firmgeo.schemas import GEOCODE_CACHE
from firmgeo.sources.cache import CacheTable
from firmgeo.streaming.serving import cache_from_responses_stream


def test_later_answers_replace_earlier_ones(spark, tmp_path):
    cache = CacheTable(spark, str(tmp_path / "cache"))
    rows = lambda d: spark.createDataFrame(list(d.items()), GEOCODE_CACHE)
    assert cache.read().isEmpty()
    cache.upsert(rows({"a": "1", "b": None, "c": "3"}))
    assert {tuple(r) for r in cache.upsert(rows({"a": None, "b": None, "c": "4", "d": "5"})).collect()} == {("a", None), ("c", "4"), ("d", "5")}
    assert sorted(map(tuple, cache.read().collect())) == [("a", None), ("b", None), ("c", "4"), ("d", "5")]


def test_a_second_stream_adds_nothing(spark, sf0001, tmp_path):
    path = str(tmp_path / "cache")
    entries = {(r["cache_key"], r["value_json"]) for r in cache_from_responses_stream(spark, sf0001, cache_path=path, files_per_batch=10).collect()}
    cache_from_responses_stream(spark, sf0001, cache_path=path, files_per_batch=10)
    stored = [tuple(r) for r in CacheTable(spark, path).read().collect()]
    assert entries and len(stored) == len(entries) and set(stored) == entries
