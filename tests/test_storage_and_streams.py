"""Sources, sinks and streams: round trips, restarts and replays."""

from __future__ import annotations

import glob
import gzip
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from firmgeo.plans import ingest_jobs, report_jobs
from firmgeo.schemas import ESTABLISHMENT_FIELDS, REGISTRY_COLUMNS
from firmgeo.sources import archives, exports
from firmgeo.sources import tables as T
from firmgeo.sources.registry_store import read_registry, write_registry
from firmgeo.streaming import serving

from .compare import rows


def test_zip_reader_streams_first_member(spark):
    d = tempfile.mkdtemp(prefix="zip-test-")
    # Made-up records: a quoted field with a line break, a short record and a long one.
    full = ";".join(['"1"'] * 30)
    text = (full + "\n" + '"l1\nl2";' + ";".join(['"x"'] * 29) + "\n" + '"a";"b"' + "\n"
            + ";".join(['"y"'] * 31) + "\n")
    path = os.path.join(d, "Estabelecimentos0.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("K3241.csv", text.encode("latin-1"))
    empty = os.path.join(d, "Empty.zip")
    with zipfile.ZipFile(empty, "w"):
        pass
    df = archives.scan_zipped_csv(spark, [path, empty], ESTABLISHMENT_FIELDS)
    got = df.orderBy("record_no").collect()
    assert [r["n_fields"] for r in got] == [30, 30, 2, 31]
    assert got[1]["cnpj_basico"] == "l1l2"
    assert got[2]["cnpj_ordem"] == "b" and got[2]["cnpj_dv"] is None
    assert {r["file_name"] for r in got} == {"Estabelecimentos0.zip"}
    assert archives.check_archive(path) == "valid"
    # The same archive through a URI, as on a cluster file system.
    assert archives.check_archive("file://" + path) == "valid"
    by_uri = archives.scan_zipped_csv(spark, ["file://" + path], ESTABLISHMENT_FIELDS)
    assert by_uri.count() == 4


def test_registry_table_round_trip(spark, sf001):
    reg = T.registry(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="reg-test-"), "registry")
    write_registry(reg, path)
    back = read_registry(spark, path)
    assert back.columns == REGISTRY_COLUMNS
    assert rows(back.toPandas(), REGISTRY_COLUMNS) == rows(reg.toPandas(), REGISTRY_COLUMNS)
    assert ingest_jobs.registry_table_scan(spark, sf001).count() == reg.count()


def test_csv_export_round_trip_gzip(spark, sf001):
    reg = T.registry(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "registry.csv.gz")
    back = exports.export_csv(reg, path)
    parts = glob.glob(os.path.join(path, "*.csv.gz"))
    assert parts
    with gzip.open(parts[0], "rt", encoding="utf-8") as fh:
        assert fh.readline().strip().startswith("cnpj,razao_social")
    cols = back.columns
    assert rows(back.toPandas(), cols) == rows(reg.select(*cols).toPandas(), cols)


def test_excel_export_files(spark, sf001):
    lines = report_jobs.export_search_excel(spark, sf001)
    n = lines.count()
    path = tempfile.mkdtemp(prefix="xls-test-")
    exports.write_excel_files(lines, os.path.join(path, "out"))
    files = glob.glob(os.path.join(path, "out", "request_id=*", "*.txt"))
    assert files
    total = 0
    for f in files:
        with io.open(f, encoding="utf-8") as fh:
            content = fh.read().split("\n")
        lines_in = [x for x in content if x]
        assert lines_in[0].startswith("﻿cnpj;razao_social")
        total += len(lines_in) - 1
    assert total == n


def test_excel_value_cleaning(spark):
    df = spark.createDataFrame([(" a;b",), (None,), ("x\r\ny ",)], "v string")
    assert [r[0] for r in df.select(exports.excel_value("v")).collect()] == ["a b", "", "x  y"]


def test_ingest_twice_gives_the_same_table(spark, sf001):
    reg = T.registry(spark, sf001)
    once = ingest_jobs.apply_release(spark, sf001, reg, "2026-05", False)
    twice = ingest_jobs.apply_release(spark, sf001, once, "2026-05", False)
    assert rows(once.toPandas(), REGISTRY_COLUMNS) == rows(twice.toPandas(), REGISTRY_COLUMNS)


def test_search_stream_equals_batch_summary(spark, sf001):
    state = tempfile.mkdtemp(prefix="search-stream-")
    streamed = serving.search_requests_stream(spark, sf001, state_dir=state)
    batch = report_jobs.kpi_summary(spark, sf001)
    cols = ["request_id", "total", "with_email", "with_phone", "mean_km"]
    assert rows(streamed.toPandas(), cols) == rows(batch.toPandas(), cols)
    again = serving.search_requests_stream(spark, sf001, state_dir=state)
    assert rows(again.toPandas(), cols) == rows(batch.toPandas(), cols)


def test_small_request_files_are_answered_together(spark, sf0001, tmp_path):
    for name in ("registry", "city_centres"):
        T.read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    T.read_table(spark, sf0001, "search_requests").limit(6).repartition(3).write.parquet(str(tmp_path / "search_requests.parquet"))
    assert len(glob.glob(str(tmp_path / "search_requests.parquet" / "part-*"))) > 1
    state = tempfile.mkdtemp(prefix="stream-test-")
    assert serving.search_requests_stream(spark, str(tmp_path), state_dir=state).count() == 6
    assert len(glob.glob(f"{state}/results/epoch=*")) == 1


def test_answer_stream_keeps_latest_and_drops_errors(spark, sf001):
    state = tempfile.mkdtemp(prefix="answer-stream-")
    cache = serving.cache_from_responses_stream(spark, sf001, state_dir=state)
    from firmgeo.operators import geocode as G
    resp = T.read_table(spark, sf001, "provider_responses")
    latest = G.latest_answers(G.best_candidate(resp).join(resp.select("response_id", "received_at"), "response_id"))
    expect = latest.filter(F.col("status").isin("hit", "miss"))
    assert cache.count() == expect.count()
    assert set(r[0] for r in cache.select("cache_key").collect()) == set(
        r[0] for r in expect.select("request_key").collect())
    assert cache.filter((F.col("status") == "miss") & F.col("value_json").isNotNull()).count() == 0


def test_archive_files_are_checked_on_executors(spark):
    d = tempfile.mkdtemp(prefix="audit-")
    good = os.path.join(d, "Empresas0.zip")
    with zipfile.ZipFile(good, "w") as zf:
        zf.writestr("a.csv", "x")
    empty = os.path.join(d, "Cnaes.zip")
    open(empty, "wb").close()
    page = os.path.join(d, "Municipios.zip")
    with open(page, "w") as fh:
        fh.write("<!DOCTYPE html><html>made-up error page</html>")
    got = {os.path.basename(r["path"]): r["status"] for r in archives.audit_archive_files(spark, [good, empty, page]).collect()}
    assert got == {"Empresas0.zip": "valid", "Cnaes.zip": "empty", "Municipios.zip": "not_zip"}


def test_cache_json_file_round_trip(spark, sf001):
    from firmgeo.sources.cache import read_cache_json, write_cache_json
    raw = T.read_table(spark, sf001, "geocode_cache")
    path = os.path.join(tempfile.mkdtemp(prefix="cache-json-"), "cache")
    write_cache_json(raw, path)
    back = read_cache_json(spark, path)
    import json

    def parsed(v):
        try:
            return json.loads(v) if v is not None else None
        except ValueError:
            return ("text", v)

    got = {r["cache_key"]: parsed(r["value_json"]) for r in back.collect()}
    want = {r["cache_key"]: parsed(r["value_json"]) for r in raw.collect()}
    assert got == want
    assert read_cache_json(spark, os.path.join(path, "missing")).count() == 0


def test_answer_stream_compaction_keeps_the_same_cache(spark, sf001):
    cols = ["cache_key", "status", "latitude", "longitude", "value_json"]
    plain = serving.cache_from_responses_stream(spark, sf001, state_dir=tempfile.mkdtemp(prefix="a-"),
                                                compact_every=0)
    compacted = serving.cache_from_responses_stream(spark, sf001, state_dir=tempfile.mkdtemp(prefix="b-"),
                                                    compact_every=1)
    assert rows(plain.toPandas(), cols) == rows(compacted.toPandas(), cols)
