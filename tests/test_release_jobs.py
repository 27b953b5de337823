"""Archives read in parallel parts, and the jobs that take a whole release through."""

from __future__ import annotations

import csv
import io
import random
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from firmgeo.plans import ingest_jobs, locate_jobs, release_jobs, search_jobs
from firmgeo.sources import archives
from firmgeo.sources import tables as T

from .compare import rows


def zipped(text: str, *others: str) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", random.Random(len(text)).choice([zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])) as archive:
        for i, member in enumerate((text, *others)):
            archive.writestr(f"member{i}.csv", member.encode("latin-1"))
    return file.getvalue()


def read_at_once(text: str) -> list[list[str]]:
    lines = text.split("\n")
    lines = [x.removesuffix("\r") for x in lines[:-1]] + lines[-1:]
    found = csv.reader((x.replace("\r", "\ue000") for x in lines), delimiter=";")
    return [[x.replace("\ue000", "\r") for x in fields] for fields in found if fields]


def test_parts_of_any_size_give_the_records_of_the_whole(spark):
    # Made-up texts, dense with quotes and line ends, valid and not.
    rng = random.Random(4)
    signs = ["a", "é", ";", '"', "\n", '";"', '""', "\r\n", "\\", "b", '"\n"', "\r"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(400)]
    texts += ['"a\n\nb\n";c\n', "\n\r\n\n", 'x;"open to the end\n;y\n', '"";""\n', '"' + "line\n" * 50 + '";2\nlast;one']
    given = spark.createDataFrame([(f"f/{i}", zipped(t, "not;read\n")) for i, t in enumerate(texts)], "path string, content binary")
    for size in (7, 60, archives.PART_BYTES):
        records, _ = archives.archive_records(given, size)
        found: dict[str, dict] = {}
        for r in records.collect():
            assert r.record_no not in found.setdefault(r.path, {})
            found[r.path][r.record_no] = r.fields
        for i, text in enumerate(texts):
            assert found.get(f"f/{i}", {}) == dict(enumerate(read_at_once(text), 1)), (size, text)


def test_broken_archives_are_reported_and_give_nothing(spark, caplog):
    good = zipped("a;b\n" * 5000)
    no_member = io.BytesIO()
    zipfile.ZipFile(no_member, "w").close()
    files = {"Empresas0.ZIP": good, "Empresas1.zip": b"", "Cnaes.zip": b"<html>made-up page</html>", "Municipios.zip": good[:-30],
             "Estabelecimentos1.zip": good[:40] + b"\0" * 9 + good[49:], "Estabelecimentos2.zip": no_member.getvalue(), "Other.zip": good,
             "Empresas.csv": good}
    given = spark.createDataFrame([(f"landing/2026-05/{n}", c) for n, c in files.items()], "path string, content binary")
    found = archives.release_records(given).groupBy("release", "file_name").count().collect()
    assert [tuple(r) for r in found] == [("2026-05", "Empresas0.ZIP", 5000)]
    for name in ("Empresas1", "Cnaes", "Municipios", "Estabelecimentos1"):
        assert f"{name}.zip" in caplog.text
    assert "Estabelecimentos2" not in caplog.text


def test_a_release_without_a_kind_is_refused(spark, sf001):
    given = T.read_table(spark, sf001, "landing_archives").where(~F.lower("path").contains("municipio"))
    with pytest.raises(ValueError, match="municipio"):
        release_jobs.extract_from_archives(given, "2026-05", ["ARAUNA"])


@pytest.fixture(scope="module")
def one_by_one(spark, sf001) -> list[tuple]:
    folder = tempfile.mkdtemp(prefix="steps-")
    ingest_jobs.ingest_release(spark, sf001, keep_coordinates=True, save_to=f"{folder}/loaded")
    locate_jobs.geocode_by_postcode(spark, sf001, limit=None, registry_path=f"{folder}/loaded", save_to=f"{folder}/located")
    found = search_jobs.search_companies(spark, sf001, registry_path=f"{folder}/located")
    return rows(found.toPandas(), ["request_id", "id", "latitude", "longitude", "geocoding_nivel", "distancia_km"])


@pytest.mark.parametrize("broken", [None, "geocode_by_postcode", "search_companies"])
def test_load_locate_search_equals_its_jobs_also_after_a_stop(spark, sf001, one_by_one, monkeypatch, broken):
    folder = tempfile.mkdtemp(prefix="run-")
    if broken:
        def stop(*args, **kwargs):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(release_jobs, broken, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                release_jobs.load_locate_search(spark, sf001, run_folder=folder)
        monkeypatch.setattr(release_jobs, "ingest_release", stop)  # what is stored is not made again
    found = release_jobs.load_locate_search(spark, sf001, run_folder=folder)
    assert rows(found.toPandas(), ["request_id", "id", "latitude", "longitude", "geocoding_nivel", "distancia_km"]) == one_by_one
