"""Alerts, restored exports, renewed positions and visits on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from firmgeo.config import cut_lineage
from firmgeo.functions.geo import distance_km
from firmgeo.operators import visits
from firmgeo.operators.impute import clear_imputed
from firmgeo.operators.sectors import survival_by_activity
from firmgeo.operators.visits import visit_sites
from firmgeo.plans import ingest_jobs, locate_jobs
from firmgeo.schemas import EXTRACT_COLUMNS
from firmgeo.sources.exports import export_csv, read_export
from pyspark.sql import functions as F

from .rows import by_id, registry


def test_export_comes_back_whole(spark, tmp_path):
    texts = [' a "b", c;', "line\nbreak", "line\r\nbreak", "return\ronly", "\\", '"', '""', "'", "#x", "007", "ção ", "-", "", None]
    rows = [{"id": i, "cnpj": None if i % 3 == 0 else f"{i:014d}", "razao_social": t, "email": t, "cidade": "X", "uf": "PR",
             "latitude": -24.5 if i % 2 else None, "longitude": -50.123456789 if i % 4 else None} for i, t in enumerate(texts)]
    rows += [{"id": 90, "cidade": "X", "uf": "PR"}, {"id": 91, "cidade": "X", "uf": "PR"}]
    export_csv(registry(spark, rows), str(tmp_path / "a.csv.gz"))
    found = read_export(spark, str(tmp_path / "a.csv.gz"))
    plain = lambda r: tuple(r.get(c) or None if c not in ("latitude", "longitude") else r.get(c) for c in EXTRACT_COLUMNS)
    levels = lambda r: ("legado", "anterior") if r.get("latitude") and r.get("longitude") else (None, None)
    got = sorted((repr((*plain(r.asDict()), r["geocoding_nivel"], r["geocoding_origem"])) for r in found.collect()))
    assert got == sorted(repr((*plain(r), *levels(r))) for r in rows)


def test_export_with_decimal_commas(spark, tmp_path):
    head = ",".join(EXTRACT_COLUMNS)
    at = EXTRACT_COLUMNS.index("latitude")
    line = lambda lat, lon: ",".join([*[""] * at, f'"{lat}"', f'"{lon}"', *[""] * (len(EXTRACT_COLUMNS) - at - 2)])
    (tmp_path / "a.csv").write_text("\n".join([head, line("-24,5", "-50.25"), line("NaN", "Infinity"), line("x", "1e2")]) + "\n")
    found = read_export(spark, str(tmp_path / "a.csv")).select("latitude", "longitude", "geocoding_nivel").collect()
    assert {tuple(r) for r in found} == {(-24.5, -50.25, "legado"), (None, None, None), (None, 100.0, None)}


def test_restoring_twice_changes_nothing(spark, odd_dir, tmp_path):
    first = ingest_jobs.restore_from_csv(spark, odd_dir)
    export_csv(first, str(tmp_path / "again.csv.gz"))
    again = read_export(spark, str(tmp_path / "again.csv.gz")).select(*first.columns)
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_only_copied_and_impossible_positions_go(spark):
    inside, stamp = {"latitude": -24.1, "longitude": -50.5}, {"geocoding_nivel": "exato", "geocoding_atualizado_em": dt.datetime(2026, 1, 1)}
    kinds = [inside | {"geocoding_origem": "banco"}, inside | {"geocoding_origem": "api"}, inside, {"latitude": 10.0, "longitude": -50.5},
             {"longitude": -50.5}, {}]
    rows = [{"id": i, "cidade": city, "uf": "PR"} | stamp | kind for city, at in (("A", 0), ("B", 10)) for i, kind in enumerate(kinds, at)]
    found = by_id(clear_imputed(registry(spark, rows), ["A"]))
    empty = dict.fromkeys(["latitude", "longitude", "geocoding_nivel", "geocoding_origem", "geocoding_atualizado_em"])
    before = by_id(registry(spark, rows))
    assert found == {i: r | empty if i in (0, 3, 4) else r for i, r in before.items()}


def test_renewed_positions_stay(spark, sf0001, tmp_path):
    saved = str(tmp_path / "registry")
    first = locate_jobs.redo_imputed_positions(spark, sf0001, save_to=saved)
    again = locate_jobs.redo_imputed_positions(spark, sf0001, registry_path=saved)
    assert first.exceptAll(again).isEmpty() and first.count() == again.count()


def test_visits_match_plain_choice(spark):
    rows = [{"id": i, "cidade": "X", "uf": "PR", "cep": f"{i * 7 % 12}", "latitude": -24.1 + (i * 37 % 50) / 2000, "longitude": -50.5 + (i * 53 % 40) / 2000,
             "geocoding_nivel": "Cidade" if i % 11 == 0 else None} for i in range(150)]
    reg = registry(spark, rows)
    found = [r.asDict() for r in visit_sites(reg, 6, 0.8).collect()]
    own = [r for r in rows if r["id"] % 11]
    groups = {c: [r for r in own if r["cep"] == c] for c in sorted({r["cep"] for r in own})}
    mean = lambda c, k: sum(r[k] for r in groups[c]) / len(groups[c])
    sites = spark.createDataFrame([(c, mean(c, "latitude"), mean(c, "longitude")) for c in groups], "cep string, a double, b double")
    points = spark.createDataFrame([(r["id"], r["latitude"], r["longitude"]) for r in own], "id long, c double, d double")
    near = sites.crossJoin(points).where(distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")) <= 0.8).select("cep", "id").collect()
    reach, done, expected = {c: {r["id"] for r in near if r["cep"] == c} for c in groups}, set(), []
    for _ in range(6):
        best = min(reach, key=lambda c: (-len(reach[c] - done), c))
        if not reach[best] - done:
            break
        expected.append((best, len(reach[best] - done), len(done | reach[best])))
        done |= reach[best]
    assert [(r["postcode"], r["added"], r["covered"]) for r in found] == expected


def test_a_visit_stores_only_what_it_changes(spark, monkeypatch):
    rows = [{"id": i, "cidade": "X", "uf": "PR", "cep": f"{i // 40}{i % 5}", "latitude": -24.0 + i // 40 + i % 40 / 100_000, "longitude": -50.0}
            for i in range(80)]
    stored = []
    monkeypatch.setattr(visits, "cut_lineage", lambda df: stored.append(cut_lineage(df)) or stored[-1])
    assert [r["added"] for r in visit_sites(registry(spark, rows), 5).collect()] == [40, 40]
    places, pairs, *turns = [df.count() for df in stored]
    assert (places, pairs) == (10, 400) and max(turns) <= 40


def test_survival_counts_whole_years(spark):
    cols = ("release string, file_name string, record_no long, n_fields int, cnpj_basico string, cnpj_ordem string, cnpj_dv string, "
            "situacao_cadastral string, cnae_principal string, data_inicio_atividade string, data_situacao_cadastral string")
    spans = [("8", "20200229", "20210228"), ("08", "20200229", "20210301"), ("2", "20240502", None), ("02", "20240501", "x"),
             ("8", "20230230", "20240101"), ("8", "20240101", "20230101"), ("8", "20240101", "")]
    rows = [("2026-05", "f", i, 30, str(i), "1", "1", status, " 4711", start, end) for i, (status, start, end) in enumerate(spans)]
    found = [tuple(r) for r in survival_by_activity(spark.createDataFrame(rows, cols), "2026-05").orderBy("year").collect()]
    assert found == [("47", 0, 4, 1, 0.75), ("47", 1, 3, 1, 0.75 * (1 - 1 / 3)), ("47", 2, 1, 0, 0.75 * (1 - 1 / 3))]
