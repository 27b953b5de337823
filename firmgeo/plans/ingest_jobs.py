"""Ingest jobs: raw release records to the stored registry, and their audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage, new_folder
from ..operators import alerts as AL
from ..operators import companies as CO
from ..operators import ingest as IG
from ..operators import maintenance as M
from ..operators import sectors as SC
from ..sources import landing as LD
from ..sources import tables as T
from ..sources.exports import export_csv, read_export
from ..sources.registry_store import new_snapshot, read_registry, registry_slice, write_registry

log = logging.getLogger(__name__)


def _raw(spark, d):
    return (T.read_table(spark, d, "establishment_records"), T.read_table(spark, d, "company_records"),
            T.read_table(spark, d, "municipality_codes"), T.read_table(spark, d, "activity_codes"))


def _releases(est: DataFrame) -> list[str]:
    """Distinct release labels, ascending (a handful of monthly folders)."""
    return [r["release"] for r in est.select("release").distinct().orderBy("release").collect()]


def build_registry(spark: SparkSession, tables_dir: str, release: str | None = None,
                   across_files: str = "first") -> DataFrame:
    est, comp, mun, act = _raw(spark, tables_dir)
    release = release or T.latest_release(est)
    return IG.build_registry(est, comp, mun, act, T.target_cities(spark, tables_dir), release,
                             across_files=across_files)


def dedup_establishments(spark: SparkSession, tables_dir: str, release: str | None = None,
                         across_files: str = "first") -> DataFrame:
    est, _, mun, _ = _raw(spark, tables_dir)
    release = release or T.latest_release(est)
    return IG.dedup_establishments(est, mun, T.target_cities(spark, tables_dir), release, across_files,
                                   columns=["file_name", "record_no"])


def dedup_establishments_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``dedup_establishments`` with the last archive winning (download mode)."""
    return dedup_establishments(spark, tables_dir, across_files="last")


def company_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every establishment's periods of unchanged status, activity and place over all releases."""
    est = T.read_table(spark, tables_dir, "establishment_records")
    return CO.company_history(est, _releases(est))


def related_activities(spark: SparkSession, tables_dir: str, release: str | None = None, n: int = 10) -> DataFrame:
    """For each activity those that the same companies most often carry on too."""
    est, _, _, act = _raw(spark, tables_dir)
    return SC.related_activities(est, act, release or T.latest_release(est), n)


def survival_by_activity(spark: SparkSession, tables_dir: str, release: str | None = None) -> DataFrame:
    """Share of each sector's establishments that are still open after each year."""
    est = T.read_table(spark, tables_dir, "establishment_records")
    return SC.survival_by_activity(est, release or T.latest_release(est))


def saved_search_alerts(spark: SparkSession, tables_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Companies that each saved search gained or lost between two releases, by default the latest two."""
    if old is None or new is None:
        releases = _releases(T.read_table(spark, tables_dir, "establishment_records"))
        if len(releases) < 2:
            raise ValueError("two releases are needed")
        old, new = releases[-2:]
    before, after = (build_registry(spark, tables_dir, release) for release in (old, new))
    return AL.saved_search_alerts(before, after, T.read_table(spark, tables_dir, "search_requests"))


def raw_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    est, comp, _, _ = _raw(spark, tables_dir)
    return IG.raw_record_audit(est, comp)


def release_changes(spark: SparkSession, tables_dir: str, old: str | None = None,
                    new: str | None = None) -> DataFrame:
    est, _, mun, _ = _raw(spark, tables_dir)
    if old is None or new is None:
        rel = _releases(est)
        if len(rel) < 2:
            raise ValueError("two releases are needed")
        old, new = rel[-2], rel[-1]
    return IG.release_changes(est, mun, T.target_cities(spark, tables_dir), old, new)


def closed_in_registry(spark: SparkSession, tables_dir: str, release: str | None = None) -> DataFrame:
    est = T.read_table(spark, tables_dir, "establishment_records")
    release = release or T.latest_release(est)
    return IG.closed_in_registry(T.registry(spark, tables_dir), est, release)


def dedup_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dedup_registry(T.registry(spark, tables_dir))


def merge_release(spark: SparkSession, tables_dir: str, registry: DataFrame, release: str,
                  keep_coordinates: bool) -> DataFrame:
    """The registry with one release merged in (lazy; nothing is written)."""
    est, comp, mun, act = _raw(spark, tables_dir)
    extract = IG.build_registry(est, comp, mun, act, T.target_cities(spark, tables_dir), release)
    return M.upsert_registry(registry, extract, keep_coordinates)


def apply_release(spark: SparkSession, tables_dir: str, registry: DataFrame, release: str,
                  keep_coordinates: bool) -> DataFrame:
    """Merge one release into ``registry`` and write the result as a new snapshot."""
    merged = merge_release(spark, tables_dir, registry, release, keep_coordinates)
    return new_snapshot(cut_lineage(merged), f"registry-{release}")


def merge_and_store(reg: DataFrame, extract: DataFrame, release: str, keep_coordinates: bool,
                    save_to: str | None = None) -> DataFrame:
    """Merge an extract into the registry, write the new snapshot (by uf) and report what changed.

    The merge is stored before its rows are counted and laid out by state, so
    every row is merged and counted once.
    """
    merged = cut_lineage(M.upsert_registry(reg, extract, keep_coordinates, with_change=True))
    counts = merged.agg(F.count_if(F.col("_change") == "updated").alias("updated"),
                        F.count_if(F.col("_change") == "inserted").alias("inserted")).first()
    snap = new_snapshot(merged.drop("_change"), f"registry-{release}", save_to)
    log.info("release %s: updated=%s inserted=%s", release, counts["updated"], counts["inserted"])
    return snap


def ingest_release(spark: SparkSession, tables_dir: str, release: str | None = None,
                   keep_coordinates: bool = False, registry_path: str | None = None,
                   save_to: str | None = None) -> DataFrame:
    """Load one release into the registry and write the new snapshot."""
    est, comp, mun, act = _raw(spark, tables_dir)
    release = release or T.latest_release(est)
    extract = IG.build_registry(est, comp, mun, act, T.target_cities(spark, tables_dir), release)
    return merge_and_store(T.registry(spark, tables_dir, registry_path), extract, release, keep_coordinates, save_to)


def release_manifest(spark: SparkSession, tables_dir: str, version: str | None = None) -> DataFrame:
    """The archives of one release; an error when it lacks a kind."""
    return LD.require_complete(LD.release_manifest(T.read_table(spark, tables_dir, "landing_files"), version))


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.archive_audit(T.read_table(spark, tables_dir, "landing_files"))


def registry_table_scan(spark: SparkSession, tables_dir: str, uf: str | None = None,
                        cidade: str | None = None, cnae_prefix: str | None = None) -> DataFrame:
    """Write the registry as a typed table partitioned by uf and read a slice back."""
    path = new_folder(spark, "registry-table")
    write_registry(T.registry(spark, tables_dir), path)
    return registry_slice(read_registry(spark, path), uf, cidade, cnae_prefix)


def registry_table_scan_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table read back for one state, the first target city and activity prefix 4."""
    city = T.target_cities(spark, tables_dir)[0]
    return registry_table_scan(spark, tables_dir, "PR", city, "4")


def export_registry_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry's extract columns as gzipped CSV sorted by key; returns the rows written."""
    path = new_folder(spark, "registry-export") + ".csv.gz"
    return export_csv(T.registry(spark, tables_dir), path)


def restore_from_csv(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Export the registry, rebuild it from the exported file alone and store it as a new snapshot."""
    path = new_folder(spark, "registry-export") + ".csv.gz"
    export_csv(dedup_registry(spark, tables_dir), path)
    restored = new_snapshot(read_export(spark, path), "registry-restored", save_to)
    return restored.drop("id", "geocoding_atualizado_em")


def records_from_archives(spark: SparkSession, manifest: DataFrame, root: str) -> dict[str, DataFrame]:
    """Raw records of a release read straight from its archives.

    ``manifest`` is a ``release_manifest`` result (release, path, file_name,
    kind, seq); ``root`` is the folder the listing's paths are relative to.
    Returns establishment, company, municipality and activity records with
    the same columns as the record tables, so every ingest operator applies.
    """
    from ..schemas import CODE_FIELDS, COMPANY_FIELDS, ESTABLISHMENT_FIELDS
    from ..sources.archives import scan_zipped_csv

    rows = manifest.select("release", "path", "kind").collect()
    if not rows:
        raise ValueError("empty manifest")
    release = rows[0]["release"]

    def scan(kind: str, fields: list[str]) -> DataFrame:
        paths = [f"{root.rstrip('/')}/{r['path']}" for r in rows if r["kind"] == kind]
        return scan_zipped_csv(spark, paths, fields).withColumn("release", F.lit(release))

    est = scan("estabelecimento", ESTABLISHMENT_FIELDS)
    comp = scan("empresa", COMPANY_FIELDS)
    mun = (scan("municipio", CODE_FIELDS).filter(F.col("n_fields") >= 2)
           .select("codigo", "descricao", F.col("record_no")))
    act = (scan("cnae", CODE_FIELDS).filter(F.col("n_fields") >= 2)
           .select("codigo", "descricao", F.col("record_no")))
    return {"establishment_records": est, "company_records": comp,
            "municipality_codes": mun, "activity_codes": act}


def build_registry_from_archives(spark: SparkSession, manifest: DataFrame, root: str,
                                 cities: list[str], across_files: str = "first") -> DataFrame:
    """The curated extract of the release in ``manifest``, read from its ZIP archives."""
    rec = records_from_archives(spark, manifest, root)
    release = manifest.select("release").first()["release"]
    return IG.build_registry(rec["establishment_records"], rec["company_records"],
                             rec["municipality_codes"], rec["activity_codes"], cities, release,
                             across_files=across_files)
