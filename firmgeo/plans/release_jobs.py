"""Whole-release jobs: from raw archives to the registry, and from a release to answered searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_folder
from ..operators import ingest as IG
from ..schemas import CODE_FIELDS, COMPANY_FIELDS, ESTABLISHMENT_FIELDS
from ..sources import landing as LD
from ..sources import tables as T
from ..sources.archives import named_fields, release_records
from ..sources.run_log import RunLog
from .ingest_jobs import ingest_release, merge_and_store
from .locate_jobs import geocode_by_postcode
from .search_jobs import search_companies


def scan_zipped_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the landing folder's archives, with the place they stood at."""
    return release_records(T.read_table(spark, tables_dir, "landing_archives"))


def extract_from_archives(archives: DataFrame, release: str, cities: list[str]) -> DataFrame:
    """The curated extract of one release, straight from its archives.

    The records are stored by kind first, so each is parsed once.
    """
    spark = archives.sparkSession
    own = LD.with_parts(archives).where((F.col("release") == release) & LD.is_zip_name(F.col("file_name")))
    kinds = {r["kind"] for r in own.select(LD.kind_of(F.col("file_name")).alias("kind")).distinct().collect()}
    if missing := [k for k in LD.KINDS if k not in kinds]:
        raise ValueError(f"release {release} has no archive of kind {', '.join(missing)}")
    folder = new_folder(spark, "release-records")
    records = release_records(own.select("path", "content"))
    records.withColumn("kind", LD.kind_of(F.col("file_name"))).write.partitionBy("kind").parquet(folder)
    stored = spark.read.schema(records.schema.add("kind", "string")).parquet(folder)

    def of_kind(kind: str, names: list[str]) -> DataFrame:
        return named_fields(stored.where(F.col("kind") == kind).drop("kind"), names)

    def codes(kind: str) -> DataFrame:
        # Several files may repeat a code: the last file's last record counts.
        order = F.struct("file_name", "record_no").alias("record_no")
        return of_kind(kind, CODE_FIELDS).where("n_fields >= 2").select(*CODE_FIELDS, order)

    return IG.build_registry(of_kind("estabelecimento", ESTABLISHMENT_FIELDS), of_kind("empresa", COMPANY_FIELDS),
                             codes("municipio"), codes("cnae"), cities, release)


def load_from_archives(spark: SparkSession, tables_dir: str, release: str | None = None,
                       registry_path: str | None = None, save_to: str | None = None) -> DataFrame:
    """Merge a release into the registry straight from its archives; unchanged addresses keep their position."""
    archives = T.read_table(spark, tables_dir, "landing_archives")
    release = release or LD.latest_release(archives)
    if release is None:
        raise ValueError("no release among the archives")
    extract = extract_from_archives(archives, release, T.target_cities(spark, tables_dir))
    return merge_and_store(T.registry(spark, tables_dir, registry_path), extract, release, True, save_to)


def load_locate_search(spark: SparkSession, tables_dir: str, release: str | None = None, run_folder: str | None = None,
                       cache_path: str | None = None, runs_path: str | None = None) -> DataFrame:
    """Load a release, locate its companies, and answer every search request on the located registry.

    Each stage stores its registry and the next one reads it.  With the same
    ``run_folder``, a job that was stopped goes on after the last finished stage.
    """
    release = release or T.latest_release(T.read_table(spark, tables_dir, "establishment_records"))
    run = RunLog(spark, run_folder or new_folder(spark, "load-locate-search"))
    loaded = run.stage(f"loaded-{release}", lambda path: ingest_release(
        spark, tables_dir, release, keep_coordinates=True, save_to=path))
    located = run.stage(f"located-{release}", lambda path: geocode_by_postcode(
        spark, tables_dir, limit=None, registry_path=loaded, save_to=path, cache_path=cache_path, runs_path=runs_path))
    return search_companies(spark, tables_dir, registry_path=located).select(
        "request_id", "id", "cnpj", "razao_social", "cidade", "latitude", "longitude", "geocoding_nivel", "distancia_km")
