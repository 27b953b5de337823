"""Search jobs over the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import search as S
from ..sources import tables as T


def radius_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest located companies within 15 km of the first city centre."""
    lat, lon = T.first_centre(spark, tables_dir)
    return S.radius_search(T.registry(spark, tables_dir), lat, lon)


def filter_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_region(T.registry(spark, tables_dir))


def filter_activity(spark: SparkSession, tables_dir: str, term: str | None = None,
                    mode: str = "either") -> DataFrame:
    """Registry rows whose activity matches ``term`` (no term keeps every row)."""
    return S.filter_activity(T.registry(spark, tables_dir), term, mode)


def filter_contact(spark: SparkSession, tables_dir: str, mode: str = "todos") -> DataFrame:
    """Registry rows reachable by ``mode`` (todos keeps every row)."""
    return S.filter_contact(T.registry(spark, tables_dir), mode)


def filter_text(spark: SparkSession, tables_dir: str, q: str = "") -> DataFrame:
    """Registry rows mentioning ``q`` in a name, activity, place or key ('' keeps all)."""
    return S.filter_text(T.registry(spark, tables_dir), q)


def city_search(spark: SparkSession, tables_dir: str, city: str | None = None,
                uf: str = "PR", term: str | None = None, limit: int = 500) -> DataFrame:
    """The first 500 companies of the first target city, by key."""
    city = city or T.target_cities(spark, tables_dir)[0]
    return S.city_search(T.registry(spark, tables_dir), city, uf, term, limit)


def attach_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg = T.registry(spark, tables_dir)
    lat, lon = T.first_centre(spark, tables_dir)
    res = S.radius_search(reg, lat, lon)
    return S.attach_provenance(res, reg).select(
        "id", "cnpj", "distancia_km", "geocoding_nivel", "geocoding_origem")


def _requests(spark, tables_dir):
    return T.read_table(spark, tables_dir, "search_requests")


def search_companies(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    return S.search_companies(T.registry(spark, tables_dir, registry_path), _requests(spark, tables_dir),
                              T.city_centres(spark, tables_dir))


def radius_join(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    req = S.normalize_requests(_requests(spark, tables_dir), T.city_centres(spark, tables_dir),
                               S.DEFAULT_KM, S.DEFAULT_RADIUS_LIMIT)
    req = req.filter(req["_clat"].isNotNull() & req["_clon"].isNotNull())
    return S.radius_join(T.registry(spark, tables_dir, registry_path), req)
