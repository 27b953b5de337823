"""Report jobs: registry summaries and the per-search views of the search page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_folder
from ..operators import companies as CO
from ..operators import reports as RP
from ..operators import search as S
from ..operators import spatial as SP
from ..operators import views as V
from ..operators import visits as VS
from ..sources import tables as T
from ..sources.exports import excel_lines, write_excel_files


def _reg(spark, d):
    return T.registry(spark, d)


# ------------------------------------------------------------------ registry reports


def contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that share a root, e-mail or phone, so that each contact is approached once."""
    return CO.contact_groups(_reg(spark, tables_dir))


def activity_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.activity_catalog(_reg(spark, tables_dir))


def coverage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.coverage_by_city(_reg(spark, tables_dir))


def geocode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.geocode_report(_reg(spark, tables_dir))


def classify_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.classify_precision(_reg(spark, tables_dir))


def postcode_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.postcode_centroids(_reg(spark, tables_dir))


def visit_sites(spark: SparkSession, tables_dir: str, sites: int = 10, km: float = 1.0, term: str | None = None) -> DataFrame:
    """The postcodes from which few trips reach most companies."""
    return VS.visit_sites(_reg(spark, tables_dir), sites, km, term)


def geocode_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.geocode_quality_audit(_reg(spark, tables_dir))


def company_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.company_cards(_reg(spark, tables_dir))


def _city_points(spark, d) -> DataFrame:
    return _reg(spark, d).filter(F.col("cidade").isin(T.target_cities(spark, d)))


def coordinate_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.coordinate_collisions(_city_points(spark, tables_dir))


def spread_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.spread_points(_city_points(spark, tables_dir))


def activity_density(spark: SparkSession, tables_dir: str, km: float = 1.0) -> DataFrame:
    return SP.activity_density(_reg(spark, tables_dir), T.target_cities(spark, tables_dir), km)


# ------------------------------------------------------------------ per-search views


def _requests(spark, d):
    return T.read_table(spark, d, "search_requests")


def _search_rows(spark, d, requests: DataFrame | None = None) -> DataFrame:
    requests = _requests(spark, d) if requests is None else requests
    return S.search_companies(_reg(spark, d), requests, T.city_centres(spark, d))


def _of_views(spark, d, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report`` on the filtered answers; requests that ask the same share it."""
    return S.for_all_alike(lambda asked: report(S.search_view(_search_rows(spark, d, asked), asked)), _requests(spark, d))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.kpi_summary(_search_rows(spark, tables_dir), _requests(spark, tables_dir))


def top_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _of_views(spark, tables_dir, V.top_activities)


def map_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.for_all_alike(lambda asked: V.map_extent(_search_rows(spark, tables_dir, asked)), _requests(spark, tables_dir), filtered=False)


def sort_results(spark: SparkSession, tables_dir: str, column: str = "distancia_km",
                 ascending: bool = True) -> DataFrame:
    return _of_views(spark, tables_dir, lambda view: V.sort_results(view, column, ascending).select("request_id", "id", "position"))


def sort_results_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result tables ordered by legal name, descending."""
    return sort_results(spark, tables_dir, "razao_social", False)


def paginate(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 50) -> DataFrame:
    return _of_views(spark, tables_dir, lambda view: V.paginate(V.sort_results(view), page, size).select(
        "request_id", "id", "position", "cnpj", "razao_social", "distancia_km", "total", "pages"))


def _layer(view: DataFrame, cap: int = 3000) -> DataFrame:
    return V.map_layer(V.sort_results(V.without_spare_names(view)), cap)


def map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _of_views(spark, tables_dir, lambda view: _layer(view).select(
        "request_id", "id", "position", "shared", "display_latitude", "display_longitude",
        "approximate", "draw"))


def tag_activity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _of_views(spark, tables_dir, lambda view: V.tag_activity_rank(_layer(view)))


def export_search_excel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one spreadsheet file per search and return the lines written."""
    lines = excel_lines(_search_rows(spark, tables_dir))
    path = new_folder(spark, "search-export")
    write_excel_files(lines, path)
    return lines
