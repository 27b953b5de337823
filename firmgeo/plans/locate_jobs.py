"""Locate jobs: imputation, work sampling and geocoding against the cache,
recorded provider answers and the offline gazetteer."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, DEFAULT_BOX, cut_lineage, new_folder, work_root
from ..functions.geo import located, pending, pos5
from ..operators import geocode as G
from ..operators import accuracy
from ..operators import impute as I
from ..operators import provider as P
from ..operators import requests as R
from ..operators import sampling as SM
from ..sources import tables as T
from ..sources.cache import CacheTable, parse_cache, start_cache, value_status
from ..sources.registry_store import new_snapshot

log = logging.getLogger(__name__)


def _reg(spark, d, path=None):
    return T.registry(spark, d, path)


def _cities(spark, d):
    return T.target_cities(spark, d)


# ------------------------------------------------------------------ imputation


def backfill_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.backfill_provenance(_reg(spark, tables_dir))


def fill_same_address(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.fill_same_address(_reg(spark, tables_dir), _cities(spark, tables_dir), as_of)


def fill_postcode_mean(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.fill_postcode_mean(_reg(spark, tables_dir), _cities(spark, tables_dir), as_of)


def fill_neighbourhood_mean(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.fill_neighbourhood_mean(_reg(spark, tables_dir), _cities(spark, tables_dir), as_of)


def fill_city_centre(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return I.fill_city_centre(_reg(spark, tables_dir), T.city_centres(spark, tables_dir),
                              _cities(spark, tables_dir), as_of)


def impute_cascade(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   steps=("same_address",), registry_path: str | None = None,
                   save_to: str | None = None) -> DataFrame:
    """Backfill, then the chosen fills; the located registry becomes a new snapshot."""
    out = I.impute_cascade(_reg(spark, tables_dir, registry_path), T.city_centres(spark, tables_dir),
                           _cities(spark, tables_dir), as_of, steps)
    return new_snapshot(out, "registry-imputed", save_to)


def impute_cascade_all_steps(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cascade with every fill switched on: same address, postcode, neighbourhood, city."""
    return impute_cascade(spark, tables_dir, as_of, I.STEP_ORDER)


def redo_imputed_positions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, cities=None, box=DEFAULT_BOX,
                           registry_path: str | None = None, save_to: str | None = None) -> DataFrame:
    """Forget copied and impossible positions, then run the whole cascade again; the result becomes a new snapshot."""
    cities = cities or _cities(spark, tables_dir)
    cleared = I.clear_imputed(_reg(spark, tables_dir, registry_path), cities, box)
    out = I.impute_cascade(cleared, T.city_centres(spark, tables_dir), cities, as_of, I.STEP_ORDER)
    return new_snapshot(out, "registry-imputed", save_to)


def propagate_postcode(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    hits = I.postcode_points_from_gazetteer(T.read_table(spark, tables_dir, "gazetteer"))
    return I.propagate_postcode(_reg(spark, tables_dir), hits, _cities(spark, tables_dir), as_of)


# ------------------------------------------------------------------ sampling


def pending_rows(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    return SM.pending_rows(_reg(spark, tables_dir), _cities(spark, tables_dir), limit)


def unseeded_postcodes(spark: SparkSession, tables_dir: str, limit: int = 500) -> DataFrame:
    return SM.unseeded_postcodes(_reg(spark, tables_dir), _cities(spark, tables_dir), None, limit)


def sample_by_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sample_by_postcode(_reg(spark, tables_dir), _cities(spark, tables_dir))


def sample_by_popular_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sample_by_popular_postcode(_reg(spark, tables_dir), _cities(spark, tables_dir))


def sample_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sample_by_neighbourhood(_reg(spark, tables_dir), _cities(spark, tables_dir))


def sample_by_popular_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sample_by_popular_neighbourhood(_reg(spark, tables_dir), _cities(spark, tables_dir))


def sample_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.sample_sequential(_reg(spark, tables_dir), _cities(spark, tables_dir))


# ------------------------------------------------------------------ requests and cache


def _pending_of_cities(spark, d) -> DataFrame:
    return _reg(spark, d).filter(pending() & F.col("cidade").isin(_cities(spark, d)))


def address_requests(spark: SparkSession, tables_dir: str, provider: str = "nominatim") -> DataFrame:
    return R.address_requests(_pending_of_cities(spark, tables_dir), provider)


def postcode_requests(spark: SparkSession, tables_dir: str, provider: str = "nominatim") -> DataFrame:
    items = SM.unseeded_postcodes(_reg(spark, tables_dir), _cities(spark, tables_dir))
    return R.postcode_requests(items, provider)


def single_line_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.single_line_requests(_pending_of_cities(spark, tables_dir))


def load_geocode_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the saved cache and keep it as a keyed Parquet table."""
    raw = T.read_table_or_empty(spark, tables_dir, "geocode_cache")
    path = new_folder(spark, "geocode-cache-parsed")
    parse_cache(raw).write.mode("errorifexists").parquet(path)
    return spark.read.schema(parse_cache(raw).schema).parquet(path)


def cache_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = R.address_requests(_pending_of_cities(spark, tables_dir))
    return G.cache_lookup(reqs, T.read_table(spark, tables_dir, "geocode_cache"))


def first_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.first_hit(cache_lookup(spark, tables_dir))


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.best_candidate(T.read_table(spark, tables_dir, "provider_responses"))


def _work_cache(spark, tables_dir, path=None) -> CacheTable:
    """The saved cache plus what runs have added at ``path`` (by default a new folder)."""
    return start_cache(spark, T.read_table(spark, tables_dir, "geocode_cache"),
                       path or new_folder(spark, "geocode-cache"))


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer uncached gazetteer requests and append the answers to a cache table."""
    reqs = R.address_requests(_pending_of_cities(spark, tables_dir), "gazetteer")
    cache = _work_cache(spark, tables_dir)
    answers = G.resolve_requests(reqs, cache.read(), T.read_table(spark, tables_dir, "gazetteer"))
    stored = cache.append(answers.select("cache_key", "value_json"))
    status, lat, lon, _ = value_status("value_json")
    return stored.select("cache_key", status.alias("status"), lat.alias("latitude"),
                         lon.alias("longitude"))


def _answer_and_lookup(reqs: DataFrame, cache: CacheTable, gazetteer: DataFrame,
                       region_test: bool = True) -> DataFrame:
    """Answer unknown keys from the gazetteer, store them, then look every request up."""
    answers = G.resolve_requests(reqs, cache.read(), gazetteer, DEFAULT_BOX, region_test)
    cache.append(answers.select("cache_key", "value_json"))
    return G.cache_lookup(reqs, cache.read())


RUN_REPORT = "run string, at timestamp, processed long, requests long, resolved long"


def _report(spark: SparkSession, name: str, processed: int, requests: int, resolved: int,
            runs_path: str | None) -> None:
    """Log a geocoding run's counts and append them to the table of runs."""
    log.info("%s: processed=%s, requests=%s, resolved=%s", name, processed, requests, resolved)
    row = spark.createDataFrame([(name, _dt.datetime.now(), processed, requests, resolved)], RUN_REPORT)
    row.write.mode("append").parquet(runs_path or f"{work_root(spark)}/geocode-runs")


def _tried(found: DataFrame) -> tuple[int, int, int]:
    """Items, requests tried and items answered, from a stored ``first_hit`` table."""
    r = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("attempts"), F.lit(0)), F.count("hit_step")).first()
    return int(r[0]), int(r[1]), int(r[2])


def geocode_by_postcode(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, limit: int | None = 500,
                        registry_path: str | None = None, save_to: str | None = None,
                        cache_path: str | None = None, runs_path: str | None = None) -> DataFrame:
    """One gazetteer lookup per unseeded postcode serves all its pending rows."""
    cities = _cities(spark, tables_dir)
    centres = T.city_centres(spark, tables_dir)
    gaz = T.read_table(spark, tables_dir, "gazetteer")
    reg = I.impute_cascade(_reg(spark, tables_dir, registry_path), centres, cities, as_of)
    items = cut_lineage(SM.unseeded_postcodes(reg, cities, None, limit))
    reqs = R.postcode_requests(items, "gazetteer")
    cache = _work_cache(spark, tables_dir, cache_path)
    found = cut_lineage(G.first_hit(_answer_and_lookup(reqs, cache, gaz)))
    hits = found.filter(F.col("hit_step").isNotNull())
    points = (hits.join(items.select("id", "cidade", "cep"), "id")
              .select("cidade", "cep", "latitude", "longitude"))
    placed = cut_lineage(I.propagate_postcode(reg, points, cities, as_of, "gazetteer_cep"))
    resolved = reg.filter(pending()).count() - placed.filter(pending()).count()
    out = I.fill_neighbourhood_mean(placed, cities, as_of)
    out = I.fill_city_centre(out, centres, cities, as_of)
    processed, requests, _ = _tried(found)
    _report(spark, "geocode_by_postcode", processed, requests, resolved, runs_path)
    return new_snapshot(out, "registry-located", save_to)


def geocode_by_address(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       sample: str = "sequential", limit: int | None = 500, batch: int | None = 100,
                       max_batches: int = 0, propagate: bool = False, registry_path: str | None = None,
                       save_to: str | None = None, cache_path: str | None = None,
                       runs_path: str | None = None) -> DataFrame:
    """Sample, geocode the address ladders, store hits as exact; repeat until a limit.

    Without ``limit`` all pending rows are taken up, without ``batch`` at once.
    Hits are put into the registry once, at the end; only with ``propagate``,
    where each batch's points help to place the next, after every batch.
    """
    cities = _cities(spark, tables_dir)
    centres = T.city_centres(spark, tables_dir)
    gaz = T.read_table(spark, tables_dir, "gazetteer")
    sampler = SM.SAMPLERS[sample]
    reg = I.impute_cascade(_reg(spark, tables_dir, registry_path), centres, cities, as_of)
    cache = _work_cache(spark, tables_dir, cache_path)
    attempted, points = spark.createDataFrame([], "id long"), None
    processed = batches = requests = resolved = 0
    while not (max_batches and batches >= max_batches) and not (limit and processed >= limit):
        size = min((x for x in (batch, limit and limit - processed) if x), default=0)
        rows = cut_lineage(sampler(reg, cities, attempted, size))
        if rows.isEmpty():
            break
        reqs = R.address_requests(rows, "gazetteer")
        found = cut_lineage(G.first_hit(_answer_and_lookup(reqs, cache, gaz)))
        hits = found.filter(F.col("hit_step").isNotNull()).select("id", "latitude", "longitude")
        if propagate:
            reg = G.apply_points(reg, hits, "exato", "gazetteer", as_of)
            reg = I.fill_postcode_mean(reg, cities, as_of)
            reg = cut_lineage(I.fill_neighbourhood_mean(reg, cities, as_of))
        else:
            points = hits if points is None else points.unionByName(hits)
        attempted = cut_lineage(attempted.unionByName(rows.select("id")))
        counts = _tried(found)
        processed, requests, resolved = processed + rows.count(), requests + counts[1], resolved + counts[2]
        batches += 1
    if points is not None:
        reg = G.apply_points(reg, points, "exato", "gazetteer", as_of)
    _report(spark, "geocode_by_address", processed, requests, resolved, runs_path)
    return new_snapshot(reg, "registry-located", save_to)


def geocode_single_line(spark: SparkSession, tables_dir: str, limit: int | None = 1000,
                        registry_path: str | None = None, cache_path: str | None = None,
                        runs_path: str | None = None) -> DataFrame:
    """Geocode the first pending rows by one-line address; coordinates only."""
    reg = _reg(spark, tables_dir, registry_path)
    cities = _cities(spark, tables_dir)
    rows = SM.pending_rows(reg, cities, limit)
    reqs = R.single_line_requests(rows).select(
        "id", F.lit(1).alias("step"), "cache_key", "q",
        *[F.lit(None).cast("string").alias(c) for c in ("street", "city")])
    cache = _work_cache(spark, tables_dir, cache_path)
    look = cut_lineage(_answer_and_lookup(reqs, cache, T.read_table(spark, tables_dir, "gazetteer"),
                                          region_test=False))
    hits = look.filter(F.col("status") == "hit").select("id", "latitude", "longitude")
    n = look.count()
    _report(spark, "geocode_single_line", n, n, hits.count(), runs_path)
    return G.apply_points(reg, hits, None, None, None, coordinates_only=True)


def locate_from_responses(spark: SparkSession, tables_dir: str, provider: str = "nominatim",
                          as_of=DEFAULT_AS_OF, registry_path: str | None = None,
                          runs_path: str | None = None) -> DataFrame:
    """Locate pending rows from the latest recorded answer of each request."""
    reg = _reg(spark, tables_dir, registry_path)
    rows = reg.filter(pending() & F.col("cidade").isin(_cities(spark, tables_dir)))
    reqs = R.address_requests(rows, provider)
    resp = T.read_table(spark, tables_dir, "provider_responses").filter(F.col("provider") == provider)
    latest = (resp.groupBy("request_key")
              .agg(F.max_by(F.struct(*resp.columns), F.struct("received_at", "response_id")).alias("_r"))
              .select("_r.*"))
    ans = G.best_candidate(latest).filter(F.col("status") == "hit").select(
        F.col("request_key").alias("cache_key"), "latitude", "longitude")
    look = reqs.join(ans, "cache_key", "left")
    hit = F.col("latitude").isNotNull()
    found = (look.groupBy("id")
             .agg(F.min_by(F.struct("latitude", "longitude"), F.when(hit, F.col("step"))).alias("_p"),
                  F.min(F.when(hit, F.col("step"))).alias("hit_step"),
                  F.collect_set("step").alias("_steps")))
    tried = F.size(F.filter("_steps", lambda s: F.col("hit_step").isNull() | (s <= F.col("hit_step"))))
    found = cut_lineage(found.select("id", "_p.latitude", "_p.longitude", "hit_step", tried.alias("attempts")))
    _report(spark, "locate_from_responses", *_tried(found), runs_path)
    best = found.filter(F.col("hit_step").isNotNull()).select("id", "latitude", "longitude")
    return G.apply_points(reg, best, "exato", provider, as_of)


def geocode_with_provider(spark: SparkSession, tables_dir: str, provider: str = "nominatim",
                          cities: list[str] | None = None, ask: P.Provider | None = None, as_of=DEFAULT_AS_OF,
                          registry_path: str | None = None, save_to: str | None = None,
                          cache_path: str | None = None, runs_path: str | None = None) -> DataFrame:
    """Geocode all pending rows with a provider and return what was asked.

    ``ask`` reaches the provider, for an outside service by ``call_provider``
    at its rate limit; by default recorded answers stand for it.  The located
    registry is a new snapshot.  With the same ``cache_path``, the next run
    asks only what failed.
    """
    cities = cities or _cities(spark, tables_dir)
    ask = ask or P.recorded_provider(T.read_table(spark, tables_dir, "provider_responses"), provider)
    reg = I.impute_cascade(_reg(spark, tables_dir, registry_path), T.city_centres(spark, tables_dir), cities, as_of)
    reqs = cut_lineage(R.address_requests(reg.where(pending() & F.col("cidade").isin(cities)), provider))
    asked, states = P.ask_in_rounds(reqs, _work_cache(spark, tables_dir, cache_path), ask)
    tried = cut_lineage(P.tried_requests(states))
    points = tried.where((F.col("status") == "hit") & (F.col("step") == F.col("hit_step")))
    counts = tried.agg(F.count_distinct("id"), F.count(F.lit(1)), F.count_distinct(F.when(F.col("status") == "hit", F.col("id")))).first()
    _report(spark, "geocode_with_provider", *counts, runs_path)
    new_snapshot(G.apply_points(reg, points, "exato", provider, as_of), "registry-located", save_to)
    rows = tried.groupBy("cache_key").agg(F.count_distinct("id").alias("rows"))
    return asked.join(rows, "cache_key").select("cache_key", "status", "latitude", "longitude", "rows")


def fill_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each fill lands from the stored position of exactly located companies."""
    return accuracy.fill_accuracy(_reg(spark, tables_dir), T.city_centres(spark, tables_dir))


def geocode_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every kind of geocoding over all that is pending and read its counts from the table of runs."""
    runs = new_folder(spark, "geocode-runs")
    geocode_by_address(spark, tables_dir, limit=None, batch=None, runs_path=runs)
    geocode_by_postcode(spark, tables_dir, limit=None, runs_path=runs)
    geocode_single_line(spark, tables_dir, limit=None, runs_path=runs)
    locate_from_responses(spark, tables_dir, runs_path=runs)
    return spark.read.schema(RUN_REPORT).parquet(runs).select("run", "processed", "requests", "resolved")


def refine_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-geocode unlocated or stacked points for display; nothing is stored."""
    cities = _cities(spark, tables_dir)
    pts = _reg(spark, tables_dir).filter(F.col("cidade").isin(cities))
    keyed = pts.withColumns({"_la5": pos5("latitude"), "_lo5": pos5("longitude")})
    stacked = (keyed.filter(located()).groupBy("_la5", "_lo5").count()
               .filter(F.col("count") > 1).drop("count"))
    loc = keyed.filter(located()).join(stacked, ["_la5", "_lo5"], "left_semi")
    cands = keyed.filter(pending()).unionByName(loc).drop("_la5", "_lo5")
    reqs = R.single_line_requests(cands)
    raw = T.read_table(spark, tables_dir, "geocode_cache")
    look = G.cache_lookup(reqs.withColumn("step", F.lit(1)), raw)
    unknown = (reqs.join(look.filter(F.col("status") == "unknown").select("id"), "id", "left_semi")
               .select("cache_key", "q", F.lit(None).cast("string").alias("street"),
                       F.lit(None).cast("string").alias("city")))
    gaz = G.gazetteer_answers(unknown, T.read_table(spark, tables_dir, "gazetteer"))
    gaz = gaz.select("cache_key", F.col("latitude").alias("_glat"), F.col("longitude").alias("_glon"))
    j = (cands.select("id", "latitude", "longitude", "geocoding_nivel", "geocoding_origem")
         .join(look.select("id", "cache_key", "status", F.col("latitude").alias("_clat"),
                           F.col("longitude").alias("_clon")), "id")
         .join(gaz, "cache_key", "left"))
    new_lat = F.when(F.col("status") == "hit", F.col("_clat")).when(F.col("status") == "unknown", F.col("_glat"))
    new_lon = F.when(F.col("status") == "hit", F.col("_clon")).when(F.col("status") == "unknown", F.col("_glon"))
    hit = new_lat.isNotNull() & new_lon.isNotNull()
    return j.select(
        "id",
        F.when(hit, new_lat).otherwise(F.col("latitude")).alias("latitude"),
        F.when(hit, new_lon).otherwise(F.col("longitude")).alias("longitude"),
        F.when(hit, F.lit("temporario")).otherwise(F.col("geocoding_nivel")).alias("geocoding_nivel"),
        F.when(hit, F.lit("gazetteer_frontend")).otherwise(F.col("geocoding_origem")).alias("geocoding_origem"),
        hit.alias("refined"))

