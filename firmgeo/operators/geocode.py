"""Geocoding: cache lookups, provider answers, ladders and writing points back.

Providers:

* the gazetteer (default) answers by equi-joins against a table of streets
  and postcodes, so it scales with the cluster and needs no network;
* an external service is reached through ``call_provider``: the distinct
  uncached requests are spread over a fixed number of partitions and each
  partition calls the service at its share of the rate limit.

Answers are appended to the cache table before anything reads them, so a
recomputed partition never asks a provider twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_BOX
from ..functions.geo import in_box
from ..functions.text import digits, is_number_text, norm, strip
from ..schemas import REGISTRY_COLUMNS
from ..sources.cache import answer_value, value_status

# ---------------------------------------------------------------- cache lookups


def cache_lookup(requests: DataFrame, cache_raw: DataFrame) -> DataFrame:
    """Split requests into 'hit', 'miss' and 'unknown' by their cache key.

    ``cache_raw``: (cache_key, value_json), one row per key.  An unreadable
    value counts as unknown, so it is asked again.
    """
    status, lat, lon, _ = value_status("value_json")
    cache = (cache_raw.select("cache_key", status.alias("_st"), lat.alias("_lat"), lon.alias("_lon"))
             .filter(F.col("_st").isin("hit", "miss")))
    j = requests.join(cache, on="cache_key", how="left")
    return j.select(
        "id", "step", "cache_key",
        F.coalesce(F.col("_st"), F.lit("unknown")).alias("status"),
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def first_hit(lookup: DataFrame) -> DataFrame:
    """Per id: lowest step with a hit, attempts up to it, and its point."""
    is_hit = F.col("status") == "hit"
    g = lookup.groupBy("id").agg(
        F.min(F.when(is_hit, F.col("step"))).alias("hit_step"),
        F.min_by(F.struct("latitude", "longitude"), F.when(is_hit, F.col("step"))).alias("_p"),
        F.collect_list("step").alias("_steps"))
    attempts = F.when(F.col("hit_step").isNull(), F.size("_steps")).otherwise(
        F.size(F.filter("_steps", lambda s: s <= F.col("hit_step"))))
    return g.select("id", F.col("hit_step").cast("int"), attempts.cast("int").alias("attempts"),
                    F.when(F.col("hit_step").isNotNull(), F.col("_p.latitude")).alias("latitude"),
                    F.when(F.col("hit_step").isNotNull(), F.col("_p.longitude")).alias("longitude"))


# ------------------------------------------------------------ provider answers

_NOMINATIM = "array<struct<lat:string, lon:string, display_name:string>>"
_GOOGLE = ("struct<status:string, error_message:string, results:array<struct<"
           "formatted_address:string, geometry:struct<location:struct<lat:double, lng:double>,"
           " location_type:string>>>>")


def _num(c: Column) -> Column:
    return F.when(is_number_text(c), strip(c).try_cast("double"))


def best_candidate(responses: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Classify each recorded answer as hit, miss or error and pick its candidate.

    Nominatim: the first array element whose parsed point is in the box.
    Google: status OK takes the first result with a location in the box;
    ZERO_RESULTS is a miss; any other status, a non-200 reply or a body that
    is not JSON is an error.
    """
    lat_min, lat_max, lon_min, lon_max = box
    v = F.try_parse_json("body")
    kind = F.schema_of_variant(v)
    is_google = F.col("provider") == "google"

    nom = F.from_json("body", _NOMINATIM)
    nom_c = F.transform(nom, lambda x, i: F.struct(
        (i + 1).alias("pos"), _num(x["lat"]).alias("lat"), _num(x["lon"]).alias("lon"),
        F.coalesce(x["display_name"], F.lit("")).alias("name"), F.lit(None).cast("string").alias("lt")))
    goo = F.from_json("body", _GOOGLE)
    goo_c = F.transform(goo["results"], lambda x, i: F.struct(
        (i + 1).alias("pos"), x["geometry"]["location"]["lat"].alias("lat"),
        x["geometry"]["location"]["lng"].alias("lon"),
        F.coalesce(x["formatted_address"], F.lit("")).alias("name"),
        F.coalesce(x["geometry"]["location_type"], F.lit("")).alias("lt")))

    def first_in_box(arr: Column) -> Column:
        inside = F.filter(arr, lambda c: c["lat"].between(lat_min, lat_max)
                          & c["lon"].between(lon_min, lon_max))
        return F.get(inside, 0)

    chosen = F.when(is_google, first_in_box(goo_c)).otherwise(first_in_box(nom_c))
    g_status = goo["status"]
    valid = (F.col("http_status") == 200) & v.isNotNull()
    status = (F.when(~F.coalesce(valid, F.lit(False)), F.lit("error"))
              .when(is_google & ~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), F.lit("error"))
              .when(is_google & (g_status == "ZERO_RESULTS"), F.lit("miss"))
              .when(is_google & (F.coalesce(g_status, F.lit("")) != "OK"), F.lit("error"))
              .when(~is_google & ~F.coalesce(kind.startswith("ARRAY"), F.lit(False)), F.lit("error"))
              .when(chosen.isNotNull(), F.lit("hit"))
              .otherwise(F.lit("miss")))
    hit = status == "hit"
    return responses.select(
        "response_id", "request_key", "provider", status.alias("status"),
        F.when(hit, chosen["pos"]).cast("int").alias("candidate"),
        F.when(hit, chosen["lat"]).alias("latitude"),
        F.when(hit, chosen["lon"]).alias("longitude"),
        F.when(hit, chosen["name"]).alias("display_name"),
        F.when(hit & is_google, chosen["lt"]).alias("location_type"))


def latest_answers(classified: DataFrame) -> DataFrame:
    """Per request_key, the answer with the greatest received_at, then response_id."""
    cols = [c for c in classified.columns if c != "request_key"]
    g = classified.groupBy("request_key").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "response_id")).alias("_a"))
    return g.select("request_key", "_a.*")


# ------------------------------------------------------------ gazetteer provider


def gazetteer_answers(requests: DataFrame, gazetteer: DataFrame, box=DEFAULT_BOX,
                      region_test: bool = True) -> DataFrame:
    """Answer distinct requests from the gazetteer table.

    Structured requests match a street row (kind logradouro) on normalised
    city and street name; free-text requests whose first comma part is an
    8-digit postcode match a postcode row (kind cep) of the city in the second
    part.  The lowest place_id wins.  Returns cache_key, status, latitude,
    longitude, display_name, one row per distinct key.
    """
    streets = (gazetteer.filter(F.col("kind") == "logradouro")
               .groupBy(norm("cidade").alias("_gc"), norm("nome").alias("_gs"))
               .agg(F.min_by(F.struct("latitude", "longitude", "nome", "cidade", "uf"),
                             F.col("place_id")).alias("_g")))
    postcodes = (gazetteer.filter(F.col("kind") == "cep")
                 .groupBy(F.col("cep").alias("_gp"), norm("cidade").alias("_gc"))
                 .agg(F.min_by(F.struct("latitude", "longitude", F.col("cep").alias("nome"), "cidade", "uf"),
                               F.col("place_id")).alias("_g")))
    req = requests.select("cache_key", "street", "city", "q").dropDuplicates(["cache_key"])
    parts = F.split(F.coalesce(F.col("q"), F.lit("")), ",")
    first = digits(F.get(parts, 0))
    second = norm(F.get(parts, 1))
    structured = req.filter(F.col("q").isNull()).select(
        "cache_key", F.col("city").alias("_gc"), F.col("street").alias("_gs"))
    free = req.filter(F.col("q").isNotNull()).select(
        "cache_key", F.when(F.length(first) == 8, first).alias("_gp"), second.alias("_gc"))
    a1 = structured.join(streets, on=["_gc", "_gs"], how="left").select("cache_key", "_g")
    a2 = free.join(postcodes, on=["_gp", "_gc"], how="left").select("cache_key", "_g")
    ans = a1.unionByName(a2)
    ok = F.col("_g").isNotNull()
    if region_test:
        ok = ok & in_box(F.col("_g.latitude"), F.col("_g.longitude"), box)
    ok = F.coalesce(ok, F.lit(False))
    name = F.concat_ws(", ", F.col("_g.nome"), F.col("_g.cidade"), F.col("_g.uf"), F.lit("Brasil"))
    return ans.select(
        "cache_key", F.when(ok, F.lit("hit")).otherwise(F.lit("miss")).alias("status"),
        F.when(ok, F.col("_g.latitude")).alias("latitude"),
        F.when(ok, F.col("_g.longitude")).alias("longitude"),
        F.when(ok, name).alias("display_name"))


def unknown_requests(requests: DataFrame, cache_raw: DataFrame) -> DataFrame:
    """Distinct requests whose key the cache does not answer (absent or unreadable)."""
    look = cache_lookup(requests.withColumn("id", F.lit(0).cast("long"))
                        if "id" not in requests.columns else requests, cache_raw)
    unknown_keys = look.filter(F.col("status") == "unknown").select("cache_key").distinct()
    return requests.join(unknown_keys, "cache_key", "left_semi").dropDuplicates(["cache_key"])


def resolve_requests(requests: DataFrame, cache_raw: DataFrame, gazetteer: DataFrame,
                     box=DEFAULT_BOX, region_test: bool = True) -> DataFrame:
    """Gazetteer answers for the distinct requests the cache cannot answer.

    Returns cache_key, status, latitude, longitude, display_name and the
    stored ``value_json`` of each answer (NULL for a miss).
    """
    todo = unknown_requests(requests, cache_raw)
    ans = gazetteer_answers(todo, gazetteer, box, region_test)
    return ans.withColumn("value_json", answer_value(F.col("latitude"), F.col("longitude"),
                                                     F.col("display_name")))


# ------------------------------------------------------------ external provider

ANSWER_SCHEMA = T.StructType([
    T.StructField("cache_key", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("display_name", T.StringType())])


def call_provider(todo: DataFrame, fn: Callable[[dict], dict | None], partitions: int = 1,
                  delay: float = 1.1, box=DEFAULT_BOX) -> DataFrame:
    """Ask an external geocoder for each distinct request, at a bounded rate.

    ``fn(request) -> {'latitude', 'longitude', 'display_name'} | None`` may
    raise; a raised error becomes status 'error', which is never cached, so
    the request is retried by the next run.  ``partitions`` tasks each wait
    ``delay * partitions`` seconds between calls, so together they stay at
    one call per ``delay`` seconds.
    """
    lat_min, lat_max, lon_min, lon_max = box
    pause = delay * partitions
    fields = ["street", "city", "state", "country", "postalcode", "q"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                req = {k: rec[k] for k in fields if rec.get(k) is not None}
                try:
                    res = fn(req)
                    if res and lat_min <= res["latitude"] <= lat_max and lon_min <= res["longitude"] <= lon_max:
                        out.append((rec["cache_key"], "hit", float(res["latitude"]),
                                    float(res["longitude"]), res.get("display_name", "")))
                    else:
                        out.append((rec["cache_key"], "miss", None, None, None))
                except Exception:
                    out.append((rec["cache_key"], "error", None, None, None))
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame(out, columns=[f.name for f in ANSWER_SCHEMA.fields])

    spread = todo.select("cache_key", *fields).repartition(partitions, "cache_key")
    return spread.mapInPandas(run, ANSWER_SCHEMA)


# ------------------------------------------------------------ writing points back


def apply_points(reg: DataFrame, points: DataFrame, level: str | None, origin: str | None,
                 as_of, coordinates_only: bool = False) -> DataFrame:
    """Set coordinates (and provenance) of the rows in ``points`` (id, latitude, longitude).

    ``points`` holds at most one row per id.  Only rows with a point change.
    """
    p = points.select("id", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"))
    # A geocoding batch is small: broadcast it when it is, so the registry is not shuffled.
    j = reg.join(p, on="id", how="left")
    hit = F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    ts = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    cols = []
    for c in REGISTRY_COLUMNS:
        if c == "latitude":
            cols.append(F.when(hit, F.col("_plat")).otherwise(F.col(c)).alias(c))
        elif c == "longitude":
            cols.append(F.when(hit, F.col("_plon")).otherwise(F.col(c)).alias(c))
        elif coordinates_only:
            cols.append(F.col(c))
        elif c == "geocoding_nivel":
            cols.append(F.when(hit, F.lit(level)).otherwise(F.col(c)).alias(c))
        elif c == "geocoding_origem":
            cols.append(F.when(hit, F.lit(origin)).otherwise(F.col(c)).alias(c))
        elif c == "geocoding_atualizado_em":
            cols.append(F.when(hit, ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
