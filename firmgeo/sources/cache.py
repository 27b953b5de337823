"""The geocoding cache: a keyed table of answers.

Stored rows are ``(cache_key, value_json)``: a JSON object with latitude,
longitude and display name for a hit, NULL for a remembered miss.  Parsing
uses Spark's variant type, so truncated or non-object values are recognised
without Python, and a value counts as a hit only when both coordinates are
JSON numbers.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import read_if_present
from ..schemas import GEOCODE_CACHE

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _num_field(v: Column, name: str) -> tuple[Column, Column]:
    field = F.variant_get(v, f"$.{name}", "variant")
    is_num = F.coalesce(F.schema_of_variant(field).rlike(_NUMERIC), F.lit(False))
    value = F.try_variant_get(v, f"$.{name}", "double")
    return is_num, value


def value_status(value_json="value_json") -> tuple[Column, Column, Column, Column]:
    """(status, latitude, longitude, display_name) of a stored cache value.

    status is 'miss' for NULL, 'hit' for an object with numeric coordinates,
    otherwise 'invalid'.
    """
    vj = F.col(value_json) if isinstance(value_json, str) else value_json
    v = F.try_parse_json(vj)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    lat_ok, lat = _num_field(v, "latitude")
    lon_ok, lon = _num_field(v, "longitude")
    hit = is_obj & lat_ok & lon_ok
    status = F.when(vj.isNull(), F.lit("miss")).when(hit, F.lit("hit")).otherwise(F.lit("invalid"))
    dn = F.when(hit, F.try_variant_get(v, "$.display_name", "string"))
    return (status, F.when(hit, lat), F.when(hit, lon), dn)


def parse_cache(raw: DataFrame) -> DataFrame:
    """Typed cache entries: cache_key, format, provider, status, coordinates, name."""
    status, lat, lon, dn = value_status("value_json")
    prov = F.get_json_object("cache_key", "$.PROVIDER")
    cons = F.get_json_object("cache_key", "$.CONSULTA")
    is_obj = F.coalesce(F.schema_of_variant(F.try_parse_json("cache_key")).startswith("OBJECT"),
                        F.lit(False))
    is_request = is_obj & prov.isNotNull() & cons.isNotNull()
    return raw.select(
        "cache_key",
        F.when(is_request, F.lit("request")).otherwise(F.lit("single_line")).alias("format"),
        F.when(is_request, F.lower(prov)).alias("provider"),
        status.alias("status"), lat.alias("latitude"), lon.alias("longitude"),
        dn.alias("display_name"))


def answer_value(lat: Column, lon: Column, display_name: Column) -> Column:
    """Stored value of an answer: JSON object for a hit (lat/lon present), else NULL."""
    obj = F.to_json(F.struct(lat.alias("latitude"), lon.alias("longitude"),
                             F.coalesce(display_name, F.lit("")).alias("display_name")))
    return F.when(lat.isNotNull() & lon.isNotNull(), obj).otherwise(F.lit(None).cast("string"))


def read_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """(cache_key, value_json) from a cache saved as one JSON object {key: value}.

    A missing, empty or corrupt file is an empty cache.  Values stay JSON
    text (NULL for a remembered miss), as the cache table stores them.
    """
    empty = spark.createDataFrame([], GEOCODE_CACHE)
    try:
        raw = spark.read.text(path, wholetext=True)
        raw.limit(1).collect()
    except Exception:
        return empty
    parsed = raw.select(F.from_json("value", "map<string,string>").alias("m"))
    return parsed.select(F.explode("m").alias("cache_key", "value_json")).select(
        "cache_key", F.when(F.col("value_json") != "null", F.col("value_json")).alias("value_json"))


def write_cache_json(df: DataFrame, path: str) -> None:
    """Save (cache_key, value_json) entries as one JSON object text file.

    Meant for handing a cache to a single-machine tool; the cache table is
    the form that scales.  The entries are gathered into one map, so this
    suits caches that fit in one task's memory.
    """
    from ..functions.text import json_string

    v = F.col("value_json")
    value = (F.when(v.isNull(), F.lit("null"))
             .when(F.try_parse_json(v).isNotNull(), v)
             .otherwise(json_string(v)))
    entry = F.concat(json_string("cache_key"), F.lit(": "), value)
    text = df.select(F.concat(F.lit("{"), F.concat_ws(", ", F.collect_list(entry)), F.lit("}")).alias("value"))
    text.coalesce(1).write.mode("errorifexists").text(path)


class CacheTable:
    """A cache table stored as a folder of append-only answer batches.

    ``base`` is an existing cache read as is (it is never rewritten); answers
    of this and later runs go to ``path``.  Each append writes one new batch
    folder and is read back from storage, so what later steps see is exactly
    what was written.  Batches are named by the time of writing; of several answers
    to a key, the latest batch has the valid one.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def _batches(self) -> DataFrame:
        rows = read_if_present(self.spark, self.path, GEOCODE_CACHE, recursiveFileLookup=True)
        batch = F.regexp_extract(F.input_file_name(), "batch-[^/]*", 0)
        # The value stands in a struct, as a remembered miss is NULL and must win too.
        latest = rows.select("cache_key", F.struct("value_json").alias("_v"), batch.alias("_batch")).groupBy("cache_key")
        return latest.agg(F.max_by("_v", "_batch").alias("_v")).select("cache_key", "_v.value_json")

    def read(self) -> DataFrame:
        """All entries; a missing table is an empty cache."""
        batches = self._batches()
        if self.base is None:
            return batches
        return self.base.select("cache_key", "value_json").unionByName(batches)

    def append(self, answers: DataFrame) -> DataFrame:
        """Write (cache_key, value_json) answers as a new batch and return them as stored."""
        batch = f"{self.path}/batch-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        answers.select("cache_key", "value_json").write.mode("errorifexists").parquet(batch)
        return self.spark.read.schema(GEOCODE_CACHE).parquet(batch)

    def upsert(self, answers: DataFrame) -> DataFrame:
        """Append those of the answers, one per key, that the table lacks or holds with another value."""
        held = self.read().select("cache_key", F.col("value_json").alias("_held"), F.lit(True).alias("_known"))
        joined = answers.select("cache_key", "value_json").join(held, "cache_key", "left")
        return self.append(joined.filter(F.col("_known").isNull() | ~F.col("value_json").eqNullSafe(F.col("_held"))))


def start_cache(spark: SparkSession, raw: DataFrame, path: str) -> CacheTable:
    """A cache table over the entries of ``raw`` whose new answers go to ``path``."""
    return CacheTable(spark, path, base=raw)
