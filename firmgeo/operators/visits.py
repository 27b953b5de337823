"""Where to go to be near many companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import cut_lineage
from ..functions.geo import located
from .reports import postcode_centroids
from .search import filter_activity, radius_candidates


def visit_sites(reg: DataFrame, sites: int = 10, km: float = 1.0, term: str | None = None) -> DataFrame:
    """Postcodes to visit, each the one within ``km`` of most companies that no earlier one reaches.

    Companies that only stand at their city's centre don't count.  Companies at
    one position are one weighted point.  What every postcode would gain is added
    up once; each turn only takes off what the chosen one newly reaches.  Only the
    chosen row comes back, so the driver holds no more than ``sites`` rows.
    """
    level = F.lower(F.coalesce("geocoding_nivel", F.lit("")))
    companies = filter_activity(reg, term).filter(located() & (level != "cidade"))
    places = cut_lineage(postcode_centroids(companies).withColumn("request_id", F.xxhash64("cidade", "uf", "postcode")))
    points = companies.groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    asked = places.select("request_id", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon"), F.lit(float(km)).alias("_km"))
    position = ["latitude", "longitude"]
    pairs = cut_lineage(radius_candidates(points, asked).select("request_id", *position, "n"))
    gains = cut_lineage(pairs.groupBy("request_id").agg(F.sum("n").alias("added")))
    reached, chosen, covered = pairs.select(*position).limit(0), [], 0
    name = ["cidade", "uf", "postcode"]
    while len(chosen) < sites:
        ranked = gains.filter("added > 0").join(places, "request_id").orderBy(F.desc("added"), *name)
        best = ranked.select("request_id", *name, *position, "added").first()
        if best is None:
            break
        covered += best["added"]
        chosen.append((len(chosen) + 1, *best[1:], covered))
        own = pairs.filter(F.col("request_id") == best["request_id"]).select(*position)
        newly = cut_lineage(own.join(reached, position, "left_anti"))
        reached = reached.union(newly)
        lost = pairs.join(newly, position).groupBy("request_id").agg(F.sum("n").alias("lost"))
        gains = cut_lineage(gains.join(lost, "request_id", "left").select("request_id", (F.col("added") - F.coalesce("lost", F.lit(0))).alias("added")))
    schema = "rank int, cidade string, uf string, postcode string, latitude double, longitude double, added long, covered long"
    return reg.sparkSession.createDataFrame(chosen, schema)
