"""Spatial batch work: stacked positions, display offsets and activity density.

Stacked positions are counted with a grouped aggregate joined back to the
points, not a window: when one position holds a large share of the rows
(a city centre used as a fallback), partial aggregation keeps that key to one
row per task before they are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import approximate, chord_km, located, pos5, round_half_up, spread_offset, with_ecef
from .views import spread_key


def coordinate_collisions(points: DataFrame) -> DataFrame:
    """Per located point: 5-place position, how many points share it, and a flag."""
    pts = points.filter(located()).withColumns({"lat5": pos5("latitude"), "lon5": pos5("longitude")})
    counts = pts.groupBy("lat5", "lon5").agg(F.count(F.lit(1)).alias("shared"))
    j = pts.join(counts, ["lat5", "lon5"])
    return j.select("id", "lat5", "lon5", F.col("shared").cast("long"),
                    (F.col("shared") > 1).alias("collides"))


def spread_points(points: DataFrame) -> DataFrame:
    """Display position of each located point; approximate or stacked points move."""
    pts = points.filter(located()).withColumns({"lat5": pos5("latitude"), "lon5": pos5("longitude")})
    counts = pts.groupBy("lat5", "lon5").agg(F.count(F.lit(1)).alias("_n"))
    j = pts.join(counts, ["lat5", "lon5"])
    dlat, dlon, moved = spread_offset(spread_key(), F.col("latitude"), F.col("longitude"),
                                      approximate(), F.col("_n"))
    return j.select("id", "latitude", "longitude", dlat.alias("display_latitude"),
                    dlon.alias("display_longitude"), moved.alias("moved"))


def activity_density(reg: DataFrame, cities, km: float = 1.0) -> DataFrame:
    """For each located row of the cities with an activity code: how many other
    located rows of that activity lie within ``km``, and the nearest distance.

    Rows at an identical position are collapsed into one weighted position
    first, so a position shared by many rows costs one comparison.  Positions
    are keyed by (activity, cube of Earth-centred space) with edges just above
    ``km``; each target position meets the 27 cubes around it on an equi-join,
    anywhere on Earth, and the exact spheroid distance decides.
    """
    pts = reg.filter(located() & F.col("cnae_principal").isNotNull())
    pos = pts.groupBy("cnae_principal", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_w"))
    edge = km * 1001  # metres

    def cube(prefix: str, steps: bool = False) -> dict:
        return {f"_cube_{axis}": F.floor(F.col(f"{prefix}_{axis}") / edge) + (F.col(f"_step_{axis}") if steps else 0) for axis in "xyz"}

    keyed = with_ecef(pos, "latitude", "longitude", "_p").withColumns(cube("_p"))
    targets_rows = reg.filter(located() & F.col("cnae_principal").isNotNull()
                              & F.col("cidade").isin(list(cities)))
    t = targets_rows.select("cnae_principal", F.col("latitude").alias("_tlat"), F.col("longitude").alias("_tlon")).distinct()
    t = with_ecef(t, "_tlat", "_tlon", "_t")
    for axis in "xyz":
        t = t.withColumn(f"_step_{axis}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    t = t.withColumns(cube("_t", steps=True)).drop("_step_x", "_step_y", "_step_z")
    pairs = t.join(keyed, ["cnae_principal", "_cube_x", "_cube_y", "_cube_z"])
    d = chord_km("_t", "_p")
    same = (F.col("_tlat") == F.col("latitude")) & (F.col("_tlon") == F.col("longitude"))
    near = pairs.withColumn("_d", d).filter(F.col("_d") <= F.lit(km))
    agg = near.groupBy("cnae_principal", "_tlat", "_tlon").agg(
        (F.sum("_w") - F.lit(1)).alias("same_activity"),
        F.min(F.when(~same, F.col("_d"))).alias("_other"),
        F.max(F.when(same, F.col("_w"))).alias("_self"))
    nearest = F.when(F.col("_self") > 1, F.lit(0.0)).otherwise(F.col("_other"))
    agg = agg.select("cnae_principal", F.col("_tlat").alias("latitude"),
                     F.col("_tlon").alias("longitude"), "same_activity",
                     round_half_up(nearest, 2).alias("nearest_km"))
    out = targets_rows.select("id", "cnae_principal", "latitude", "longitude").join(
        agg, ["cnae_principal", "latitude", "longitude"])
    return out.select("id", "cnae_principal", F.col("same_activity").cast("long"), "nearest_km")
