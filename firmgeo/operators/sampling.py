"""Choosing geocoding work: pending rows, one representative per group, and
postcodes nobody has located yet.

A representative is picked with a ``min`` over a struct (incomplete flag, id,
columns...), which is an ordinary aggregate with map-side combining: a group
holding a third of the registry still costs one row per task before the
shuffle, unlike a window that would pull the whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import located, pending
from ..functions.text import digits, nonempty, upper_strip
from ..schemas import SAMPLE_COLUMNS


def exclude_attempted(rows: DataFrame, attempted: DataFrame | None) -> DataFrame:
    """Drop rows whose id was already tried in this run (anti-join on id)."""
    if attempted is None:
        return rows
    return rows.join(attempted.select("id").distinct(), on="id", how="left_anti")


def city_rank(cities: Sequence[str]) -> Column:
    """1-based position of cidade in the city list."""
    return F.array_position(F.array(*[F.lit(c) for c in cities]), F.col("cidade"))


def eligible_pending(reg: DataFrame, cities: Sequence[str], attempted: DataFrame | None) -> DataFrame:
    rows = reg.filter(pending() & F.col("cidade").isin(list(cities)))
    return exclude_attempted(rows, attempted)


def _limit(df: DataFrame, limit: int) -> DataFrame:
    return df.limit(int(limit)) if limit and limit > 0 else df


def pending_rows(reg: DataFrame, cities: Sequence[str], limit: int = 1000) -> DataFrame:
    """Pending rows of the cities by cidade, id; limit 0 means all."""
    rows = reg.filter(pending() & F.col("cidade").isin(list(cities)))
    return _limit(rows.orderBy(F.col("cidade").asc(), F.col("id").asc()), limit).select(*SAMPLE_COLUMNS)


def _representatives(rows: DataFrame, group_cols: list[Column], names: list[str]) -> DataFrame:
    complete = (upper_strip("logradouro") != "") & (upper_strip("numero") != "")
    rep = F.min(F.struct((~complete).alias("_incomplete"), F.col("id").alias("_id"),
                         *[F.col(c).alias(f"_r_{c}") for c in SAMPLE_COLUMNS if c != "id"]))
    keyed = rows.withColumns({n: g for n, g in zip(names, group_cols)})
    g = keyed.groupBy(*names).agg(rep.alias("_rep"), F.count(F.lit(1)).alias("_n"))
    return g.select(*names, "_n", F.col("_rep._id").alias("id"),
                    *[F.col(f"_rep._r_{c}").alias(c) for c in SAMPLE_COLUMNS if c != "id"])


def _sample(reg, cities, attempted, limit, group_cols, names, popular: bool) -> DataFrame:
    rows = eligible_pending(reg, cities, attempted)
    reps = _representatives(rows, group_cols, names).withColumn("_rank", city_rank(cities))
    order = ([F.col("_n").desc()] if popular else []) + [
        F.col("_rank").asc(), F.col(names[1]).asc(), F.col("id").asc()]
    return _limit(reps.orderBy(*order), limit).select(*SAMPLE_COLUMNS)


def sample_by_postcode(reg: DataFrame, cities: Sequence[str], attempted: DataFrame | None = None,
                       limit: int = 100, popular: bool = False) -> DataFrame:
    """One eligible row per (cidade, postcode digits), by city rank, postcode, id."""
    rows_filter = digits("cep") != ""
    return _sample(reg.filter(rows_filter), cities, attempted, limit,
                   [F.col("cidade"), digits("cep")], ["_g_city", "_g_key"], popular)


def sample_by_popular_postcode(reg, cities, attempted=None, limit: int = 100) -> DataFrame:
    """As ``sample_by_postcode``, largest groups first."""
    return sample_by_postcode(reg, cities, attempted, limit, popular=True)


def sample_by_neighbourhood(reg: DataFrame, cities: Sequence[str], attempted: DataFrame | None = None,
                            limit: int = 100, popular: bool = False) -> DataFrame:
    """One eligible row per (cidade, upper-stripped bairro) over non-empty raw bairro."""
    return _sample(reg.filter(nonempty("bairro")), cities, attempted, limit,
                   [F.col("cidade"), upper_strip("bairro")], ["_g_city", "_g_key"], popular)


def sample_by_popular_neighbourhood(reg, cities, attempted=None, limit: int = 100) -> DataFrame:
    """As ``sample_by_neighbourhood``, largest groups first."""
    return sample_by_neighbourhood(reg, cities, attempted, limit, popular=True)


def sample_sequential(reg: DataFrame, cities: Sequence[str], attempted: DataFrame | None = None,
                      limit: int = 100) -> DataFrame:
    """Eligible rows in street order: city rank, bairro, logradouro, numero, id."""
    rows = eligible_pending(reg, cities, attempted).withColumn("_rank", city_rank(cities))
    order = [F.col("_rank").asc(), F.col("bairro").asc_nulls_last(),
             F.col("logradouro").asc_nulls_last(), F.col("numero").asc_nulls_last(), F.col("id").asc()]
    return _limit(rows.orderBy(*order), limit).select(*SAMPLE_COLUMNS)


SAMPLERS = {
    "sequential": sample_sequential,
    "postcode": sample_by_postcode,
    "popular_postcode": sample_by_popular_postcode,
    "neighbourhood": sample_by_neighbourhood,
    "popular_neighbourhood": sample_by_popular_neighbourhood,
}


def unseeded_postcodes(reg: DataFrame, cities: Sequence[str], skip: DataFrame | None = None,
                       limit: int = 500) -> DataFrame:
    """(cidade, postcode) pairs with pending rows of the cities and no located row.

    Each item is its lowest-id pending row; items are ordered by that id.
    ``skip`` holds (cidade, cep) pairs to leave out.  Both sides of the anti
    join are aggregates, so no raw row crosses the shuffle twice.
    """
    keyed = reg.withColumn("_pc", digits("cep"))
    items = (keyed.filter(pending() & F.col("cidade").isin(list(cities)) & (F.col("_pc") != ""))
             .groupBy("cidade", "_pc")
             .agg(F.min(F.struct("id", "uf", "logradouro")).alias("_r")))
    seeded = keyed.filter(located() & (F.col("_pc") != "")).select("cidade", "_pc").distinct()
    items = items.join(seeded, on=["cidade", "_pc"], how="left_anti")
    if skip is not None:
        sk = skip.select(F.col("cidade"), F.col("cep").alias("_pc")).distinct()
        items = items.join(sk, on=["cidade", "_pc"], how="left_anti")
    out = items.select(F.col("_r.id").alias("id"), "cidade", F.col("_r.uf").alias("uf"),
                       F.col("_pc").alias("cep"), F.col("_r.logradouro").alias("logradouro"))
    return _limit(out.orderBy("id"), limit)
