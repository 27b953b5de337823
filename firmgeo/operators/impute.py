"""Imputation: locate pending registry rows from located neighbours.

Each fill is one aggregate over the donors (partial aggregation before the
shuffle, so a hot key costs one row per task) and one join of the eligible
pending rows to that aggregate.  Rows that cannot change never enter the join:
they are passed through by a second, shuffle-free branch, which also keeps
NULL and hot non-eligible keys out of the join's partitions.  Every fill
returns one row per registry row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BOX, cut_lineage
from ..functions.geo import in_box, located, pending
from ..functions.text import digits, nonempty, upper_strip
from ..schemas import REGISTRY_COLUMNS

STEP_ORDER = ["same_address", "postcode", "neighbourhood", "city"]


def _ts(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def _in_cities(cities: Sequence[str] | None) -> Column:
    if cities is None:
        return F.lit(True)
    return F.coalesce(F.col("cidade").isin(list(cities)), F.lit(False))


def _apply(eligible: DataFrame, donors: DataFrame, keys: list[str], level: str, origin: str,
           as_of) -> DataFrame:
    """Left-join eligible rows to donor positions and stamp the filled ones."""
    j = eligible.join(donors, on=keys, how="left")
    hit = F.col("_dlat").isNotNull() & F.col("_dlon").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col("_dlat")).otherwise(F.col("latitude")).alias("latitude") if c == "latitude"
            else F.when(hit, F.col("_dlon")).otherwise(F.col("longitude")).alias("longitude") if c == "longitude"
            else F.when(hit, F.lit(level)).otherwise(F.col(c)).alias(c) if c == "geocoding_nivel"
            else F.when(hit, F.lit(origin)).otherwise(F.col(c)).alias(c) if c == "geocoding_origem"
            else F.when(hit, _ts(as_of)).otherwise(F.col(c)).alias(c) if c == "geocoding_atualizado_em"
            else F.col(c)
            for c in REGISTRY_COLUMNS
        ])


def _mean(c: str) -> Column:
    """Mean of exact decimals, so that it doesn't depend on the order of the rows."""
    return F.avg(F.col(c).try_cast("decimal(28, 15)")).cast("double")


def _fill(reg: DataFrame, cities, key_exprs: dict[str, Column], key_ok: Column,
          agg: str, min_donors: int, level: str, origin: str, as_of) -> DataFrame:
    """Shared shape of the keyed fills (same address, postcode, neighbourhood)."""
    keyed = reg.withColumns(key_exprs)
    keys = list(key_exprs)
    eligible_cond = F.coalesce(pending() & _in_cities(cities) & key_ok, F.lit(False))
    eligible = keyed.filter(eligible_cond)
    rest = keyed.filter(~eligible_cond)
    fn = F.min if agg == "min" else _mean
    donors = (keyed.filter(located() & key_ok)
              .groupBy(*keys)
              .agg(fn("latitude").alias("_dlat"), fn("longitude").alias("_dlon"),
                   F.count(F.lit(1)).alias("_n")))
    if min_donors > 1:
        donors = donors.filter(F.col("_n") >= min_donors)
    filled = _apply(eligible, donors.drop("_n"), keys, level, origin, as_of)
    return filled.unionByName(rest.select(*REGISTRY_COLUMNS))


def backfill_provenance(reg: DataFrame) -> DataFrame:
    """Located rows with no level become legado / anterior; timestamps are kept."""
    missing = located() & ~nonempty("geocoding_nivel")
    return reg.select(*[
        F.when(missing, F.lit("legado")).otherwise(F.col(c)).alias(c) if c == "geocoding_nivel"
        else F.when(missing, F.lit("anterior")).otherwise(F.col(c)).alias(c) if c == "geocoding_origem"
        else F.col(c)
        for c in REGISTRY_COLUMNS
    ])


def fill_same_address(reg: DataFrame, cities=None, as_of=None) -> DataFrame:
    """Pending rows take min(latitude), min(longitude) of donors at the same address.

    Key: cidade, uf, postcode digits, upper-stripped street and number; the
    pending row needs a street and a number.  One donor suffices.
    """
    keys = {"_k_city": F.col("cidade"), "_k_uf": F.col("uf"), "_k_cep": digits("cep"),
            "_k_street": upper_strip("logradouro"), "_k_no": upper_strip("numero")}
    ok = (F.col("_k_street") != "") & (F.col("_k_no") != "")
    return _fill(reg, cities, keys, ok, "min", 1, "mesmo_endereco", "banco", as_of)


def fill_postcode_mean(reg: DataFrame, cities=None, as_of=None, min_donors: int = 2) -> DataFrame:
    """Pending rows take the mean of donors with the same city, state and postcode."""
    keys = {"_k_city": F.col("cidade"), "_k_uf": F.col("uf"), "_k_cep": digits("cep")}
    ok = F.col("_k_cep") != ""
    return _fill(reg, cities, keys, ok, "avg", min_donors, "cep", "banco", as_of)


def fill_neighbourhood_mean(reg: DataFrame, cities=None, as_of=None, min_donors: int = 3) -> DataFrame:
    """Pending rows take the mean of donors in the same city, state and neighbourhood."""
    keys = {"_k_city": F.col("cidade"), "_k_uf": F.col("uf"), "_k_bairro": upper_strip("bairro")}
    ok = F.col("_k_bairro") != ""
    return _fill(reg, cities, keys, ok, "avg", min_donors, "bairro", "banco", as_of)


def fill_city_centre(reg: DataFrame, centres: DataFrame, cities=None, as_of=None) -> DataFrame:
    """Remaining pending rows take their city's fixed centre (matched on cidade alone)."""
    cc = centres.select(F.col("cidade"), F.col("latitude").alias("_dlat"),
                        F.col("longitude").alias("_dlon")).dropna(subset=["cidade"])
    cc = cc.groupBy("cidade").agg(F.first("_dlat").alias("_dlat"), F.first("_dlon").alias("_dlon"))
    cond = F.coalesce(pending() & _in_cities(cities), F.lit(False))
    eligible = reg.filter(cond)
    rest = reg.filter(~cond)
    filled = _apply(eligible, cc, ["cidade"], "cidade", "banco", as_of)
    return filled.unionByName(rest.select(*REGISTRY_COLUMNS))


def postcode_points_from_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One point per (cidade, cep) from the gazetteer's postcode rows (lowest place_id)."""
    g = gazetteer.filter(F.col("kind") == "cep")
    return (g.groupBy("cidade", "cep")
            .agg(F.min_by(F.struct("latitude", "longitude"), F.col("place_id")).alias("_p"))
            .select("cidade", "cep", F.col("_p.latitude").alias("latitude"),
                    F.col("_p.longitude").alias("longitude")))


def propagate_postcode(reg: DataFrame, hits: DataFrame, cities=None, as_of=None,
                       origin: str = "gazetteer_cep") -> DataFrame:
    """Every pending row with a hit's (cidade, postcode digits) takes the hit's point.

    ``hits``: cidade, cep, latitude, longitude with one row per (cidade, cep).
    The state is not part of the key.
    """
    h = hits.select(F.col("cidade").alias("_k_city"), F.col("cep").alias("_k_cep"),
                    F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    keyed = reg.withColumns({"_k_city": F.col("cidade"), "_k_cep": digits("cep")})
    ok = F.col("_k_cep") != ""
    cond = F.coalesce(pending() & _in_cities(cities) & ok, F.lit(False))
    eligible = keyed.filter(cond)
    rest = keyed.filter(~cond)
    filled = _apply(eligible, h, ["_k_city", "_k_cep"], "cep", origin, as_of)
    return filled.unionByName(rest.select(*REGISTRY_COLUMNS))


def clear_imputed(reg: DataFrame, cities=None, box=DEFAULT_BOX) -> DataFrame:
    """Rows of the cities lose positions that other rows gave them, that are half missing or that lie outside the box."""
    lat, lon = F.col("latitude"), F.col("longitude")
    half = lat.isNull() != lon.isNull()
    outside = lat.isNotNull() & lon.isNotNull() & ~in_box("latitude", "longitude", box)
    copied = F.coalesce(F.col("geocoding_origem") == "banco", F.lit(False))
    wrong = F.coalesce(_in_cities(cities), F.lit(False)) & (copied | half | outside)
    cleared = ["latitude", "longitude", "geocoding_nivel", "geocoding_origem", "geocoding_atualizado_em"]
    return reg.withColumn("_wrong", wrong).withColumns({c: F.when(~F.col("_wrong"), F.col(c)) for c in cleared}).drop("_wrong")


def impute_cascade(reg: DataFrame, centres: DataFrame, cities=None, as_of=None,
                   steps: Sequence[str] = ("same_address",), checkpoint: bool = True) -> DataFrame:
    """Backfill provenance, then run the chosen fills in their fixed order.

    Rows filled by one step are donors for the next.  The lineage is cut
    after every step, so plans do not double in size along the chain.
    """
    unknown = set(steps) - set(STEP_ORDER)
    if unknown:
        raise ValueError(f"unknown steps {sorted(unknown)}")
    out = backfill_provenance(reg)
    for step in STEP_ORDER:
        if step not in steps:
            continue
        if step == "same_address":
            out = fill_same_address(out, cities, as_of)
        elif step == "postcode":
            out = fill_postcode_mean(out, cities, as_of)
        elif step == "neighbourhood":
            out = fill_neighbourhood_mean(out, cities, as_of)
        else:
            out = fill_city_centre(out, centres, cities, as_of)
        if checkpoint:
            out = cut_lineage(out)
    return out
