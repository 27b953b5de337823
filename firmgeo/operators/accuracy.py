"""How far the fills land from the truth, measured on exactly located rows.

Every such row is placed as if it alone had no position.  That needs no run
per row: a mean without the row follows from the group's sum and count, and a
minimum without it from the group's two smallest values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import distance_km, located, round_half_up
from ..functions.text import digits, upper_strip

_PLACE = ("latitude", "longitude")


def _two_smallest(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key the smallest ``value`` and the next one, which may be equal.

    Spark cuts each task's rows to two per key before they are shuffled.
    """
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(value))).where("rank <= 2")
    return ranked.groupBy(*keys).agg(*[F.min(F.when(F.col("rank") == r, F.col(value))).alias(f"{value}_{r}") for r in (1, 2)])


def _without_own_minimum(truth: DataFrame, donors: DataFrame, keys: list[str]) -> DataFrame:
    out = truth
    for c in _PLACE:
        out = out.join(_two_smallest(donors, keys, c), keys, "left")
    return out.withColumns({f"given_{c}": F.when(F.col(c) == F.col(f"{c}_1"), F.col(f"{c}_2")).otherwise(F.col(f"{c}_1"))
                            for c in _PLACE})


def _without_own_mean(truth: DataFrame, donors: DataFrame, keys: list[str], min_donors: int) -> DataFrame:
    sums = donors.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"sum_{c}") for c in _PLACE])
    others = F.col("n") - 1
    return truth.join(sums, keys, "left").withColumns(
        {f"given_{c}": F.when(others >= min_donors, (F.col(f"sum_{c}") - F.col(c)) / others) for c in _PLACE})


def exact_median(rows: DataFrame, groups: list[str], value: str, width: float) -> DataFrame:
    """``groups, median``: the middle value of each group, or the mean of the middle two; NULLs don't count.

    A histogram with bins of ``width`` finds the bins that hold the middle, and
    only their distinct values are ordered, so no task sorts a whole group.
    """
    counted = (rows.where(F.col(value).isNotNull())
               .groupBy(*groups, F.floor(F.col(value) / width).alias("bin"), F.col(value).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy(*groups).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = counted.groupBy(*groups, "bin").agg(F.sum("n").alias("size"))
    bins = bins.withColumns({"before": F.coalesce(F.sum("size").over(earlier), F.lit(0)),
                             "total": F.sum("size").over(Window.partitionBy(*groups))})
    low, high = F.expr("(total + 1) div 2"), F.expr("(total + 2) div 2")

    def holds(first: Column, size: Column) -> Column:
        return (first < high) & (first + size >= low)

    middle = counted.join(bins.where(holds(F.col("before"), F.col("size"))), [*groups, "bin"])
    within = Window.partitionBy(*groups, "bin").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    middle = middle.withColumn("first", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    # Where one value holds both middle places, it is the only one left.
    return middle.where(holds(F.col("first"), F.col("n"))).groupBy(*groups).agg(F.avg("value").alias("median"))


def fill_accuracy(reg: DataFrame, centres: DataFrame) -> DataFrame:
    """``method, cidade, rows, placed, within_1km, median_km`` for every fill and city.

    Rows of level ``exato`` in the cities of ``centres`` are the truth; all
    located rows but the one in question are its donors.
    """
    keyed = reg.where(located()).select(
        "cidade", "uf", *_PLACE, F.lower("geocoding_nivel").alias("level"), digits("cep").alias("postcode"),
        upper_strip("logradouro").alias("street"), upper_strip("numero").alias("number"), upper_strip("bairro").alias("area"))
    centres = centres.groupBy("cidade").agg(*[F.first(c).alias(f"given_{c}") for c in _PLACE])
    truth = keyed.where("level = 'exato'").join(centres.select("cidade"), "cidade", "left_semi")

    def placed(place, usable: str, *args) -> DataFrame:
        return place(truth.where(usable), keyed.where(usable), *args).unionByName(truth.where(f"NOT ({usable})"), True)

    place = ["cidade", "uf"]
    methods = {
        "same_address": placed(_without_own_minimum, "street != '' AND number != ''", [*place, "postcode", "street", "number"]),
        "postcode": placed(_without_own_mean, "postcode != ''", [*place, "postcode"], 2),
        "neighbourhood": placed(_without_own_mean, "area != ''", [*place, "area"], 3),
        "city": truth.join(centres, "cidade"),
    }
    errors = None
    for method, rows in methods.items():
        own = rows.select(F.lit(method).alias("method"), "cidade",
                          distance_km(*_PLACE, "given_latitude", "given_longitude").alias("km"))
        errors = own if errors is None else errors.unionByName(own)
    groups = ["method", "cidade"]
    counts = errors.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.count("km").alias("placed"), F.count_if(F.col("km") <= 1).alias("within_1km"))
    return counts.join(exact_median(errors, groups, "km", 0.001), groups, "left").select(
        *groups, "rows", "placed", "within_1km", round_half_up("median", 3).alias("median_km"))
