"""What establishments of one activity have in common: their other activities, and how long they last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ACTIVE_STATUS, cut_lineage
from ..functions.text import digits, empty_to_null, lpad_keep, strip
from .ingest import ESTABLISHMENT_WIDTH, activity_names, drop_short_records, of_release, one_per_key, with_key

CLOSED_STATUS = "08"


def _records(est: DataFrame, release: str, *columns: str) -> DataFrame:
    """One record per company key of a release, all states and statuses; missing key parts count as empty."""
    whole = drop_short_records(of_release(est, release), ESTABLISHMENT_WIDTH).fillna("", ["cnpj_basico", "cnpj_ordem", "cnpj_dv"])
    return with_key(whole).select("cnpj", "file_name", "record_no", *columns)


def related_activities(est: DataFrame, activities: DataFrame, release: str, n: int = 10) -> DataFrame:
    """For each activity, the ``n`` others that the same active establishments most often have too.

    ``similarity`` is the share of establishments with both among those with
    either.  Establishments with the same set of activities are counted first,
    so pairs are only made once per set, however many share it.
    """
    active = est.filter(strip("situacao_cadastral") == F.lit(ACTIVE_STATUS))
    rows = one_per_key(_records(active, release, "cnae_principal", "cnae_secundaria"))
    listed = F.concat_ws(",", "cnae_principal", "cnae_secundaria")
    codes = F.array_distinct(F.filter(F.transform(F.split(listed, ","), strip), lambda c: c != ""))
    sets = cut_lineage(rows.groupBy(F.array_sort(codes).alias("codes")).agg(F.count("*").alias("n")))
    sizes = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    pairs = sets.select("codes", "n", F.explode("codes").alias("activity")).select("activity", F.explode("codes").alias("related"), "n")
    pairs = pairs.filter("activity <> related").groupBy("activity", "related").agg(F.sum("n").alias("both"))
    size = lambda c: sizes.select(F.col("code").alias(c), F.col("n").alias(f"_{c}"))
    either = F.col("_activity") + F.col("_related") - F.col("both")
    scored = pairs.join(size("activity"), "activity").join(size("related"), "related").withColumn("similarity", F.col("both") / either)
    best = Window.partitionBy("activity").orderBy(F.desc("similarity"), F.desc("both"), "related")
    top = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    names = activity_names(activities).select(F.col("code").alias("related"), empty_to_null("descricao").alias("descricao"))
    return top.join(names, "related", "left").select("activity", "rank", "related", "descricao", "both", "similarity")


def _date(c: str) -> Column:
    """A calendar date written YYYYMMDD, NULL for anything else."""
    text = strip(c)
    return F.when(text.rlike(r"^[0-9]{8}\z") & ~text.startswith("0000"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def survival_by_activity(est: DataFrame, release: str) -> DataFrame:
    """Share of establishments still open after each year of age, per sector (the first two digits of an activity).

    Establishments that are open count up to the release's month and say
    nothing about later years, so each year's closures are set against those
    observed for that long (the product-limit estimate).
    """
    columns = ["situacao_cadastral", "cnae_principal", "data_inicio_atividade", "data_situacao_cadastral"]
    rows = one_per_key(_records(est, release, *columns))
    closed = lpad_keep(digits(F.coalesce("situacao_cadastral", F.lit(""))), 2) == CLOSED_STATUS
    spans = rows.select(F.substring(strip("cnae_principal"), 1, 2).alias("sector"), closed.alias("closed"), _date("data_inicio_atividade").alias("start"),
                        F.when(closed, _date("data_situacao_cadastral")).otherwise(F.to_date(F.lit(f"{release}-01"))).alias("end"))
    spans = spans.filter("sector <> '' and start <= end")
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year("end") - F.year("start") - (day("end") < day("start")).cast("int")
    ages = spans.groupBy("sector", age.alias("year")).agg(F.count("*").alias("left"), F.count_if("closed").alias("closed"))
    years = ages.groupBy("sector").agg(F.max("year").alias("last")).select("sector", F.explode(F.sequence(F.lit(0), "last")).alias("year"))
    table = years.join(ages, ["sector", "year"], "left").fillna(0, ["left", "closed"])
    by_year = Window.partitionBy("sector").orderBy("year")
    table = table.withColumn("at_risk", F.sum("left").over(by_year.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    upto = by_year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.select("sector", "year", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(upto).alias("survival"))
