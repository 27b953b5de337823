"""Companies across releases and across their contact details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digits, lpad_keep, strip
from .graph import connected_components
from .ingest import ESTABLISHMENT_WIDTH, drop_short_records, with_key

STATE = ["status", "cnae_principal", "municipio", "cep"]


def company_history(est: DataFrame, releases: Sequence[str]) -> DataFrame:
    """One row per unbroken period in which a company keeps its status, activity and place.

    ``releases`` lists all releases in order.  A period ends with the release
    that changes the company or lacks it; ``valid_to`` is that release, NULL
    for a period that reaches the last one.
    """
    def text(c: str):
        return F.coalesce(c, F.lit(""))

    whole = drop_short_records(est, ESTABLISHMENT_WIDTH).fillna("", ["cnpj_basico", "cnpj_ordem", "cnpj_dv"])
    rows = with_key(whole).select(
        "release", "cnpj", "file_name", "record_no",
        lpad_keep(digits(text("situacao_cadastral")), 2).alias("status"),
        strip(text("cnae_principal")).alias("cnae_principal"), strip(text("municipio")).alias("municipio"),
        digits(text("cep")).alias("cep"))
    first = F.min_by(F.struct(*STATE), F.struct("file_name", "record_no"))
    order = F.array(*map(F.lit, releases))
    seen = rows.groupBy("cnpj", "release").agg(first.alias("state")).withColumn("at", F.array_position(order, F.col("release")))
    own = Window.partitionBy("cnpj").orderBy("at")
    goes_on = (F.lag("at").over(own) == F.col("at") - 1) & (F.lag("state").over(own) == F.col("state"))
    starts = seen.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("at")))
    periods = starts.withColumn("start", F.last("start", ignorenulls=True).over(own)).groupBy("cnpj", "start")
    periods = periods.agg(F.max("at").alias("end"), F.first("state").alias("state"))
    return periods.select("cnpj", F.get(order, F.col("start") - 1).alias("valid_from"),
                          F.get(order, F.col("end")).alias("valid_to"), "state.*")


def contact_groups(reg: DataFrame) -> DataFrame:
    """Registry rows joined by a shared company root, e-mail or phone, directly or through others.

    Every value links its rows to the one with the lowest id, so a value that
    very many rows share costs one link per row.
    """
    number = digits("cnpj")
    root = F.when(F.length(number) >= 8, F.substring(number, 1, 8))
    rows = reg.select("id", root.alias("root"), F.lower(strip("email")).alias("email"), digits("telefone").alias("phone"))
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("root", "email", "phone")])
    shared = rows.select("id", F.explode(values).alias("key")).where("key.value <> ''")
    lowest = shared.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = shared.join(lowest, "key").select(F.col("id").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "id")
    grouped = rows.join(groups, "id", "left").select("id", "root", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("members"), F.count_distinct("root").alias("roots"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "members", "roots")
