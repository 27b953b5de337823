"""Registry reports: activity catalogue, coverage, location quality and cards.

All are grouped aggregates or row-wise projections over the whole registry;
none samples or caps rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BOX
from ..functions.geo import approximate, in_box, located
from ..functions.text import digits, join_nonempty, nonempty

# Display label of each precision level.
LEVEL_LABELS = {
    "exato": "Exato",
    "mesmo_endereco": "Mesmo endereço",
    "cep": "Aproximado por CEP",
    "bairro": "Aproximado por bairro",
    "cidade": "Centro da cidade",
    "temporario": "Localização aproximada",
    "legado": "Geocodificado",
}
UNKNOWN_LABEL = "Sem classificação"


def activity_catalog(reg: DataFrame) -> DataFrame:
    """Each non-empty activity code with the description of its highest-id row."""
    g = (reg.filter(nonempty("cnae_principal"))
         .groupBy("cnae_principal")
         .agg(F.max_by(F.coalesce(F.col("descricao_cnae"), F.lit("")), F.col("id")).alias("descricao")))
    return g.withColumn("option", F.concat(F.col("cnae_principal"), F.lit(" - "), F.col("descricao")))


def coverage_by_city(reg: DataFrame) -> DataFrame:
    """Rows and shares with e-mail, phone and coordinates per city, plus an overall row."""
    g = reg.rollup("cidade").agg(
        F.grouping("cidade").alias("_all"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(nonempty("email")).alias("with_email"),
        F.count_if(nonempty("telefone")).alias("with_phone"),
        F.count_if(located()).alias("located"))
    return g.select(
        F.when(F.col("_all") == 1, F.lit(None).cast("string")).otherwise(F.col("cidade")).alias("cidade"),
        "rows", "with_email", "with_phone", "located",
        (F.col("with_email") / F.col("rows")).alias("share_email"),
        (F.col("with_phone") / F.col("rows")).alias("share_phone"),
        (F.col("located") / F.col("rows")).alias("share_located"))


def geocode_report(reg: DataFrame) -> DataFrame:
    """Rows and located rows per (level, origin), and whether the level is approximate."""
    g = reg.groupBy("geocoding_nivel", "geocoding_origem").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(located()).alias("located"))
    return g.withColumn("approximate", approximate())


def classify_precision(reg: DataFrame) -> DataFrame:
    """Display class of each row's precision level."""
    lvl = F.lower(F.col("geocoding_nivel"))
    labels = F.create_map(*[F.lit(x) for kv in LEVEL_LABELS.items() for x in kv])
    label = F.coalesce(F.try_element_at(labels, lvl), F.lit(UNKNOWN_LABEL))
    nivel = F.when(nonempty("geocoding_nivel"), lvl).otherwise(F.lit("desconhecido"))
    return reg.select("id", nivel.alias("nivel"), label.alias("label"),
                      approximate().alias("approximate"))


def postcode_centroids(reg: DataFrame) -> DataFrame:
    """Donor count and mean position per (cidade, uf, postcode digits) of located rows."""
    pts = (reg.filter(located() & F.col("cidade").isNotNull() & F.col("uf").isNotNull())
           .withColumn("postcode", digits("cep")).filter(F.col("postcode") != ""))
    return pts.groupBy("cidade", "uf", "postcode").agg(
        F.count(F.lit(1)).alias("donors"), F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"))


def geocode_quality_audit(reg: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Rows with exactly one coordinate, or a point outside the region box."""
    one = F.col("latitude").isNull() != F.col("longitude").isNull()
    outside = located() & ~in_box("latitude", "longitude", box)
    problem = F.when(one, F.lit("one_coordinate")).when(outside, F.lit("outside_box"))
    return (reg.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("id", "cnpj", "cidade", "latitude", "longitude", "geocoding_nivel", "problem"))


def uri_component(c) -> F.Column:
    """Percent-encode as a URI component (space as %20; !'()*~ kept)."""
    enc = F.url_encode(c)
    for src, dst in (("\\+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"),
                     ("%7E", "~")):
        enc = F.regexp_replace(enc, src, dst)
    return enc


def company_cards(reg: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Detail card per company: masked key, display name, address and map links.

    ``keys``: a one-column DataFrame of digits-only cnpj values (default all).
    """
    rows = reg.withColumn("_digits", digits("cnpj"))
    if keys is not None:
        k = keys.select(F.col(keys.columns[0]).alias("_digits")).distinct()
        rows = rows.join(k, "_digits", "left_semi")
    padded = F.lpad(F.col("_digits"), F.greatest(F.length("_digits"), F.lit(14)), "0")
    masked = (F.when(~nonempty("cnpj"), F.lit(""))
              .when(F.length(padded) == 14,
                    F.regexp_replace(padded, r"^(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})$", "$1.$2.$3/$4-$5"))
              .otherwise(padded))
    name = (F.when(nonempty("nome_fantasia"), F.col("nome_fantasia"))
            .when(nonempty("razao_social"), F.col("razao_social"))
            .otherwise(F.lit("Empresa sem nome")))
    address = join_nonempty(", ", "logradouro", "numero", "bairro", "cidade", "uf", "cep")
    lat, lon = F.col("latitude").cast("string"), F.col("longitude").cast("string")
    has = located()
    enc = uri_component(address)
    maps = F.when(has, F.concat(F.lit("https://www.google.com/maps?q="), lat, F.lit(","), lon)).otherwise(
        F.concat(F.lit("https://www.google.com/maps/search/"), enc))
    osm = F.when(has, F.concat(F.lit("https://www.openstreetmap.org/?mlat="), lat, F.lit("&mlon="), lon,
                               F.lit("#map=18/"), lat, F.lit("/"), lon)).otherwise(
        F.concat(F.lit("https://www.openstreetmap.org/search?query="), enc))
    return rows.select("id", "cnpj", masked.alias("masked"), name.alias("name"),
                       address.alias("address"), maps.alias("maps_url"), osm.alias("osm_url"))
