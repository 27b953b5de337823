"""Geocoding requests built from registry rows, with their cache keys.

A row's ladder is an array of optional request structs, compacted and
exploded, so every rule is a column expression and no Python touches rows.
The cache key is the normalised, key-sorted JSON text of
``{"consulta": request, "provider": name}``, which is how the saved cache
already spells its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits, json_string, nonempty, norm, strip



def _null() -> Column:
    return F.lit(None).cast("string")


def _structured(step: int, street: Column, city: Column, state: Column, postalcode: Column) -> Column:
    return F.struct(F.lit(step).alias("step"), street.alias("street"), city.alias("city"),
                    state.alias("state"), F.lit("Brasil").alias("country"),
                    postalcode.alias("postalcode"), _null().alias("q"))


def _free_text(step: int, q: Column) -> Column:
    return F.struct(F.lit(step).alias("step"), _null().alias("street"), _null().alias("city"),
                    _null().alias("state"), _null().alias("country"), _null().alias("postalcode"),
                    q.alias("q"))


def request_key(provider: Column | str) -> Column:
    """Cache key of the request in the current row (fields street..q)."""
    prov = provider if isinstance(provider, Column) else F.lit(provider)
    structured = F.concat(
        F.lit('{"city": '), json_string("city"),
        F.lit(', "country": '), json_string("country"),
        F.lit(', "postalcode": '), json_string("postalcode"),
        F.lit(', "state": '), json_string("state"),
        F.lit(', "street": '), json_string("street"), F.lit("}"))
    free = F.concat(F.lit('{"q": '), json_string("q"), F.lit("}"))
    consulta = F.when(F.col("q").isNotNull(), free).otherwise(structured)
    text = F.concat(F.lit('{"consulta": '), consulta, F.lit(', "provider": '), json_string(prov),
                    F.lit("}"))
    return norm(text)


def _explode_ladder(rows: DataFrame, ladder: Column, provider: str) -> DataFrame:
    out = (rows.select("id", F.explode(F.filter(ladder, lambda r: r.isNotNull())).alias("r"))
           .select("id", "r.*"))
    return out.withColumn("cache_key", request_key(provider)).select(
        "id", F.col("step").cast("int"), "street", "city", "state", "country", "postalcode", "q",
        "cache_key")


def address_requests(rows: DataFrame, provider: str = "nominatim") -> DataFrame:
    """Up to four requests per row, cheapest-to-most-precise ladder.

    1. structured 'number street' (needs street and number);
    2. structured street (needs street);
    3. free text of street, number, neighbourhood, city, state, postcode, Brasil;
    4. free text 'postcode, city, state, Brasil' (needs a postcode).
    """
    L, N, B = norm("logradouro"), norm("numero"), norm("bairro")
    C, U, P = norm("cidade"), norm("uf"), digits("cep")
    pc = F.when(P != "", P).otherwise(_null())
    q3 = F.concat_ws(", ", *[F.when(x != "", x) for x in (L, N, B, C, U, P)], F.lit("Brasil"))
    q4 = F.concat(P, F.lit(", "), C, F.lit(", "), U, F.lit(", Brasil"))
    ladder = F.array(
        F.when((L != "") & (N != ""), _structured(1, F.concat(N, F.lit(" "), L), C, U, pc)),
        F.when(L != "", _structured(2, L, C, U, pc)),
        _free_text(3, q3),
        F.when(P != "", _free_text(4, q4)),
    )
    return _explode_ladder(rows, ladder, provider)


def postcode_requests(items: DataFrame, provider: str = "nominatim") -> DataFrame:
    """Up to three requests per postcode work item (id, cidade, uf, cep digits, logradouro).

    1. structured street with the postcode (needs a street, not normalised);
    2. free text 'NNNNN-NNN, city, state, Brasil';
    3. free text 'NNNNNNNN, city, state, Brasil'.
    """
    P = F.col("cep")
    tail = F.concat(F.lit(", "), F.col("cidade"), F.lit(", "), F.col("uf"), F.lit(", Brasil"))
    dashed = F.concat(F.substring(P, 1, 5), F.lit("-"), F.expr("substring(cep, 6)"), tail)
    ladder = F.array(
        F.when(nonempty("logradouro"),
               _structured(1, F.col("logradouro"), F.col("cidade"), F.col("uf"), P)),
        _free_text(2, dashed),
        _free_text(3, F.concat(P, tail)),
    )
    return _explode_ladder(items, ladder, provider)


def single_line_requests(rows: DataFrame) -> DataFrame:
    """One free-text address per row, ending in 'Brasil'; key is its upper-cased text."""
    parts = [F.when(nonempty(c), strip(c)) for c in
             ("logradouro", "numero", "bairro", "cidade", "uf", "cep")]
    q = F.concat_ws(", ", *parts, F.lit("Brasil"))
    return rows.select("id", q.alias("q")).withColumn("cache_key", F.upper(strip("q")))
