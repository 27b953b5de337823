"""Exports: the registry as CSV, and search results as spreadsheet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import col_, empty_to_null
from ..schemas import EXTRACT, EXTRACT_COLUMNS


# Stands for a quoted empty field while a file is read; plain reading takes it for a missing one.
_EMPTY = "\x01"


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write the 15 extract columns sorted by cnpj (NULL last) as UTF-8 CSV.

    Header, comma separator and double-quote quoting; gzip when ``path``
    ends in '.gz'.  '' is written as "" and NULL as nothing, so both survive.
    Returns the rows as written, read back from the files.
    """
    gz = path.endswith(".gz")
    out = df.select(*EXTRACT_COLUMNS).orderBy(F.col("cnpj").asc_nulls_last())
    (out.write.mode("errorifexists")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .option("encoding", "UTF-8").option("compression", "gzip" if gz else "none")
     .csv(path))
    back = (df.sparkSession.read.schema(EXTRACT).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", _EMPTY)
            .option("multiLine", True).csv(path))
    back = back.withColumns({f.name: F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name))
                             for f in EXTRACT.fields if f.dataType.typeName() == "string"})
    return back.orderBy(F.col("cnpj").asc_nulls_last())


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows from a file that ``export_csv`` wrote, and from nothing else.

    Empty text is NULL.  Coordinates may have a decimal point or comma; what
    isn't a finite number is NULL.  Rows with both coordinates count as located
    before provenance was kept.  Ids are new.
    """
    raw = (spark.read.schema(", ".join(f"{c} string" for c in EXTRACT_COLUMNS)).option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", True).csv(path))

    def number(c: str) -> Column:
        value = F.replace(F.trim(c), F.lit(","), F.lit(".")).try_cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    rows = raw.select(*[number(c).alias(c) if c in ("latitude", "longitude") else empty_to_null(c).alias(c) for c in EXTRACT_COLUMNS])
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return rows.select((F.monotonically_increasing_id() + 1).alias("id"), "*", F.when(known, F.lit("legado")).alias("geocoding_nivel"),
                       F.when(known, F.lit("anterior")).alias("geocoding_origem"), F.lit(None).cast("timestamp").alias("geocoding_atualizado_em"))


def excel_value(c) -> Column:
    """A value as the spreadsheet export writes it: NULL as '', ';' CR LF as spaces, stripped."""
    txt = col_(c).cast("string")
    cleaned = F.regexp_replace(F.coalesce(txt, F.lit("")), "[;\r\n]", " ")
    return F.regexp_replace(cleaned, r"(?U)^\s+|\s+$", "")


EXCEL_COLUMNS = [*EXTRACT_COLUMNS, "geocoding_nivel", "geocoding_origem", "distancia_km"]


def excel_lines(rows: DataFrame) -> DataFrame:
    """(request_id, id, line): the 18 export values of a search row joined by ';'."""
    return rows.select("request_id", "id",
                       F.concat_ws(";", *[excel_value(c) for c in EXCEL_COLUMNS]).alias("line"))


def write_excel_files(lines: DataFrame, path: str) -> str:
    """One UTF-8 file per request: a byte-order mark and header, then its lines by id.

    A request's lines are gathered into one text value, so the header is
    always its file's first line; a request holds at most its search limit
    of rows.
    """
    header = "\ufeff" + ";".join(EXCEL_COLUMNS)
    per_request = lines.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "line"))).alias("_ls"))
    body = F.concat_ws("\n", F.transform("_ls", lambda x: x["line"]))
    text = F.concat(F.lit(header), F.lit("\n"), body)
    (per_request.select("request_id", text.alias("value"))
     .write.mode("errorifexists").partitionBy("request_id").text(path))
    return path
