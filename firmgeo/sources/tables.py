"""Typed readers for the tables a deployment keeps in one folder.

Every read states its schema, so Parquet files never decide a type and a
missing column fails loudly instead of arriving as a surprise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import table_path
from ..schemas import TABLE_SCHEMAS
from .registry_store import read_registry


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_table_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; a missing or unreadable table reads as empty."""
    try:
        df = read_table(spark, tables_dir, name)
        df.limit(1).collect()
        return df
    except Exception:
        return spark.createDataFrame([], TABLE_SCHEMAS[name])


def registry(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The snapshot at ``path``, or the registry among the tables."""
    return read_registry(spark, path) if path else read_table(spark, tables_dir, "registry")


def city_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_centres")


def centre_rows(spark: SparkSession, tables_dir: str) -> list:
    """The short list of target cities as parameter rows, in file order."""
    return city_centres(spark, tables_dir).coalesce(1).collect()


def target_cities(spark: SparkSession, tables_dir: str) -> list[str]:
    """Default target cities: city_centres.cidade in file order, first occurrence."""
    seen: list[str] = []
    for r in centre_rows(spark, tables_dir):
        if r["cidade"] is not None and r["cidade"] not in seen:
            seen.append(r["cidade"])
    return seen


def first_centre(spark: SparkSession, tables_dir: str) -> tuple[float, float]:
    rows = centre_rows(spark, tables_dir)
    if not rows:
        raise ValueError("city_centres is empty")
    return float(rows[0]["latitude"]), float(rows[0]["longitude"])


def latest_release(records: DataFrame) -> str:
    """Greatest release label of a raw record table (one aggregate row)."""
    r = records.agg(F.max("release").alias("r")).first()
    if r is None or r["r"] is None:
        raise ValueError("no release found")
    return r["r"]
