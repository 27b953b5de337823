"""The stored registry: typed Parquet snapshots partitioned by state.

Each load or locate run writes a new snapshot folder; the one it read stays as
it was.  Jobs take the folder of the snapshot to start from (``registry_path``)
and of the one to write (``save_to``).  Rows are range-partitioned on (uf, cidade, latitude, id) before
the write: every task writes a contiguous slice, so files per state stay few
even when one state holds a third of the rows, the id splits the long run of
unlocated rows of a big city, and min/max statistics on city and latitude let
radius and city searches skip whole row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_folder
from ..functions.text import col_
from ..schemas import REGISTRY, REGISTRY_COLUMNS


def write_registry(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write a registry DataFrame as a snapshot at ``path`` (partitioned by uf)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.select(*REGISTRY_COLUMNS)
     .repartitionByRange(n, F.col("uf").asc_nulls_last(), F.col("cidade").asc_nulls_last(),
                         F.col("latitude").asc_nulls_last(), F.col("id").asc_nulls_last())
     .sortWithinPartitions("uf", "cidade", "latitude", "id")
     .write.mode("errorifexists").partitionBy("uf").parquet(path))
    return path


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry snapshot with its declared schema (never inferred)."""
    return spark.read.schema(REGISTRY).parquet(path).select(*REGISTRY_COLUMNS)


def new_snapshot(df: DataFrame, name: str = "registry", path: str | None = None) -> DataFrame:
    """Write ``df`` as a fresh snapshot and read it back.

    It goes to ``path``, where later jobs can continue from it, or to a new
    folder of the work folder.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, name)
    write_registry(df, path)
    return read_registry(spark, path)


def registry_slice(reg: DataFrame, uf: str | None = None, cidade: str | None = None,
                   cnae_prefix: str | None = None) -> DataFrame:
    """Rows of one state, city and activity prefix (each optional).

    The state test prunes partitions; the city test uses file statistics.
    """
    out = reg
    if uf is not None:
        out = out.filter(col_("uf") == F.lit(uf))
    if cidade is not None:
        out = out.filter(col_("cidade") == F.lit(cidade))
    if cnae_prefix is not None:
        out = out.filter(col_("cnae_principal").startswith(cnae_prefix))
    return out
