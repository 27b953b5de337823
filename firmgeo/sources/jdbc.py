"""The registry in a relational database, for serving searches from it.

Writes go in batches (``batchsize`` rows per round trip, several tasks in
parallel); reads are split into ranges of ``id`` so every task reads its own
slice.  Merging by key is done in Spark (``upsert_registry``) before the
write, since JDBC has no portable upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import REGISTRY_COLUMNS


def write_registry_jdbc(df: DataFrame, url: str, table: str, batch: int = 5000,
                        partitions: int = 8, properties: dict | None = None,
                        mode: str = "overwrite") -> None:
    """Write the registry to ``table`` in batches of ``batch`` rows."""
    (df.select(*REGISTRY_COLUMNS).repartition(partitions)
     .write.mode(mode).option("batchsize", batch)
     .jdbc(url, table, properties=properties or {}))


def read_registry_jdbc(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                       partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read ``table`` back in ``partitions`` ranges of id between lower and upper."""
    return spark.read.jdbc(url, table, column="id", lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
