"""Defaults, session construction and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Region box of the target cities: (lat_min, lat_max, lon_min, lon_max), inclusive.
DEFAULT_BOX = (-24.40, -23.90, -50.95, -50.35)
DEFAULT_STATE = "PR"
ACTIVE_STATUS = "02"
DEFAULT_KM = 15.0
DEFAULT_RADIUS_LIMIT = 1000
DEFAULT_SEARCH_LIMIT = 500
# Timestamp written by location jobs when the caller gives none.
DEFAULT_AS_OF = _dt.datetime(2026, 6, 1, 0, 0, 0)


def build_session(master: str | None = None, app_name: str = "firmgeo",
                  shuffle_partitions: int | None = None, shared_folder: str | None = None) -> SparkSession:
    """Session with AQE, skew-join handling and UTC time.

    On a cluster, pass no master and let spark-submit decide.  ``shared_folder``
    becomes ``spark.checkpoint.dir``, where snapshots and checkpoints go.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of lineage cuts are removed by Spark once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local session without one gets a fresh temporary folder, which is then
    also made its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="firmgeo-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """A Parquet table, or no rows when nothing exists at ``path``; any other fault is an error."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
