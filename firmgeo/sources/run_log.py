"""The log of a job with several stages: where each finished stage stored its result."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ..config import read_if_present

log = logging.getLogger(__name__)

_ENTRY = T.StructType([T.StructField("stage", T.StringType()), T.StructField("path", T.StringType())])


class RunLog:
    """Lets a job that was stopped go on at the stage it left.

    A stage writes to a new path and is entered only once its result is
    complete, so what a broken attempt left behind is never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self) -> dict[str, str]:
        """The stored result of every finished stage."""
        return {r["stage"]: r["path"] for r in read_if_present(self.spark, f"{self.folder}/stages", _ENTRY).collect()}

    def stage(self, name: str, work: Callable[[str], object]) -> str:
        """The path of the stage's result; ``work`` is called to write it unless an earlier run did."""
        if path := self.finished().get(name):
            log.info("stage %s is done already: %s", name, path)
            return path
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        work(path)
        self.spark.createDataFrame([(name, path)], _ENTRY).write.mode("append").parquet(f"{self.folder}/stages")
        return path
