"""Streams of search requests and of provider answers.

* Search requests arrive in any order; streaming deduplication passes each
  request id on once, and each micro-batch answers its requests against the
  stored registry and appends the summaries to a results log.
* Provider answers are classified as they arrive and appended to an answer
  log; the cache is the latest answer per request key (greatest received_at,
  then response id), with errors left out so they are asked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import cut_lineage, new_folder
from ..operators import geocode as G
from ..operators import search as S
from ..operators import views as V
from ..schemas import PROVIDER_RESPONSES, SEARCH_REQUESTS
from ..sources import tables as TB
from ..sources.cache import CacheTable, answer_value
from .logs import append_epoch, read_log, stream_table

KPI = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("total", T.LongType()),
                    T.StructField("with_email", T.LongType()), T.StructField("with_phone", T.LongType()),
                    T.StructField("mean_km", T.DoubleType())])


def _run(stream: DataFrame, state_dir: str, batch) -> None:
    q = (stream.writeStream.foreachBatch(batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def search_requests_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Answer streamed search requests once each; return all summaries so far.

    The stream drops request ids it has already seen with Spark's streaming
    deduplication, whose state lives in the checkpoint, so a restart answers
    no request twice and no batch has to read earlier answers.  Each batch goes
    through the registry once, so small files of requests are answered together.
    """
    state_dir = state_dir or new_folder(spark, "search-stream")
    results = f"{state_dir}/results"
    reg = TB.registry(spark, tables_dir)
    centres = TB.city_centres(spark, tables_dir)
    stream = (stream_table(spark, tables_dir, "search_requests", SEARCH_REQUESTS, files_per_batch)
              .dropDuplicates(["request_id"]))

    def batch(df: DataFrame, epoch: int) -> None:
        df = cut_lineage(df)  # the answer reads the requests more than once
        rows = S.search_companies(reg, df, centres)
        append_epoch(V.kpi_summary(rows, df), results, epoch)

    _run(stream, state_dir, batch)
    out = read_log(spark, results, KPI)
    return (out.groupBy("request_id")
            .agg(F.min_by(F.struct("total", "with_email", "with_phone", "mean_km"), F.col("epoch")).alias("_k"))
            .select("request_id", "_k.*"))


ANSWER = T.StructType([T.StructField("request_key", T.StringType()),
                       T.StructField("received_at", T.TimestampType()),
                       T.StructField("response_id", T.LongType()),
                       T.StructField("status", T.StringType()),
                       T.StructField("latitude", T.DoubleType()),
                       T.StructField("longitude", T.DoubleType()),
                       T.StructField("display_name", T.StringType())])


def _latest_per_key(answers: DataFrame) -> DataFrame:
    """The deciding answer per request key: greatest received_at, then response_id."""
    cols = [f.name for f in ANSWER.fields if f.name != "request_key"]
    return (answers.groupBy("request_key")
            .agg(F.max_by(F.struct(*cols), F.struct("received_at", "response_id")).alias("_a"))
            .select("request_key", *[F.col(f"_a.{c}").alias(c) for c in cols]))


def _answer_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest compacted state plus every answer logged after it."""
    compacted = read_log(spark, f"{state_dir}/compacted", ANSWER)
    last = compacted.agg(F.max("epoch").alias("m")).first()["m"]
    log_ = read_log(spark, f"{state_dir}/answers", ANSWER)
    if last is None:
        return log_.drop("epoch")
    return (compacted.filter(F.col("epoch") == last).drop("epoch")
            .unionByName(log_.filter(F.col("epoch") > last).drop("epoch")))


def cache_from_responses_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                files_per_batch: int = 1, compact_every: int = 10,
                                cache_path: str | None = None) -> DataFrame:
    """Classify streamed provider answers and keep the latest per request as the cache.

    Every ``compact_every`` micro-batches the answer log is folded into a
    keyed snapshot (one row per request key), so reading the cache never
    scans more than one snapshot and the answers logged since.  The entries
    are merged into the cache table at ``cache_path`` (by default one of the
    stream's own), where other jobs look them up; an earlier answer stays
    there while a newer request has only failed.
    """
    state_dir = state_dir or new_folder(spark, "answers-stream")
    answers = f"{state_dir}/answers"
    stream = stream_table(spark, tables_dir, "provider_responses", PROVIDER_RESPONSES,
                          files_per_batch)

    def batch(df: DataFrame, epoch: int) -> None:
        cls = G.best_candidate(df).join(df.select("response_id", "received_at"), "response_id")
        append_epoch(cls.select(*[f.name for f in ANSWER.fields]), answers, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            state = _latest_per_key(_answer_state(spark, state_dir))
            append_epoch(state, f"{state_dir}/compacted", epoch)

    _run(stream, state_dir, batch)
    entries = cache_entries(_answer_state(spark, state_dir))
    CacheTable(spark, cache_path or f"{state_dir}/cache").upsert(entries)
    return entries


def cache_entries(answers: DataFrame) -> DataFrame:
    """The cache as decided by the latest answer per key; errors are left out."""
    latest = _latest_per_key(answers).withColumnRenamed("request_key", "cache_key")
    kept = latest.filter(F.col("status").isin("hit", "miss"))
    return kept.select("cache_key", "status", "latitude", "longitude",
                       answer_value(F.col("latitude"), F.col("longitude"), F.col("display_name"))
                       .alias("value_json"))
