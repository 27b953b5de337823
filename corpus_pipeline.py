"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and returns the
documents to go on with; the last one returns where every piece of them stands
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import new_folder, table_path
from firmgeo.llm import mixing, near_dedup, packing, quality, secret_scan
from firmgeo.llm.tokenizing import vocabulary_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from these documents, and without labelled ones keeps all."""
    model = quality.train_quality_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    dropped = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source as often as its share of the mix asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), with_ids=False)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next one reads it."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
