"""Mix sources to target weights on a low-discrepancy schedule, with DataFrame functions only.

Every source gets a target number of words.  Its documents stand in a shuffled
order, which is cut into blocks of equally many words.  Slot ``i`` of the mix
falls on the golden-ratio point ``frac(i * 0.618...)``; laid over the sources'
cumulative shares, these points deal out slots so evenly that every stretch of
the mix holds the sources in nearly the right proportion.  The n-th slot of a
source takes its n-th block and starts over after the last one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, table_path

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 256
# Rows that one window partition is meant to hold.
_RUN_ROWS = 1024
_GOLDEN = 0.6180339887498949


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: ``source, source_size, weight, target``.

    Sources in code-point order, the missing one last, take ``weights`` in
    turn and share all words by them.  A target stops at ``most`` times the
    source's size; what it leaves is shared again among the others.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cap, everything = F.col("source_size") * most, Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # In the order in which sources fill up, the level is right at the first one that it doesn't fill.
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) - F.sum(cap).over(upto) + cap
    level = left / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
    ranked = full.select("*", F.row_number().over(order).alias("_at"), level.alias("_level"))
    fits = F.when(F.col("_level") * F.col("weight") <= cap * (1 + 1e-12), F.struct("_at", "_level"))
    return ranked.withColumn("_level", F.min(fits).over(everything)["_level"]).select(
        "source", "source_size", "weight",
        F.least(cap.cast("double"), F.col("_level") * F.col("weight")).alias("target"),
    )


def _running(rows: DataFrame, keys: list[str], run: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Sum of ``amount`` over earlier rows with the same keys, in order of ``run`` and then ``order``.

    Sums per run come first, so no task sorts all rows of a frequent key.
    """
    sums = rows.groupBy(*keys, run).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"_{k}") for k in [*keys, run]], F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, run]]
    inside = Window.partitionBy(*keys, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = own.join(sums, same, "left").withColumn(name, F.col("_before") + F.col("_inside"))
    return joined.drop("_inside", "_before", *[f"_{k}" for k in [*keys, run]])


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: ``slot, source, rank, block``.

    ``rank`` counts the source's slots from 0; ``block`` is the block to take.
    Slots beyond a source's quota are left out; the few that the even spread
    leaves it short are added at the end.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    turns = F.floor(F.col("target") / F.col("source_size") + 1e-12)
    rest = F.round((F.col("target") - turns * F.col("source_size")) / block_words)
    quotas = targets.where("source_size > 0").select(
        "source", blocks.cast("long").alias("blocks"), (turns * blocks + rest).cast("long").alias("quota")
    ).where("quota > 0")
    total, sources = quotas.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count("*")).first()
    # Both ends of a source's share; cells turn the search for a point's source into an equality.
    cells = 1024 + 4 * sources
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.sum("quota").over(order) / F.lit(float(max(total, 1)))
    shares = quotas.withColumn("_high", high)
    last = F.least(F.floor(F.col("_high") * cells), F.lit(cells - 1))
    low = F.coalesce(F.lag("_high").over(Window.orderBy("_high")), F.lit(0.0))
    shares = shares.withColumn("_low", low).withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") * cells), last)))
    point = F.pmod(F.col("id") * F.lit(_GOLDEN), F.lit(1.0))
    slots = spark.range(total).select(F.col("id").alias("slot"), point.alias("_point"))
    slots = slots.withColumn("_cell", F.floor(F.col("_point") * cells)).withColumn("_run", F.floor(F.col("slot") / _RUN_ROWS))
    dealt = slots.join(shares, "_cell").where("_point >= _low and _point < _high")
    dealt = dealt.select("slot", "_run", "source", "blocks", "quota")
    ranked = _running(dealt, ["source"], "_run", ["slot"], F.lit(1), "rank").where("rank < quota")
    got = dealt.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_got"))
    short = quotas.join(got, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0, ["_got"]).where("_got < quota")
    late = short.withColumn("rank", F.explode(F.sequence("_got", F.col("quota") - 1)))
    late = late.withColumn("slot", F.lit(total) + F.col("rank") * F.lit(sources) + F.pmod(F.xxhash64("source"), F.lit(max(sources, 1))))
    columns = ["slot", "source", "rank", F.expr("rank % blocks").alias("block")]
    return ranked.select(*columns).unionByName(late.select(*columns))


def place_documents(sized: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """Adds ``start``: the words of the same source before this document in its shuffled order."""
    runs = max(1, math.ceil(n_rows / _RUN_ROWS))
    order = F.xxhash64(F.lit(seed), "doc_id", "_text")
    placed = sized.withColumn("_order", order).withColumn("_run", F.pmod(F.col("_order"), F.lit(runs)))
    return _running(placed, ["source"], "_run", ["_order", "doc_id"], F.col("size"), "start").drop("_run", "_order")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, taken, copies`` and
    ``_text``, a hash of the text.  ``taken`` counts words with repeats and is
    at most ``most`` times ``size``; ``copies`` says how often the mix reaches
    the document's beginning.  Missing and empty texts have size 0 and are
    never taken.  Repeated rows are taken separately.  The same rows and seed
    give the same mix.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("_text")))
    targets = cut_lineage(source_targets(sized, weights, most))
    uses = schedule(targets, block_words).groupBy(F.col("source").alias("_source"), F.col("block").alias("_block"))
    uses = uses.agg(F.count("*").alias("_times"))
    placed = place_documents(sized, sized.count(), seed)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = placed.where("size > 0").withColumn("_at", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    words = F.least(F.col("start") + F.col("size"), (F.col("_at") + 1) * block_words) - F.greatest("start", F.col("_at") * block_words)
    used = parts.join(uses, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_at") == F.col("_block")), "left")
    used = used.withColumn("_times", F.coalesce("_times", F.lit(0)))
    first = F.when(F.col("_at") == F.floor(F.col("start") / block_words), F.col("_times"))
    taken = used.groupBy("doc_id", "source", "start", "size", "_text").agg(
        F.sum(words * F.col("_times")).alias("taken"), F.coalesce(F.max(first), F.lit(0)).alias("copies")
    )
    # Rows with words differ in where they start; those without stay as they are, so repeated ones don't fall together.
    none = placed.where("size = 0").select("doc_id", "source", "start", "size", "_text", F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("copies"))
    taken = taken.unionByName(none)
    by_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return taken.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "start")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: each appears as often as the mix reaches its beginning."""
    copies = mix_sources(docs, **options).where("copies > 0")
    copies = copies.groupBy("doc_id", "_text").agg(F.max("copies").cast("int").alias("copies"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c._text"))
    found = docs.alias("d").join(copies.alias("c"), same)
    return found.select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1), "c.copies"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by the default weights takes."""
    mixed = mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
