"""Geocoding with a provider that is asked no more than it has to be.

Every row has a ladder of requests, and a later one matters only if the
earlier ones found nothing.  So requests go out in rounds: each row offers its
next open request, equal ones are asked once, and the answers are stored
before the next round begins.  There are at most as many rounds as steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_BOX, cut_lineage
from ..sources.cache import CacheTable, answer_value
from .geocode import ANSWER_SCHEMA, best_candidate, cache_lookup

# Takes distinct requests, returns one row of ANSWER_SCHEMA for each; errors are never cached.
Provider = Callable[[DataFrame], DataFrame]


def recorded_provider(responses: DataFrame, provider: str, box=DEFAULT_BOX) -> Provider:
    """A provider that answers with the latest recorded response; what it never answered is an error."""
    own = responses.where(F.col("provider") == provider)
    latest = own.groupBy("request_key").agg(
        F.max_by(F.struct(*own.columns), F.struct("received_at", "response_id")).alias("r")).select("r.*")
    answers = best_candidate(latest, box).select(
        F.col("request_key").alias("cache_key"), "status", "latitude", "longitude", "display_name")

    def ask(requests: DataFrame) -> DataFrame:
        found = requests.select("cache_key").join(answers, "cache_key", "left")
        return found.withColumn("status", F.coalesce("status", F.lit("error")))

    return ask


def _states(lookup: DataFrame, asked: DataFrame) -> DataFrame:
    """``lookup`` with what the provider has answered meanwhile."""
    own = asked.select("cache_key", *[F.col(c).alias(f"asked_{c}") for c in ("status", "latitude", "longitude")])
    return lookup.join(own, "cache_key", "left").select(
        "id", "step", "cache_key", *[F.coalesce(f"asked_{c}", c).alias(c) for c in ("status", "latitude", "longitude")])


def _hit_step() -> F.Column:
    return F.min(F.when(F.col("status") == "hit", F.col("step")))


def ask_in_rounds(requests: DataFrame, cache: CacheTable, ask: Provider) -> tuple[DataFrame, DataFrame]:
    """Ask for every request that a row needs and the cache doesn't answer.

    Returns the answers, one row per asked key, and the state of every request
    (``id, step, cache_key, status, latitude, longitude``), where ``unknown``
    ones were not needed.  Hits and misses are in the cache afterwards.
    """
    lookup = cut_lineage(cache_lookup(requests, cache.read()))
    asked = requests.sparkSession.createDataFrame([], ANSWER_SCHEMA)
    while True:
        states = _states(lookup, asked)
        unknown = F.when(F.col("status") == "unknown", F.col("step"))
        following = states.groupBy("id").agg(
            _hit_step().alias("hit"), F.min(unknown).alias("open"), F.min_by("cache_key", unknown).alias("cache_key"))
        following = following.where("open < hit OR open IS NOT NULL AND hit IS NULL").select("cache_key").distinct()
        todo = cut_lineage(requests.drop("id", "step").dropDuplicates(["cache_key"]).join(following, "cache_key", "left_semi"))
        if todo.isEmpty():
            return asked, states
        answers = cut_lineage(ask(todo).select(*ANSWER_SCHEMA.names))
        value = answer_value(F.col("latitude"), F.col("longitude"), F.col("display_name"))
        cache.append(answers.where("status != 'error'").select("cache_key", value.alias("value_json")))
        asked = asked.unionByName(answers)


def tried_requests(states: DataFrame) -> DataFrame:
    """The requests up to each row's first hit, or all of them."""
    hits = states.groupBy("id").agg(_hit_step().alias("hit_step"))
    return states.join(hits, "id").where("hit_step IS NULL OR step <= hit_step")
