"""Builders of small registry-shaped tables for tests (all values made up)."""

from __future__ import annotations

from firmgeo.schemas import REGISTRY, REGISTRY_COLUMNS


def registry(spark, rows: list[dict]):
    """A registry DataFrame from partial dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, REGISTRY)


def by_id(df) -> dict:
    return {r["id"]: r.asDict() for r in df.collect()}
