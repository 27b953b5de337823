"""Neighbours are found across the date line and near a pole."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmgeo.operators.spatial import activity_density
from firmgeo.schemas import REGISTRY


def test_neighbours_across_the_date_line_and_near_a_pole(spark):
    # Invented companies in pairs about 100 m apart, and one far from all others.
    places = [(0.0, 179.9995), (0.0, -179.9995), (89.9995, 10.0), (89.9995, -170.0), (-24.0, -50.0)]
    rows = [(i, "A", "X", lat, lon) for i, (lat, lon) in enumerate(places)]
    own = spark.createDataFrame(rows, "id long, cnae_principal string, cidade string, latitude double, longitude double")
    reg = own.select(*[c if c in own.columns else F.lit(None).cast(REGISTRY[c].dataType).alias(c) for c in REGISTRY.names])
    found = {r.id: (r.same_activity, r.nearest_km) for r in activity_density(reg, ["X"]).collect()}
    assert found == {0: (1, 0.11), 1: (1, 0.11), 2: (1, 0.11), 3: (1, 0.11), 4: (0, None)}
