"""Geodesy and numeric rules as column expressions.

Distances are measured on the WGS84 spheroid: both points go to Earth-centred
coordinates on the ellipsoid, and the chord between them is turned into an
arc on the mean sphere.  Against Vincenty's iterative formula this stays under
0.1 mm up to 15 km and under 10 cm up to 200 km, needs no iteration and keeps
the whole computation inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

# WGS84 semi-major axis and flattening; mean Earth radius for the chord-to-arc step.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS = 6371008.8

# Degrees of latitude per km, a lower bound, and degrees of longitude at the equator.
KM_PER_DEG_LAT_MIN = 110.5
KM_PER_DEG_LON_EQ = 111.3


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    phi = F.radians(col_(lat))
    lam = F.radians(col_(lon))
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - WGS84_E2) * sin_phi
    return x, y, z


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Spheroid distance in metres; NULL when any coordinate is NULL."""
    x1, y1, z1 = ecef(lat1, lon1)
    x2, y2, z2 = ecef(lat2, lon2)
    chord = F.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2 + (z1 - z2) ** 2)
    ratio = chord / F.lit(2 * MEAN_RADIUS)
    clamped = F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)
    return F.lit(2 * MEAN_RADIUS) * F.asin(clamped)


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    return distance_m(lat1, lon1, lat2, lon2) / F.lit(1000.0)


def with_ecef(df, lat: str, lon: str, prefix: str):
    """Add the Earth-centred coordinates of (lat, lon) as prefix_x/_y/_z.

    Computing them once per row before a join leaves only a square root and
    an arc sine per candidate pair.
    """
    x, y, z = ecef(lat, lon)
    return df.withColumns({f"{prefix}_x": x, f"{prefix}_y": y, f"{prefix}_z": z})


def chord_km(a: str, b: str) -> Column:
    """Spheroid distance in km between two points given by ECEF column prefixes."""
    chord = F.sqrt((F.col(f"{a}_x") - F.col(f"{b}_x")) ** 2 + (F.col(f"{a}_y") - F.col(f"{b}_y")) ** 2
                   + (F.col(f"{a}_z") - F.col(f"{b}_z")) ** 2)
    ratio = chord / F.lit(2 * MEAN_RADIUS)
    clamped = F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio)
    return F.lit(2 * MEAN_RADIUS) * F.asin(clamped) / F.lit(1000.0)


def box_around(lat: float, lon: float, km: float):
    """A box that holds every point within ``km`` of (lat, lon).

    Returns (lat_min, lat_max, lon_min, lon_max); the longitude bounds are
    None near a pole or the antimeridian, where no longitude test is safe.
    """
    dlat = km / KM_PER_DEG_LAT_MIN
    edge = abs(lat) + dlat
    if edge >= 89.0:
        return lat - dlat, lat + dlat, None, None
    dlon = km / (KM_PER_DEG_LON_EQ * math.cos(math.radians(edge)))
    if lon - dlon < -180 or lon + dlon > 180:
        return lat - dlat, lat + dlat, None, None
    return lat - dlat, lat + dlat, lon - dlon, lon + dlon


def box_predicate(lat_c, lon_c, km: float, lat: float, lon: float) -> Column:
    """Box prefilter on literal bounds, so it reaches the Parquet scan."""
    lat_min, lat_max, lon_min, lon_max = box_around(lat, lon, km)
    pred = col_(lat_c).between(lat_min, lat_max)
    if lon_min is not None:
        pred = pred & col_(lon_c).between(lon_min, lon_max)
    return pred


def round_half_up(c, places: int) -> Column:
    """Round a double to ``places`` decimals by its exact binary value, halves away from zero.

    ``floor(x * 10^p + 0.5)`` misjudges values whose product rounds onto a
    half.  Here the product is split into its rounded value and its exact
    error (Dekker's two-product), so the half test is exact.
    """
    s = float(10 ** places)
    x = col_(c)
    a = F.abs(x)
    p = a * F.lit(s)
    t = a * F.lit(134217729.0)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    err = (a_hi * F.lit(s) - p) + a_lo * F.lit(s)
    f = F.floor(p).cast("double")
    d = (p - (f + F.lit(0.5))) + err
    n = f + F.when(d >= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(x < 0, -n).otherwise(n) / F.lit(s))


def pos5(c) -> Column:
    """A coordinate rounded to 5 places, the key of a map position."""
    return round_half_up(c, 5)


def located(lat="latitude", lon="longitude") -> Column:
    return col_(lat).isNotNull() & col_(lon).isNotNull()


def pending(lat="latitude", lon="longitude") -> Column:
    return col_(lat).isNull() | col_(lon).isNull()


def in_box(lat, lon, box) -> Column:
    lat_min, lat_max, lon_min, lon_max = box
    return (col_(lat).between(lat_min, lat_max) & col_(lon).between(lon_min, lon_max))


def string_hash32(c) -> Column:
    """Signed 32-bit ``31*h + unit`` hash over the UTF-16 units of c.

    This is the usual string hash of Java and JavaScript; a character outside
    the Basic Multilingual Plane counts as its two surrogate units.
    """
    chars = F.split(col_(c), "")
    two32 = 4294967296

    def step(h, ch):
        cp = F.ascii(ch).cast("long")
        hi = F.lit(0xD800) + F.shiftright(cp - F.lit(65536), 10)
        lo = F.lit(0xDC00) + (cp - F.lit(65536)).bitwiseAND(F.lit(0x3FF))
        one = F.pmod(h * F.lit(31) + cp, F.lit(two32))
        two = F.pmod(F.pmod(h * F.lit(31) + hi, F.lit(two32)) * F.lit(31) + lo, F.lit(two32))
        return F.when(ch == F.lit(""), h).when(cp >= 65536, two).otherwise(one)

    h = F.aggregate(chars, F.lit(0).cast("long"), step)
    return F.when(h >= F.lit(2147483648), h - F.lit(two32)).otherwise(h)


APPROXIMATE_LEVELS = ["cep", "bairro", "cidade", "temporario"]


def approximate(level="geocoding_nivel") -> Column:
    """True when the precision level marks an approximate position."""
    return F.coalesce(F.lower(col_(level)).isin(APPROXIMATE_LEVELS), F.lit(False))


def spread_offset(key, lat, lon, approx: Column, shared: Column) -> tuple[Column, Column, Column]:
    """Display position for a point: (display_lat, display_lon, moved).

    Approximate or stacked points move by a radius and angle taken from the
    hash of ``key``; the same row always gets the same offset.
    """
    h = F.abs(string_hash32(key))
    angle = F.pmod(h, F.lit(360)).cast("double") * F.lit(math.pi) / F.lit(180.0)
    base = F.when(approx, F.lit(0.0009)).otherwise(F.lit(0.00045))
    extra = F.pmod(h, F.lit(13)).cast("double") * F.lit(0.00016)
    cluster = F.least(col_(shared), F.lit(80)).cast("double") * F.lit(0.000025)
    r = F.least(F.lit(0.006), base + extra + cluster)
    moved = approx | (col_(shared) > 1)
    dlat = F.when(moved, col_(lat) + F.sin(angle) * r).otherwise(col_(lat))
    dlon = F.when(moved, col_(lon) + F.cos(angle) * r).otherwise(col_(lon))
    return dlat, dlon, moved
