"""Search operators: activity, contact, text and region filters, city search,
radius search over one centre, and the batched radius join over many centres.

The radius join is the distributed form of the single search: space is cut
into cubes at least as wide as a request's radius, so the cube of a centre and
its 26 neighbours hold every point in range, anywhere on Earth.  An equi-join
on the cube replaces a spatial index.  Company counts per cube first tell how
far a request has to look to fill its limit, so a wide radius over a crowded
city meets little more than the rows that it returns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (DEFAULT_BOX, DEFAULT_KM, DEFAULT_RADIUS_LIMIT, DEFAULT_SEARCH_LIMIT,
                      cut_lineage)
from ..functions.geo import (MEAN_RADIUS, box_predicate, chord_km, distance_km, in_box, located, round_half_up,
                             with_ecef)
from ..functions.text import col_, cut_term, drop_accents, fold, nonempty, strip
from ..schemas import EXTRACT_COLUMNS

RESULT_COLUMNS = ["id", *EXTRACT_COLUMNS]
# Cube edges of the radius join, each twice the one before; a request uses the
# smallest one not below its radius.  The last one is wider than the Earth.
CUBE_KM = tuple(2.0 ** n for n in range(-4, 15))
# Each edge of a cube is cut into 2 ** FINER parts to count companies by distance.
FINER = 4
# Steps in which a request's reach is measured.
REACH_STEPS = 64
# Distances are shown with 2 places, so rows this much apart may be equally near.
ROUNDING_KM = 0.02
# Parts in which the rows of one request are ranked before they meet.
RANK_PARTS = 64
# Searches that find at most this many times their limit are ranked at once, so their rows move once.
FEW_TIMES = 4
# Rows of searches that are copied to every task, so that companies needn't move to them.
COPIED_ROWS = 300_000


def prepare_term(term: Column) -> Column:
    """A typed term cut at ' - ' and stripped; NULL stays NULL.

    Computing this once per request keeps the regular expressions of the
    cleaning rules off the per-row path of a search.
    """
    return F.when(term.isNotNull(), cut_term(term))


def _like(c: Column, t: Column, prefix: bool) -> Column:
    """Case-insensitive ``c LIKE t%`` (prefix) or ``c LIKE %t%``; % and _ stay wildcards.

    A term without wildcards is matched with ``startswith``/``contains`` on
    lower-cased text, so no pattern is compiled per row; only a term that
    holds % or _ goes through LIKE.
    """
    lc, lt = F.lower(c), F.lower(t)
    plain = lc.startswith(lt) if prefix else lc.contains(lt)
    escaped = F.replace(lt, F.lit("\\"), F.lit("\\\\"))  # a backslash stands for itself
    pattern = F.concat(escaped, F.lit("%")) if prefix else F.concat(F.lit("%"), escaped, F.lit("%"))
    wild = F.like(lc, pattern)
    return F.coalesce(F.when(t.rlike("[%_]"), wild).otherwise(plain), F.lit(False))


def activity_predicate(term, mode: str = "either", code="cnae_principal", desc="descricao_cnae",
                       prepared: bool = False) -> Column:
    """Row predicate for an activity term, typed as in the search form.

    ``term`` is a Python string, None, or a column (one term per row; with
    ``prepared`` it already went through ``prepare_term``).  Modes:
    ``prefix`` (code like t%), ``either`` (code like t% or description like
    %t%), ``auto`` (prefix for an all-digit term, otherwise the folded term
    inside the unfolded description) and ``folded`` (either, accents dropped
    on both sides).  % and _ stay wildcards; matching ignores case.
    """
    raw = term if isinstance(term, Column) else F.lit(term).cast("string")
    t = raw if prepared else prepare_term(raw)
    code_c, desc_c = col_(code), col_(desc)
    prefix = _like(code_c, t, True)
    if mode == "prefix":
        pred = prefix
    elif mode == "either":
        pred = (t == F.lit("")) | prefix | _like(desc_c, t, False)
    elif mode == "auto":
        pred = (t == F.lit("")) | F.when(t.rlike(r"^[0-9]+$"), prefix).otherwise(
            _like(desc_c, fold(t), False))
    elif mode == "folded":
        ft = drop_accents(t)
        pred = ((t == F.lit("")) | _like(drop_accents(code_c), ft, True)
                | _like(drop_accents(desc_c), ft, False))
    else:
        raise ValueError(f"unknown activity mode {mode!r}")
    return raw.isNull() | pred


def filter_activity(df: DataFrame, term=None, mode: str = "either") -> DataFrame:
    """Rows whose activity matches ``term`` (see ``activity_predicate``)."""
    if term is None:
        return df
    return df.filter(activity_predicate(term, mode))


def filter_region(df: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Located rows inside the inclusive box (lat_min, lat_max, lon_min, lon_max)."""
    return df.filter(located() & in_box("latitude", "longitude", box))


def contact_predicate(mode) -> Column:
    """Rows a user can reach by ``mode``: todos, email, telefone or ambos.

    ``mode`` is a string or a column; unknown modes keep every row.
    """
    m = mode if isinstance(mode, Column) else F.lit(mode)
    has_email, has_phone = nonempty("email"), nonempty("telefone")
    return (F.when(m == "email", has_email)
            .when(m == "telefone", has_phone)
            .when(m == "ambos", has_email & has_phone)
            .otherwise(F.lit(True)))


def filter_contact(df: DataFrame, mode: str = "todos") -> DataFrame:
    return df.filter(contact_predicate(mode))


TEXT_COLUMNS = ["razao_social", "nome_fantasia", "cnae_principal", "descricao_cnae",
                "cidade", "bairro", "cnpj"]


def text_predicate(q) -> Column:
    """Lower-cased q as a literal substring of any searchable column.

    ``q`` is a string or a column; NULL or '' keeps all rows; q is not stripped.
    """
    qq = q if isinstance(q, Column) else F.lit(q).cast("string")
    lq = F.lower(qq)
    hit = F.lit(False)
    for c in TEXT_COLUMNS:
        hit = hit | F.lower(F.coalesce(F.col(c), F.lit(""))).contains(lq)
    return qq.isNull() | (qq == F.lit("")) | hit


def filter_text(df: DataFrame, q: str | None) -> DataFrame:
    return df.filter(text_predicate(q))


def radius_search(reg: DataFrame, lat: float, lon: float, km: float = DEFAULT_KM,
                  limit: int = DEFAULT_RADIUS_LIMIT, term: str | None = None,
                  mode: str = "either") -> DataFrame:
    """Located rows within ``km`` of (lat, lon), nearest first, at most ``limit``.

    A literal box prefilter reaches the Parquet scan; the exact spheroid
    distance decides membership on the unrounded value; rows are ordered by
    the distance rounded half-up to 2 places, then cnpj, then id, and the top
    ``limit`` are kept (a top-k, not a global sort).
    """
    cand = reg.filter(located() & box_predicate("latitude", "longitude", km, lat, lon))
    if term is not None:
        cand = cand.filter(activity_predicate(term, mode))
    d = distance_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    out = (cand.withColumn("_d", d).filter(F.col("_d") <= F.lit(km))
           .withColumn("distancia_km", round_half_up("_d", 2)))
    return (out.orderBy(F.col("distancia_km").asc(), F.col("cnpj").asc_nulls_last(),
                        F.col("id").asc())
            .limit(int(limit))
            .select(*RESULT_COLUMNS, "distancia_km"))


def city_search(reg: DataFrame, city: str, uf: str, term: str | None = None,
                limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """Rows of one city and state (city folded, state stripped and upper-cased),
    filtered by the activity term in ``auto`` mode, ordered by cnpj then id."""
    city_c = fold(F.lit(city))
    uf_c = F.upper(strip(F.lit(uf)))
    out = reg.filter((F.col("cidade") == city_c) & (F.col("uf") == uf_c))
    if term is not None:
        out = out.filter(activity_predicate(term, "auto"))
    return (out.orderBy(F.col("cnpj").asc_nulls_last(), F.col("id").asc()).limit(int(limit))
            .select(*RESULT_COLUMNS, "geocoding_nivel", "geocoding_origem",
                    F.lit(None).cast("double").alias("distancia_km")))


def attach_provenance(result: DataFrame, reg: DataFrame) -> DataFrame:
    """Add geocoding_nivel and geocoding_origem by cnpj (highest id wins).

    The registry is cut to the keys of the result, then reduced to one row per
    key, so repeated keys never multiply result rows.
    """
    keys = result.select("cnpj").distinct()
    prov = (reg.filter(F.col("cnpj").isNotNull())
            .join(keys, "cnpj", "left_semi")
            .groupBy("cnpj")
            .agg(F.max_by(F.struct("geocoding_nivel", "geocoding_origem"), F.col("id")).alias("_p"))
            .select("cnpj", F.col("_p.geocoding_nivel").alias("geocoding_nivel"),
                    F.col("_p.geocoding_origem").alias("geocoding_origem")))
    base = result.drop("geocoding_nivel", "geocoding_origem")
    return base.join(prov, on="cnpj", how="left")


def _cube_edge(km) -> Column:
    return F.coalesce(*[F.when(col_(km) <= e, F.lit(e)) for e in CUBE_KM], F.lit(CUBE_KM[-1]))


def _cube(prefix: str) -> list[Column]:
    """Cube numbers of a point given by its Earth-centred coordinates in metres."""
    return [F.floor(F.col(f"{prefix}_{axis}") / (F.col("_edge") * 1000)) for axis in "xyz"]


def _around() -> Column:
    """Steps from a cube to itself and its 26 neighbours."""
    return F.array(*[F.struct(*[F.lit(i).alias(a) for i, a in zip((x, y, z), "xyz")])
                     for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])


def copied_if_small(df: DataFrame) -> DataFrame:
    """``df`` to be copied to every task, unless it has more than ``COPIED_ROWS`` rows.

    Spark's own estimate of a joined table is far too high to choose this.
    """
    return F.broadcast(df) if df.limit(COPIED_ROWS + 1).count() <= COPIED_ROWS else df


def radius_candidates(reg: DataFrame, centres: DataFrame, alike: tuple[str, ...] = ()) -> DataFrame:
    """All (request, registry row) pairs within each request's radius.

    ``centres`` has request_id, _clat, _clon and _km; a pair also agrees in the
    columns ``alike`` of both sides.  Returns the registry columns plus the
    request's columns, the unrounded ``_d`` and the rounded ``distancia_km``.
    Points are keyed once per cube edge that requests like them use, so every
    radius takes the same path.  Cubes around a centre that its radius doesn't
    touch are left out.
    """
    located_c = centres.filter(F.col("_clat").isNotNull() & F.col("_clon").isNotNull())
    asked = with_ecef(located_c.withColumn("_edge", _cube_edge("_km")), "_clat", "_clon", "_c")
    x, y, z = _cube("_c")
    asked = (asked.withColumn("_near", F.explode(_around()))
             .withColumns({"_i": x + F.col("_near.x"), "_j": y + F.col("_near.y"), "_k": z + F.col("_near.z")})
             .drop("_near"))
    edge = F.col("_edge") * 1000
    gaps = [F.greatest(F.col(f"_{n}") * edge - F.col(f"_c_{a}"), F.col(f"_c_{a}") - (F.col(f"_{n}") + 1) * edge, F.lit(0.0))
            for n, a in zip("ijk", "xyz")]
    asked = asked.filter(F.sqrt(sum(g * g for g in gaps)) <= F.col("_km") * 1000 + 1)
    edges = copied_if_small(asked.select(*alike, "_edge").distinct())
    pts = with_ecef(reg.filter(located()), "latitude", "longitude", "_p")
    pts = pts.join(edges, [*alike]) if alike else pts.crossJoin(edges)
    x, y, z = _cube("_p")
    j = pts.withColumns({"_i": x, "_j": y, "_k": z}).join(copied_if_small(asked), [*alike, "_edge", "_i", "_j", "_k"])
    j = j.withColumn("_d", chord_km("_c", "_p")).filter(F.col("_d") <= F.col("_km"))
    return (j.withColumn("distancia_km", round_half_up("_d", 2))
            .drop("_edge", "_i", "_j", "_k", "_c_x", "_c_y", "_c_z", "_p_x", "_p_y", "_p_z"))


def first_per_request(df: DataFrame, limit_col: str, order: list[Column],
                      rank_name: str = "rank", key: str = "request_id") -> DataFrame:
    """Like ``top_per_request``, for requests with few rows beyond their limit: a task sorts all rows of a request."""
    ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col(rank_name) <= F.col(limit_col))


def top_per_request(df: DataFrame, limit_col: str, order: list[Column],
                    rank_name: str = "rank", key: str = "request_id") -> DataFrame:
    """Keep the first ``limit_col`` rows per ``key`` in ``order``.

    Rows are ranked within parts of a request first, so whatever its limit, no
    task sorts all rows of a large request.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(RANK_PARTS))
    own = F.row_number().over(Window.partitionBy(key, part).orderBy(*order))
    return first_per_request(df.withColumn(rank_name, own).filter(F.col(rank_name) <= F.col(limit_col)), limit_col, order, rank_name, key)


def _shifted(names: str, by: Column) -> list[Column]:
    """Cube numbers ``names`` at an edge ``2 ** by`` times as long."""
    return [F.call_function("shiftright", F.col(f"_{n}"), by).alias(f"_{n}") for n in names]


def _arc_km(chord_m: Column) -> Column:
    return F.lit(2 * MEAN_RADIUS / 1000) * F.asin(F.least(chord_m / (2 * MEAN_RADIUS), F.lit(1.0)))


def within_reach(points: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``_km`` cut to a distance that surely holds ``_limit`` points.

    Both sides have ``_topic``, and only points of a request's topic count.  If
    the cube around a centre is full enough, its diagonal is a first bound.
    The counts of small cubes within that bound, each taken at its far corner,
    give the final one.  Rows at equal rounded distances stay together.
    """
    first_m, levels = CUBE_KM[0] * 1000, F.sequence(F.lit(0), F.lit(len(CUBE_KM) - 1))

    def numbers(prefix: str) -> dict[str, Column]:
        return {f"_{n}": F.floor(F.col(f"{prefix}_{a}") / first_m) for n, a in zip("ijk", "xyz")}

    counts = with_ecef(points, "latitude", "longitude", "_p").withColumns(numbers("_p"))
    counts = cut_lineage(counts.groupBy("_topic", "_i", "_j", "_k").agg(F.count("*").alias("_n")))
    asked = with_ecef(asked, "_clat", "_clon", "_c").withColumns(numbers("_c"))

    cube = ["_topic", "_level", "_i", "_j", "_k"]
    level = F.col("_level")
    every = counts.withColumn("_level", F.explode(levels))
    full = every.select("_topic", "_level", *_shifted("ijk", level), "_n").groupBy(*cube).agg(F.sum("_n").alias("_n"))
    own = asked.withColumn("_level", F.explode(levels)).select("request_id", "_limit", "_topic", "_level", *_shifted("ijk", level))
    own = own.join(full, cube).filter(F.col("_n") >= F.col("_limit")).groupBy("request_id").agg(F.min("_level").alias("_level"))
    bound = _arc_km(F.pow(F.lit(2.0), level) * (first_m * math.sqrt(3)))
    asked = cut_lineage(asked.join(own, "request_id", "left").withColumn("_km", F.least("_km", bound + ROUNDING_KM)).drop("_level"))

    wide = F.size(F.filter(F.array(*map(F.lit, CUBE_KM[:-1])), lambda edge: edge < F.col("_km")))
    near = asked.withColumn("_level", wide).withColumn("_near", F.explode(_around()))
    near = near.select("request_id", "_km", "_limit", "_c_x", "_c_y", "_c_z", "_topic", "_level",
                       *[(c + F.col(f"_near.{a}")).alias(f"_{n}") for n, a, c in zip("ijk", "xyz", _shifted("ijk", level))])
    fine = F.greatest(level - FINER, F.lit(0))
    near = copied_if_small(near)
    sought = copied_if_small(near.select("_topic", "_level").distinct())
    small = every.join(sought, ["_topic", "_level"], "left_semi").select("_topic", "_level", *[c.alias(f"_{a}") for a, c in zip("xyz", _shifted("ijk", fine))], "_n")
    small = small.groupBy("_topic", "_level", "_x", "_y", "_z").agg(F.sum("_n").alias("_n"))
    small = small.withColumns({f"_{n}": F.call_function("shiftright", F.col(f"_{a}"), level - fine) for n, a in zip("ijk", "xyz")})
    edge = F.pow(F.lit(2.0), fine) * first_m
    middle = F.sqrt(sum(((F.col(f"_{a}") + 0.5) * edge - F.col(f"_c_{a}")) ** 2 for a in "xyz"))
    far = near.join(small, cube).withColumn("_far", _arc_km(middle + edge * (math.sqrt(3) / 2))).filter(F.col("_far") <= F.col("_km"))
    steps = far.withColumn("_step", F.ceil(F.try_divide(F.col("_far") * REACH_STEPS, F.col("_km"))))
    steps = steps.groupBy("request_id", "_limit", "_step").agg(F.sum("_n").alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("request_id").orderBy("_step"))
    enough = steps.withColumn("_n", so_far).filter(F.col("_n") >= F.col("_limit")).groupBy("request_id").agg(F.min("_step").alias("_step"))
    reach = F.col("_km") * F.col("_step") / REACH_STEPS + ROUNDING_KM
    asked = asked.join(enough, "request_id", "left").withColumn("_km", F.least("_km", reach))
    return cut_lineage(asked.drop("_step", "_i", "_j", "_k", "_c_x", "_c_y", "_c_z"))


def with_search(centres: DataFrame) -> DataFrame:
    """Requests with a centre and ``_search``, which those share that differ in nothing but their limit.

    The columns besides request_id and ``_limit`` say what a request looks for.
    """
    asked = centres.filter(F.col("_clat").isNotNull() & F.col("_clon").isNotNull() & (F.col("_limit") > 0))
    alike = Window.partitionBy(*[c for c in centres.columns if c not in ("request_id", "_limit")])
    return cut_lineage(asked.withColumn("_search", F.min("request_id").over(alike)))


def nearest_rows(reg: DataFrame, asked: DataFrame, **more: Column) -> DataFrame:
    """The nearest rows per ``_search`` of ``with_search``, up to its largest limit, with ``rank`` and the columns ``more``.

    Companies are dealt by what the searches look for: each typed term finds a
    set of activities, and a search meets companies of its own term only.  Of
    companies at one position, those beyond the largest limit can't be shown.
    """
    term = F.col("_term") if "_term" in asked.columns else F.lit(None).cast("string")
    same = [c for c in asked.columns if c not in ("request_id", "_limit", "_search")]
    asked = asked.groupBy(F.col("_search").alias("request_id"), *same).agg(F.max("_limit").alias("_limit"))
    asked = cut_lineage(asked.withColumn("_topic", F.coalesce(term, F.lit(""))))
    most = asked.agg(F.max("_limit")).first()[0] or 0
    rows = reg.filter(located())
    activity, spot = ["cnae_principal", "descricao_cnae"], ["latitude", "longitude"]
    topics = rows.select(*activity).distinct().crossJoin(asked.select("_topic").distinct())
    topics = cut_lineage(topics.filter(activity_predicate(F.col("_topic"), "either", prepared=True)))
    points = join_activities(rows, copied_if_small(topics)).select("_topic", "id", "cnpj", "cidade", "uf", *spot)
    by_key = [F.col("cnpj").asc_nulls_last(), F.col("id").asc()]
    # Only companies at positions with more of them than any search shows are ranked there; the others needn't move.
    crowded = cut_lineage(rows.groupBy(*spot).agg(F.count("*").alias("_n")).filter(F.col("_n") > most).select(*spot))
    if crowded.isEmpty():
        points = points.withColumn("_nth", F.lit(1))
    else:
        crowded = copied_if_small(crowded)
        packed = points.join(crowded, spot, "left_semi").withColumns({"_most": F.lit(most), "_spot": F.struct("_topic", *spot)})
        packed = top_per_request(packed, "_most", by_key, "_nth", key="_spot").drop("_most", "_spot")
        points = points.join(crowded, spot, "left_anti").withColumn("_nth", F.lit(1)).unionByName(packed)
    points = cut_lineage(points)

    found = radius_candidates(points, within_reach(points, asked), ("_topic",)).filter(F.col("_nth") <= F.col("_limit"))
    found = found.select("request_id", "_limit", "id", "cnpj", "distancia_km", *[c.alias(n) for n, c in more.items()])
    order = [F.col("distancia_km").asc(), *by_key]
    large = found.groupBy("request_id", "_limit").agg(F.count("*").alias("_n")).filter(F.col("_n") > F.col("_limit") * FEW_TIMES)
    large = cut_lineage(large.select("request_id"))
    if large.isEmpty():
        nearest = first_per_request(found, "_limit", order)
    else:
        large = copied_if_small(large)
        nearest = first_per_request(found.join(large, "request_id", "left_anti"), "_limit", order).unionByName(
            top_per_request(found.join(large, "request_id", "left_semi"), "_limit", order))
    return nearest.drop("_limit").withColumnRenamed("request_id", "_search")


def join_activities(rows: DataFrame, found: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` joined to the activities in ``found``; a missing code or description equals another."""
    names = [*also, "cnae_principal", "descricao_cnae"]
    other = found.withColumnsRenamed({n: f"_f_{n}" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"_f_{n}")) for n in names]
    return rows.join(other, same).drop(*[f"_f_{n}" for n in names])


def radius_join(reg: DataFrame, centres: DataFrame, limit_col: str = "_limit") -> DataFrame:
    """Radius search for every centre at once: the nearest rows per request.

    ``centres``: request_id, _clat, _clon, _km, _limit and optionally _term.
    Returns request_id, id, cnpj, distancia_km and rank (1, 2, ...), ordered
    per request by rounded distance, cnpj and id.
    """
    names = [c for c in ("request_id", "_clat", "_clon", "_km", "_term") if c in centres.columns]
    asked = with_search(centres.select(*names, F.col(limit_col).alias("_limit")))
    takers = copied_if_small(asked.select("request_id", "_search", "_limit"))
    found = nearest_rows(reg, asked).join(takers, "_search").filter(F.col("rank") <= F.col("_limit"))
    return found.select("request_id", "id", "cnpj", "distancia_km", F.col("rank").cast("int"))


def normalize_requests(requests: DataFrame, centres: DataFrame, default_km: float,
                       default_limit: int) -> DataFrame:
    """Search requests with folded city, clean state, defaults and a centre.

    The centre is the request's own point when both coordinates are given,
    else the centre of the city whose folded name matches.
    """
    cc = centres.select(fold("cidade").alias("_city"), F.col("latitude").alias("_cc_lat"),
                        F.col("longitude").alias("_cc_lon"))
    cc = (cc.groupBy("_city").agg(F.first("_cc_lat").alias("_cc_lat"),
                                   F.first("_cc_lon").alias("_cc_lon")))
    req = requests.select(
        "request_id", "contact", "q",
        fold("cidade").alias("_city"),
        F.upper(strip(F.coalesce(F.col("uf"), F.lit("")))).alias("_state"),
        prepare_term(F.col("term")).alias("_term"),
        F.coalesce(F.col("km"), F.lit(float(default_km))).alias("_km"),
        F.coalesce(F.col("limit_rows"), F.lit(int(default_limit))).alias("_limit"),
        F.col("latitude").alias("_rlat"), F.col("longitude").alias("_rlon"))
    # The centres are a short dimension; adaptive execution broadcasts it at run time.
    req = req.join(cc, on="_city", how="left")
    own = F.col("_rlat").isNotNull() & F.col("_rlon").isNotNull()
    return (req.withColumn("_clat", F.when(own, F.col("_rlat")).otherwise(F.col("_cc_lat")))
            .withColumn("_clon", F.when(own, F.col("_rlon")).otherwise(F.col("_cc_lon")))
            .drop("_rlat", "_rlon", "_cc_lat", "_cc_lon"))


def for_all_alike(view: Callable[[DataFrame], DataFrame], requests: DataFrame, filtered: bool = True) -> DataFrame:
    """``view`` of one request of each kind, dealt to all requests that ask the same.

    ``view`` takes requests and returns rows with request_id.  Spelling that a
    search ignores doesn't count; the contact mode and the free text only count
    if the view is ``filtered`` by them.
    """
    text = F.lower(F.coalesce("q", F.lit("")))
    kind = [fold("cidade"), F.upper(strip(F.coalesce("uf", F.lit("")))), prepare_term(F.col("term")),
            "km", "limit_rows", "latitude", "longitude", *(["contact", text] if filtered else [])]
    asked = cut_lineage(requests.withColumn("_alike", F.min("request_id").over(Window.partitionBy(*kind))))
    rows = view(asked.filter(F.col("request_id") == F.col("_alike")).drop("_alike"))
    takers = copied_if_small(asked.select("request_id", "_alike"))
    return rows.withColumnRenamed("request_id", "_alike").join(takers, "_alike").select(*rows.columns)


SEARCH_COLUMNS = ["request_id", *RESULT_COLUMNS, "geocoding_nivel", "geocoding_origem",
                  "distancia_km"]


def search_companies(reg: DataFrame, requests: DataFrame, centres: DataFrame,
                     km: float = DEFAULT_KM, limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """Answer a table of search requests the way the search form does.

    Per request: the city branch lists the city's rows (activity in ``auto``
    mode) ordered by cnpj; if it is empty the request has no answer.  With a
    centre, the radius branch takes the nearest ``limit`` rows (activity in
    ``either`` mode) and then keeps only the city's rows.  A non-empty radius
    branch wins; otherwise the city branch is returned with NULL distance.
    Requests that ask the same share one answer, cut to each one's limit.  Only
    keys and distances are ranked; the companies' details join the finished
    answers before these are dealt to their requests.
    """
    req = normalize_requests(requests, centres, km, limit).withColumn("_topic", F.coalesce("_term", F.lit("")))
    listing = F.xxhash64("_city", "_state", "_topic")
    req = cut_lineage(req.filter("_limit > 0").withColumn("_listing", listing))
    listings = req.groupBy("_listing", "_city", "_state", "_topic").agg(F.max("_limit").alias("_most"))
    place = ["cidade", "uf", "cnae_principal", "descricao_cnae"]
    wanted = reg.select(*place).distinct().join(listings, (F.col("cidade") == F.col("_city")) & (F.col("uf") == F.col("_state")))
    wanted = cut_lineage(wanted.filter(activity_predicate(F.col("_topic"), "auto", prepared=True)).select(*place, "_listing", "_most"))

    answerable = req.join(wanted.select("_listing").distinct(), "_listing", "left_semi")
    own_city = (F.col("cidade") == F.col("_city")) & (F.col("uf") == F.col("_state"))
    asked = with_search(answerable.select("request_id", "_city", "_state", "_term", "_km", "_limit", "_clat", "_clon"))
    near = nearest_rows(reg, asked, _own=own_city).filter("_own")
    near = cut_lineage(near.select(F.col("_search").alias("_answer"), "id", F.col("rank").alias("_rk"), "distancia_km"))

    first = near.groupBy("_answer").agg(F.min("_rk").alias("_first"))
    answered = asked.withColumnRenamed("_search", "_answer").join(first, "_answer").filter("_first <= _limit")
    answered = cut_lineage(answered.select("request_id", "_limit", "_answer"))
    others = answerable.join(answered, "request_id", "left_anti")
    wanted = wanted.join(others.select("_listing").distinct(), "_listing", "left_semi")
    city_rows = join_activities(reg.select("id", "cnpj", *place), copied_if_small(wanted), ("cidade", "uf"))
    listed = top_per_request(city_rows, "_most", [F.col("cnpj").asc_nulls_last(), F.col("id").asc()], "_rk", key="_listing")
    listed = listed.select(F.col("_listing").alias("_answer"), "id", "_rk", F.lit(None).cast("double").alias("distancia_km"))

    answers = near.withColumn("_near", F.lit(True)).unionByName(listed.withColumn("_near", F.lit(False)))
    takers = answered.withColumn("_near", F.lit(True)).unionByName(
        others.select("request_id", "_limit", F.col("_listing").alias("_answer"), F.lit(False).alias("_near")))
    dealt = answers.join(reg, "id").join(copied_if_small(takers), ["_near", "_answer"])
    return dealt.filter("_rk <= _limit").select(*SEARCH_COLUMNS)


def search_view(search_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Search rows kept by each request's contact mode and free-text query."""
    rq = requests.select("request_id", F.col("contact").alias("_contact"), F.col("q").alias("_q"))
    j = search_rows.join(rq, "request_id", "inner")
    return j.filter(contact_predicate(F.col("_contact")) & text_predicate(F.col("_q"))).drop("_contact", "_q")
