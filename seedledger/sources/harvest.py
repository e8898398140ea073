"""Landed API pages -> records, honouring each API's stop rule.

A harvest lands one row per fetched page (the JSON body as text).  The live
crawler stopped on rules that depend on earlier pages; here the same rules
are evaluated for any number of harvests at once with aggregates and joins
on small per-page metadata, so no harvest is ever gathered into one task:

* paged catalogue (``agra``): pages 1, 2, ...; stop before a missing page,
  an invalid body or an empty page; stop after a page whose number reaches
  its ``last_page`` (missing, null or 0 meaning 1).
* search index (``cimmyt_maize``): pages 0, 1, ...; stop before a missing
  page, an invalid body or a page without hits; stop after the page where
  the running hit count reaches that page's ``nbHits``.

Pages landed more than once count once.  Bodies that are not valid JSON are
quarantined (see ``quarantined_pages``) rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_json
from ..schema import AGRA_RECORD_FIELDS, CIMMYT_HIT_FIELDS

_CORRUPT = "_corrupt"

# Record fields are read as text (numbers keep their JSON spelling); the id
# is cast afterwards so that an odd id never invalidates a whole page.
_AGRA_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in ["id"] + AGRA_RECORD_FIELDS])
AGRA_BODY = T.StructType([
    T.StructField("filterdata", T.StructType([
        T.StructField("data", T.ArrayType(_AGRA_RECORD)),
        T.StructField("last_page", T.StringType())])),
    T.StructField(_CORRUPT, T.StringType())])

_CIMMYT_HIT = T.StructType([T.StructField(f, T.StringType()) for f in CIMMYT_HIT_FIELDS])
CIMMYT_BODY = T.StructType([
    T.StructField("hits", T.ArrayType(_CIMMYT_HIT)),
    T.StructField("nbHits", T.StringType()),
    T.StructField(_CORRUPT, T.StringType())])

# Page blocks for the two-level running hit count.
RUNNING_BLOCK = 4096


def _parse_fields(pages: DataFrame, feed: str, schema: T.StructType, fields) -> DataFrame:
    """Parse each landed page of ``feed`` and keep one copy per (harvest_id, page).

    ``fields`` maps the parsed body (a struct Column) to the named columns to
    keep.  The JSON is parsed before the de-duplicating shuffle, so the
    stop-rule metadata and the records both read the same shuffled, parsed
    pages and no body is parsed twice.
    """
    j = F.from_json("body", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    valid = j.isNotNull() & j[_CORRUPT].isNull() & is_json("body")
    kept = F.struct(valid.alias("valid"), *[c.alias(n) for n, c in fields(j).items()])
    parsed = (pages.filter(F.col("feed") == F.lit(feed))
              .select("harvest_id", "page", "landed_at", kept.alias("p")))
    return (parsed.groupBy("harvest_id", "page").agg(F.min_by("p", "landed_at").alias("p"))
            .select("harvest_id", "page", "p.*"))


def parse_agra_pages(pages: DataFrame) -> DataFrame:
    """harvest_id, page, valid, data, last_page for each distinct agra page."""
    return _parse_fields(pages, "agra", AGRA_BODY, lambda j: {
        "data": j["filterdata"]["data"],
        "last_page": j["filterdata"]["last_page"].try_cast("double")})


def parse_cimmyt_pages(pages: DataFrame) -> DataFrame:
    """harvest_id, page, valid, hits, nb_hits for each distinct search page."""
    return _parse_fields(pages, "cimmyt_maize", CIMMYT_BODY, lambda j: {
        "hits": j["hits"], "nb_hits": j["nbHits"].try_cast("double")})


def walk_stops(meta: DataFrame, first_page: int, stop_after: Column) -> DataFrame:
    """harvest_id, stop_page: the last page a walk from ``first_page`` takes.

    ``meta`` has one small row per distinct landed page (harvest_id, page,
    valid, n) and whatever ``stop_after`` reads.  The walk stops before a
    missing page, before an invalid or empty page, and after an ok page where
    ``stop_after`` holds.  Computed with one join (each page against its
    successor) and one aggregate per harvest, so no harvest's pages are ever
    ordered inside one task.
    """
    m = meta.filter(F.col("page") >= first_page)
    succ = m.select("harvest_id", (F.col("page") - 1).alias("page"), F.lit(True).alias("_has_next"))
    bad = ~F.col("valid") | (F.col("n") <= 0)
    per = (m.join(succ, ["harvest_id", "page"], "left")
           .groupBy("harvest_id")
           .agg(F.max(F.col("page") == F.lit(first_page)).alias("_has_first"),
                F.min(F.when(F.col("_has_next").isNull(), F.col("page"))).alias("_before_gap"),
                F.min(F.when(bad, F.col("page") - 1)).alias("_before_bad"),
                F.min(F.when(~bad & stop_after, F.col("page"))).alias("_at_stop")))
    stop = F.when(~F.col("_has_first"), F.lit(first_page - 1)).otherwise(
        F.least("_before_gap", "_before_bad", "_at_stop"))
    return per.select("harvest_id", stop.alias("stop_page"))


def _take(parsed: DataFrame, stops: DataFrame, first_page: int) -> DataFrame:
    return (parsed.join(stops, "harvest_id")
            .filter((F.col("page") >= first_page) & (F.col("page") <= F.col("stop_page"))))


def agra_stop_pages(parsed: DataFrame) -> DataFrame:
    """harvest_id, stop_page of the paged-catalogue walk: pages from 1, stop
    after a page whose number reaches its ``last_page`` (missing or 0 = 1)."""
    meta = parsed.select("harvest_id", "page", "valid",
                         F.coalesce(F.size("data"), F.lit(0)).alias("n"),
                         F.coalesce(F.nullif(F.col("last_page"), F.lit(0.0)), F.lit(1.0)).alias("lp"))
    return walk_stops(meta, 1, F.col("page") >= F.col("lp"))


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                  block: int = RUNNING_BLOCK) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, computed in two levels
    (block totals, then rows within a block) so a huge group never lands in
    one window partition."""
    blk = F.floor(F.col(order) / F.lit(block))
    with_blk = df.withColumn("_blk", blk)
    totals = with_blk.groupBy(*keys, "_blk").agg(F.sum(value).alias("_blk_sum"))
    w_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_before", F.coalesce(F.sum("_blk_sum").over(w_blocks), F.lit(0)))
    w_rows = (Window.partitionBy(*keys, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (with_blk.join(before.drop("_blk_sum"), keys + ["_blk"])
            .withColumn(out, F.col("_before") + F.sum(value).over(w_rows))
            .drop("_blk", "_before"))


def cimmyt_stop_pages(parsed: DataFrame) -> DataFrame:
    """harvest_id, stop_page of the search walk: pages from 0, stop after the
    page where the running hit count reaches that page's ``nbHits``."""
    meta = (parsed.filter(F.col("page") >= 0)
            .select("harvest_id", "page", "valid", "nb_hits",
                    F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n")))
    meta = running_total(meta, ["harvest_id"], "page", "n", "taken")
    return walk_stops(meta, 0, F.col("taken") >= F.coalesce(F.col("nb_hits"), F.lit(0.0)))


def flatten_agra_pages(pages: DataFrame) -> DataFrame:
    """One row per record the paged-catalogue walk takes:
    harvest_id, page, pos and the record's twelve fields (id as bigint)."""
    parsed = parse_agra_pages(pages)
    taken = _take(parsed, agra_stop_pages(parsed), 1)
    rec = taken.select("harvest_id", "page", F.posexplode("data").alias("pos", "r"))
    return rec.select("harvest_id", "page", F.col("pos").cast("int").alias("pos"),
                      F.col("r.id").try_cast("bigint").alias("id"),
                      *[F.col(f"r.{f}").alias(f) for f in AGRA_RECORD_FIELDS])


def flatten_cimmyt_hits(pages: DataFrame) -> DataFrame:
    """One row per hit the search walk takes: harvest_id, page, pos and the six hit fields."""
    parsed = parse_cimmyt_pages(pages)
    taken = _take(parsed, cimmyt_stop_pages(parsed), 0)
    rec = taken.select("harvest_id", "page", F.posexplode("hits").alias("pos", "r"))
    return rec.select("harvest_id", "page", F.col("pos").cast("int").alias("pos"),
                      *[F.col(f"r.{f}").alias(f) for f in CIMMYT_HIT_FIELDS])


def all_agra_records(pages: DataFrame) -> DataFrame:
    """Every record of every valid, distinct agra page, with no stop rule."""
    parsed = parse_agra_pages(pages).filter("valid")
    rec = parsed.select("harvest_id", "page", F.posexplode("data").alias("pos", "r"))
    return rec.select("harvest_id", "page", F.col("pos").cast("int").alias("pos"),
                      F.col("r.id").try_cast("bigint").alias("id"),
                      *[F.col(f"r.{f}").alias(f) for f in AGRA_RECORD_FIELDS])


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Landed pages whose body is not valid JSON, kept aside for inspection."""
    return pages.filter(~is_json("body")).select("harvest_id", "feed", "page", "landed_at",
                                    F.length("body").alias("body_chars"))


def latest_manifests(manifests: DataFrame) -> DataFrame:
    """One manifest per harvest: the one with the latest completed_at (null last)."""
    order = F.struct(F.col("completed_at").isNotNull(), "completed_at", "expected_total",
                     "started_at", "feed")
    pick = F.max_by(F.struct("feed", "expected_total", "started_at", "completed_at"), order)
    return (manifests.groupBy("harvest_id").agg(pick.alias("m"))
            .select("harvest_id", "m.*"))


def page_report(pages: DataFrame, feed: str) -> DataFrame:
    """One row per distinct landed page of ``feed``: whether its body is valid
    JSON (invalid pages are the quarantine), its record count and whether the
    walk takes it.  Per-harvest record counts are sums over taken pages."""
    if feed == "agra":
        parsed, first = parse_agra_pages(pages), 1
        stops, n = agra_stop_pages(parsed), F.size("data")
    else:
        parsed, first = parse_cimmyt_pages(pages), 0
        stops, n = cimmyt_stop_pages(parsed), F.size("hits")
    taken = (F.col("page") >= first) & (F.col("page") <= F.coalesce(F.col("stop_page"), F.lit(first - 1)))
    return (parsed.join(stops, "harvest_id", "left")
            .select("harvest_id", F.lit(feed).alias("feed"), "page", "valid",
                    F.coalesce(n, F.lit(-1)).alias("n"), F.coalesce(taken, F.lit(False)).alias("taken")))


def taken_pages(pages: DataFrame) -> DataFrame:
    """harvest_id, page, n: every page either walk takes, with its record count.

    Counting from page metadata needs no record to be exploded."""
    agra = parse_agra_pages(pages)
    search = parse_cimmyt_pages(pages)
    return (_take(agra, agra_stop_pages(agra), 1).select("harvest_id", "page", F.size("data").alias("n"))
            .unionByName(_take(search, cimmyt_stop_pages(search), 0)
                         .select("harvest_id", "page", F.size("hits").alias("n"))))


def reconcile_harvest(manifests: DataFrame, pages: DataFrame) -> DataFrame:
    """Expected total against records fetched and pages used/landed per harvest."""
    fetched = (taken_pages(pages).groupBy("harvest_id")
               .agg(F.sum("n").alias("fetched"),
                    F.count_if(F.col("n") > 0).alias("pages_used")))
    landed = (pages.groupBy("harvest_id")
              .agg(F.count_distinct("page").alias("pages_landed"),
                   F.min("feed").alias("page_feed")))
    m = latest_manifests(manifests)
    joined = (m.join(landed, "harvest_id", "full_outer")
              .join(fetched, "harvest_id", "left"))
    fetched_n = F.coalesce(F.col("fetched"), F.lit(0)).cast("long")
    return joined.select(
        "harvest_id",
        F.coalesce("feed", "page_feed").alias("feed"),
        F.col("expected_total").cast("long").alias("expected_total"),
        fetched_n.alias("fetched"),
        F.coalesce(F.col("pages_used"), F.lit(0)).cast("long").alias("pages_used"),
        F.coalesce(F.col("pages_landed"), F.lit(0)).cast("long").alias("pages_landed"),
        F.col("completed_at").isNotNull().alias("complete"),
        F.when(F.col("expected_total").isNotNull(), fetched_n == F.col("expected_total")).alias("matches"),
    )
