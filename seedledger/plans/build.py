"""The two whole jobs: a full build from the eight feeds, and the quarterly refresh.

A build is one lazy plan: each adapter is a projection of its feed, the
union is a bag union (duplicates stay), and inference and flags are
row-local projections, so the catalogue itself needs no shuffle.  Only the
harvest stop rules (small per-page metadata) and the review-queue sort
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..operators import adapters as A
from ..operators import documents as D
from ..operators import quality as Q
from ..schema import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA
from ..sources import harvest as H

_TYPES = {f.name: f.dataType for f in CATALOGUE_SCHEMA.fields}

# API feeds refreshed from landed harvests (the other live registers arrive as tables).
HARVEST_FEEDS = ("agra", "cimmyt_maize")


def latest_landed_harvests(pages: DataFrame) -> DataFrame:
    """feed, harvest_id: per feed, the harvest with the latest new page.

    A page that lands again counts at its first landing, so a repeated page does not
    bring an old harvest back.
    """
    first = pages.groupBy("feed", "harvest_id", "page").agg(F.min("landed_at").alias("_at"))
    per = first.groupBy("feed", "harvest_id").agg(F.max("_at").alias("_at"))
    return per.groupBy("feed").agg(F.max_by("harvest_id", F.struct("_at", "harvest_id")).alias("harvest_id"))


def harvests_to_build(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """feed, harvest_id: the latest finished harvest of each feed; a feed without one
    starts from the pages landed so far."""
    finished = latest_complete_harvests(manifests, with_feed=True)
    return finished.unionByName(latest_landed_harvests(pages).join(finished.select("feed"), "feed", "left_anti"))


def latest_complete_harvests(manifests: DataFrame, with_feed: bool = False) -> DataFrame:
    """Per feed, the latest finished harvest by its manifest (one row per feed)."""
    m = H.latest_manifests(manifests).filter(F.col("completed_at").isNotNull())
    picked = (m.groupBy("feed")
              .agg(F.max_by("harvest_id", F.struct("completed_at", "harvest_id")).alias("harvest_id")))
    return picked if with_feed else picked.select("harvest_id")


def pages_of(pages: DataFrame, harvests: DataFrame) -> DataFrame:
    """Landed pages of the chosen harvests.

    There is one harvest a feed, so their ids are fetched once and filter the scan.
    """
    return pages.filter(F.col("harvest_id").isin([r["harvest_id"] for r in harvests.collect()]))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union of adapted frames by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def to_catalogue(df: DataFrame, *more: str) -> DataFrame:
    """The 22 catalogue columns in table order, with their declared types, then ``more``."""
    cols = []
    for c in CATALOGUE_COLUMNS:
        expr = F.col(c) if c in df.columns else F.lit(None)
        cols.append(expr.cast(_TYPES[c]).alias(c))
    return df.select(*cols, *more)


def coerce_types(df: DataFrame) -> DataFrame:
    """Year to a nullable integer (junk becomes null); a missing inference flag is false."""
    return (df.withColumn("year_release", F.col("year_release").try_cast("double").try_cast("int"))
            .withColumn("country_inferred", F.coalesce(F.col("country_inferred"), F.lit(False))))


def adapt_live(pages: DataFrame, ppvfra: DataFrame, wiews: DataFrame, run_ts: str | None,
               with_raw: bool = False) -> DataFrame:
    """The four registers pulled from live endpoints, adapted and united."""
    return union_sources(
        A.adapt_agra(H.flatten_agra_pages(pages), run_ts, with_raw),
        A.adapt_ppvfra(ppvfra, run_ts, with_raw),
        A.adapt_wiews(wiews, run_ts, with_raw),
        A.adapt_cimmyt(H.flatten_cimmyt_hits(pages), run_ts, with_raw))


def adapt_documents(entries: DataFrame, run_ts: str | None, with_raw: bool = False) -> DataFrame:
    """The four registers rebuilt from documents, adapted and united."""
    return union_sources(*[adapt(entries, run_ts, with_raw) for adapt in
                           (A.adapt_nacgrab, A.adapt_ecowas, A.adapt_ghana, A.adapt_kephis)])


def build_catalogue(pages: DataFrame, ppvfra: DataFrame, wiews: DataFrame, entries: DataFrame,
                    run_ts: str | None = None, harvests: DataFrame | None = None,
                    with_raw: bool = False) -> DataFrame:
    """Full build: adapt all eight feeds, unite them, infer countries, flag rows.

    ``harvests`` picks which landed harvests to read (default: the latest
    landed harvest of each API feed).  ``with_raw`` adds each whole source record.
    """
    chosen = pages_of(pages, harvests if harvests is not None else latest_landed_harvests(pages))
    adapted = union_sources(adapt_live(chosen, ppvfra, wiews, run_ts, with_raw),
                            adapt_documents(entries, run_ts, with_raw))
    more = ["raw"] if with_raw else []
    return to_catalogue(Q.infer_and_flag(to_catalogue(adapted, *more)), *more)


def refresh_documents(pages: DataFrame, rows: DataFrame, source_docs: DataFrame,
                      run_ts: str | None = None) -> DataFrame:
    """Catalogue rows of the Kenyan and Ghanaian lists, rebuilt from their newest editions."""
    newest = D.newest_editions(source_docs, ["kephis_2025", "ghana_2019"])
    records = [A.adapt_kephis(D.rebuild_wrapped_tables(pages, rows, newest), run_ts),
               A.adapt_ghana(D.rebuild_fixed_tables(pages, rows, newest), run_ts)]
    return to_catalogue(Q.infer_and_flag(to_catalogue(union_sources(*records))))


def preserve_sources(prev: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """The previous build's rows of the document registers, unchanged."""
    return prev.filter(F.col("source").isin(sources or vocab.DOCUMENT_SOURCES))


def refresh_catalogue(prev: DataFrame, pages: DataFrame, manifests: DataFrame, ppvfra: DataFrame,
                      wiews: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Quarterly refresh: the live registers are replaced wholesale from their
    latest complete harvests and current feeds; the document registers'
    rows are carried over with their old retrieval time; inference and flags
    run again and types are coerced.  Deliberately not a merge.

    An API feed with no finished harvest keeps its previous rows: half a
    harvest never replaces a feed.  An earlier inference is kept when its
    rule no longer fires (the country it set is no longer missing), so
    refreshing twice gives the same table.
    """
    finished = latest_complete_harvests(manifests, with_feed=True)
    chosen = pages_of(pages, finished.select("harvest_id"))
    live = to_catalogue(adapt_live(chosen, ppvfra, wiews, run_ts))
    # At most one row per API feed, so this anti join's right side is tiny.
    unrefreshed = (prev.filter(F.col("source").isin(list(HARVEST_FEEDS)))
                   .join(F.broadcast(finished.select(F.col("feed").alias("source"))), "source", "left_anti"))
    kept = to_catalogue(union_sources(preserve_sources(prev), unrefreshed))
    return to_catalogue(coerce_types(Q.infer_and_flag(union_sources(live, kept))))
