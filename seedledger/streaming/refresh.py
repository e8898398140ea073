"""Refreshing the catalogue each time a harvest finishes.

Harvest manifests arrive on a stream, one row per harvest when it is
finished (``completed_at`` set; unfinished and repeated manifests also
occur).  Each micro-batch picks, per API feed, the latest finished harvest it
announces, adapts that harvest's records, runs inference and flags over them
(both are row-local, so other feeds' rows are unaffected) and replaces only
that feed's rows.  A batch therefore costs the size of the refreshed feed,
not of the catalogue.  Half a harvest never replaces a feed, because only
finished manifests trigger.

The store is a folder of data and a small versioned table that says where the
current rows of each refreshed feed lie and which harvest they came from.  New
rows are written first and take effect when the next version of that table
does, so readers see a feed before or after a refresh, never half of it.  A
harvest without records empties its feed.  An older harvest that arrives late is
skipped, and a replayed batch writes the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import adapters as A
from ..operators import quality as Q
from ..plans.build import coerce_types, pages_of, to_catalogue, union_sources
from ..schema import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA
from ..sinks import state as S
from ..sources import harvest as H
from ..sources.tables import read_stream

FEED_ADAPTERS = {
    "agra": lambda pages, ts: A.adapt_agra(H.flatten_agra_pages(pages), ts),
    "cimmyt_maize": lambda pages, ts: A.adapt_cimmyt(H.flatten_cimmyt_hits(pages), ts),
}


CURRENT = "source string, path string, completed_at timestamp, harvest_id string"


def current_feeds(spark: SparkSession, store: str) -> DataFrame:
    """Where the current rows of each refreshed feed lie; the row without a source is the
    catalogue that the store started from."""
    return S.read_state(spark, f"{store}/current", spark.createDataFrame([], CURRENT).schema)


def write_feeds(rows: DataFrame, store: str) -> str:
    """Write rows to a new folder of the store and return it.  They are not visible yet."""
    path = f"{store}/data/{uuid.uuid4().hex}"
    rows.write.partitionBy("source").parquet(path)
    return path


def switch_feeds(spark: SparkSession, store: str, harvests: list[tuple], path: str) -> None:
    """Make ``path`` hold the rows of the feeds in ``harvests`` (feed, completed_at, harvest_id)."""
    new = spark.createDataFrame([(feed, path, at, harvest) for feed, at, harvest in harvests], CURRENT)
    kept = current_feeds(spark, store).join(F.broadcast(new.select("source")), "source", "left_anti")
    S.commit_state(kept.select(*new.columns).unionByName(new).coalesce(1), f"{store}/current")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current catalogue held in the store, in table column order."""
    feeds = current_feeds(spark, store).collect()  # one row per refreshed feed
    refreshed = [r["source"] for r in feeds if r["source"]]

    def rows(path: str) -> DataFrame:
        return spark.read.schema(CATALOGUE_SCHEMA).parquet(path).select(*CATALOGUE_COLUMNS)

    kept = ~F.coalesce(F.col("source").isin(refreshed), F.lit(False))
    return union_sources(*[rows(r["path"]).where(F.col("source") == r["source"] if r["source"] else kept) for r in feeds])


def refreshed_rows(pages: DataFrame, harvests: DataFrame, feeds: list[str], run_ts: str | None = None) -> DataFrame:
    """Catalogue rows of ``feeds`` rebuilt from the chosen harvests."""
    chosen = pages_of(pages, harvests)
    frames = [to_catalogue(FEED_ADAPTERS[f](chosen, run_ts)) for f in feeds if f in FEED_ADAPTERS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return to_catalogue(coerce_types(Q.infer_and_flag(out)))


def make_batch_handler(spark: SparkSession, pages: DataFrame, store: str, run_ts: str | None = None):
    """The ``foreachBatch`` function of the refresh stream."""
    def handle(manifests: DataFrame, batch_id: int) -> None:
        done = H.latest_manifests(manifests).filter(F.col("completed_at").isNotNull())
        picked = (done.filter(F.col("feed").isin(list(FEED_ADAPTERS))).groupBy("feed")
                  .agg(F.max(F.struct(F.col("completed_at").cast("timestamp").alias("completed_at"), "harvest_id")).alias("h")))
        newest = current_feeds(spark, store).select(F.col("source").alias("of"), F.struct("completed_at", "harvest_id").alias("last"))
        due = (picked.join(newest, F.col("feed") == F.col("of"), "left")
               .where(F.col("last").isNull() | (F.col("h") >= F.col("last"))).select("feed", "h.*"))
        rows = due.collect()  # at most one row per API feed
        if not rows:
            return
        harvests = spark.createDataFrame([(r["harvest_id"],) for r in rows], "harvest_id string")
        path = write_feeds(refreshed_rows(pages, harvests, [r["feed"] for r in rows], run_ts), store)
        switch_feeds(spark, store, [tuple(r) for r in rows], path)
    return handle


def seed_store(spark: SparkSession, initial: DataFrame, store: str) -> None:
    """Fill a new store with the published catalogue, once."""
    if not S.versions(spark, f"{store}/current"):
        path = write_feeds(initial.select(*CATALOGUE_COLUMNS), store)
        S.commit_state(spark.createDataFrame([(None, path, None, None)], CURRENT), f"{store}/current")


def run_refresh_stream(spark: SparkSession, manifest_path: str, manifest_schema, pages: DataFrame,
                       initial: DataFrame, store: str, checkpoint_path: str,
                       run_ts: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the manifests landed so far (``availableNow``) and return the catalogue store."""
    seed_store(spark, initial, store)
    manifests = read_stream(spark, manifest_path, manifest_schema, max_files_per_trigger)
    q = (manifests.writeStream.foreachBatch(make_batch_handler(spark, pages, store, run_ts))
         .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_store(spark, store)
