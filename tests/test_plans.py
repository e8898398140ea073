"""Whole jobs: build and refresh properties, and the refresh stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from seedledger.operators import adapters as A
from seedledger.plans import build as B
from seedledger.schema import CATALOGUE_COLUMNS
from seedledger.sources import harvest as H
from seedledger.sources.tables import read_table
from seedledger.streaming import refresh as R2

from .compare import rows_of

RUN_TS = "2026-12-31T00:00:00+00:00"


def _inputs(spark, base):
    return {t: read_table(spark, base, t) for t in
            ("catalogue", "harvest_pages", "harvest_manifests", "ppvfra_feed", "wiews_feed", "feed_entries")}


def test_adapters_keep_one_row_per_record(spark, root):
    base = os.path.join(root, "odd")
    t = _inputs(spark, base)
    assert A.adapt_ppvfra(t["ppvfra_feed"], RUN_TS).count() == t["ppvfra_feed"].count()
    assert A.adapt_wiews(t["wiews_feed"], RUN_TS).count() == t["wiews_feed"].count()
    e = t["feed_entries"]
    for feed, fn in (("nacgrab", A.adapt_nacgrab), ("ecowas", A.adapt_ecowas), ("ghana_2019", A.adapt_ghana),
                     ("kephis_2025", A.adapt_kephis)):
        assert fn(e, RUN_TS).count() == e.filter(F.col("feed") == feed).count()
    recs = H.flatten_agra_pages(t["harvest_pages"])
    assert A.adapt_agra(recs, RUN_TS).count() == recs.count()


def test_build_has_every_feed_and_sets_flags(spark, root):
    base = os.path.join(root, "sf0.01")
    t = _inputs(spark, base)
    built = B.build_catalogue(t["harvest_pages"], t["ppvfra_feed"], t["wiews_feed"], t["feed_entries"], RUN_TS)
    sources = {r["source"] for r in built.select("source").distinct().collect()}
    assert sources == {"agra", "ppvfra", "nacgrab", "ecowas", "ghana_2019", "kephis_2025",
                       "wiews_indicator40", "cimmyt_maize"}
    # Every regional maize row is flagged as a regional release.
    cimmyt = built.filter("source = 'cimmyt_maize'")
    assert cimmyt.filter("review_flags LIKE 'regional_release%'").count() == cimmyt.count()
    assert built.filter("retrieved_at <> '%s'" % RUN_TS).count() == 0


def test_refresh_twice_gives_same_table(spark, root):
    base = os.path.join(root, "odd")
    t = _inputs(spark, base)
    args = (t["harvest_pages"], t["harvest_manifests"], t["ppvfra_feed"], t["wiews_feed"], RUN_TS)
    first = B.refresh_catalogue(t["catalogue"], *args)
    second = B.refresh_catalogue(first, *args)
    assert rows_of(first.collect()) == rows_of(second.collect())
    kept = t["catalogue"].filter(F.col("source").isin(["nacgrab", "ecowas", "ghana_2019", "kephis_2025"]))
    assert first.filter(F.col("source").isin(["nacgrab", "ecowas", "ghana_2019", "kephis_2025"])).count() \
        == kept.count()


def test_stream_refresh_replaces_only_finished_feeds(spark, root, tmp_path):
    base = os.path.join(root, "sf0.01")
    t = _inputs(spark, base)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    args = (spark, os.path.join(base, "harvest_manifests.parquet"), t["harvest_manifests"].schema,
            t["harvest_pages"], t["catalogue"], store, ckpt, RUN_TS)
    snap = R2.run_refresh_stream(*args)
    finished = {r["feed"] for r in H.latest_manifests(t["harvest_manifests"])
                .filter("completed_at IS NOT NULL").collect()}
    assert snap.columns == CATALOGUE_COLUMNS
    for feed in ("agra", "cimmyt_maize", "ppvfra"):
        rows = snap.filter(F.col("source") == feed)
        if feed in finished:
            assert rows.filter(F.col("retrieved_at") != RUN_TS).count() == 0
            assert rows.count() > 0
        else:
            assert rows_of(rows.collect()) == rows_of(t["catalogue"].filter(F.col("source") == feed).collect())
    before = rows_of(snap.collect())
    # Running again from the checkpoint processes nothing new and changes nothing.
    assert rows_of(R2.run_refresh_stream(*args).collect()) == before


def test_refresh_keeps_feed_without_finished_harvest(spark, root):
    base = os.path.join(root, "sf0.01")
    t = _inputs(spark, base)
    out = B.refresh_catalogue(t["catalogue"], t["harvest_pages"], t["harvest_manifests"], t["ppvfra_feed"],
                              t["wiews_feed"], RUN_TS)
    finished = {r["feed"] for r in H.latest_manifests(t["harvest_manifests"])
                .filter("completed_at IS NOT NULL").collect()}
    for feed in ("agra", "cimmyt_maize"):
        rows = out.filter(F.col("source") == feed)
        if feed in finished:
            assert rows.filter(F.col("retrieved_at") != RUN_TS).count() == 0
        else:
            assert rows.count() == t["catalogue"].filter(F.col("source") == feed).count() > 0
