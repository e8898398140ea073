"""Refreshes that break off, arrive empty or run twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from seedledger.schema import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA
from seedledger.sources.tables import read_table
from seedledger.streaming import refresh

PAGES = "harvest_id string, feed string, page int, body string, landed_at timestamp"
MANIFESTS = "harvest_id string, feed string, expected_total long, started_at timestamp, completed_at timestamp"
EMPTY_PAGE = '{"filterdata": {"data": [], "last_page": 1, "current_page": 1, "per_page": 200}}'
RECORD_PAGE = ('{"filterdata": {"data": [{"id": 7, "varietyname": "Made-up 7", "seedcountryname": "Kenya"}], "last_page": 1, '
               '"current_page": 1, "per_page": 200}}')


def catalogue_of(spark, sources):
    rows = [{"source": s, "source_record_id": str(i), "country_inferred": False} for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA).select(*CATALOGUE_COLUMNS)


@pytest.fixture
def stream(spark, tmp_path):
    """Handles one manifest of the seed catalogue's feed against a seeded store."""
    store, day = str(tmp_path / "store"), lambda n: dt.datetime(2026, 1, n)
    pages = spark.createDataFrame([("h1", "agra", 1, RECORD_PAGE, day(1)), ("h2", "agra", 1, EMPTY_PAGE, day(2))], PAGES)
    refresh.seed_store(spark, catalogue_of(spark, ["agra", "agra", "ppvfra", None]), store)
    handle = refresh.make_batch_handler(spark, pages, store)

    def run(harvest, n):
        handle(spark.createDataFrame([(harvest, "agra", 1, day(n), day(n))], MANIFESTS), n)
        return contents()

    def contents():
        return sorted((r.source or "", r.source_record_id) for r in refresh.read_store(spark, store).collect())

    return run, contents


def test_an_empty_finished_harvest_empties_its_feed(stream):
    run, contents = stream
    before = [("", "3"), ("agra", "0"), ("agra", "1"), ("ppvfra", "2")]
    assert contents() == before
    assert run("h1", 1) == [("", "3"), ("agra", "7"), ("ppvfra", "2")]
    assert run("h2", 2) == [("", "3"), ("ppvfra", "2")]
    assert run("h1", 1) == [("", "3"), ("ppvfra", "2")]  # an older harvest that arrives late


def test_a_batch_that_stops_before_the_switch_changes_nothing(stream, monkeypatch):
    run, contents = stream
    before = contents()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "switch_feeds", stop)
        with pytest.raises(RuntimeError):
            run("h1", 1)
    assert contents() == before
    assert run("h1", 1) == [("", "3"), ("agra", "7"), ("ppvfra", "2")]


def _tables(spark, base):
    return {n: read_table(spark, base, n) for n in ("register_sources", "probe_log", "catalogue", "harvest_manifests",
                                                    "harvest_pages", "ppvfra_feed", "wiews_feed")}
