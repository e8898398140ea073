"""Stop rules of the paged APIs on small made-up harvests, one case per rule."""

from __future__ import annotations

import datetime as dt
import json

from seedledger.sources import harvest as H

T0 = dt.datetime(2026, 1, 1)


def _agra(records, last_page=None, drop_last=False):
    fd = {"data": [{"id": i, "varietyname": f"V{i}"} for i in records]}
    if not drop_last:
        fd["last_page"] = last_page
    return json.dumps({"filterdata": fd})


def _pages(spark, rows):
    # made-up landed pages for the test: (harvest, feed, page, body)
    return spark.createDataFrame([(h, f, p, b, T0) for h, f, p, b in rows],
                                 "harvest_id string, feed string, page int, body string, landed_at timestamp")


def _taken(df):
    return sorted((r["harvest_id"], r["page"], r["pos"]) for r in df.collect())


def test_agra_rules(spark):
    rows = [
        # h1: last_page 3 -> pages 1..3, page 4 ignored
        ("h1", "agra", 1, _agra([1, 2], 3)), ("h1", "agra", 2, _agra([3], 3)), ("h1", "agra", 3, _agra([4], 3)),
        ("h1", "agra", 4, _agra([5], 3)),
        # h2: last_page missing -> 1, so only page 1
        ("h2", "agra", 1, _agra([1], drop_last=True)), ("h2", "agra", 2, _agra([2], 5)),
        # h3: page 2 missing -> stop after page 1 even though last_page is 3
        ("h3", "agra", 1, _agra([1], 3)), ("h3", "agra", 3, _agra([3], 3)),
        # h4: invalid JSON on page 2 -> stop before it
        ("h4", "agra", 1, _agra([1], 9)),
        ("h4", "agra", 2, '{"filterdata": {"data": [{"id": 2}'), ("h4", "agra", 3, _agra([3], 9)),
        # h5: empty data on page 2 -> stop before it
        ("h5", "agra", 1, _agra([1], 9)), ("h5", "agra", 2, _agra([], 9)), ("h5", "agra", 3, _agra([3], 9)),
        # h6: page 1 landed twice counts once; last_page 0 means 1
        ("h6", "agra", 1, _agra([1, 2], 0)), ("h6", "agra", 1, _agra([1, 2], 0)),
        # h7: no page 1 at all -> nothing
        ("h7", "agra", 2, _agra([1], 9)),
    ]
    got = _taken(H.flatten_agra_pages(_pages(spark, rows)))
    assert got == sorted([
        ("h1", 1, 0), ("h1", 1, 1), ("h1", 2, 0), ("h1", 3, 0),
        ("h2", 1, 0),
        ("h3", 1, 0),
        ("h4", 1, 0),
        ("h5", 1, 0),
        ("h6", 1, 0), ("h6", 1, 1),
    ])


def _hits(n, nb=None):
    body = {"hits": [{"techID": f"T{i}", "title": f"L{i}"} for i in range(n)]}
    if nb is not None:
        body["nbHits"] = nb
    return json.dumps(body)


def test_search_rules(spark):
    rows = [
        # c1: nbHits 5, pages of 2 -> pages 0,1,2 (running 2,4,6>=5), page 3 ignored
        ("c1", "cimmyt_maize", 0, _hits(2, 5)), ("c1", "cimmyt_maize", 1, _hits(2, 5)),
        ("c1", "cimmyt_maize", 2, _hits(2, 5)), ("c1", "cimmyt_maize", 3, _hits(2, 5)),
        # c2: nbHits missing -> 0, so page 0 only
        ("c2", "cimmyt_maize", 0, _hits(3)), ("c2", "cimmyt_maize", 1, _hits(3)),
        # c3: nbHits larger than delivered; an empty page stops the walk
        ("c3", "cimmyt_maize", 0, _hits(1, 99)), ("c3", "cimmyt_maize", 1, _hits(0, 99)),
        ("c3", "cimmyt_maize", 2, _hits(1, 99)),
        # c4: truncated JSON on page 1
        ("c4", "cimmyt_maize", 0, _hits(1, 99)), ("c4", "cimmyt_maize", 1, '{"hits": ['),
    ]
    got = _taken(H.flatten_cimmyt_hits(_pages(spark, rows)))
    assert got == sorted([
        ("c1", 0, 0), ("c1", 0, 1), ("c1", 1, 0), ("c1", 1, 1), ("c1", 2, 0), ("c1", 2, 1),
        ("c2", 0, 0), ("c2", 0, 1), ("c2", 0, 2),
        ("c3", 0, 0),
        ("c4", 0, 0),
    ])
    quarantined = {(r["harvest_id"], r["page"]) for r in H.quarantined_pages(_pages(spark, rows)).collect()}
    assert quarantined == {("c4", 1)}
