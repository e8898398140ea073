"""Property checks of the text rules against Python's own string semantics,
on generated strings (whitespace of every kind, digits of other scripts,
letters with accents)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from seedledger.functions import text as X

ALPHABET = st.sampled_from(list("aZé ß-'_.\t\n 　  0123456789١٢٣²/xY") + ["19", "20", "2019", "1998"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=30, max_size=30)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r["o"] for r in df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, X.strip) == [v.strip() for v in values]


SEQS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5)), min_size=1, max_size=80))
def test_global_rank_is_sorted_position(spark, rows):
    from seedledger.operators.analytics import with_global_rank
    df = spark.createDataFrame([(i, f, s) for i, (f, s) in enumerate(rows)], "i int, f string, s int")
    got = with_global_rank(df.repartition(5), [F.asc_nulls_first("f"), F.asc("s")]).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, len(rows) + 1))
    by_rank = [(r["f"] is not None, r["f"] or "", r["s"]) for r in sorted(got, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=50,
                unique_by=lambda t: (t[0], t[1])), st.integers(1, 8))
def test_running_total_equals_prefix_sum(spark, rows, block):
    from seedledger.sources.harvest import running_total
    df = spark.createDataFrame(rows, "h int, p int, n long")
    got = {(r["h"], r["p"]): r["t"] for r in running_total(df, ["h"], "p", "n", "t", block=block).collect()}
    want = {}
    for h in {r[0] for r in rows}:
        total = 0
        for _, p, n in sorted(r for r in rows if r[0] == h):
            total += n
            want[(h, p)] = total
    assert got == want


CELL = st.sampled_from(["", "", "a", "b c", "1.", "x"])
ROWS = st.lists(st.lists(CELL, min_size=0, max_size=4), min_size=1, max_size=12)


PAGE = st.one_of(st.just("missing"), st.just("invalid"),
                 st.tuples(st.integers(0, 3), st.sampled_from([None, 0, 1, 2, 3, 4, 5, 6])))
HARVESTS = st.lists(st.lists(PAGE, min_size=1, max_size=6), min_size=1, max_size=4)


@settings(max_examples=8, deadline=None)
@given(HARVESTS)
def test_paged_walk_matches_sequential_walk(spark, harvests):
    import datetime as dt
    import json

    from seedledger.sources import harvest as H
    rows, want = [], []
    for h, pages in enumerate(harvests):
        bodies = {}
        for n, spec in enumerate(pages, start=1):
            if spec == "missing":
                continue
            if spec == "invalid":
                bodies[n] = '{"filterdata": {"data": ['
            else:
                k, last = spec
                fd = {"data": [{"id": n * 10 + i} for i in range(k)]}
                if last is not None:
                    fd["last_page"] = last
                bodies[n] = json.dumps({"filterdata": fd})
        for n, b in bodies.items():
            rows.append((f"h{h}", "agra", n, b, dt.datetime(2026, 1, 1)))
        n = 1
        while n in bodies:
            try:
                fd = json.loads(bodies[n])["filterdata"]
            except ValueError:
                break
            if not fd["data"]:
                break
            want += [(f"h{h}", n, i) for i in range(len(fd["data"]))]
            if n >= (fd.get("last_page") or 1):
                break
            n += 1
    if not rows:
        return
    df = spark.createDataFrame(rows, "harvest_id string, feed string, page int, body string, landed_at timestamp")
    got = sorted((r["harvest_id"], r["page"], r["pos"]) for r in H.flatten_agra_pages(df).collect())
    assert got == sorted(want)


HIT_PAGE = st.one_of(st.just("missing"), st.just("invalid"),
                     st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 12))))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(HIT_PAGE, min_size=1, max_size=6), min_size=1, max_size=4))
def test_search_walk_matches_sequential_walk(spark, harvests):
    import datetime as dt
    import json

    from seedledger.sources import harvest as H
    rows, want = [], []
    for h, pages in enumerate(harvests):
        bodies = {}
        for n, spec in enumerate(pages):
            if spec == "missing":
                continue
            if spec == "invalid":
                bodies[n] = '{"hits": ['
            else:
                k, nb = spec
                body = {"hits": [{"techID": f"T{n}-{i}"} for i in range(k)]}
                if nb is not None:
                    body["nbHits"] = nb
                bodies[n] = json.dumps(body)
        for n, b in bodies.items():
            rows.append((f"c{h}", "cimmyt_maize", n, b, dt.datetime(2026, 1, 1)))
        n, taken = 0, 0
        while n in bodies:
            try:
                body = json.loads(bodies[n])
            except ValueError:
                break
            if not body["hits"]:
                break
            want += [(f"c{h}", n, i) for i in range(len(body["hits"]))]
            taken += len(body["hits"])
            if taken >= (body.get("nbHits") or 0):
                break
            n += 1
    if not rows:
        return
    df = spark.createDataFrame(rows, "harvest_id string, feed string, page int, body string, landed_at timestamp")
    got = sorted((r["harvest_id"], r["page"], r["pos"]) for r in H.flatten_cimmyt_hits(df).collect())
    assert got == sorted(want)
