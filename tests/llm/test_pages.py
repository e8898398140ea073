"""WARC files and URL rules."""

import gzip
import hashlib
import itertools
import random

from pyspark.sql import functions as F

from seedledger.llm import url_rules, warc


def test_archives_give_back_every_page(spark, tmp_path):
    big, small = "é" * 5000, "tiny"
    rows = [(1, "http://a/", big), (2, "http://b/ x\ny", big), (3, None, small), (4, "u", small), (5, "u", None),
            (6, "v", big[:-1]), (7, "w", "x" * 1000), (7, "w", "x" * 1000), (8, "s", small), (8, "s", small), (None, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(pages, f"file://{tmp_path}/warc", chunk_bytes=1500, file_bytes=200)
    records = warc.read_archives(files, chunk_bytes=700).collect()
    last = sorted(((r.page_id or 0, r.record_type, r.n_bytes, r.digest, r.refers_to) for r in records if r.is_last))
    sha1 = lambda t: hashlib.sha1(t.encode()).hexdigest()
    assert last == sorted([
        (1, "revisit", 10000, sha1(big), 2), (2, "response", 10000, sha1(big), None), (3, "response", 4, sha1(small), None),
        (4, "response", 4, sha1(small), None), (5, "response", 0, sha1(""), None), (6, "response", 9998, sha1(big[:-1]), None),
        (7, "response", 1000, sha1("x" * 1000), None), (7, "revisit", 1000, sha1("x" * 1000), 7),
        (8, "response", 4, sha1(small), None), (8, "response", 4, sha1(small), None), (0, "response", 0, sha1(""), None)])
    chunks = sorted((r.chunk, bytes(r.data)) for r in records if r.page_id == 2)
    assert len(chunks) == 15 and b"".join(data for _, data in chunks).decode() == big
    assert files.agg({"n_records": "sum"}).first()[0] == len(rows)
    head = gzip.open(files.first().path.removeprefix("file://")).readline()
    assert head == b"WARC/1.1\r\n"
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_listed_rules_win_and_mined_rules_fill_in(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    urls = ["http://x.EXAMPLE.com/en/1?q", "https://www.example.com/en/", "http://notexample.com/en/", "http://a.com",
            None, "no scheme", "http://cheap-pills.org/de/7", "http://fine.org/de/7", "a://b://c", "http://cheap-pills.org/fr/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(
        [(f"http://{h}.net/{lang}/{i}", b) for i in range(40) for lang in ("de", "en")
         for h, b in (("cheap-pills", True), ("fine", False))] + [(None, True), ("http://z.net/", None)],
        "url string, blocked boolean")
    got = url_rules.judge_urls(pages, rules, labelled).collect()
    assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        0: ("x.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("notexample.com", "/en/", "com/", "allow"), 3: ("a.com", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("cheap-pills.org", "/de/7", None, "block"), 7: ("fine.org", "/de/7", None, "allow"),
        8: ("b:", "//c", None, "allow"), 9: ("cheap-pills.org", "/fr/1", None, "block")}
    assert url_rules.judge_urls(pages.limit(0), rules, labelled.limit(0)).count() == 0


def test_a_blocked_site_gets_its_rule_in_a_large_table(spark):
    n = 30_000
    host = (F.when(F.col("id") < 25, "bad-site.org")  # all blocked
            .when(F.col("id") < 75, F.concat(F.lit("half.org/"), F.when(F.col("id") % 2 == 0, "ads").otherwise("news")))
            .when(F.col("id") < 125, "other.org/ads").otherwise(F.concat(F.lit("fine"), F.col("id") % 50, F.lit(".org"))))
    labelled = spark.range(n).select(
        F.concat(F.lit("http://"), host, F.lit("/"), "id").alias("url"),
        ((F.col("id") < 25) | (F.col("id") < 75) & (F.col("id") % 2 == 0)).alias("blocked"))
    urls = ["http://bad-site.org/x", "http://half.org/ads/x", "http://half.org/news/x", "http://other.org/ads/x", "http://fine1.org/x"]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [("allow", "com", "/")], labelled)
    assert {r.row.url for r in got.collect() if r.verdict == "block"} == set(urls[:2])


def test_many_shared_segments_are_mined_at_once_and_alike(spark):
    shared = [f"seg{i}x" for i in range(30)]
    path = "/".join(shared)
    labelled = spark.createDataFrame(
        [(f"http://one.org/{path}/{'good' if i % 2 else 'bad'}/{i}", i % 2 == 0) for i in range(120)]
        + [(f"http://two.org/bad/{i}", False) for i in range(120)], "url string, blocked boolean")
    urls = [f"http://new.org/{shared[7]}/bad/1", f"http://new.org/{shared[7]}/good/1", "http://new.org/bad/1", "http://one.org/bad"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = url_rules.judge_urls(pages, [], labelled).collect()
    assert {r.row.url for r in got if r.verdict == "block"} == {urls[0], urls[3]}


def test_mined_rules_equal_a_search_through_all_combinations(spark):
    rng = random.Random(4)
    tokens = [f"t{i}x" for i in range(7)]
    taught = [(rng.sample(tokens, rng.randrange(1, 6)), None) for _ in range(300)]
    taught = [(f"http://h/{'/'.join(t)}", {"t0x", "t1x"} <= set(t) or {"t2x", "t3x", "t4x"} <= set(t) or rng.random() < 0.05)
              for t, _ in taught]
    every = [c for n in range(1, 8) for c in itertools.combinations(tokens, n)]
    segments = lambda url: set(url.split("/")[3:])

    def blocks(rule):
        known = [blocked for url, blocked in taught if set(rule) <= segments(url)]
        return sum(known) >= 8 and sum(known) >= 0.9 * len(known)

    rules = [set(c) for c in every if blocks(c)]
    urls = [f"http://new/{'/'.join(c)}" for c in every]
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [],
                               spark.createDataFrame(taught, "url string, blocked boolean"), min_urls=8)
    want = {u for u in urls if any(r <= segments(u) for r in rules)}
    assert rules and {r.row.url for r in got.collect() if r.verdict == "block"} == want
