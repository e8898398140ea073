"""One rule for valid JSON, and harvests that arrive late."""

from __future__ import annotations

from pyspark.sql import functions as F

from seedledger.functions.text import is_json
from seedledger.operators.analytics import duplicate_records
from seedledger.streaming import refresh


def test_exactly_one_json_value(spark):
    cases = {'{"a": 5}': True, '{"a": 1, "a": 2}': True, "[1, 2]": True, '{"a": 5} <html>': False, '{"a":1}{"a":2}': False,
             '{"a":1},{"a":2}': False, '{"a": ': False, "": False, "<html>": False, None: False,
             '{"a": 5}]': False, '{"a": 5}] <html>': False, '{"a": 5}],[1': False, '{"a": 5}} x': False, '{"a": 1}, "b": 2}': False,
             "{'a': 5}": False, "['a']": False, '"it\'s"': True, ' {"a": [1, {"b": null}]} \n': True, "5": True, "1, 2]": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.ok for r in df.select("t", is_json("t").alias("ok")).collect()} == cases
    large = spark.range(1).select(F.concat(F.lit('{"a":"'), F.expr("repeat('x', 100000000)"), F.lit('"}')).alias("t"))
    assert large.select(is_json("t")).first()[0]


def test_nulls_tell_row_versions_apart(spark):
    rows = [("s", "1", "X", None), ("s", "1", None, "X"), ("s", "2", "X", None), ("s", "2", "X", None)]
    found = duplicate_records(spark.createDataFrame(rows, "source string, source_record_id string, a string, b string"))
    assert {r.source_record_id: r.identical for r in found.collect()} == {"1": False, "2": True}


def test_older_harvest_does_not_replace_a_newer_one(spark, tmp_path, monkeypatch):
    applied = []
    monkeypatch.setattr(refresh, "refreshed_rows", lambda pages, harvests, feeds, ts: applied.append(harvests.first()[0]))
    monkeypatch.setattr(refresh, "write_feeds", lambda rows, store: None)
    handle = refresh.make_batch_handler(spark, None, str(tmp_path / "store"))
    schema = "harvest_id string, feed string, expected_total int, started_at timestamp, completed_at timestamp"
    for batch, (harvest, day) in enumerate([("h2", 2), ("h1", 1), ("h2", 2), ("h3", 3), ("h2", 2)]):
        row = spark.createDataFrame([(harvest, "agra", 1)], "harvest_id string, feed string, expected_total int").select(
            "*", F.lit(None).cast("timestamp").alias("started_at"), F.lit(f"2026-01-0{day}").cast("timestamp").alias("completed_at"))
        handle(spark.createDataFrame(row.collect(), schema), batch)
    assert applied == ["h2", "h2", "h3"]
