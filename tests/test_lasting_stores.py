"""Jobs whose runs build on each other: refresh cycle, builds, snapshots, document refresh."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F
from seedledger.operators import analytics as G
from seedledger.plans import build as B


@pytest.fixture()
def base(root):
    return os.path.join(root, "odd")


def test_changed_columns_compare_sets_of_values(spark):
    schema = "source string, source_record_id string, a string, b string, retrieved_at string"
    before = spark.createDataFrame([("s", "1", "x", None, "t1"), ("s", "1", "y", None, "t1"), ("s", "2", "x", "", "t1"),
                                    ("s", "3", "x", "z", "t1"), ("s", None, "x", "z", "t1")], schema)
    after = spark.createDataFrame([("s", "1", "y", None, "t2"), ("s", "1", "x", None, "t2"), ("s", "1", "x", None, "t2"),
                                   ("s", "2", "x", None, "t2"), ("s", "4", "x", "z", "t2"), ("s", None, "w", "z", "t2")], schema)
    assert sorted((r[1] or "", r.change, r.changed_columns) for r in G.build_changes(before, after).collect()) == [
        ("", "changed", ["a"]), ("2", "changed", ["b"]), ("3", "removed", []), ("4", "added", [])]


def test_changes_of_records_with_many_rows(spark):
    """Every small set of values against every other, with nulls, blanks, repeated rows and missing ids."""
    sets = [c for n in range(1, 5) for c in itertools.combinations([None, "", "x", "y", "z"], n)]
    pairs = [(None if i == 5 else str(i), a, b) for i, (a, b) in enumerate(itertools.product(sets, sets))]
    schema = "source string, source_record_id string, a string, b int, retrieved_at string"
    before = spark.createDataFrame([("s", i, v, 1, "t1") for i, a, _ in pairs for v in (*a, a[0])], schema)
    after = spark.createDataFrame([("s", i, v, 1, "t2") for i, _, b in pairs for v in b], schema)
    assert sorted((r[1] or "", r.change, r.changed_columns) for r in G.build_changes(before, after).collect()) == sorted(
        (i or "", "changed", ["a"]) for i, a, b in pairs if a != b)


def test_records_are_compared_in_one_shuffle_of_combined_hashes(spark):
    hashed = spark.range(9).selectExpr("string(id % 2) source", "string(id) source_record_id", "1 side", "id a", "id b")
    plan = G.compare_extremes(hashed, ["source", "source_record_id"], ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    after, _, before = plan.partition("Exchange hashpartitioning(source")
    assert "Exchange" not in after + before and "partial_min" in before and "Sort" not in plan


def test_a_page_landed_again_does_not_bring_an_old_harvest_back(spark):
    pages = spark.createDataFrame([("old", 1, 1), ("old", 2, 2), ("new", 1, 5), ("old", 1, 9)],
                                  "harvest_id string, page int, day int").select(
        "*", F.lit("agra").alias("feed"), F.timestamp_seconds("day").alias("landed_at"))
    assert B.latest_landed_harvests(pages).first()["harvest_id"] == "new"
