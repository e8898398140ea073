"""Smaller public helpers: bridge tables, custom onboarding, verdicts, flat sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from seedledger.operators import adapters as A
from seedledger.sources.tables import read_table

from .compare import rows_of


def test_bridge_table_columns_are_renamed_and_crops_aliased(spark, root):
    base = os.path.join(root, "odd")
    cat = read_table(spark, base, "catalogue").withColumn("crop", F.lit("Maïs"))
    bridge = cat.select("source", "source_record_id", "country_iso3", "country_name",
                        F.lower("crop").alias("crop"), "variety_name",
                        F.col("year_release").cast("string").alias("release_year"),
                        F.col("breeder").alias("breeder_org"), "release_status",
                        F.col("notes").alias("traits"), "source_url", "retrieved_at")
    got = A.adapt_aux(bridge).select("source_record_id", "crop", "year_release", "breeder", "notes")
    want = [(r["source_record_id"], "MAIZE", r["year_release"], r["breeder"],
             r["notes"]) for r in cat.collect()]
    assert rows_of(got.collect()) == rows_of(want)


def test_one_ordinal_mode(spark):
    from seedledger.functions.text import strip_ordinal
    df = spark.createDataFrame([("12. 614D",), ("3 Alpha",), ("Beta",), ("1.Gamma",)], "t string")
    got = [(r["a"], r["b"]) for r in df.select(strip_ordinal("t").alias("a"),
                                               strip_ordinal("t", one_ordinal=True).alias("b")).collect()]
    assert got == [("D", "614D"), ("Alpha", "Alpha"), ("Beta", "Beta"), ("Gamma", "Gamma")]
