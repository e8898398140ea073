"""Results do not depend on how the input is split or ordered."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from seedledger.sources import harvest as H
from seedledger.sources.tables import read_table

from .compare import rows_of


def _shuffled(df, n=7, seed=3):
    return df.withColumn("_r", F.rand(seed)).repartition(n, "_r").drop("_r")


def test_harvest_walks_ignore_partitioning(spark, root):
    base = os.path.join(root, "odd")
    pages = read_table(spark, base, "harvest_pages")
    for fn in (H.flatten_agra_pages, H.flatten_cimmyt_hits):
        assert rows_of(fn(pages).collect()) == rows_of(fn(_shuffled(pages)).collect())
