"""Record-level rules of the catalogue against plain-Python versions."""

from __future__ import annotations

import os
import re

import pytest

FOLDERS = ["sf0.01", "odd"]


def test_parse_year_examples(spark):
    from pyspark.sql import functions as F

    from seedledger.functions.normalise import parse_year
    cases = {"12/03/2019": 2019, "1998/2004": 1998, "2019.0": 2019, "2019a": None, "1899": None,
             "n/a": None, "": None, None: None, "filed 2021-05-01": 2021, "x_2019": None, "é2019": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["y"] for r in df.select("t", parse_year(F.col("t")).alias("y")).collect()}
    assert got == cases


def _missing_country(r):
    if r["source"] != "ecowas" or r["country_iso3"]:
        return None
    name = r["variety_name"] or ""
    for pat, iso in ((r"^ISRIZ", "SEN"), (r"^ARICA[- ]IER", "MLI"), (r"^GMB[\s\-]LS", "GMB")):
        if re.search(pat, name, re.IGNORECASE):
            return iso
    if (r["breeder"] or "").strip().upper() == "CRI":
        return "GHA"
    return None


def test_title_case_examples(spark):
    from pyspark.sql import functions as F

    from seedledger.functions.text import strip_or_empty, title_case
    cases = {" kenya ": "Kenya", "guinea-bissau": "Guinea-Bissau", "Côte d'Ivoire": "Côte D'Ivoire",
             "TEST": "Test", " niger\t": "Niger", None: "", "sierra LEONE": "Sierra Leone"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", title_case(strip_or_empty(F.col("t"))).alias("c")).collect()}
    assert got == cases
