"""Hand-derived cases for the column helpers, including odd text."""

from __future__ import annotations

from pyspark.sql import functions as F
from seedledger.functions import normalise as N
from seedledger.functions import text as X


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r["o"] for r in df.select(fn(F.col("t")).alias("o")).collect()]


def test_strip_covers_unicode_whitespace(spark):
    assert _map(spark, ["  x\t\n", " y　", " ", None], X.strip) == ["x", "y", "", None]
    assert _map(spark, [" ", None, " a "], X.strip_or_empty) == ["", "", "a"]
    assert _map(spark, [" ", "", None], X.empty_to_null) == [" ", None, None]
    assert _map(spark, [" ", "", "b "], X.strip_to_null) == [None, None, "b"]


def test_join_and_first(spark):
    df = spark.createDataFrame([("a", "", None), ("", None, " "), (None, None, None)], "x string, y string, z string")
    joined = [r[0] for r in df.select(X.join_non_empty("; ", "x", "y", "z")).collect()]
    first = [r[0] for r in df.select(X.first_non_empty("x", "y", "z")).collect()]
    assert joined == ["a", " ", None]
    assert first == ["a", " ", None]


def test_crop_names(spark):
    got = _map(spark, [" maïs ", "Riz", "bread wheat", "Mil", "", None, "Sunflower "], N.normalise_crop)
    assert got == ["MAIZE", "RICE", "WHEAT", "PEARL MILLET", "", "", "SUNFLOWER"]


def test_variety_types_and_countries(spark):
    assert _map(spark, [" hybride", "Lignée", "Composite ", "", None], N.normalise_variety_type) == \
        ["hybrid", "lineage", "composite", "", ""]
    assert _map(spark, [" kenya", "TEST", "Côte d'Ivoire", "Atlantis", None], N.country_to_iso3) == \
        ["KEN", "TST", "CIV", None, None]


def test_crop_from_code(spark):
    df = spark.createDataFrame([(c,) for c in [" GH/Zm/004", "GH/Os", "GH/ZM/1", "GH/Zmx/1", None]], "c string")
    got = [(r["o"]["crop"], r["o"]["latin"]) for r in df.select(N.crop_from_code("c").alias("o")).collect()]
    assert got == [("MAIZE", "Zea mays L."), ("RICE", "Oryza sativa L."), (None, None), (None, None),
                   (None, None)]


def test_country_from_breeder_order_wins(spark):
    # made-up breeder texts for the test
    got = _map(spark, ["INERA / ISRA", "Institut IER (Mali)", "x / Mali", "CSIR-CRI", "nothing", ""],
               N.country_from_breeder)
    assert got == ["SEN", "MLI", None, "GHA", None, None]


def test_statuses(spark):
    assert _map(spark, ["Full", "Full ", "not commercialised", "NO DATA", None], N.status_from_commercial) == \
        ["released", "unknown", "registered", "unknown", "unknown"]
    assert _map(spark, ["Application Closed", "application closed", "", None],
                N.status_from_application) == ["closed", "candidate", "unknown", "unknown"]


def test_labels_and_lines(spark):
    assert _map(spark, ["", None, "x"], lambda c: X.label_value("Yield: ", c)) == [None, None, "Yield: x"]
    assert _map(spark, ["  Zea mays\nnext", "\n", None], X.first_line) == ["Zea mays", None, None]
    assert _map(spark, ["1. Alpha", "12. 614D", " 3 "], X.strip_ordinal) == ["Alpha", "D", ""]


def test_record_id(spark):
    df = spark.createDataFrame([("MAIZE", None, "Alpha beta"), ("RICE", "7", "x")], "a string, b string, n string")
    got = [r[0] for r in df.select(X.record_id(["a", "b"], fallback="n")).collect()]
    assert got == ["MAIZE#Alpha beta", "RICE#7"]


def test_iso_utc_ignores_session_time_zone(spark):
    import datetime as dt
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.sql("SELECT timestamp_seconds(1767225600 + 3723) AS t")  # 2026-01-01T01:02:03Z
            assert df.select(N.iso_utc("t")).collect()[0][0] == "2026-01-01T01:02:03+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() == 1767225600
