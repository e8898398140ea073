"""Publishing by register, state files, landed files and varieties traced through aliases."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from seedledger.operators import analytics as G
from seedledger.plans import publish
from seedledger.schema import CATALOGUE_SCHEMA
from seedledger.sinks import tables as TB


def rows(spark, *records):
    """Catalogue rows with the given values and nulls elsewhere."""
    return spark.createDataFrame([tuple(r.get(c) for c in CATALOGUE_SCHEMA.names) for r in records], CATALOGUE_SCHEMA)


def test_only_sound_registers_are_replaced(spark, tmp_path):
    name = f"guarded_{uuid.uuid4().hex[:8]}"
    old = [{"source": s, "source_record_id": "old", "variety_name": "x"} for s in ("empty", "unnamed", "good", "good")]
    new = [{"source": "good", "source_record_id": "new", "variety_name": "y"},
           {"source": "added", "source_record_id": "new", "variety_name": "y"},
           {"source": None, "source_record_id": "new", "variety_name": "y"}]
    new += [{"source": "unnamed", "source_record_id": "new", "variety_name": n} for n in ["z"] * 18 + [" ", None]]
    TB.load_table(rows(spark, *old), name, str(tmp_path / "table"))
    held = lambda: sorted((r["source"], r["source_record_id"]) for r in spark.table(name).collect())
    want = [("added", "new"), ("empty", "old"), ("good", "new"), ("unnamed", "old")]
    for run in ("first", "again"):
        assert publish.publish_registers(rows(spark, *new), name, str(tmp_path / run)) == ["added", "good"]
        assert held() == want
    report = {r["source"]: r for r in spark.read.parquet(str(tmp_path / "first")).collect()}
    assert report["empty"]["held_back"] == "no rows in the new build"
    assert report["unnamed"]["held_back"] == "too few variety names"
    assert report["good"]["dropped"] and report["good"]["held_back"] is None
    assert publish.publish_registers(rows(spark), name, str(tmp_path / "none")) == []
    assert held() == want


def test_varieties_are_traced_through_any_number_of_aliases(spark):
    made = [{"crop": "MAIZE", "variety_name": f"v-{i}", "variety_aliases": f"BREEDER; V {i + 1}", "source": "s",
             "country_iso3": "KEN" if i % 2 else None, "year_release": 2000 + i} for i in range(9)]
    made += [{"crop": "RICE", "variety_name": "V3", "variety_aliases": None, "source": "s"},
             {"crop": "MAIZE", "variety_name": "other", "variety_aliases": "breeder;;", "source": "t"},
             {"crop": "MAIZE", "variety_name": "--", "variety_aliases": "V3", "source": "t"}]
    got = {(r["crop"], r["variety"]): r for r in G.trace_varieties(rows(spark, *made)).collect()}
    assert set(got) == {("MAIZE", "V0"), ("RICE", "V3"), ("MAIZE", "OTHER")}
    chain = got["MAIZE", "V0"]
    assert chain["names"] == [f"V{i}" for i in range(9)] and chain["countries"] == ["KEN"]
    assert (chain["n_records"], chain["first_year"]) == (9, 2000)
    assert G.trace_varieties(rows(spark)).count() == 0


def test_breeders_without_a_country_are_listed_with_their_other_countries(spark):
    def row(breeder, country, source="s", inferred=False):
        return {"breeder": breeder, "country_iso3": country, "source": source, "country_inferred": inferred}
    made = [row(" seed  Co", None), row("SEED CO", "TST", "t"), row("Seed Co", "KEN"), row("Seed Co", "GHA"),
            row("Seed Co", "GHA", "cimmyt_maize"), row("Seed Co", "MLI", inferred=True), row("Known", "KEN"),
            row("Region", None, "cimmyt_maize"), row(" ", None), row(None, None), row("Alone", " ")]
    got = {r["breeder_key"]: r for r in G.unresolved_breeders(rows(spark, *made)).collect()}
    assert set(got) == {"SEED CO", "ALONE"}
    assert (got["SEED CO"]["n_rows"], got["SEED CO"]["sources"]) == (2, ["s", "t"])
    assert [tuple(c) for c in got["SEED CO"]["countries"]] == [("GHA", 2), ("KEN", 1)]
    assert got["ALONE"]["countries"] == []
