"""Each register adapter on one invented record whose canonical row was worked out by hand."""

from __future__ import annotations

import pytest

from seedledger.operators import adapters as A
from seedledger.schema import AGRA_RECORD_FIELDS, CIMMYT_HIT_FIELDS, PPVFRA_FIELDS, WIEWS_FIELDS

RUN_TS = "2026-12-31T00:00:00+00:00"


def flat(spark, fields, **values):
    return spark.createDataFrame([tuple(values.get(f) for f in fields)], ", ".join(f"{f} string" for f in fields))


def entries(spark, feed, pairs):
    schema = "record_no long, feed string, page int, entries array<struct<key:string,value:string>>"
    return spark.createDataFrame([(1, feed, 1, list(pairs.items()))], schema)


def check(rows, **want):
    row = rows.collect()[0].asDict()
    assert {k: row[k] for k in want} == want
    assert row["retrieved_at"] == RUN_TS


def test_seed_catalogue(spark):
    records = flat(spark, ["id", *AGRA_RECORD_FIELDS], id="41", seedcountryname=" KENYA ", seedcropname="Maize",
                   varietyname=" Alpha 1", releasingentity="Hill Seeds", yearofrelease="12/03/2019", regions="Highlands")
    check(A.adapt_agra(records, RUN_TS), source="agra", source_record_id="41", country_iso3="KEN", country_name="Kenya",
          crop="MAIZE", variety_name="Alpha 1", year_release=2019, breeder="Hill Seeds", ecology="Highlands", notes=None)


def test_maize_products(spark):
    hits = flat(spark, CIMMYT_HIT_FIELDS, techID="T-7", title="Beta", descriptionTruncated=" Early ",
                finalPathCategories="Region > Eastern Africa,Product Type > Single-cross hybrid,Year announced > 2018")
    check(A.adapt_cimmyt(hits, RUN_TS), source_record_id="T-7", country_iso3=None, country_name="Eastern Africa",
          crop="MAIZE", variety_name="Beta", variety_type="hybrid", year_release=2018, release_status="released")


def test_indian_register(spark):
    feed = flat(spark, PPVFRA_FIELDS, AckNo="REG/1", CropName="Pearl Millet", Denomination="G 5", Datefiling="2017",
                ApplicantName="River Seeds", PresentStatus="Registration Certificate Issued")
    check(A.adapt_ppvfra(feed, RUN_TS), source_record_id="REG/1", country_iso3="IND", crop="PEARL MILLET",
          variety_name="G 5", year_release=2017, breeder="River Seeds", release_status="registered")


def test_global_list_tells_long_names_apart(spark):
    ids = []
    for ending in ("one", "two"):
        feed = flat(spark, WIEWS_FIELDS, country_iso3=" mwi", crop_name="Pomme de terre", year_of_registration="2009",
                    cultivar_name="A cultivar name of more than thirty characters " + ending)
        rows = A.adapt_wiews(feed, RUN_TS)
        check(rows, country_iso3="MWI", crop="POTATO", year_release=2009)
        ids.append(rows.first().source_record_id)
    assert ids[0] != ids[1] and ids[0].startswith("WIEWS#MWI#A cultivar")


@pytest.mark.parametrize("adapt, feed, pairs, want", [
    (A.adapt_nacgrab, "nacgrab",
     {"S/N": "3", "Crop_Name": "Maize", "Variety Name": "Tafe", "Original Name": "Old", "National Code": "NG-1",
      "Year of Release": "n/a", "Year of Registry": "2017", "Developing Institute": "Hill", "Collaborating Institute": "Dale"},
     {"source_record_id": "Maize#3", "country_iso3": "NGA", "variety_aliases": "Old; NG-1", "year_release": 2017,
      "breeder": "Hill | Dale"}),
    (A.adapt_ghana, "ghana_2019",
     {"Name of Variety": "\tSol ", "National Code": "GH/Zm/4", "Year of Release": "1974", "Preferred Ecology": "Coast"},
     {"source_record_id": "GH/Zm/4", "country_iso3": "GHA", "crop": "MAIZE", "variety_name": "Sol", "year_release": 1974,
      "ecology": "Coast"}),
    (A.adapt_kephis, "kephis_2025",
     {"": "", "Official rele ase name": "A long official name of over thirty letters", "Year of\nrelease": "1986",
      "Owner": "Lake Seeds", "_section": "2. NATIONAL RICE VARIETY LIST", "_species": "Species: Oryza sativa L."},
     {"source_record_id": "2. NATIONAL RICE VARIETY LIST#A long official name of over thirty letters", "crop": "RICE",
      "crop_latin": "Oryza sativa L.", "year_release": 1986, "breeder": "Lake Seeds"}),
    (A.adapt_ecowas, "ecowas",
     {"crop_number": "10", "crop_name_fr": "Mil", "No d'ordre": "4", "Dénomination": "BE-6", "Obtenteur/ Pays": "Centre/Mali",
      "Nature Génétique": "Composite", "Isohyète (mm)": "900"},
     {"source_record_id": "10#4", "country_iso3": "MLI", "crop": "PEARL MILLET", "variety_name": "BE-6",
      "variety_type": "composite", "breeder": "Centre/Mali", "ecology": "isohyete_mm: 900"}),
])
def test_document_registers(spark, adapt, feed, pairs, want):
    check(adapt(entries(spark, feed, pairs), RUN_TS), source=feed, **want)
