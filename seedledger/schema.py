"""The canonical catalogue schema: 18 adapted columns plus 4 quality columns."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every source adapter produces, in table order.
ADAPTED_COLUMNS = [
    "source", "source_record_id", "country_iso3", "country_name", "crop",
    "crop_latin", "variety_name", "variety_aliases", "variety_type",
    "year_release", "breeder", "maintainer", "status", "release_status",
    "ecology", "notes", "source_url", "retrieved_at",
]

# Columns added by country inference and review flagging.
QUALITY_COLUMNS = ["country_inferred", "inference_basis", "review_flags",
                   "_country_iso3_source"]

CATALOGUE_COLUMNS = ADAPTED_COLUMNS + QUALITY_COLUMNS

_TYPES = {"year_release": T.IntegerType(), "country_inferred": T.BooleanType()}

CATALOGUE_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in CATALOGUE_COLUMNS])
ADAPTED_SCHEMA = T.StructType([f for f in CATALOGUE_SCHEMA.fields if f.name in ADAPTED_COLUMNS])

# Column comments used when the catalogue is created as a table.
COLUMN_COMMENTS = {
    "source": "Register of the record: agra | ppvfra | nacgrab | ecowas | ghana_2019 | kephis_2025 | wiews_indicator40 | cimmyt_maize",
    "source_record_id": "Identifies the record in its register; some registers use one id for several records",
    "country_iso3": "Three-letter country code; TST stands for an unknown country, null for a whole region",
    "country_name": "Name of that country, or of the region a variety is meant for",
    "crop": "Crop in English capitals, the same word whatever language the register uses",
    "crop_latin": "Species, where the register names it",
    "variety_name": "Name under which the variety was listed",
    "variety_aliases": "Other names and national codes, joined by semicolons",
    "variety_type": "How the variety is bred or listed: hybrid | opv | self_pollinated | vegetative | lineage | new | extant_vck | extant_notified | farmer | edv; other spellings stay in lower case",
    "year_release": "First year that the register gives for release, registration or application",
    "breeder": "Who bred the variety or applied for it",
    "maintainer": "Who keeps the seed pure",
    "status": "What the register says about the state of the record, unchanged",
    "release_status": "released | registered | candidate | closed | withdrawn | unknown: the same state in one vocabulary",
    "ecology": "Where the variety grows well: zone, altitude or rainfall",
    "notes": "Everything else that the register tells about the variety",
    "source_url": "Address at which the record can be looked up",
    "retrieved_at": "When the record was loaded, in UTC",
    "country_inferred": "Whether a rule has set the country instead of the register",
    "inference_basis": "The reason that this rule gives",
    "_country_iso3_source": "What the register had as country before a rule replaced it",
}

TABLE_COMMENT = ("Crop variety release records harmonised from several national and "
                 "regional registers into one schema with provenance.")

# Landed API pages, extracted document records and pages, probes.
HARVEST_PAGES_SCHEMA = T.StructType([
    T.StructField("harvest_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType())])

HARVEST_MANIFESTS_SCHEMA = T.StructType([
    T.StructField("harvest_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("expected_total", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType())])

AGRA_RECORD_FIELDS = ["seedcountryname", "seedcropname", "varietyname", "commercialnames",
                      "releasingentity", "seedtypename", "yearofrelease", "maintainer",
                      "seedcommerciallevelsname", "regions", "allspecialattributes"]

AGRA_RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(f, T.StringType()) for f in AGRA_RECORD_FIELDS])

CIMMYT_HIT_FIELDS = ["techID", "objectID", "title", "descriptionTruncated", "Url",
                     "finalPathCategories"]
CIMMYT_HIT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CIMMYT_HIT_FIELDS])

ENTRIES_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                         T.StructField("value", T.StringType())]))

PPVFRA_FIELDS = ["AckNo", "CropName", "Denomination", "TypeVariety", "Datefiling",
                 "ApplicantName", "PresentStatus", "RemarksforApplicant"]

WIEWS_FIELDS = ["answer_id", "period", "country_iso3", "country", "taxon_name", "crop_name",
                "cultivar_name", "year_of_release", "year_of_registration",
                "breeding_organization", "breeder_person", "improved_variety",
                "introduced_from_abroad", "farmer_variety"]

# The feed tables of a full build.
PPVFRA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PPVFRA_FIELDS])
WIEWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in WIEWS_FIELDS])
FEED_ENTRIES_SCHEMA = T.StructType([
    T.StructField("record_no", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("entries", ENTRIES_TYPE)])

FINGERPRINT_STATE_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in ["source", "url", "method", "fingerprint", "last_checked"]])
