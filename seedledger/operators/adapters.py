"""Source adapters: one projection per register onto the canonical columns.

Each adapter is a single ``select`` over its raw feed, so it is a narrow,
row-local transformation: no shuffle, and Catalyst prunes every raw column
the mapping does not read.  Field rules (which raw field feeds which
canonical column, and how it is cleaned) follow each register's layout.

Conventions shared by all adapters:

* ``run_ts`` is the run's timestamp as ISO-8601 UTC text; when omitted the
  query's own ``current_timestamp`` is used (one value per query).
* Missing ``crop``, ``variety_name`` and type codes are ``''``; most other
  missing fields are null.
* ``with_raw=True`` adds ``raw``, the whole source record as ordered key/value entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..functions import entries as E
from ..functions import facets as FC
from ..functions import normalise as N
from ..functions import text as X
from ..schema import ADAPTED_COLUMNS, ADAPTED_SCHEMA

_TYPES = {f.name: f.dataType for f in ADAPTED_SCHEMA.fields}


def run_stamp(run_ts: str | None = None) -> Column:
    """The run's ``retrieved_at`` text: ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    if run_ts is None:
        return N.iso_utc(F.current_timestamp())
    return F.lit(run_ts)


def stamp_provenance(df: DataFrame, source: str, run_ts: str | None = None,
                     urls: dict | None = None) -> DataFrame:
    """Add ``source``, its ``source_url`` and the run's ``retrieved_at`` to every row."""
    return df.withColumns(_provenance(source, run_ts, urls))


def _canonical(df: DataFrame, cols: dict[str, Column], raw: Column | None) -> DataFrame:
    """Select the 18 canonical columns (typed nulls for the unset ones)."""
    out = [cols.get(c, F.lit(None)).cast(_TYPES[c]).alias(c) for c in ADAPTED_COLUMNS]
    if raw is not None:
        out.append(raw.alias("raw"))
    return df.select(*out)


def _nz(c: Column | str) -> Column:
    """A raw field with '' read as null (whitespace is kept)."""
    return X.empty_to_null(c)


def _provenance(source: str, run_ts: str | None, urls: dict | None = None) -> dict[str, Column]:
    urls = urls or vocab.SOURCE_URLS
    return {"source": F.lit(source), "source_url": F.lit(urls[source]),
            "retrieved_at": run_stamp(run_ts)}


def adapt_agra(records: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Seed-catalogue records (as flattened from API pages) to canonical rows."""
    country = X.strip_or_empty("seedcountryname")
    level = F.coalesce(F.col("seedcommerciallevelsname"), F.lit(""))
    cols = {
        **_provenance("agra", run_ts),
        "source_record_id": F.coalesce(F.col("id").cast("string"), F.lit("")),
        "country_iso3": N.country_to_iso3(country),
        "country_name": X.title_case(country),
        "crop": N.normalise_crop("seedcropname"),
        "variety_name": X.strip_or_empty("varietyname"),
        "variety_aliases": X.join_non_empty("; ", "commercialnames", "releasingentity"),
        "variety_type": N.normalise_variety_type("seedtypename"),
        "year_release": N.parse_year("yearofrelease"),
        "breeder": _nz("releasingentity"),
        "maintainer": _nz("maintainer"),
        "status": _nz(level),
        "release_status": N.status_from_commercial(level),
        "ecology": _nz("regions"),
        "notes": _nz("allspecialattributes"),
    }
    return _canonical(records, cols, _raw_columns(records) if with_raw else None)


def adapt_ppvfra(feed: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Indian application register rows to canonical rows."""
    cols = {
        **_provenance("ppvfra", run_ts),
        "source_record_id": F.coalesce(_nz("AckNo"), F.lit("")),
        "country_iso3": F.lit("IND"),
        "country_name": F.lit("India"),
        "crop": N.normalise_crop("CropName"),
        "variety_name": X.strip_or_empty("Denomination"),
        "variety_type": N.normalise_variety_type("TypeVariety"),
        "year_release": N.parse_year("Datefiling"),
        "breeder": _nz("ApplicantName"),
        "status": _nz("PresentStatus"),
        "release_status": N.status_from_application("PresentStatus"),
        "notes": _nz("RemarksforApplicant"),
    }
    return _canonical(feed, cols, _raw_columns(feed) if with_raw else None)


def _entry(key: str) -> Column:
    """Value of the record's first entry keyed exactly ``key``."""
    return E.entry_value("entries", key)


def _fuzzy(field: str) -> Column:
    """Kenyan-list field found by its header needles (over ``_matched`` entries)."""
    return E.fuzzy_value("_matched", KEPHIS_NEEDLES[field])


def _entries_feed(entries: DataFrame, feed: str) -> DataFrame:
    return entries.filter(F.col("feed") == F.lit(feed))


def _raw_entries() -> Column:
    return E.distinct_keys(F.filter("entries", lambda e: e["key"].isNotNull()))


def _raw_columns(records: DataFrame) -> Column:
    """The record's columns as entries, without its place in a harvest."""
    return F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value"))
                     for c in records.columns if c not in ("harvest_id", "page", "pos")])


def adapt_nacgrab(entries: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Nigerian catalogue records (key/value entries) to canonical rows."""
    rows = _entries_feed(entries, "nacgrab")
    year = F.coalesce(N.parse_year(_entry("Year of Release")), N.parse_year(_entry("Year of Registry")))
    crop_raw = F.coalesce(_entry("Crop_Name"), F.lit(""))
    cols = {
        **_provenance("nacgrab", run_ts),
        "source_record_id": X.record_id([crop_raw, _entry("S/N")]),
        "country_iso3": F.lit("NGA"),
        "country_name": F.lit("Nigeria"),
        "crop": N.normalise_crop(crop_raw),
        "variety_name": X.strip_or_empty(_entry("Variety Name")),
        "variety_aliases": X.join_non_empty("; ", _entry("Original Name"), _entry("National Code")),
        "year_release": year,
        "breeder": X.join_non_empty(" | ", _entry("Developing Institute"), _entry("Collaborating Institute"),
                                    _entry("Breeder/ Collaborating Scientists")),
        "release_status": N.status_from_year(year, "released", "unknown"),
        "ecology": _nz(_entry("Agro- Ecological Zones")),
        "notes": _nz(_entry("Outstanding Characteristics/ Potential Yields")),
    }
    return _canonical(rows, cols, _raw_entries() if with_raw else None)


def adapt_ghana(entries: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Ghanaian catalogue records to canonical rows; crop from the national code."""
    rows = _entries_feed(entries, "ghana_2019")
    code = F.coalesce(_entry("National Code"), F.lit(""))
    name = F.coalesce(_entry("Name of Variety"), F.lit(""))
    crop = N.crop_from_code(code)
    year = F.coalesce(N.parse_year(_entry("Year of Release")), N.parse_year(_entry("Year of Registry")))
    cols = {
        **_provenance("ghana_2019", run_ts),
        "source_record_id": F.coalesce(X.first_non_empty(code, name), F.lit("")),
        "country_iso3": F.lit("GHA"),
        "country_name": F.lit("Ghana"),
        "crop": F.coalesce(crop["crop"], F.lit("")),
        "crop_latin": crop["latin"],
        "variety_name": X.strip_or_empty(name),
        "variety_aliases": X.join_non_empty("; ", code, _entry("Pedigree/ Line")),
        "year_release": year,
        "breeder": X.first_non_empty(_entry("Breeder (s)/ Institution"), _entry("Applicant")),
        "release_status": N.status_from_year(year, "registered", "unknown"),
        "ecology": _nz(_entry("Preferred Ecology")),
        "notes": X.join_non_empty(" | ", _entry("Distinctness Uniformity and Stability (DUS)"),
                                  _entry("Value for Cultivation and Use (VCU)")),
    }
    return _canonical(rows, cols, _raw_entries() if with_raw else None)


# Header needles of the Kenyan list, whose headers are broken by wrapping.
KEPHIS_NEEDLES = {
    "official_name": ["official release name", "official rele ase nam"],
    "variety_name": ["variety name", "variety testing name", "variety / hybrid name",
                     "variety/hybrid name"],
    "any_variety": ["variety"],
    "year": ["year of rel"],
    "breeder": ["owner", "licensee"],
    "maintainer": ["mainta", "maint aine"],
    "attributes": ["special attribut"],
    "yield": ["yield"],
    "altitude": ["altitude"],
    "maturity": ["duration to mat", "maturit"],
}


# A numbered list heading, ``N. NATIONAL <crop> VARIETY LIST``.
LIST_HEADING = r"(?i)^[ \t]*\d+\.[ \t]+NATIONAL[ \t]+(.+?)[ \t]+VARIETY[ \t]+LIST"


def section_crop(section: Column) -> Column:
    """The crop words of a list heading; a section that is not a heading is the crop itself."""
    return F.when(section.rlike(LIST_HEADING), F.regexp_extract(section, LIST_HEADING, 1)).otherwise(section)


def species_text(species: Column) -> Column:
    """Botanical name from a species line: its first line, without a ``Species:`` label."""
    first = X.first_line(species)
    return X.strip_to_null(F.regexp_replace(first, r"(?i)^species:", ""))


def kephis_name(matched: Column | str = "_matched") -> Column:
    """Variety name of a Kenyan record (entries prepared by ``with_match_keys``):
    official release name, else a variety name column, else any variety
    column but the testing code; leading serial digits, dots and spaces removed."""
    n = KEPHIS_NEEDLES
    name = F.coalesce(E.fuzzy_value(matched, n["official_name"]),
                      E.fuzzy_value(matched, n["variety_name"]),
                      E.fuzzy_value(matched, n["any_variety"], exclude=["testing"]),
                      F.lit(""))
    return X.strip_ordinal(name)


def adapt_kephis(entries: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Kenyan list records with wrapped, drifting headers to canonical rows."""
    rows = _entries_feed(entries, "kephis_2025")
    n = KEPHIS_NEEDLES
    section = F.coalesce(E.entry_value("entries", "_section"), F.lit(""))
    crop = section_crop(section)
    serial = X.strip_to_null(E.entry_value("entries", ""))
    rows = rows.withColumn("_matched", E.with_match_keys("entries"))
    rows = rows.withColumn("_name", kephis_name("_matched")).withColumn("_alt", _fuzzy("altitude"))
    year = N.parse_year(_fuzzy("year"))
    cols = {
        **_provenance("kephis_2025", run_ts),
        "source_record_id": X.record_id([section, serial], fallback=F.col("_name")),
        "country_iso3": F.lit("KEN"),
        "country_name": F.lit("Kenya"),
        "crop": N.normalise_crop(crop),
        "crop_latin": species_text(E.entry_value("entries", "_species")),
        "variety_name": F.col("_name"),
        "year_release": year,
        "breeder": _fuzzy("breeder"),
        "maintainer": _fuzzy("maintainer"),
        "release_status": N.status_from_year(year, "released", "unknown"),
        "ecology": X.label_value("altitude_masl: ", F.col("_alt")),
        "notes": X.join_non_empty(" | ", _fuzzy("attributes"), X.label_value("Alt(masl): ", F.col("_alt")),
                                  X.label_value("Maturity: ", _fuzzy("maturity")),
                                  X.label_value("Yield: ", _fuzzy("yield"))),
    }
    return _canonical(rows, cols, _raw_entries() if with_raw else None)


def adapt_cimmyt(hits: DataFrame, run_ts: str | None = None, with_raw: bool = False,
                 region_iso3: dict | None = None) -> DataFrame:
    """Maize product hits to canonical rows: the breeding-target region is the
    country name and ecology; year and type come from the category facets.

    Regions are multi-country, so ``country_iso3`` stays null unless
    ``region_iso3`` maps a region to one code.
    """
    h = hits.withColumn("_facets", FC.parse_facets("finalPathCategories"))
    region = FC.first_facet(F.col("_facets"), "Region")
    year = FC.year_announced(F.col("_facets"))
    iso3 = N.lookup(region, region_iso3) if region_iso3 else F.lit(None)
    cols = {
        **_provenance("cimmyt_maize", run_ts),
        "source_record_id": F.coalesce(_nz("techID"), _nz("objectID"), F.lit("?")),
        "country_iso3": iso3,
        "country_name": region,
        "crop": F.lit("MAIZE"),
        "crop_latin": F.lit("Zea mays L."),
        "variety_name": X.strip_or_empty("title"),
        "variety_aliases": _nz("techID"),
        "variety_type": FC.product_type_code(F.col("_facets")),
        "year_release": year,
        "breeder": F.lit("CIMMYT"),
        "release_status": N.status_from_year(year, "released", "unknown"),
        "ecology": region,
        "notes": FC.facet_notes("descriptionTruncated", F.col("_facets")),
        "source_url": F.coalesce(_nz("Url"), F.lit(vocab.SOURCE_URLS["cimmyt_maize"])),
    }
    return _canonical(h, cols, _raw_columns(hits) if with_raw else None)


def labelled_notes(labels: list[tuple[str, str]]) -> Column:
    """``Label: value`` for each non-empty listed column, joined by `` | ``."""
    return X.join_non_empty(" | ", *[X.label_value(f"{label}: ", F.col(c)) for label, c in labels])


def adapt_wiews(feed: DataFrame, run_ts: str | None = None, with_raw: bool = False) -> DataFrame:
    """Global multilingual cultivar list to canonical rows.

    The release year falls back to the registration year only when the
    release field is empty, so a text like ``n/a`` hides a registration year.
    """
    iso3 = X.strip_to_null(F.upper(F.col("country_iso3")))
    cultivar = X.strip_or_empty("cultivar_name")
    year = N.parse_year(X.first_non_empty("year_of_release", "year_of_registration"))
    fallback_id = F.concat(F.coalesce(iso3, F.lit("?")), F.lit("#"), cultivar)
    cols = {
        **_provenance("wiews_indicator40", run_ts),
        "source_record_id": F.concat(F.lit("WIEWS#"), F.coalesce(_nz("answer_id"), fallback_id)),
        "country_iso3": iso3,
        "country_name": X.strip_to_null("country"),
        "crop": N.normalise_crop("crop_name"),
        "crop_latin": X.strip_to_null("taxon_name"),
        "variety_name": cultivar,
        "year_release": year,
        "breeder": X.strip_to_null(X.first_non_empty("breeding_organization", "breeder_person")),
        "release_status": N.status_from_year(year, "released", "registered"),
        "notes": labelled_notes(vocab.WIEWS_NOTE_COLUMNS),
    }
    return _canonical(feed, cols, _raw_columns(feed) if with_raw else None)


def adapt_ecowas(entries: DataFrame, run_ts: str | None = None, with_raw: bool = False,
                 breeder_rules=None) -> DataFrame:
    """French regional catalogue records to canonical rows; the country is read
    from the breeder text by ordered patterns (not marked as inferred)."""
    rows = _entries_feed(entries, "ecowas")
    breeder = F.coalesce(X.first_non_empty(_entry("Obtenteur/ Pays"), _entry("Obtenteur / Pays"),
                                           _entry("Obtenteur/ pays")), F.lit(""))
    year = N.parse_year(_entry("Date d'inscription"))
    isohyet = X.first_non_empty(_entry("Isohyète"), _entry("Isohyète (mm)"))
    cols = {
        **_provenance("ecowas", run_ts),
        "source_record_id": X.record_id([_entry("crop_number"), _entry("No d'ordre")]),
        "country_iso3": N.country_from_breeder(breeder, breeder_rules),
        "crop": N.normalise_crop(_entry("crop_name_fr")),
        "crop_latin": _nz(_entry("crop_latin")),
        "variety_name": X.strip_or_empty(_entry("Dénomination")),
        "variety_type": N.normalise_variety_type(X.first_non_empty(_entry("Nature Génétique"),
                                                                   _entry("Nature génétique"))),
        "year_release": year,
        "breeder": _nz(breeder),
        "maintainer": _nz(_entry("Mainteneur")),
        "release_status": N.status_from_year(year, "registered", "unknown"),
        "ecology": X.label_value("isohyete_mm: ", isohyet),
    }
    return _canonical(rows, cols, _raw_entries() if with_raw else None)


# Bridge tables of a companion tool: 12 columns, three with other names.
AUX_RENAMES = {"release_year": "year_release", "breeder_org": "breeder", "traits": "notes"}
AUX_RAW = "source_record_id string, status string"


def adapt_aux(df: DataFrame, run_ts: str | None = None, raw_schema: str = AUX_RAW) -> DataFrame:
    """A 12-column bridge table: rename its columns, upper-case and alias the crop,
    and parse ``raw_record``, the JSON text of an object, as ``raw``.

    Empty cells are null, except in ``crop`` and ``variety_name``, where they are ''.
    ``raw`` is null where the text is not one valid JSON object.
    """
    for old, new in AUX_RENAMES.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = {c: _nz(F.col(c).cast("string")) for c in ADAPTED_COLUMNS if c in df.columns}
    cols["crop"] = N.normalise_crop("crop") if "crop" in cols else F.lit("")
    cols["variety_name"] = F.coalesce(cols.get("variety_name", F.lit("")), F.lit(""))
    if "year_release" in cols:
        cols["year_release"] = cols["year_release"].try_cast("int")
    cols.setdefault("retrieved_at", run_stamp(run_ts))
    raw = None
    if "raw_record" in df.columns:
        text = F.col("raw_record")
        is_object = X.is_json(text) & F.json_object_keys(text).isNotNull()
        raw = F.when(is_object, F.from_json(text, raw_schema))
    return _canonical(df, cols, raw)


def adapt_custom(df: DataFrame, source: str, mapping: dict[str, Column | str],
                 source_url: str, run_ts: str | None = None) -> DataFrame:
    """Onboard a new register from a field mapping.

    ``mapping`` maps canonical column names to a raw column name or a Column
    expression; unmapped columns are typed nulls, ``crop`` is normalised and
    ``year_release`` parsed from text when given as a raw column name.
    """
    cols: dict[str, Column] = {}
    for name, expr in mapping.items():
        if name not in ADAPTED_COLUMNS:
            raise ValueError(f"not a catalogue column: {name}")
        c = F.col(expr) if isinstance(expr, str) else expr
        if name == "crop" and isinstance(expr, str):
            c = N.normalise_crop(c)
        elif name == "year_release" and isinstance(expr, str):
            c = N.parse_year(c)
        elif name == "variety_name" and isinstance(expr, str):
            c = X.strip_or_empty(c)
        cols[name] = c
    cols.setdefault("crop", F.lit(""))
    cols.setdefault("variety_name", F.lit(""))
    cols.setdefault("release_status", N.status_from_year(cols.get("year_release", F.lit(None)),
                                                         "released", "unknown"))
    cols.update({"source": F.lit(source), "source_url": F.lit(source_url),
                 "retrieved_at": run_stamp(run_ts)})
    return _canonical(df, cols, None)
