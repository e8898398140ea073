"""Coverage, overlap and release reports over the catalogue.

Every report is a filter plus a hash aggregate, so Spark runs a partial
(map-side) aggregate before the shuffle and only per-partition partial
states cross the network.  Distinct sets are collected with ``collect_set``
whose size is bounded by a vocabulary (sources, countries), never by the
row count.  Top-k reports end in ``orderBy().limit()``, which Spark plans
as a per-partition top-k (``TakeOrderedAndProject``), not a global sort.
Orderings carry tie-breakers wherever a limit would otherwise be
ambiguous.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import vocab
from ..functions.normalise import literal_map
from ..functions.text import collapse_whitespace, is_blank, is_empty, match_name, strip, strip_or_empty
from ..session import checkpoint_dir, work_dir
from .components import components


def rows_by_source(catalogue: DataFrame) -> DataFrame:
    """Rows per source, largest first."""
    return (catalogue.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), F.asc("source")))


def country_coverage(catalogue: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` (country code, country name) pairs by rows; names as stored."""
    return (catalogue.filter(F.col("country_iso3").isNotNull())
            .groupBy("country_iso3", "country_name").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("country_iso3"), F.asc_nulls_first("country_name"))
            .limit(k))


def crop_coverage(catalogue: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` crops by rows with the exact number of distinct countries."""
    return (catalogue.groupBy("crop")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("country_iso3").alias("countries"))
            .orderBy(F.desc("n"), F.asc_nulls_first("crop"))
            .limit(k))


def cross_source_overlap(catalogue: DataFrame, k: int = 30) -> DataFrame:
    """Variety names (upper-cased, not stripped) listed by two or more sources.

    The distinct sources and countries of a name are bounded by the number
    of registers and countries, so the sets stay small even for a name held
    by a third of all rows; the partial aggregate merges them map-side.
    """
    named = catalogue.filter(~is_empty("variety_name"))
    agg = (named.groupBy(F.upper("variety_name").alias("variety"))
           .agg(F.array_sort(F.collect_set("source")).alias("sources"),
                F.array_sort(F.collect_set("country_iso3")).alias("countries"),
                F.min("year_release").alias("first_year")))
    return (agg.withColumn("n_sources", F.size("sources").cast("long"))
            .filter(F.col("n_sources") >= 2)
            .select("variety", "n_sources", "sources", "countries", "first_year")
            .orderBy(F.desc("n_sources"), F.asc_nulls_first("first_year"), F.asc("variety"))
            .limit(k))


def flag_combinations(catalogue: DataFrame) -> DataFrame:
    """Rows per whole non-empty review-flag string, most common first."""
    return (catalogue.filter(~is_empty("review_flags"))
            .groupBy("review_flags").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("review_flags")))


def flag_counts(catalogue: DataFrame) -> DataFrame:
    """Occurrences of each single flag (suffix kept), most common first."""
    pieces = F.filter(F.split("review_flags", ";"), lambda p: p != F.lit(""))
    return (catalogue.filter(F.col("review_flags").isNotNull())
            .select(F.explode(pieces).alias("flag"))
            .groupBy("flag").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("flag")))


def _or_unknown(c: str) -> Column:
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("?"))


def value_profile(catalogue: DataFrame, top: dict[str, int] | None = None) -> DataFrame:
    """Value frequencies of country, crop, type and year, with a rank per dimension.

    Empty country, crop and type count as ``?``; rows without a year are
    skipped.  Countries and crops keep their top ``top`` values.  All four
    dimensions are counted in one pass with grouping sets; the rank window
    then runs over the aggregated values only (a few hundred rows).
    """
    top = {"country": 15, "crop": 20} if top is None else top
    base = catalogue.select(_or_unknown("country_iso3").alias("country"),
                            _or_unknown("crop").alias("crop"),
                            _or_unknown("variety_type").alias("variety_type"),
                            F.col("year_release").cast("string").alias("year"))
    sets = [[F.col("country")], [F.col("crop")], [F.col("variety_type")], [F.col("year")]]
    counted = (base.groupingSets(sets, "country", "crop", "variety_type", "year")
               .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n")))
    dims = [("country", 7), ("crop", 11), ("variety_type", 13), ("year", 14)]
    dimension = None
    value = None
    for name, gid in dims:
        cond = F.col("gid") == F.lit(gid)
        dimension = F.when(cond, F.lit(name)) if dimension is None else dimension.when(cond, F.lit(name))
        value = F.when(cond, F.col(name)) if value is None else value.when(cond, F.col(name))
    long = (counted.select(dimension.alias("dimension"), value.alias("value"), "n")
            .filter(~((F.col("dimension") == F.lit("year")) & F.col("value").isNull())))
    w = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("value"))
    ranked = long.withColumn("rank", F.row_number().over(w))
    keep = F.lit(True)
    for name, k in top.items():
        keep = keep & ~((F.col("dimension") == F.lit(name)) & (F.col("rank") > F.lit(k)))
    return ranked.filter(keep).select("dimension", "value", "n", "rank")


def catalogue_summary(catalogue: DataFrame) -> DataFrame:
    """One row: rows, distinct countries and crops (empty as ``?``), year span, inferences."""
    return catalogue.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(_or_unknown("country_iso3")).alias("n_countries"),
        F.count_distinct(_or_unknown("crop")).alias("n_crops"),
        F.min("year_release").alias("min_year"),
        F.max("year_release").alias("max_year"),
        F.count_if(F.coalesce(F.col("country_inferred"), F.lit(False))).alias("n_inferred"))


def source_coverage(catalogue: DataFrame) -> DataFrame:
    """Per source: rows, distinct non-empty crops and countries, year span, farmer varieties.

    Distinct crops and countries per source are collected as sets (bounded
    by the vocabularies), which keeps this a single aggregate with no
    distinct-expansion of the input.
    """
    return (catalogue.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.nullif("crop", F.lit("")))).cast("long").alias("n_crops"),
        F.size(F.collect_set(F.nullif("country_iso3", F.lit("")))).cast("long").alias("n_countries"),
        F.min("year_release").alias("min_year"),
        F.max("year_release").alias("max_year"),
        F.count_if(F.col("variety_type") == F.lit("farmer")).alias("n_farmer"))
        .orderBy(F.desc("n_rows"), "source"))


def region_of(code: Column, regions: dict[str, list[str]] | None = None, other: str = "Others") -> Column:
    """World region of an ISO3 code by a small fixed lookup; others in one bucket."""
    regions = regions or vocab.REGIONS
    mapping = {c: r for r, codes in regions.items() for c in codes}
    return F.coalesce(F.try_element_at(literal_map(mapping), code), F.lit(other))


def region_coverage(catalogue: DataFrame, regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows and distinct non-empty country codes per world region."""
    return (catalogue.select(region_of(F.col("country_iso3"), regions).alias("region"),
                             F.nullif("country_iso3", F.lit("")).alias("code"))
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.size(F.collect_set("code")).cast("long").alias("n_countries"))
            .orderBy(F.desc("n_rows"), "region"))


def compare_countries(catalogue: DataFrame, crop: str, countries: list[str]) -> DataFrame:
    """Rows of one crop in each named country, zero for a country without any.

    The named countries are a caller-supplied handful; they are joined as a
    literal list after the filtered aggregate, so nothing large is broadcast.
    """
    spark = catalogue.sparkSession
    wanted = spark.createDataFrame([(c,) for c in countries], "country_iso3 string")
    counts = (catalogue.filter((F.col("crop") == F.lit(crop)) & F.col("country_iso3").isin(countries))
              .groupBy("country_iso3").agg(F.count(F.lit(1)).alias("n")))
    return (wanted.join(counts, "country_iso3", "left")
            .select("country_iso3", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy(F.desc("n"), "country_iso3"))


def top_releasing_countries(catalogue: DataFrame, crop: str, as_of_year: int,
                            years: int = 5, k: int = 10,
                            statuses: tuple[str, ...] = ("released", "registered")) -> DataFrame:
    """Countries with the most releases of ``crop`` in the ``years`` up to ``as_of_year``."""
    return (catalogue.filter((F.col("crop") == F.lit(crop)) & ~is_empty("country_iso3")
                             & F.col("release_status").isin(list(statuses))
                             & F.col("year_release").between(as_of_year - years + 1, as_of_year))
            .groupBy("country_iso3").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("country_iso3"))
            .limit(k))


def releases_by_year(catalogue: DataFrame, source: str, region: str) -> DataFrame:
    """Lines of ``source`` aimed at ``region`` grouped by year, with their names sorted."""
    aimed = (F.col("ecology") == F.lit(region)) | (F.col("country_name") == F.lit(region))
    return (catalogue.filter((F.col("source") == F.lit(source)) & F.coalesce(aimed, F.lit(False)))
            .groupBy("year_release")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("variety_name")).alias("names"))
            .orderBy(F.asc_nulls_first("year_release")))


RELEASE_COLUMNS = ["country_iso3", "crop", "variety_name", "year_release", "breeder", "source"]


def recent_releases(catalogue: DataFrame, since: int = 2024,
                    countries: list[str] | None = None,
                    statuses: tuple[str, ...] = ("released", "registered")) -> DataFrame:
    """Releases and registrations from ``since`` in priority countries, newest first."""
    countries = countries or vocab.PRIORITY_COUNTRIES_14
    return (catalogue.filter((F.col("year_release") >= F.lit(since))
                             & F.col("release_status").isin(list(statuses))
                             & F.col("country_iso3").isin(countries))
            .select(*RELEASE_COLUMNS)
            .orderBy(F.desc("year_release"), "country_iso3", "crop"))


def watch_releases(catalogue: DataFrame, since: int = 2025,
                   countries: list[str] | None = None) -> DataFrame:
    """The watch list: releases and registrations from ``since`` in eleven countries."""
    countries = countries or vocab.PRIORITY_COUNTRIES_11
    return (catalogue.filter((F.col("year_release") >= F.lit(since))
                             & F.col("release_status").isin(["released", "registered"])
                             & F.col("country_iso3").isin(countries))
            .select(*RELEASE_COLUMNS)
            .orderBy(F.desc("year_release"), "country_iso3"))


def find_varieties(catalogue: DataFrame, crop: str, country: str, since: int,
                   statuses: tuple[str, ...] = ("released", "registered")) -> DataFrame:
    """One crop's varieties in one country since a year, e.g. maize in Kenya since 2023."""
    return (catalogue.filter((F.col("crop") == F.lit(crop)) & (F.col("country_iso3") == F.lit(country))
                             & (F.col("year_release") >= F.lit(since))
                             & F.col("release_status").isin(list(statuses)))
            .select("source", "source_record_id", "variety_name", "year_release", "breeder",
                    "release_status"))


def search_traits(catalogue: DataFrame, term: str, region: str, source: str) -> DataFrame:
    """Lines of ``source`` whose notes mention ``term`` (any case) aimed at ``region``."""
    aimed = (F.col("ecology") == F.lit(region)) | (F.col("country_name") == F.lit(region))
    hit = F.instr(F.lower("notes"), F.lit(term.lower())) > 0
    return (catalogue.filter((F.col("source") == F.lit(source)) & F.coalesce(aimed, F.lit(False))
                             & F.coalesce(hit, F.lit(False)))
            .select("source_record_id", "variety_name", "year_release", "ecology", "notes"))


def source_disagreements(catalogue: DataFrame, a: str, b: str, country: str, since: int) -> DataFrame:
    """Where two registers disagree about one country's varieties.

    Rows are matched on (crop, stripped upper-cased name).  Both sides are
    aggregated in one pass by conditional set collection, so this is one
    shuffle rather than two aggregates and a join.
    """
    rows = catalogue.filter(F.col("source").isin([a, b]) & (F.col("country_iso3") == F.lit(country))
                            & ((F.col("year_release") >= F.lit(since)) | F.col("year_release").isNull())
                            & ~is_empty("variety_name"))
    is_a = F.col("source") == F.lit(a)
    is_b = F.col("source") == F.lit(b)
    breeder = strip("breeder")
    agg = (rows.groupBy("crop", F.upper(strip_or_empty("variety_name")).alias("variety_key"))
           .agg(F.count_if(is_a).alias("_na"), F.count_if(is_b).alias("_nb"),
                F.array_sort(F.collect_set(F.when(is_a, F.col("year_release")))).alias("years_a"),
                F.array_sort(F.collect_set(F.when(is_b, F.col("year_release")))).alias("years_b"),
                F.array_sort(F.collect_set(F.when(is_a, breeder))).alias("breeders_a"),
                F.array_sort(F.collect_set(F.when(is_b, breeder))).alias("breeders_b")))
    kind = (F.when(F.col("_nb") == 0, F.lit("only_a"))
            .when(F.col("_na") == 0, F.lit("only_b"))
            .when((F.col("years_a") != F.col("years_b")) | (F.col("breeders_a") != F.col("breeders_b")),
                  F.lit("differs"))
            .otherwise(F.lit("same")))
    return (agg.withColumn("kind", kind).filter(F.col("kind") != F.lit("same"))
            .select("crop", "variety_key", "kind", "years_a", "years_b", "breeders_a", "breeders_b"))


def completeness_gate(catalogue: DataFrame, floor: float = 0.95) -> DataFrame:
    """Per source, the share of rows with a non-blank variety name against ``floor``."""
    named = F.count_if(~F.coalesce(strip("variety_name") == F.lit(""), F.lit(True)))
    return (catalogue.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_rows"), named.alias("n_named"))
            .withColumn("share", F.col("n_named") / F.col("n_rows"))
            .withColumn("passes", F.col("share") >= F.lit(floor))
            .orderBy("source"))


class CompletenessError(RuntimeError):
    """Raised when a build has a source below the completeness floor."""


def enforce_completeness(gate: DataFrame) -> None:
    """Fail the build when any source is below the floor (one small collect)."""
    failing = [r["source"] for r in gate.filter(~F.col("passes")).select("source").collect()]
    if failing:
        raise CompletenessError(f"sources below the completeness floor: {sorted(map(str, failing))}")


def count_drop(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Row counts per source in two builds, marking sources that shrank or vanished."""
    p = prev.groupBy("source").agg(F.count(F.lit(1)).alias("prev_rows"))
    c = curr.groupBy("source").agg(F.count(F.lit(1)).alias("curr_rows"))
    j = p.join(c, "source", "full_outer")
    pr = F.coalesce("prev_rows", F.lit(0)).cast("long")
    cr = F.coalesce("curr_rows", F.lit(0)).cast("long")
    return (j.select("source", pr.alias("prev_rows"), cr.alias("curr_rows"))
            .withColumn("change", F.col("curr_rows") - F.col("prev_rows"))
            .withColumn("dropped", F.col("curr_rows") < F.col("prev_rows"))
            .withColumn("vanished", (F.col("curr_rows") == 0) & (F.col("prev_rows") > 0))
            .orderBy("source"))


def trusted_rows(catalogue: DataFrame, drop_inferred: bool = True, drop_flagged: bool = True,
                 drop_terminated: bool = True) -> DataFrame:
    """Rows a cautious user trusts: no inferred country, no flag, not closed or withdrawn."""
    keep = F.lit(True)
    if drop_inferred:
        keep = keep & ~F.coalesce(F.col("country_inferred"), F.lit(False))
    if drop_flagged:
        keep = keep & is_empty("review_flags")
    if drop_terminated:
        keep = keep & ~F.coalesce(F.col("release_status").isin(["closed", "withdrawn"]), F.lit(False))
    return catalogue.filter(keep)


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Sort ``df`` globally and number its rows 1..n in that order.

    Spark range-partitions and sorts the rows; each row then gets its index
    within its sorted partition, and a per-partition offset (one count per
    partition, a tiny table) turns that into a global position.  No step
    moves all rows into one task, unlike a window without a partition key.
    The sorted rows are checkpointed to the session's checkpoint folder so
    the counts and the numbering read one and the same sorted copy.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # The offsets have one row per partition, so broadcasting them is bounded
    # by the partition count, not by the data.
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_off", "_first", "_n"))


def review_queue(catalogue: DataFrame) -> DataFrame:
    """Flagged rows ordered by first flag, source and record id, with their rank."""
    flagged = (catalogue.filter(~is_empty("review_flags"))
               .select(F.substring_index("review_flags", ";", 1).alias("first_flag"),
                       "source", "source_record_id", "review_flags", "variety_name", "country_iso3"))
    order = [F.asc_nulls_first("first_flag"), F.asc_nulls_first("source"),
             F.asc_nulls_first("source_record_id")]
    ranked = with_global_rank(flagged, order)
    return ranked.select("rank", "first_flag", "source", "source_record_id", "review_flags",
                         "variety_name", "country_iso3")


def new_records(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Current rows whose (source, record id) is absent from the previous build.

    A left anti join on the key; a null record id never matches, so such a
    row is always new.  Updates and deletions are not reported.
    """
    keys = prev.select("source", "source_record_id").filter(F.col("source_record_id").isNotNull()).distinct()
    # Rows without a record id are new without a lookup; keeping them out of
    # the join keeps a mass of null keys from landing in one join partition.
    keyed = curr.filter(F.col("source_record_id").isNotNull() & F.col("source").isNotNull())
    unkeyed = curr.filter(F.col("source_record_id").isNull() | F.col("source").isNull())
    return keyed.join(keys, ["source", "source_record_id"], "left_anti").unionByName(unkeyed)


def novel_release_alerts(prev: DataFrame, curr: DataFrame, as_of_year: int,
                         countries: list[str] | None = None, crops: list[str] | None = None) -> DataFrame:
    """Newly appearing recent releases of staple crops in priority countries.

    Candidates are kept; closed and withdrawn applications are not.  The
    filters are applied to the current build before the anti join so the
    join only sees the few rows that could alert.
    """
    countries = countries or vocab.PRIORITY_COUNTRIES_11
    crops = crops or vocab.STAPLE_CROPS
    candidates = curr.filter((F.col("year_release") >= F.lit(as_of_year - 1))
                             & F.col("country_iso3").isin(countries) & F.col("crop").isin(crops)
                             & ~F.coalesce(F.col("release_status").isin(["closed", "withdrawn"]),
                                           F.lit(False)))
    return (new_records(prev, candidates)
            .select("country_iso3", "crop", "variety_name", "year_release", "breeder", "source",
                    "source_record_id", "release_status")
            .orderBy(F.desc("year_release"), "country_iso3", "crop", "variety_name"))


def preserve_document_sources(prev: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """The previous build's rows of the document sources, unchanged."""
    return prev.filter(F.col("source").isin(sources or vocab.DOCUMENT_SOURCES))


def duplicate_records(catalogue: DataFrame) -> DataFrame:
    """Record keys (source, source_record_id) held by more than one row.

    ``n_versions`` counts distinct row contents under the key (by a digest
    of all columns, nulls included): 1 means plain repeats of one row, more means the
    key collides across different records.
    """
    row_hash = F.sha2(F.to_json(F.struct(*catalogue.columns), {"ignoreNullFields": "false"}), 256)
    return (catalogue.groupBy("source", "source_record_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row_hash).alias("n_versions"))
            .filter(F.col("n_rows") > 1)
            .withColumn("identical", F.col("n_versions") == 1)
            .orderBy(F.desc("n_rows"), "source", "source_record_id"))


def inference_audit(catalogue: DataFrame) -> DataFrame:
    """How often each inference rule set a country: per basis, the code it
    replaced and the code it set, with row counts, most frequent first."""
    return (catalogue.filter(F.coalesce(F.col("country_inferred"), F.lit(False)))
            .groupBy("inference_basis", F.col("_country_iso3_source").alias("from_iso3"),
                     F.col("country_iso3").alias("to_iso3"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), "inference_basis", "from_iso3", "to_iso3"))


def merge_varieties(catalogue: DataFrame) -> DataFrame:
    """One row per variety of a crop in a country, across registers and spellings.

    Names match by their letters and digits in upper case.  Rows are counted per
    spelling first, so a variety with many records moves few rows.
    """
    key = ["country_iso3", "crop", "match_name"]
    spelt = (catalogue.withColumn("match_name", match_name("variety_name")).filter(F.col("match_name") != "")
             .groupBy(*key, "variety_name")
             .agg(F.count("*").alias("n"), F.collect_set("source").alias("in"),
                  F.min("year_release").alias("first"), F.max("year_release").alias("last")))
    return (spelt.groupBy(*key)
            .agg(F.min_by("variety_name", F.struct(-F.col("n"), "variety_name")).alias("variety_name"),
                 F.array_sort(F.collect_list("variety_name")).alias("spellings"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("in")))).alias("sources"),
                 F.sum("n").alias("n_records"), F.min("first").alias("first_year"), F.max("last").alias("last_year")))


def trace_varieties(catalogue: DataFrame) -> DataFrame:
    """One row per variety of a crop, whatever the names it is listed under.

    Rows belong together if their names match (see ``merge_varieties``), or if an alias of
    one is the name of the other, through any number of rows.  An alias that is nobody's
    name links nothing, since aliases also name breeders.  Rows are counted per name first,
    so links and names alone are shuffled again.
    """
    rows = catalogue.withColumn("name", F.struct("crop", match_name("variety_name").alias("match_name"))) \
        .where("name.match_name != ''")
    named = (rows.groupBy("name")
             .agg(F.count("*").alias("n"), F.min("year_release").alias("first"), F.collect_set("country_iso3").alias("at"),
                  F.collect_set("source").alias("in")))
    aliases = rows.select("name", F.explode(F.split("variety_aliases", ";")).alias("alias")).select(
        F.col("name").alias("a"), F.struct("name.crop", match_name("alias").alias("match_name")).alias("b"))
    links = aliases.where("a != b").distinct().join(named.select(F.col("name").alias("b")), "b", "left_semi")
    joined = named.join(components(links), F.col("name") == F.col("node"), "left")
    distinct = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists))))
    return (joined.groupBy(F.coalesce("component", "name").alias("least"))
            .agg(F.array_sort(F.collect_list("name.match_name")).alias("names"), distinct("at").alias("countries"),
                 distinct("in").alias("sources"), F.sum("n").alias("n_records"), F.min("first").alias("first_year"))
            .select("least.crop", F.col("least.match_name").alias("variety"), "names", "countries", "sources", "n_records",
                    "first_year"))


def unresolved_breeders(catalogue: DataFrame, regional: tuple[str, ...] = ("cimmyt_maize",)) -> DataFrame:
    """Breeders of rows that lack a country, with the countries that they have elsewhere.

    Breeders match by their letters in upper case and with single spaces.  Rows of the
    ``regional`` sources belong to a region and lack nothing.  ``countries`` counts the rows
    with a country that no rule inferred, most rows first; it suggests the next inference
    pattern.
    """
    lacks = is_blank("country_iso3") | (F.col("country_iso3") == vocab.PLACEHOLDER_ISO3)
    open_row = lacks & ~F.coalesce(F.col("source").isin(*regional), F.lit(False))
    known = ~lacks & F.coalesce(~F.col("country_inferred"), F.lit(False))
    counted = (catalogue.select(F.upper(collapse_whitespace("breeder")).alias("breeder_key"),
                                F.when(open_row, F.struct("source")).alias("open"), F.when(known, F.col("country_iso3")).alias("country"))
               .where("breeder_key != '' and (open is not null or country is not null)")
               .groupBy("breeder_key", "open", "country").agg(F.count("*").alias("n")))
    ranked = F.array_sort(F.collect_list(F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("less"), "country"))))
    return (counted.groupBy("breeder_key")
            .agg(F.sum(F.when(F.col("open").isNotNull(), F.col("n"))).alias("n_rows"),
                 F.array_sort(F.collect_set("open.source")).alias("sources"), ranked.alias("ranked"))
            .where("n_rows > 0")
            .select("breeder_key", "n_rows", "sources", F.transform("ranked", lambda c: F.struct(
                c["country"].alias("country_iso3"), (-c["less"]).alias("n_rows"))).alias("countries")))


def build_changes(before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ("retrieved_at",)) -> DataFrame:
    """Records added, removed or changed between two builds, and in which columns.

    A record is all rows of one (source, source_record_id); a column changed if it holds
    another set of values for it.  Values are compared by their 64-bit hashes.  The least
    and the greatest hash in each build tell sets of up to two values apart; larger sets
    that agree in both are compared value by value.  Both steps combine rows before the
    shuffle, so no record's rows are gathered in one place.
    """
    key = ["source", "source_record_id"]
    columns = [c for c in after.columns if c not in (*key, *ignore)]
    both = (before.select(*key, *columns, F.lit(1).alias("side"))
            .unionByName(after.select(*key, *columns, F.lit(2).alias("side"))))
    hashed = both.select(*key, "side", *[F.xxhash64(F.col(c).cast("string")).alias(c) for c in columns])

    path = work_dir(after.sparkSession, "seedledger", "build_changes", uuid.uuid4().hex)
    compare_extremes(hashed, key, columns).write.parquet(f"{path}/found")
    found = after.sparkSession.read.parquet(f"{path}/found")
    # Stored on their own, so that the join below knows how few they are.
    found.filter("open").select(*[F.col(c).alias(f"_{c}") for c in key]).write.parquet(f"{path}/open")
    still_open = after.sparkSession.read.parquet(f"{path}/open")
    settled = found.filter("not open").drop("open")
    if not still_open.isEmpty():
        settled = settled.unionByName(compare_values(hashed, still_open, key, columns))
    return settled.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def compare_extremes(hashed: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``change`` and ``changed_columns`` of every record, and whether they are still ``open``:
    a set of more than two values may differ although its least and greatest hash do not."""
    extremes = [f(F.when(F.col("side") == side, F.col(c))).alias(f"{name}_{side}_{c}")
                for side in (1, 2) for name, f in (("low", F.min), ("high", F.max)) for c in columns]
    records = hashed.groupBy(*key).agg(*extremes, *[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in (1, 2)])
    differs = {c: (F.col(f"low_1_{c}") != F.col(f"low_2_{c}")) | (F.col(f"high_1_{c}") != F.col(f"high_2_{c}")) for c in columns}
    unsure = F.lit(False)
    for c in columns:
        unsure = unsure | (~differs[c] & (F.col(f"low_1_{c}") != F.col(f"high_1_{c}")))
    in_both = (F.col("n_1") > 0) & (F.col("n_2") > 0)
    return records.select(
        *key, F.when(in_both, "changed").when(F.col("n_1") > 0, "removed").otherwise("added").alias("change"),
        F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in columns])).alias("changed_columns"),
        (in_both & (F.greatest("n_1", "n_2") > 2) & unsure).alias("open"))


def compare_values(hashed: DataFrame, records: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``change`` and ``changed_columns`` of the given ``records``, which both builds have."""
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    values = (hashed.join(records, same, "left_semi").select(*key, "side", F.posexplode(F.array(*columns)).alias("at", "value"))
              .groupBy(*key, "at", "value").agg(F.bit_or("side").alias("side")))
    names = F.array(*[F.lit(c) for c in columns])
    changed = F.array_sort(F.collect_set(F.when(F.col("side") < 3, F.col("at"))))
    return values.groupBy(*key).agg(changed.alias("at")).select(
        *key, F.lit("changed").alias("change"), F.transform("at", lambda i: F.get(names, i)).alias("changed_columns"))
