"""Vocabulary lookups and value normalisation for catalogue columns.

Lookups are literal maps evaluated inside whole-stage code generation; they
are small and fixed in size, so no join is needed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import vocab
from .text import col_, is_empty, strip

# A year is a 19xx or 20xx number standing alone as a word: no letter, digit
# or underscore directly before or after it.
YEAR_PATTERN = r"(?<![\p{L}\p{N}_])(?:19|20)[0-9]{2}(?![\p{L}\p{N}_])"


def literal_map(mapping: dict) -> Column:
    """A MAP literal built from a Python dict of scalars or tuples."""
    def lit(v):
        if isinstance(v, tuple):
            return F.struct(*[F.lit(x) for x in v])
        return F.lit(v)
    return F.create_map(*chain.from_iterable((F.lit(k), lit(v)) for k, v in mapping.items()))


def lookup(key: Column, mapping: dict) -> Column:
    """Exact-match lookup; a miss (or a null key) gives null."""
    return F.try_element_at(literal_map(mapping), key)


def country_to_iso3(c: Column | str, names: dict | None = None) -> Column:
    """Strip, upper-case and look up a country name; ``TEST`` gives ``TST``."""
    return lookup(F.upper(strip(c)), names or vocab.COUNTRY_NAME_TO_ISO3)


def normalise_crop(c: Column | str, french: dict | None = None,
                   aliases: dict | None = None) -> Column:
    """Strip, upper-case, translate French names, then apply aliases.

    A miss passes through upper-cased; an empty value gives ''.
    """
    up = F.upper(strip(c))
    translated = F.coalesce(lookup(up, french or vocab.CROP_FR_EN), up)
    aliased = F.coalesce(lookup(translated, aliases or vocab.CROP_ALIAS), translated)
    return F.when(is_empty(c), F.lit("")).otherwise(aliased)


def normalise_variety_type(c: Column | str, codes: dict | None = None) -> Column:
    """Map a type spelling to its code; a miss is the stripped text lower-cased."""
    s = strip(c)
    code = F.coalesce(lookup(F.upper(s), codes or vocab.VARIETY_TYPE_CODES), F.lower(s))
    return F.when(is_empty(c), F.lit("")).otherwise(code)


def parse_year(c: Column | str) -> Column:
    """First standalone 19xx/20xx number in the text, as int; else null."""
    return F.regexp_substr(col_(c).cast("string"), F.lit(YEAR_PATTERN)).cast("int")


def crop_from_code(c: Column | str, codes: dict | None = None) -> Column:
    """struct<crop, latin> from a ``GH/Xx`` national-code prefix (case-sensitive,
    followed by ``/`` or the end); a miss gives nulls in both fields."""
    prefix = F.regexp_extract(strip(c), r"^GH/([A-Z][a-z])(?:/|$)", 1)
    hit = lookup(prefix, codes or vocab.GHANA_CODE_CROPS)
    return F.struct(hit["col1"].alias("crop"), hit["col2"].alias("latin"))


def first_matching_rule(text: Column, rules: list[tuple[str, str]]) -> Column:
    """Value of the first (pattern, value) rule whose pattern occurs in ``text``,
    ignoring case with Unicode rules; rule order wins, not text position."""
    out = None
    for pattern, value in rules:
        cond = text.rlike("(?iU)" + pattern)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def country_from_breeder(c: Column | str, rules: list[tuple[str, str]] | None = None) -> Column:
    """ISO3 from breeder text by ordered patterns; empty text gives null."""
    return F.when(~is_empty(c), first_matching_rule(col_(c), rules or vocab.BREEDER_COUNTRY_RULES))


def status_from_commercial(c: Column | str, levels: dict | None = None) -> Column:
    """Upper-cased (not stripped) commercial level to a release status; else unknown."""
    return F.coalesce(lookup(F.upper(F.coalesce(col_(c), F.lit(""))),
                             levels or vocab.COMMERCIAL_LEVEL_STATUS), F.lit("unknown"))


def status_from_application(c: Column | str, phrases: dict | None = None) -> Column:
    """Exact phrase to status; other text is a candidate; empty is unknown."""
    return (F.when(is_empty(c), F.lit("unknown"))
            .otherwise(F.coalesce(lookup(col_(c), phrases or vocab.APPLICATION_STATUS),
                                  F.lit("candidate"))))


def status_from_year(year: Column | str, yes: str, no: str) -> Column:
    """``yes`` when a year was parsed, else ``no``."""
    return F.when(col_(year).isNotNull(), F.lit(yes)).otherwise(F.lit(no))


def iso_utc(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC, seconds truncated."""
    return F.concat(F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()),
                                  "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
