"""Text helpers that reproduce the catalogue's string rules on Spark Columns.

"Strip" follows the usual programming-language definition of whitespace,
which is wider than Spark's ``trim`` (that one leaves tabs, newlines and
no-break spaces).  "Empty" means null or ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character the strip rule treats as whitespace (29 of them): ASCII
# controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break
# space and the Unicode space separators.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# The same set as a regex character class, for splitting and collapsing runs.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in WHITESPACE) + "]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace; null stays null."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def strip_or_empty(c: Column | str) -> Column:
    """Strip, with null read as ''."""
    return F.coalesce(strip(c), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    """'' becomes null; other text, padding included, is kept as is."""
    return F.nullif(col_(c), F.lit(""))


def strip_to_null(c: Column | str) -> Column:
    """Strip, then '' becomes null."""
    return F.nullif(strip(c), F.lit(""))


def is_empty(c: Column | str) -> Column:
    return col_(c).isNull() | (col_(c) == F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Null, or nothing left after stripping."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def first_non_empty(*cols: Column | str) -> Column:
    """First value that is neither null nor ''; whitespace counts as a value."""
    return F.coalesce(*[empty_to_null(c) for c in cols])


def join_non_empty(sep: str, *cols: Column | str) -> Column:
    """Join the non-empty parts with ``sep``; null when there are none."""
    return F.nullif(F.concat_ws(sep, *[empty_to_null(c) for c in cols]), F.lit(""))


def label_value(label: str, c: Column | str) -> Column:
    """``label`` followed by the value; null when the value is empty."""
    return F.when(~is_empty(c), F.concat(F.lit(label), col_(c)))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter,
    lower-case every other letter: ``guinea-bissau`` -> ``Guinea-Bissau``."""
    pieces = F.split(F.lower(col_(c)), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def strip_ordinal(c: Column | str, one_ordinal: bool = False) -> Column:
    """Drop every leading digit, dot and space, then strip: ``12. Alpha`` -> ``Alpha``.

    This also eats a name's own leading digits (``12. 614D`` -> ``D``).  With
    ``one_ordinal`` only one serial number followed by a dot or spaces is
    removed (``12. 614D`` -> ``614D``).
    """
    if one_ordinal:
        return strip(F.regexp_replace(col_(c), r"^[ ]*[0-9]+(?:\.[ ]*|[ ]+)", ""))
    return strip(F.ltrim(col_(c), F.lit("0123456789. ")))


def first_line(c: Column | str) -> Column:
    """Stripped text before the first newline; null when blank."""
    return strip_to_null(F.substring_index(col_(c), "\n", 1))


def collapse_whitespace(c: Column | str) -> Column:
    """Strip and turn every whitespace run into one space."""
    return strip(F.regexp_replace(col_(c), WHITESPACE_CLASS + "+", " "))


def match_name(c: Column | str) -> Column:
    """Letters and digits in upper case: ``Zm-606``, ``ZM 606`` and ``zm606`` are one name."""
    return F.regexp_replace(F.upper(col_(c)), r"[^\p{L}\p{Nd}]", "")


def is_json(text: Column | str) -> Column:
    """True where the text is exactly one JSON value, of any size (null: false).

    The text has to fit both as the first of two array elements and as the only field of
    an object.  No text with a stray bracket, a second value or anything after the first
    fits both.  Strings need double quotes.
    """
    c = col_(text)
    element = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    field = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "_corrupt_record string",
                        {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    return F.coalesce(element & field["_corrupt_record"].isNull(), F.lit(False))


def record_id(parts: list[Column | str], fallback: Column | str | None = None) -> Column:
    """``#``-joined key parts; a null part is ''.  With ``fallback``, an empty
    last part is replaced by the whole fallback, so different names keep different ids."""
    cols = [F.coalesce(col_(p), F.lit("")) for p in parts]
    if fallback is not None:
        cols[-1] = F.coalesce(F.nullif(cols[-1], F.lit("")), col_(fallback), F.lit(""))
    return F.concat_ws("#", *cols)
