"""Finding credentials in text.

Three patterns find credentials of a known form.  Others look random: over each
long run of key characters a window slides, character counts are kept up as it
moves, and its Shannon entropy is compared with what random strings of that
character class reach.  Runs of a known harmless form are let through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_STARTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Character classes, narrowest first, with the entropy (bits per character) from
# which a window of 20 characters counts as random.  Letters alone and digits alone
# belong to no class: they are words and numbers.
CLASSES = (
    (re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f-]+|(?=.*[0-9])(?=.*[A-F])[0-9A-F-]+"), 3.2),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])[0-9a-z]+|(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+"), 3.7),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.9),
)
LEAST_LIMIT = min(limit for _, limit in CLASSES)
# Harmless forms: UUIDs, paths of words, identifiers joined from words and numbers.
UUID = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")
ALLOWED = re.compile(r"/?([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))*[/_=-]*")

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_C_LOG_C = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def limit_of(part: str) -> float | None:
    """The entropy limit of the narrowest character class that holds ``part``."""
    return next((limit for form, limit in CLASSES if form.fullmatch(part)), None)


def _is_random(part: str, entropy: float) -> bool:
    """Whether a window reaches the limit of its own class and is no harmless form."""
    limit = limit_of(part)
    return limit is not None and entropy >= limit and not ALLOWED.fullmatch(part.lstrip("/_=-"))


def random_part(run: str, window: int = WINDOW) -> tuple[int, int] | None:
    """First and last position of the random windows of a run.

    Each window is held to the limit of its own characters, so a name or path before a
    key does not raise the limit for the key.  From the limit of the whole run on, a
    window counts in any case, also one of a key that happens to hold no digit.
    """
    limit = limit_of(run)
    if limit is None:
        return None
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += _C_LOG_C[c + 1] - _C_LOG_C[c]
        if i + 1 >= window:
            entropy = math.log2(window) - total / window
            if entropy >= limit or entropy >= LEAST_LIMIT and _is_random(run[i + 1 - window:i + 1], entropy):
                first, last = i + 1 - window if first is None else first, i + 1
            gone = run[i + 1 - window]
            c = counts[gone]
            counts[gone] = c - 1
            total += _C_LOG_C[c - 1] - _C_LOG_C[c]
    return None if first is None else (first, last)


def open_parts(runs: list[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of the runs that no known span covers, where a window fits in.

    Both lists are sorted.
    """
    at, reach = 0, 0
    for start, end in runs:
        while at < len(known) and known[at][0] < end:
            if known[at][0] - max(start, reach) >= WINDOW:
                yield max(start, reach), known[at][0]
            reach = max(reach, known[at][1])
            at += 1
        if end - max(start, reach) >= WINDOW:
            yield max(start, reach), end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, end exclusive, by start and kind.

    Spans of the patterns always stay.  ``entropy`` spans are looked for in what
    they and UUIDs leave of each run, so they overlap none of them.
    """
    text = text or ""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_STARTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    runs, harmless = [m.span() for m in _RUN.finditer(text)], []
    for start, end in runs:
        if end - start >= 32:
            found += [("hex", *m.span()) for m in _HEX.finditer(text, start, end)]
            harmless += [m.span() for m in UUID.finditer(text, start, end)]
    for start, end in open_parts(runs, sorted([span[1:] for span in found] + harmless)):
        run = text[start:end]
        if run.isalpha() or ALLOWED.fullmatch(run):
            continue
        part = random_part(run)
        if part:
            found.append(("entropy", start + part[0], start + part[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _find_batch(texts: pa.Array) -> pa.Array:
    return pa.array([find_secrets(t.as_py()) for t in texts], _ARROW_SPANS)


def secrets(text: Column) -> Column:
    """The spans of credentials in a text column; none for null and empty texts.

    Bytes that are not UTF-8 count as replacement characters.
    """
    return F.arrow_udf(_find_batch, SPANS).asNondeterministic()(F.make_valid_utf8(text))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
