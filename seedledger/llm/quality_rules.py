"""Quality rules whose limits follow the corpus.

Each document is measured once (words, symbols, repeated lines, repeated
three-word windows).  Two absolute rules reject documents that are too short or
mostly repetition.  The other limits are not fixed numbers: the spread of each
ratio is learned per language and source from mergeable quantile sketches, and a
document is rejected where it lies far outside its own group.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.storage import stored

SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 3

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_ARROW_MEASURES = pa.struct([(field.split()[0], pa.int64()) for field in MEASURES.split(", ")])

# Ratio -> the least spread assumed for it, so that a group of near-identical
# documents does not reject ordinary ones.
RATIOS = {"symbols_per_word": 0.1, "dup_lines_per_word": 0.02, "chars_per_word": 0.7}
# Distance from the quartiles, in spreads, at which a document is an outlier.
FENCE = 3.0
# The quartiles of a group are averaged with those of its language, which count as much
# as this many documents of the group.
LANGUAGE_DOCS = 30


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside[i:i + WINDOW] = b"\x01" * WINDOW
    return sum(inside)


def measure_text(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, SPACE + UTF8_CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


def _measure_batch(texts: pa.Array) -> pa.Array:
    return pa.array([measure_text(t.as_py()) for t in texts], _ARROW_MEASURES)


def measures(text: Column) -> Column:
    """A struct of the measures of a text column (a null text has no words)."""
    return F.arrow_udf(_measure_batch, MEASURES).asNondeterministic()(text.cast("binary"))


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words inside repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _ratio(m: Column, name: str) -> Column:
    words = F.greatest(m["n_words"], F.lit(1))
    return {"symbols_per_word": m["n_symbols"] / words,
            "dup_lines_per_word": m["n_dup_lines"] / words,
            "chars_per_word": m["word_chars"] / words}[name]


def learn_limits(measured: DataFrame) -> DataFrame:
    """Limits per (lang, source): ``<ratio>_low`` and ``<ratio>_high``.

    ``measured`` has ``lang``, ``source`` and the struct ``m``.  One sketch per
    group and ratio is built map-side; those of the languages are merged from the
    same sketches without another pass.  The more documents a group has, the less the
    quartiles of its language weigh in its own.  Documents that fail the absolute rules do not shape limits.
    The result has one row per language and source.
    """
    groups = (measured.where(~base_failed(F.col("m"))).groupBy("lang", "source")
              .agg(F.count("*").alias("n"),
                   *[F.kll_sketch_agg_double(_ratio(F.col("m"), r)).alias(r) for r in RATIOS]))
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS])
    sketches = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    limits = []
    for name, least in RATIOS.items():
        own, lang = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)]
                     for sketch in (name, f"lang_{name}"))
        low, high = ((F.col("n") * a + LANGUAGE_DOCS * b) / (F.col("n") + LANGUAGE_DOCS) for a, b in zip(own, lang))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        limits += [F.round(low - reach, 2).alias(f"{name}_low"), F.round(high + reach, 2).alias(f"{name}_high")]
    return sketches.select("lang", "source", *limits)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A document of a group without limits (none of its documents passed the
    absolute rules) is judged by the absolute rules alone.
    """
    limits = limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    inside = F.lit(True)
    for name in RATIOS:
        within = _ratio(F.col("m"), name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
        inside = inside & F.coalesce(within, F.lit(True))
    failed = base_failed(F.col("m"))
    return joined.select(*measured.columns, failed.alias("base_failed"), (~failed & inside).alias("kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: ``row`` (all columns of the document), ``m`` (its
    measures), ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; null languages and sources
    form groups of their own.  Null and empty texts have no words and fail.
    Repeated rows are judged alike, and an empty table gives an empty result.
    The texts are read twice: once to learn the limits, once to apply them.  The limits
    are stored first, so that Spark sees how small they are and leaves the texts in place.
    """
    measured = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", measures(F.col("text")).alias("m"))
    limits = stored(learn_limits(measured.select("lang", "source", "m")))
    return judge(measured, limits).drop("lang", "source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return apply_rules(docs).where("kept").select("row.*")
