"""Small tables for the corpus tests.  All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = ["amber", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "islet", "jetty",
         "knoll", "ledge", "marsh", "oasis", "plain", "quarry", "ridge", "shoal", "tundra", "vale"]

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and a column
    named like one of the results."""
    rows = [
        (1, prose(1, 80), "en", "a", "x"), (1, prose(1, 80), "en", "a", "x"), (2, prose(1, 80), "en", "b", None),
        (3, None, None, None, None), (4, "", "en", "a", "x"), (None, prose(5, 60), None, "b", "x"),
        (6, " \t\n\v", "de", None, "x"), (7, prose(7, 60_000), "en", "a", "x"), (8, "é\u2003ß\n\n#", "de", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
