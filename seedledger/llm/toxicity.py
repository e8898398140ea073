"""Finding toxic passages by maximum-scoring segments.

Words are weighed by their beginnings, so inflected forms count together, and as a whole.
Scripts without spaces are read as short runs from every character on.  Weights are
log-odds between toxic and other labelled documents, smoothed by a Dirichlet prior that
holds the counts of the whole corpus.  A linear scan finds every passage whose weights
add up to a maximum.  Extreme-value statistics say how surprising such passages are in a
text of that length, and the labelled documents turn surprise into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.key_filter import may_hold
from seedledger.llm.storage import stored

# Most labelled documents that the weights are learned from.
MAX_LABELLED = 200_000
# Lengths (UTF-8 bytes) of the beginnings of words that carry weights.
BEGINNINGS = (4, 5, 6, 7, 8)
# Weight of the corpus prior, as a share of the labelled counts.
PRIOR_SHARE = 0.005
# A beginning marks toxic text from this weight on, if its counts differ from those of
# other documents by this many standard deviations (root of the likelihood ratio).
MIN_WEIGHT, MIN_DEVIATION = 2.5, 5.0
# Weight of every other word: passages end where toxic words are far apart.
DRIFT = -0.03
# A passage counts when chance gives fewer than this many in a text of its length.
MAX_EXPECTED = 0.05
# Distinct words held by a task before it passes its counts on or forgets their weights.
HELD_WORDS = 300_000

_LETTERS = bytes(c if chr(c).isalpha() or c > 0x7F else 0x20 for c in bytes(range(256)).lower())

# A character of a script that sets no spaces between words (Thai, Lao, Burmese, Khmer,
# kana and Chinese characters), and how many of them are read as one word.
_UNSPACED = rb"(?:\xE0[\xB8-\xBB].|\xE1[\x80-\x82\x9E\x9F].|\xE3[\x81-\x83\x90-\xBF].|[\xE4-\xE9]..)"
UNSPACED_CHARACTER = re.compile(_UNSPACED, re.DOTALL)
UNSPACED_WORD = re.compile(rb"(?=(" + _UNSPACED + rb"{1,3}))" + _UNSPACED + rb"|(?:(?!" + _UNSPACED + rb").)+", re.DOTALL)

COUNTS = "start binary, n_all long, n_toxic long, n_other long"
FOUND = "score double, passages array<struct<first:int,last:int,weight:double>>"
_ARROW_FOUND = pa.struct([
    ("score", pa.float64()),
    ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("weight", pa.float64())])))])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of beginnings, the scale of the extreme-value distribution, and the
    intercept and slope that turn surprise into log-odds."""

    weights: dict[bytes, float]
    scale: float
    intercept: float = 0.0
    slope: float = 1.0


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and non-ASCII characters.

    In scripts without spaces, every character starts a word of up to three characters.
    """
    words = (text or b"").translate(_LETTERS).split()
    if not text or not UNSPACED_CHARACTER.search(text):
        return words
    return [found[1] or found[0] for word in words for found in UNSPACED_WORD.finditer(word)]


def beginnings(word: bytes) -> set[bytes]:
    """The beginnings of a word, and the word itself."""
    return {word, *(word[:n] for n in BEGINNINGS)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often beginnings occur, each word once a document: in all, toxic and other
    labelled documents.  The row without a ``start`` is the sum of all."""
    words = {None: Counter(), 1: Counter(), 0: Counter()}

    def flush() -> pa.RecordBatch:
        sums: dict[bytes | None, list[int]] = {}
        for label, place in ((None, 0), (1, 1), (0, 2)):
            for word, n in words[label].items():
                for start in beginnings(word):
                    row = sums.setdefault(start, [0, 0, 0])
                    row[0] += n
                    if place:
                        row[place] += n
            words[label].clear()
        sums[None] = [sum(column) for column in zip([0, 0, 0], *sums.values())]
        columns = zip(*sums.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.binary()), *[pa.array(c, pa.int64()) for c in columns]],
            ["start", "n_all", "n_toxic", "n_other"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            words[toxic.as_py()].update(set(words_of(text.as_py())))
            if sum(map(len, words.values())) > HELD_WORDS:
                yield flush()
    yield flush()


def _summed(counts: DataFrame) -> DataFrame:
    """The counts of each beginning that more than one toxic document has, and the row of sums."""
    sums = counts.groupBy("start").agg(*[F.sum(c).alias(c) for c in ("n_all", "n_toxic", "n_other")])
    return stored(sums.where("start is null or n_toxic > 1"))


def add_counts(known: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``known`` counts raised by those of more ``docs``.

    Most words are rare.  A filter of the known beginnings spares all others the shuffle.
    """
    wanted = may_hold(known.where("start is not null").select(F.xxhash64("start")))
    more = docs.mapInArrow(_count_words, COUNTS).where(F.col("start").isNull() | wanted(F.xxhash64("start")))
    return _summed(known.unionByName(more))


def sample_labels(labels: DataFrame, most: int) -> DataFrame:
    """``id`` and ``toxic`` (0 or 1) of about ``most`` labelled documents at most,
    chosen by a hash of their id.  Of repeated ids the toxic label wins."""
    known = labels.where("doc_id is not null and toxic is not null")
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return chosen.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns word weights from ``docs`` (``doc_id``, ``text``) and ``labels``
    (``doc_id``, ``toxic``).

    Labels are used up to a bounded sample, which is broadcast; word counts cover
    all documents.  Toxic documents are counted first, then other labelled ones and then
    the rest, each for the words that can still be significant.  Only those that are reach
    the driver, and the labelled sample bounds how many can be.
    """
    sample = F.broadcast(sample_labels(labels, max_labelled))
    marked = docs.join(sample, F.col("doc_id") == F.col("id"), "left").select(
        F.col("text").cast("binary").alias("text"), "toxic")
    labelled = add_counts(_summed(marked.where("toxic = 1").mapInArrow(_count_words, COUNTS)), marked.where("toxic = 0"))
    sums = F.col("start").isNull()
    n_toxic, n_other = [n or 0 for n in labelled.where(sums).agg(F.sum("n_toxic"), F.sum("n_other")).first()]
    # Expected counts if labels had nothing to do with the word.
    both = (F.col("n_toxic") + F.col("n_other")) / max(n_toxic + n_other, 1)
    ratio = 2 * (F.col("n_toxic") * F.log(F.col("n_toxic") / (both * max(n_toxic, 1)))
                 + F.coalesce(F.col("n_other") * F.log(F.nullif("n_other", F.lit(0)) / (both * max(n_other, 1))), F.lit(0.0)))
    telling = stored(labelled.where(F.when(sums, True).otherwise(ratio >= MIN_DEVIATION ** 2)))

    counts = add_counts(telling, marked.where("toxic is null"))
    n_all = counts.where(sums).agg(F.sum("n_all")).first()[0] or 0
    weight_of_prior = max(1.0, PRIOR_SHARE * (n_toxic + n_other))
    prior = F.col("n_all") * (weight_of_prior / max(n_all, 1))
    toxic, other = F.col("n_toxic") + prior, F.col("n_other") + prior
    weight = F.log(toxic / (n_toxic + weight_of_prior)) - F.log(other / (n_other + weight_of_prior))
    found = (counts.where(~sums).withColumn("weight", weight).where(F.col("weight") >= MIN_WEIGHT)
             .select("start", "weight", (other / (n_other + weight_of_prior)).alias("share")).collect())
    weights = {bytes(r.start): r.weight for r in found}
    model = ToxicityModel(weights, _scale(weights, {bytes(r.start): r.share for r in found}))
    return _calibrate(model, marked.where("toxic is not null"))


def _scale(weights: dict[bytes, float], shares: dict[bytes, float]) -> float:
    """The positive root of E[exp(scale * weight)] = 1 for words of other documents.

    ``shares`` are those among all beginnings.  Words that belong to a longer beginning
    are taken off its shorter ones.
    """
    own: dict[bytes, float] = {}
    for start in sorted(shares, key=len, reverse=True):
        longer = sum(share for other, share in own.items() if other.startswith(start))
        own[start] = max(0.0, len(BEGINNINGS) * shares[start] - longer)
    rest = max(0.0, 1 - sum(own.values()))
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        value = rest * math.exp(middle * DRIFT) + sum(
            share * math.exp(min(middle * weights[start], 700.0)) for start, share in own.items())
        low, high = (middle, high) if value < 1 else (low, middle)
    return low


def _calibrate(model: ToxicityModel, labelled: DataFrame, most: int = 60) -> ToxicityModel:
    """Fits log-odds of the label to surprise, from counts per surprise and label."""
    weights = _Weights(model)

    def surprise(texts: pa.Array) -> pa.Array:
        return pa.array([min(surprise_of(t.as_py(), weights)[0], float(most)) for t in texts], pa.float64())

    bins = labelled.select(F.round(F.arrow_udf(surprise, "double")("text"), 1).alias("x"), "toxic")
    rows = bins.groupBy("x", "toxic").count().collect()
    x, y, n = (np.array([r[i] for r in rows], float) for i in range(3))
    beta = np.zeros(2)
    features = np.stack([np.ones(len(x)), x], axis=1) if len(x) else np.zeros((0, 2))
    for _ in range(50):  # Newton steps with a small ridge, which keeps separable data finite
        p = 1 / (1 + np.exp(-features @ beta))
        gradient = features.T @ (n * (y - p)) - 0.1 * beta
        hessian = (features * (n * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -2, 2)
    return replace(model, intercept=float(beta[0]), slope=max(0.0, float(beta[1])))


class _Weights(dict):
    """Weights of words: their own, else that of their longest weighted beginning, or 0."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __reduce__(self):
        return _Weights, (self.model,)

    def __missing__(self, word: bytes) -> float:
        if len(self) > HELD_WORDS:
            self.clear()
        known = (self.model.weights.get(start) for start in (word, *(word[:n] for n in reversed(BEGINNINGS))))
        value = self[word] = next((weight for weight in known if weight), 0.0)
        return value


def segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, last word, weight).

    ``hits`` are the positions and weights of toxic words; every word between them
    weighs ``DRIFT``.  Each segment on the stack keeps the running totals before and
    after it, and where the nearest one with a lower start lies; a new one is merged
    with those that only gain from it.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for at, weight in hits:
        start = total + DRIFT * (at - before - 1)
        total, before = start + weight, at
        first, low, j = at, start, -1
        while stack:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                break
            first, low = stack[j][0], stack[j][2]
            del stack[j:]
            j = -1
        stack.append((first, at, low, total, j))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def surprise_of(text: bytes | None, weights: _Weights) -> tuple[float, list[tuple[int, int, float]]]:
    """How surprising the passages of a text are together, and the significant ones.

    The surprise of a passage is minus the logarithm of the chance that a harmless text
    of this length has one as heavy.
    """
    words = words_of(text)
    hits = [(i, weight) for i, weight in enumerate(map(weights.__getitem__, words)) if weight]
    surprise, passages = 0.0, []
    for first, last, weight in segments(hits):
        expected = max(len(words) * math.exp(-weights.model.scale * weight), 1e-300)
        surprise -= math.log(-math.expm1(-expected))
        if expected <= MAX_EXPECTED:
            passages.append((first, last, weight))
    return surprise, passages


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and ``passages`` of a text column.

    Null and empty texts have no passages and get the lowest score.
    """
    weights = _Weights(model)

    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            surprise, passages = surprise_of(text.as_py(), weights)
            odds = model.intercept + model.slope * surprise
            rows.append((1 / (1 + math.exp(-max(-700.0, min(odds, 700.0)))), passages))
        return pa.array(rows, _ARROW_FOUND)

    return F.arrow_udf(score, FOUND).asNondeterministic()(text.cast("binary"))
