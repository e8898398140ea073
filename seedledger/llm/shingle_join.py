"""Joining documents whose sets of word n-grams are similar.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Exact copies are one class and are compared once.  The others meet
through prefix filtering: shingles are ordered from rare to common, and a similar pair
must share one among the first few of each set.  Length, positional and suffix filters
discard most of the pairs that meet, and the rest are verified on their whole texts.

Where many documents meet in one shingle, they are first compared with a few of their
number only.  A second round then covers the pairs that these links do not connect.  Small
groups are compared in full.  For large ones it orders the shingles of their documents by
exact numbers, so that they meet where they are alike and not in every common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seedledger.llm import bit_filters
from seedledger.llm.key_filter import may_hold
from seedledger.llm.shingles import shingle_sets
from seedledger.llm.storage import stored
from seedledger.operators.components import components

# Counters of the shingle frequencies, in bytes (four for each).
COUNTER_BYTES = 1 << 20
# Buckets of the set histograms that the suffix filter compares.
HISTOGRAM = 64
# Documents of a group that the others are compared with first.
LEADERS = 3
# Leaders in the second round, which so compares all documents of groups with one more.
MORE_LEADERS = 15
# Documents compared with one leader in one task.
MEMBERS = 256

_INFO = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("digest", pa.binary()), ("n_shingles", pa.int64()),
                   ("histogram", pa.binary()), ("segment", pa.int32()), ("content", pa.binary())])
INFO = "doc_id long, text_hash long, digest binary, n_shingles long, histogram binary, segment int, content binary"
_POSTING = pa.schema([("shingle", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int32()), ("at", pa.int32())])
POSTING = "shingle long, doc_id long, size int, at int"
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])
PAIR = "a long, b long"
_MEETING = pa.schema([*_PAIR, *_POSTING])
MEETING = f"{PAIR}, {POSTING}"


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words, similar from ``percent`` per cent on."""

    words: int = 5
    percent: int = 80

    def least_size(self, size):
        """The fewest shingles of a set similar to one of ``size``; also the fewest in common."""
        return -(-self.percent * size // 100)

    def least_overlap(self, a, b):
        """The fewest shingles that similar sets of these sizes share."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def prefix(self, size: int) -> int:
        return size - self.least_size(size) + 1

    def long_prefix(self, size: int) -> int:
        """So many of the rarest shingles that similar sets share ``percent`` / 1000 of the smaller set among them."""
        return size - self.least_size(size) - (-self.percent * size // 1000)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTER_BYTES // 4)).astype(np.int64)


def _describe(n_words: int):
    """A row for each document, then the shingle counts of the task."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTER_BYTES // 4, np.uint32), set()
        for batch in batches:
            rows = []
            for doc_id, text_hash, (words, shingles) in zip(
                    *[c.to_pylist() for c in batch.columns[:2]], shingle_sets(batch.column(2), n_words)):
                digest = xxhash.xxh3_128_digest(words.tobytes())
                spread = np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=HISTOGRAM)
                rows.append({"doc_id": doc_id, "text_hash": text_hash, "digest": digest, "n_shingles": len(shingles),
                             "histogram": np.minimum(spread, 255).astype(np.uint8).tobytes()})
                if digest not in seen:
                    seen.add(digest)
                    np.add.at(counts, _slots(shingles), np.uint32(1))
            yield pa.RecordBatch.from_pylist(rows, _INFO)
        yield pa.RecordBatch.from_pylist(bit_filters.segments(counts.view(np.uint8)), _INFO)

    return describe


def _add_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.view(np.uint32) + b.view(np.uint32)).view(np.uint8)


def _prefixes(shared, rule: Similarity, length):
    """The rarest shingles of each text with their places in the order, as many as ``length`` gives for its size."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            parts = []
            for doc_id, (_, shingles) in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), rule.words)):
                size = len(shingles)
                if size:
                    first = shingles[np.argsort(counts[_slots(shingles)], kind="stable")[:length(size)]]
                    parts.append((first.view(np.int64), np.full(len(first), doc_id), np.full(len(first), size),
                                  np.arange(len(first))))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*parts), _POSTING)], schema=_POSTING)

    return post


def may_link(rule: Similarity, size_a, at_a, size_b, at_b):
    """Length and positional filter for sets whose first common shingle is at these
    places: no more than the rest of the shorter one can be shared."""
    return ((np.minimum(size_a, size_b) >= rule.least_size(np.maximum(size_a, size_b)))
            & (np.minimum(size_a - at_a, size_b - at_b) >= rule.least_overlap(size_a, size_b)))


def _meet_leaders(rule: Similarity, leaders: int):
    """Pairs each document with the first ``leaders`` ones of every shingle, and passes on
    the postings of crowds: shingles with more documents than these pairs compare in full.

    Rows come sorted by shingle and document.  Only the first documents of the last
    shingle are carried to the next batch, whatever the size of a group.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, passed_on = np.zeros((4, 0), np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([carried, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            shingle, doc_id, size, at = rows
            starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            lengths = np.diff(np.r_[starts, len(shingle)])
            start = np.repeat(starts, lengths)
            place = np.arange(len(shingle)) - start
            found = []
            for k in range(leaders):
                b = np.flatnonzero(place > k)
                a = start[b] + k
                good = may_link(rule, size[a], at[a], size[b], at[b]) & (doc_id[a] != doc_id[b])
                found.append(np.stack([doc_id[a[good]], doc_id[b[good]]]))
            crowded = np.repeat(lengths > leaders + 1, lengths)
            if passed_on:
                crowded[:carried.shape[1]] = False
            carried, passed_on = rows[:, starts[-1]:starts[-1] + leaders + 1], lengths[-1] > leaders + 1
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            for columns, schema in ((pairs, _PAIR), (rows[:, crowded], _POSTING)):
                given = {f.name: pa.array(c, f.type) for c, f in zip(columns, schema)}
                yield pa.RecordBatch.from_arrays(
                    [given.get(f.name, pa.nulls(columns.shape[1], f.type)) for f in _MEETING], schema=_MEETING)

    return meet


def _near_histograms(rule: Similarity):
    """Suffix filter: sets whose shingles fall too differently into hash ranges differ
    in too many shingles."""
    def near(size_a: pa.Array, spread_a: pa.Array, size_b: pa.Array, spread_b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, HISTOGRAM).astype(np.int16)
                for s in (spread_a, spread_b))
        sizes = size_a.to_numpy(), size_b.to_numpy()
        return pa.array(np.abs(a - b).sum(axis=1) <= sizes[0] + sizes[1] - 2 * rule.least_overlap(*sizes))

    return F.arrow_udf(near, "boolean").asNondeterministic()


def suffix_filter(pairs: DataFrame, info: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs whose set histograms allow the similarity."""
    for side in ("a", "b"):
        pairs = pairs.join(info.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                       F.col("histogram").alias(f"spread_{side}")), side)
    return pairs.where(_near_histograms(rule)("size_a", "spread_a", "size_b", "spread_b")).select("a", "b")


def _compare(rule: Similarity):
    """Compares the members of each sorted (leader, part) with the leader, which comes first."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, leader = None, None
        for batch in batches:
            links = []
            for a, part, b, (_, shingles) in zip(
                    *[c.to_pylist() for c in batch.columns[:3]], shingle_sets(batch.column(3), rule.words)):
                if (a, part) != at:
                    at, leader = (a, part), shingles
                elif a != b:
                    shared = len(np.intersect1d(leader, shingles, assume_unique=True))
                    if 100 * shared >= rule.percent * (len(leader) + len(shingles) - shared):
                        links.append({"a": a, "b": b})
            yield pa.RecordBatch.from_pylist(links, _PAIR)

    return compare


def verify(pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """The distinct ``pairs`` (leader ``a``, member ``b``) that are similar.

    Members are dealt to parts of about ``MEMBERS``, each of which receives the text of
    its leader, so a leader with many members is no single task.  Texts without pairs are
    not shuffled.
    """
    count = pairs.groupBy(F.col("a").alias("of")).agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(count, F.col("a") == F.col("of")).select(
        "a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    seats = dealt.unionByName(dealt.select("a", "part", F.col("a").alias("b")).distinct())
    paired = may_hold(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id")))
    seated = (texts.where(paired(F.xxhash64("doc_id"))).join(seats, F.col("doc_id") == F.col("b")).select("a", "part", "b", "text")
              .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b") != F.col("a")))
    return seated.mapInArrow(_compare(rule), PAIR)


def open_crowds(crowds: DataFrame, linked: DataFrame) -> DataFrame:
    """The postings of ``crowds`` whose documents no link connects so far.

    A key with more documents than leaders has pairs that the first round left out.
    Those within one component need no comparison.
    """
    grouped = stored(crowds.join(linked, F.col("doc_id") == F.col("node"), "left")
                     .select("shingle", "doc_id", "size", "at", F.coalesce("component", "doc_id").alias("component")))
    split = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return grouped.join(split.where("low < high").select("shingle"), "shingle")


def with_company(postings: DataFrame, rule: Similarity) -> DataFrame:
    """The ids of documents that can have a similar one, by how many shingles of their long prefix others have too.

    A similar document has at least ``percent`` per cent of the size, so the smaller of
    the two shares this part of ``percent`` / 1000.
    """
    met = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    return (postings.join(met, "shingle").groupBy("doc_id", "size").count()
            .where(100_000 * F.col("count") >= rule.percent ** 2 * F.col("size")).select("doc_id"))


def _shingle_sets(rule: Similarity):
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingles.view(np.int64) for _, shingles in shingle_sets(texts, rule.words)], pa.list_(pa.int64()))

    return F.arrow_udf(sets, "array<long>").asNondeterministic()


def telling_postings(texts: DataFrame, unsettled: DataFrame, rule: Similarity) -> DataFrame:
    """The rarest shingles of the ``unsettled`` documents, by their exact numbers among these.

    Shingles that occur in one component only come first in the order.  They take their
    places but are left out, as they lead to no other component.
    """
    each = stored(texts.join(unsettled, "doc_id").select("doc_id", "component", _shingle_sets(rule)("text").alias("shingles"))
                  .select("doc_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    across = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low < high").select("shingle", "n")
    document = Window.partitionBy("doc_id")
    at = F.col("size") - F.count("*").over(document) + F.row_number().over(document.orderBy("n", "shingle")) - 1
    return (each.join(across, "shingle").withColumn("at", at)
            .where(100 * (F.col("size") - F.col("at")) >= rule.percent * F.col("size"))
            .select("shingle", "doc_id", "size", "at", "component"))


def separate_pairs(postings: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs from different components that share a shingle and pass the length and positional filters."""
    x, y = postings.alias("x"), postings.alias("y")
    larger, smaller = F.greatest("x.size", "y.size"), F.least("x.size", "y.size")
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    alike = ((100 * smaller >= rule.percent * larger)
             & ((100 + rule.percent) * left >= rule.percent * (F.col("x.size") + F.col("y.size"))))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & alike)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def leader_pairs(postings: DataFrame, rule: Similarity, leaders: int = LEADERS) -> tuple[DataFrame, DataFrame]:
    """The pairs of each document with the leaders of its keys, and the postings of keys that have more pairs.

    Both come from one pass, so the postings are shuffled once and never stored whole.
    """
    met = stored(postings.repartition("shingle").sortWithinPartitions("shingle", "doc_id")
                 .mapInArrow(_meet_leaders(rule, leaders), MEETING))
    return (stored(met.where("a is not null").select("a", "b").distinct()),
            met.where("a is null").select("shingle", "doc_id", "size", "at"))


def rare_first_links(texts: DataFrame, sizes: DataFrame, described: DataFrame, rule: Similarity) -> DataFrame:
    """All links between ``texts`` that components need, found through their rarest shingles."""
    counts = bit_filters.collect_merged(described.where("segment is not null").select("segment", "content"),
                                        1, COUNTER_BYTES, _add_counts).view(np.uint32)[0]
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    first, crowds = leader_pairs(texts.mapInArrow(_prefixes(shared, rule, rule.prefix), POSTING), rule)
    links = stored(verify(stored(suffix_filter(first, sizes, rule)), texts, rule))
    crowds = stored(open_crowds(crowds, components(links)))
    if crowds.isEmpty():
        return links
    large = stored(crowds.groupBy("shingle").count().where(F.col("count") > MORE_LEADERS + 1).select("shingle"))
    pairs, _ = leader_pairs(crowds.join(large, "shingle", "left_anti").select("shingle", "doc_id", "size", "at"), rule, MORE_LEADERS)
    unsettled = stored(crowds.join(large, "shingle", "left_semi").select("doc_id", "component").distinct())
    if not unsettled.isEmpty():
        heads = stored(texts.join(unsettled, "doc_id", "left_semi").mapInArrow(
            _prefixes(shared, rule, rule.long_prefix), POSTING))
        unsettled = stored(unsettled.join(with_company(heads, rule), "doc_id"))
        pairs = pairs.unionByName(separate_pairs(stored(telling_postings(texts, unsettled, rule)), rule))
    more = stored(suffix_filter(pairs.distinct().join(first, ["a", "b"], "left_anti"), sizes, rule))
    return links if more.isEmpty() else links.unionByName(verify(more, texts, rule))


def text_hash(text: str = "text") -> Column:
    """Tells the texts of documents that share an id apart."""
    return F.xxhash64(F.col(text).cast("binary"))


def link_texts(docs: DataFrame, rule: Similarity, find_links=rare_first_links) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``root`` of every document.

    ``find_links`` takes the distinct texts, their sizes, the descriptions of all documents
    with the shingle counts, and the rule.

    Each distinct text is a node of the graph.  Its number is the smallest id of its
    copies, or a hash where several texts have that id.  ``root`` is one node of the
    component; it is null for documents without shingles and for texts without any id.
    """
    key = ["doc_id", "text_hash"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    described = stored(texts.mapInArrow(_describe(rule.words), INFO))
    info = described.where("segment is null").select(*key, "digest", "n_shingles", "histogram")
    classes = stored(info.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct(*key))).alias("first"))
        .select("digest", F.col("first.doc_id").alias("class"), F.col("first.text_hash").alias("class_hash")))
    copies = stored(info.join(classes, "digest").where("doc_id != class or text_hash != class_hash").select(*key))
    several = classes.where("class is not null").groupBy("class").count().where("count > 1").select("class")
    # Texts that share their id with others, with numbers of their own.
    shared_ids = stored(classes.join(several, "class").select(
        F.col("class").alias("doc_id"), F.col("class_hash").alias("text_hash"),
        F.xxhash64("class", "digest").alias("number")))

    def numbered(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(shared_ids, key, "left").select(
            F.coalesce("number", "doc_id").alias("doc_id"), *columns)

    firsts = numbered(texts.where("doc_id is not null").join(copies, key, "left_anti"), "text")
    sizes = numbered(info, "n_shingles", "histogram")

    linked = components(find_links(firsts, sizes, described, rule))
    nodes = numbered(classes.select("digest", F.col("class").alias("doc_id"), F.col("class_hash").alias("text_hash"), "class"),
                     "digest", "class").withColumnRenamed("doc_id", "number")
    rooted = nodes.join(linked, F.col("number") == F.col("node"), "left").select(
        "digest", "class", F.coalesce("component", "number").alias("root"))
    if not shared_ids.isEmpty():  # a hash can be the smallest number of a component whose smallest id is another's
        rooted = stored(rooted)
        least = rooted.groupBy(F.col("root").alias("of")).agg(F.min("class").alias("least"))
        rooted = rooted.join(least, F.col("root") == F.col("of"), "left").select("digest", F.col("least").alias("class"), "root")
    else:
        rooted = rooted.select("digest", F.col("root").alias("class"), "root")
    return info.join(rooted, "digest", "left").select(
        *key, "n_shingles", F.coalesce("class", "doc_id").alias("component_id"), "root")


def link_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``.  The component is the smallest id that a
    document reaches through links.  Null texts and texts without words have no
    shingles and link with nothing.  Repeated rows are exact copies, and different texts
    with one id are compared like any others.  Documents without an id join the component
    of their exact copies only, and an empty table gives an empty result.
    """
    return link_texts(docs, rule).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The documents with the smallest id of each component, with their own columns.

    Of near copies that share this id, and of rows that repeat an id and its text, one
    stays.  Documents without an id stay.
    """
    found = stored(link_texts(docs, rule).where("doc_id is not null"))
    best = found.where("root is not null").groupBy(F.col("root").alias("of")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("best"))
    gone = stored(found.join(best, F.col("root") == F.col("of")).where(F.struct("doc_id", "text_hash") != F.col("best"))
                  .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    may_go = may_hold(gone.select(F.xxhash64("gone_id", "gone_hash")))(
        F.xxhash64(F.col("doc_id").cast("long"), text_hash()))
    # Most documents stay, and the filter tells so without shuffling their texts.
    kept = docs.where(~may_go).union(docs.where(may_go).join(
        gone, (F.col("doc_id") == F.col("gone_id")) & (text_hash() == F.col("gone_hash")), "left_anti"))
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)
