"""Near-copy groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seedledger.llm import shingle_join
from seedledger.llm.key_filter import may_hold
from seedledger.llm.shingle_join import Similarity, keep_one_of_each, link_documents
from seedledger.operators.components import components

from .small import DOCS, no_documents, odd_documents, prose


def brute(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, words, percent):
    rng = random.Random(3)
    rows = []
    for doc_id in range(120):
        base = prose(doc_id % 6, 40 + 30 * (doc_id % 3)).split()
        for _ in range(rng.randrange(5)):  # near copies at many distances from each other
            base[rng.randrange(len(base))] = "changed" + str(rng.randrange(9))
        rows.append((doc_id, " ".join(base)))
    rows += [(200, "two words"), (201, "TWO\twords"), (202, "two"), (203, None), (204, "")]
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, words, percent)


def test_odd_rows(spark):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in link_documents(odd_documents(spark)).collect()}
    assert (2, 76, 1) in found and (3, 0, 3) in found and (None, 56, None) in found
    kept = keep_one_of_each(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 6, 7, 8]
    assert link_documents(no_documents(spark)).count() == 0
    assert keep_one_of_each(no_documents(spark)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {
        **{i: 1 for i in range(2, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def test_clashing_schema_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "en", "s", "x")], DOCS).withColumnRenamed("lang", "component_id")
    assert keep_one_of_each(docs).collect() == docs.collect()


def test_different_texts_with_one_id(spark):
    copied, unique, near = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, copied), (2, copied), (2, unique), (3, f"{unique} end"), (4, near), (4, f"{near} end"), (4, prose(5, 80)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in link_documents(docs).collect()) == [
        (1, 1), (2, 1), (2, 2), (3, 2), (4, 4), (4, 4), (4, 4), (4, 4)]
    kept = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert len(kept) == 5 and {(1, copied), (2, unique), (4, prose(5, 80)), (4, None)} < set(kept)
    assert len({(4, near), (4, f"{near} end")} & set(kept)) == 1


def test_unlike_texts_with_a_common_passage_are_not_paired(spark, monkeypatch):
    """A crowd that shares a passage but no links must not be compared pair by pair."""
    passage, paired = prose(1, 150), []
    rows = [(i, f"{passage} {prose(100 + i, 50)}") for i in range(80)]
    rows += [(100 + i, f"{passage} {prose(100 + i, 50)} end") for i in range(70, 80)]  # each near one of the crowd
    join = shingle_join.separate_pairs

    def counted(*args):
        pairs = join(*args)
        paired.append(pairs.count())
        return pairs

    monkeypatch.setattr(shingle_join, "separate_pairs", counted)
    # Counters that tell nothing, as in a corpus with far more shingles than counters.
    monkeypatch.setattr(shingle_join.bit_filters, "collect_merged",
                        lambda *args: np.zeros((1, shingle_join.COUNTER_BYTES), np.uint8))
    got = link_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, 4, 85)
    assert paired and sum(paired) < len(rows)


def test_crowds_come_whole_and_once_with_the_pairs():
    """However the batches cut the groups, one pass gives all pairs with leaders and the postings of crowds."""
    groups = {1: 3, 2: 4, 3: 5, 4: 1, 5: 17, 6: 4}
    rows = [(key, doc_id, 10, 0) for key, n in groups.items() for doc_id in range(100 * key, 100 * key + n)]
    pairs = {(100 * key + a, 100 * key + b) for key, n in groups.items() for b in range(n) for a in range(min(b, 3))}
    for length in (1, 2, 3, 5, 7, len(rows)):
        batches = []
        for i in range(0, len(rows), length):
            cut = [pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + length]), shingle_join._POSTING)]
            batches += [pa.RecordBatch.from_arrays(cut, schema=shingle_join._POSTING),
                        pa.RecordBatch.from_pylist([], shingle_join._POSTING)]
        met = [r for b in shingle_join._meet_leaders(Similarity(), 3)(iter(batches)) for r in b.to_pylist()]
        assert {(r["a"], r["b"]) for r in met if r["a"] is not None} == pairs
        assert [(r["shingle"], r["doc_id"], r["size"], r["at"]) for r in met if r["a"] is None] == [
            r for r in rows if groups[r[0]] > 4]


def test_filter_holds_every_key_and_few_others(spark):
    keys, ids = spark.range(0, 50_000, 500), spark.range(50_000)
    found = {r.id for r in ids.where(may_hold(keys.select(F.xxhash64("id")))(F.xxhash64("id"))).collect()}
    assert set(range(0, 50_000, 500)) <= found and len(found) < 200
    none = may_hold(keys.where("id < 0").select(F.xxhash64("id")))
    assert ids.where(none(F.xxhash64("id"))).count() == 0


def test_texts_that_stay_are_not_shuffled(spark, tmp_path):
    rows = [(i, prose(i, 60)) for i in range(300)] + [(300, f"{prose(0, 60)} end")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = keep_one_of_each(spark.read.parquet(str(tmp_path / "docs")))
        moved = kept._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1:]
        assert {r.doc_id for r in kept.collect()} == set(range(300))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    texts = [part for part in moved if "text#" in part.split("FileScan")[0]]
    assert texts and all("ArrowEvalPython" in part for part in texts)
