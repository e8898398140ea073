"""Near copies found by MinHash against a comparison of all pairs."""

import random

import numpy as np

from seedledger.llm.minhash import BAND_ROWS, BANDS, band_keys, near_copies, signature
from seedledger.llm.shingle_join import Similarity

from .small import no_documents, odd_documents, prose
from .test_shingle_join import brute


def test_groups_match_all_pairs(spark):
    rng = random.Random(9)
    rows = []
    for doc_id in range(150):
        base = prose(doc_id % 7, 30 + 40 * (doc_id % 3)).split()
        for _ in range(rng.randrange(6)):  # near copies at many distances from each other
            base[rng.randrange(len(base))] = "changed" + str(rng.randrange(9))
        rows.append((doc_id, " ".join(base)))
    rows += [(200, "two words"), (201, "TWO\twords"), (202, "two"), (203, None), (204, "")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(4, 80)).collect()
    want = brute(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.component_id == r.doc_id) for r in got)


def test_odd_rows(spark):
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_copies(odd_documents(spark)).collect())
    assert [f[0] for f in found] == [0, 1, 1, 2, 3, 4, 6, 7, 8]
    assert found[1] == found[2] == (1, 76, 1, True) and found[3] == (2, 76, 1, False) and found[4] == (3, 0, 3, True)
    assert near_copies(no_documents(spark)).count() == 0


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(4)
    agreed, met = [], 0
    for _ in range(300):
        all_of = rng.integers(0, 2 ** 63, 100).astype(np.uint64) << np.uint64(1)
        a, b = signature(all_of[:90]), signature(all_of[10:])  # 80 of 100 in common
        agreed.append((a == b).mean())
        met += (band_keys(a) == band_keys(b)).any()
    assert abs(np.mean(agreed) - 0.8) < 0.01 and np.std(agreed) < 1.3 * (0.16 / (BANDS * BAND_ROWS)) ** 0.5 and met == 300
