"""Shingle sets of whole batches against those of single texts."""

import random

import pyarrow as pa
import pytest

from seedledger.llm import shingles


@pytest.mark.parametrize("piece", [1, 50, 1 << 17])
@pytest.mark.parametrize("n_words", [1, 4])
def test_sets_match_those_of_single_texts(monkeypatch, piece, n_words):
    monkeypatch.setattr(shingles, "PIECE_BYTES", piece)
    rng = random.Random(2)
    # Random bytes made up for the test: white space, controls, both cases and invalid UTF-8.
    texts = [bytes(rng.choices(b" \t\n\v\f\r\0\x1c\x85\xa0AaZz@[`{", k=rng.choice([0, 1, 3, 9, 90]))) for _ in range(400)]
    texts += [None, b"x" * 64, b"x" * 65, b"X" * 65, b"x" * 66 + b" " + b"y" * 8]
    column = pa.array([b"before", *texts], pa.binary()).slice(1)
    hashed, joined = {}, {}
    for text, (words, found) in zip(texts, shingles.shingle_sets(column, n_words), strict=True):
        want = (text or b"").lower().split()
        runs = {tuple(want[i:i + n_words]) for i in range(max(1, len(want) - n_words + 1))} if want else set()
        assert len(words) == len(want) and found.tolist() == sorted(set(found.tolist())) and len(found) == len(runs)
        assert all(hashed.setdefault(word, h) == h for word, h in zip(want, words.tolist()))
        assert joined.setdefault(frozenset(runs), found.tolist()) == found.tolist()
    assert len(set(hashed.values())) == len(hashed)


def test_words_are_no_objects_of_their_own(monkeypatch):
    """A task must not look up or keep an object for each word, which costs most of its time and memory."""
    calls = []
    whole = shingles.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(shingles.xxhash, "xxh3_64_intdigest", lambda data: calls.append(1) or whole(data))
    texts = pa.array([" ".join(f"word{i}-{j}" for i in range(200)).encode() for j in range(50)], pa.binary())
    assert all(len(found) == 197 for _, found in shingles.shingle_sets(texts, 4)) and not calls
