"""Conversation repair against a search over all edits.  All messages are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from seedledger.llm import dialogue
from seedledger.llm.dialogue import repair, transcript_digests

MESSAGES = "conv_id long, turn long, role string, text string"
SOUND = {"".join(p) for n in range(5) for p in (["ua"] * n, ["s"] + ["ua"] * n if n else [])}


def cheapest(rows):
    """Tries every combination of edits; ``rows`` has (role, text, fault)."""
    best = None
    options = []
    for role, text, fault in rows:
        extra = 5 if fault == "truncated" else 0
        ways = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", [(role, text)]), *[(extra + 1, "R", [(r, text)]) for r in ("user", "assistant")]]
        options.append([(c + 5 * len(i), "I" * len(i) + l, [(r, "") for r in i] + m)
                        for c, l, m in ways for i in ((), ("user",), ("assistant",))])
    options.append([(0, "", []), (5, "I", [("user", "")]), (5, "I", [("assistant", "")])])
    for choice in itertools.product(*options):
        messages = [m for _, _, ms in choice for m in ms]
        if "".join(r[:1] or "?" for r, _ in messages) in SOUND:
            found = (sum(c for c, _, _ in choice), "".join(l for _, l, _ in choice), messages)
            best = min(best or found, found, key=lambda f: f[:2])
    return best


@pytest.mark.parametrize("block_bits", [1, 10])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(dialogue, "BLOCK_BITS", block_bits)  # short blocks put runs together
    rng = random.Random(5)
    texts = [("Good day.", None), ("and then", "truncated"), (" \n", "blank"), ("Why?\t", None), ("", "blank")]
    rows, want = [], {}
    for conv_id in range(60):
        seen, judged = set(), []
        for turn in range(rng.randrange(1, 5)):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""])
            text, fault = rng.choice(texts)
            fault = "duplicate" if fault != "blank" and (role, text) in seen else fault
            seen.add((role, text))
            judged.append((role, text, fault))
            rows.append((conv_id, turn, role, text))
        cost, audit, messages = cheapest(judged)
        faults = [f for *_, f in judged]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        want[conv_id] = (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, messages)
    random.Random(1).shuffle(rows)
    found = repair(spark.createDataFrame(rows, MESSAGES))
    messages = {}
    for r in found.messages.orderBy("at").collect():
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, messages.get(r.conv_id, []))
           for r in found.report.collect()}
    assert got == want
    digests = {r.conv_id: r.digest for r in transcript_digests(found.messages).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in m).encode()).hexdigest() for k, m in messages.items()}


def test_odd_rows(spark):
    long_text = "word " * 60_000 + "."
    rows = [(None, None, None, None, 1), (None, 1, "user", "Hello.", 2), (None, 1, "user", "Hello.", 2),
            (None, 7, "assistant", long_text, 3), (1, None, None, "x.", 4), (1, 3, "assistant", None, 5)]
    found = repair(spark.createDataFrame(rows, MESSAGES + ", audit int"))
    assert {tuple(r) for r in found.report.select("conv_id", "gaps", "blank", "duplicate", "illegal", "cost", "audit").collect()} == {
        (None, 5, 1, 1, 2, 4, "DKDK"), (1, 0, 1, 0, 1, 4, "DD")}
    assert [(r.role, r.text) for r in found.messages.orderBy("at").collect()] == [("user", "Hello."), ("assistant", long_text)]
    nothing = repair(spark.createDataFrame([], MESSAGES))
    assert nothing.report.count() == nothing.messages.count() == transcript_digests(nothing.messages).count() == 0


def test_invalid_utf8_is_kept(spark):
    rows = spark.range(2).selectExpr("1L conv_id", "id turn", "if(id = 0, 'user', 'assistant') role",
                                     "cast(unhex(if(id = 0, 'FF2E', '412E')) as string) text")
    found = transcript_digests(repair(rows).messages).first()
    assert found.digest == hashlib.sha256(b"user:\xff.\nassistant:A.").hexdigest()
