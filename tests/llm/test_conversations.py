"""Conversation repair against a search through all edits; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from tradeflow.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


@cache
def cheapest(signs: str, built: str = "", inserted: int = 0) -> tuple[int, str, str] | None:
    """Cost, edits and resulting roles, found by trying every edit at every turn."""
    if not re.fullmatch("s?(ua)*u?", built):
        return None
    found = [(0, "", built)] if not signs and re.fullmatch("(s?(ua)+)?", built) else []
    steps = [(5, "I", signs, role, inserted + 1) for role in "ua" if inserted < 3]
    if signs:
        sign, rest, extra = signs[0].lower(), signs[1:], 5 * signs[0].isupper()
        steps.append((2, "D", rest, "", 0))
        if sign != "x":
            steps += [(1 + extra, "R", rest, role, 0) for role in "ua"]
        if sign in ROLES:
            steps.append((extra, "K", rest, sign, 0))
    for cost, edit, rest, role, n in steps:
        if after := cheapest(rest, built + role, n):
            found.append((cost + after[0], edit + after[1], after[2]))
    return min(found, default=None)


def test_audits_are_the_cheapest_edits():
    rng = random.Random(3)
    signatures = sorted(("".join(rng.choice("ssuuuaaaoxSUAO") for _ in range(rng.randint(0, 7))) for _ in range(3000)), key=lambda s: s[::-1])
    assert list(conversations.audits(iter(signatures))) == [cheapest(s)[:2] for s in signatures]


def test_faults_audits_and_repaired_turns(spark):
    rng, rows = random.Random(4), []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randint(1, 8)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?\n ", "cut off", " \t", "", None, f"Turn {turn}.", "Zeile ", "one. two "])
            rows += [(conversation, rng.choice([turn, turn, turn * 2, None]), role, text)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, TURNS).withColumn("id", F.lit("clash")).withColumn("audit", F.lit(0)).repartition(5)
    audited = conversations.audit_conversations(turns).cache()
    found = {r.conv_id: r for r in audited.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repaired_digests(turns, audited).collect()}
    texts: dict = {}
    for r in conversations.repaired_turns(turns, audited).collect():
        texts.setdefault(r.conv_id, []).append((r.turn, f"{r.role}:{r.text}"))
    assert found.keys() == {r[0] for r in rows}
    for conversation, row in found.items():
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x in rows if c == conversation]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
        signs, faults, seen = "", [], set()
        for _, role, text in own:
            bare = text.strip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            faults.append(fault)
            sign = role[0] if role in ROLES.values() else "o"
            signs += "x" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        numbers = [t for t, _, _ in own if t is not None]
        cost, audit, roles = cheapest(signs)
        assert (row.cost, row.audit) == (cost, audit)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        left, roles, repaired = iter(own), iter(roles), []
        for edit in audit:
            text = "" if edit == "I" else next(left)[2]
            if edit != "D":
                repaired.append(f"{ROLES[next(roles)]}:{text}")
        assert [t for _, t in sorted(texts.get(conversation, []))] == repaired
        assert digests[conversation] == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    audited = conversations.audit_conversations(none)
    assert audited.count() == 0 and conversations.repaired_turns(none, audited).count() == 0
