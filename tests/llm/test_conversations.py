"""Repair of conversations against every possible edit of small made-up ones."""

import hashlib
import itertools
import random
import re

import pytest

from lotwise.llm import conversations as conv


def _all_edits(turns):
    """The cheapest audit and its turns, by trying every edit of every turn and every insertion."""
    new = [(), *(((r, ""),) for r in ("user", "assistant")), *itertools.product((("user", ""), ("assistant", "")), repeat=2)]
    options, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        must = not said or (role, text) in seen
        seen.add((role, text))
        stays = [(0, "K", ((role, text),)), *((1, "R", ((r, text),)) for r in ("user", "assistant"))]
        extra = 0 if said[-1:] in tuple(".!?") else 5
        own = [(conv.DELETE, "D", ()), *([] if must else [(c + extra, e, t) for c, e, t in stays])]
        options.append([(conv.INSERT * len(i) + c, "I" * len(i) + e, i + t) for i in new for c, e, t in own])
    options.append([(conv.INSERT * len(i), "I" * len(i), i) for i in new])
    best = None
    for walk in itertools.product(*options):
        cost = sum(w[0] for w in walk)
        if best is None or cost <= best[0]:
            said = [t for w in walk for t in w[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in said)):
                found = (cost, "".join(w[1] for w in walk), said)
                best = found if best is None or found[:2] < best[:2] else best
    return best


def _random_turns(rng, n):
    return [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No", " ", "Why?", "a b.", "c!"])) for _ in range(n)]


def test_cheapest_and_first_audit_of_all():
    rng = random.Random(1)
    for n in [0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 2, *[3] * 14]:
        turns = _random_turns(rng, n)
        part = conv.Part((i, role, text, 1, None) for i, (role, text) in enumerate(turns))
        audit, said = part.repaired(conv.START, None)
        assert (part.counts["cost"], audit, [(t["role"], t["text"]) for t in said]) == _all_edits(turns), turns


def test_insertions_when_they_are_cheap(monkeypatch):
    monkeypatch.setattr(conv, "INSERT", 1)
    monkeypatch.setattr(conv, "DELETE", 9)
    monkeypatch.setattr(conv, "END", [(a, b, cost // 5, edits) for a, b, cost, edits in conv.END])
    for cache in (conv.steps, conv._short_edits):
        cache.cache_clear()
    try:
        test_cheapest_and_first_audit_of_all()
    finally:
        for cache in (conv.steps, conv._short_edits):
            cache.cache_clear()


def _expected(rows):
    """Straightforward counts for one conversation, with the repair of ``Part``."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    part = conv.Part((*r, 1, None) for r in rows)
    audit, said = part.repaired(conv.START, None)
    numbers = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        kind = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None
        seen.add((role, text))
        if kind:
            faults[kind] += 1
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    text = "\n".join(f"{t['role']}:{t['text']}" for t in said)
    return (gaps, *faults.values(), illegal, part.counts["cost"], audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("long_turns", [conv.LONG_TURNS, 25])
def test_table_of_conversations_whole_and_in_parts(spark, long_turns):
    rng = random.Random(2)
    rows = []
    for conv_id, n in [(None, 5), (1, 1), (2, 120), (3, 60), (4, 25), *((i, rng.randint(1, 9)) for i in range(5, 30))]:
        said = [(rng.choice(["user", "assistant", "system", None, ""]) if rng.random() < 0.2 else ["user", "assistant"][i % 2],
                 rng.choice([None, "", "Same.", f"new {i}", f"Well, {i}.", f"é{i}!"])) for i in range(n)]
        turns = [rng.choice([None, i, i + 3, -i]) if rng.random() < 0.2 else i for i in range(n)]
        rows += [(conv_id, t, *s) for t, s in zip(turns, said)]
    rows += [(2, 7, "user", "Same.")] * 40
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "'x' as of", "'y' as audit")
    got = {r.conv_id: tuple(r)[1:] for r in conv.conversation_digests(conv.repair_conversations(df, long_turns)).collect()}
    want = {}
    for row in rows:
        want.setdefault(row[0], []).append(row[1:])
    assert got == {k: _expected(v) for k, v in want.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conv.conversation_digests(conv.repair_conversations(empty)).count() == 0
