"""Benchmark passages in documents against a plain search through small made-up texts."""

import random
import re

import pytest

from lotwise.llm import decontamination


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, items):
    for doc_id, text in docs:
        own, hit, found = _words(text), set(), set()
        for item_id, item in items:
            said = _words(item)
            n = min(len(said), 10)
            for i in range(len(said) - n + 1) if said else ():
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == said[i:i + n]:
                        hit |= set(range(at, at + n))
                        found.add(item_id)
        found.discard(None)
        yield doc_id, len(own), len(hit), len(found), sorted(map(str, found))


@pytest.mark.parametrize("keys", [decontamination.KEYS, 7])
def test_passages_match_a_plain_search(spark, monkeypatch, keys):
    monkeypatch.setattr(decontamination, "KEYS", keys)
    rng = random.Random(3)
    vocabulary = ["the", "of", "Été", "été", "42", "a", "É", "Σας", "naïve", "中文", "x1", "Run", "run"]
    line = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(vocabulary, k=n))
    items = [(i, line(n)) for i, n in enumerate([30, 25, 12, 11, 10, 10, 9, 4, 3, 0])]
    items += [(2, line(14)), (None, line(12)), (12, None), (13, items[0][1]), (110, "Unique"), (111, "two words!"), (112, "...")]
    docs = [(i, f"{line(rng.randint(0, 30))} {rng.choice(items)[1] or ''} {line(rng.randint(0, 9))}") for i in range(40)]
    docs += [(50, None), (51, ""), (52, "unique"), (53, "So two WORDS."), (None, items[0][1]), (None, items[1][1]), (5, items[3][1]), (5, items[3][1]),
             (60, items[0][1][:90]), (61, " ".join([items[2][1]] * 30)), (62, items[4][1].upper()), (63, "the of " * 400)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as key", "2 as words", "3 as of", "4 as at")
    got = decontamination.find_contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(docs, items), key=str)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some text of a few words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_contamination(docs, items.limit(0)).collect()] == [(1, 6, 0, 0, [])]
    assert decontamination.find_contamination(docs.limit(0), items).count() == 0
