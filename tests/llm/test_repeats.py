"""Removal of repeated passages against a window-by-window loop over made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from lotwise.llm import repeats

SCHEMA = "doc_id long, text string"


def _text_order(data: bytes) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(data, 42)).astype(np.int64))


def _expected(rows):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    docs.sort(key=lambda d: (d[0] is None, d[0] or 0, _text_order(d[1])))
    seen, out = set(), []
    for doc_id, data in docs:
        gone = bytearray(len(data))
        for i in range(len(data) - repeats.WINDOW + 1):
            window = data[i:i + repeats.WINDOW]
            if window in seen:
                gone[i:i + repeats.WINDOW] = b"\1" * repeats.WINDOW
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _found(df):
    rows = repeats.remove_repeats(df).collect()
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows), key=str)


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(40)]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(6)] + ["a" * 150, "ab" * 90]
    rows = []
    for i in range(150):
        parts = [rng.choice([*passages, *[" ".join(rng.choices(words, k=9))] * 12]) for _ in range(rng.randint(0, 9))]
        rows.append((i if i % 17 else None, " ".join(parts) if i % 13 else None))
    return [*rows, *rows[:10], (5, "x" * 300), (6, "y" * 99), (7, "y" * 100)]


@pytest.mark.parametrize(("hot", "share"), [(repeats.HOT, repeats.SHARE_BYTES), (3, 2000)])
def test_matches_a_loop_over_all_windows(spark, monkeypatch, hot, share):
    monkeypatch.setattr(repeats, "HOT", hot)
    monkeypatch.setattr(repeats, "SHARE_BYTES", share)
    rows = _rows()
    assert _found(spark.createDataFrame(rows, SCHEMA)) == _expected(rows)


def test_first_copy_stays_and_extra_columns_do_not_matter(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    df = spark.createDataFrame([(2, f"later {passage}", 1), (1, f"{passage} first", 2)], "doc_id long, text string, block int")
    kept = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(df).collect()}
    assert kept == {1: f"{passage} first", 2: "later "}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_previous_and_next_smaller_positions_decide():
    data = np.frombuffer(b"q" * 100 + bytes(range(100)) + b"q" * 100, np.uint8)
    windows = np.array([0, 100, 200])
    assert repeats.have_earlier_match(data, windows, np.array([0, 1, 2])).tolist() == [False, False, True]
    assert repeats.have_earlier_match(data, windows, np.array([2, 1, 0])).tolist() == [True, False, False]
