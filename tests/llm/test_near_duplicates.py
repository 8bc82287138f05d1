"""Fingerprints, their neighbours and linked groups against brute force on small made-up rows."""

import math
import random

import numpy as np
import pytest
import xxhash

from lotwise.llm import blocks, fingerprints, simhash_dedup, vector_dedup
from lotwise.llm.components import connected_components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(8, 30)), (1, 2), (2, 3), (3, 1), (50, 50), (2, 1), (60, None)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    want = _roots({n for link in real for n in link}, real)
    assert {n: got.get(n, n) for n in want} == want


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.mark.parametrize("full", [blocks.FULL, 4])
def test_close_pairs_lose_none_when_files_are_split(spark, full):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(12)}
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    got = {(r.a % (1 << 64), r.b % (1 << 64)) for r in blocks.close_pairs(df, 3, full).collect()}
    want = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= 3}
    assert {frozenset(p) for p in got} == want


def test_simhash_counts_repeats_and_lowers_ascii_only():
    text = "A b\tC\x0bd  É a b c"
    words = ["a", "b", "c", "d", "É", "a", "b", "c"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 6)
    assert simhash_dedup.fingerprint(text) % (1 << 64) == want
    assert simhash_dedup.fingerprint(" \n") == simhash_dedup.fingerprint("") == 0
    assert simhash_dedup.fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)


def _documents():
    rng = random.Random(4)
    base = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=400)) for _ in range(5)]
    rows = [(i, base[i % 5] if i % 3 else base[i % 5].replace("w1 ", f"x{i} ", 1)) for i in range(60)]
    return [*rows, (60, None), (61, ""), (None, " "), (None, base[0]), (3, base[1]), (3, base[1]), (70, "alone here")]


def test_document_groups_match_all_pairs(spark):
    rows = _documents()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as fp", "2 as component_id")
    got = sorted(((r.doc_id, r.fp, r.component_id) for r in simhash_dedup.near_duplicates(df).collect()), key=str)
    prints = [simhash_dedup.fingerprint(t or "") for _, t in rows]
    close = [(a, b) for a in set(prints) for b in set(prints) if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    roots = _roots(set(prints), close)
    least = {}
    for (doc_id, _), fp in zip(rows, prints):
        if doc_id is not None:
            least[roots[fp]] = min(doc_id, least.get(roots[fp], doc_id))
    assert got == sorted(((d, fp, least.get(roots[fp])) for (d, _), fp in zip(rows, prints)), key=str)

    kept = simhash_dedup.without_near_duplicates(df)
    assert kept.columns == df.columns and kept.count() == len(set(roots.values()))


def test_unlike_documents_without_an_id_or_with_the_same_one_stay(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=50)) for _ in range(8)]
    rows = [*((None, t) for t in texts[:4]), *((5, t) for t in texts[4:]), (None, texts[0]), (5, texts[4]), (6, texts[5]), (7, texts[1])]
    kept = simhash_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.doc_id) == sorted([(texts[1], 7), *((t, 5) for t in texts[4:])])
    assert sorted(r.text for r in kept if r.doc_id is None) == sorted([texts[0], *texts[2:4]])


def test_edited_likeness_follows_descending_ids(spark):
    rng = random.Random(5)
    rows = [(i * 3, " ".join(rng.choices([f"mot{j}é" for j in range(5000)], k=rng.randint(50, 120)))) for i in range(40)]
    rows += [(None, "last in line"), (1, None), (2, "ab")]
    got = {r.doc_id: r for r in fingerprints.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    import hashlib
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text)
    long = [r for r in got.values() if r.n_chars > 100]
    assert min(r.near_edited for r in long) > max(r.near_next for r in long)


def _plain_fingerprint(text):
    """The weighted vote of each distinct word, bit by bit."""
    votes, total = [0] * 256, 0
    words = text.encode().lower().split()
    for word in set(words):
        weight = min(len(word), 12) ** 2 * round(8 + 8 * math.log(words.count(word)))
        digest = int.from_bytes(b"".join(xxhash.xxh3_128_digest(word, seed) for seed in (0, 1)), "big")
        total += weight
        for i in range(256):
            votes[i] += weight * (digest >> 255 - i & 1)
    return sum(1 << 255 - i for i in range(256) if 2 * votes[i] > total)


def test_fingerprints_and_likeness_match_a_plain_vote(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices([f"Mot{j}é" for j in range(200)], k=rng.randint(1, 90)))) for i in range(30)]
    rows += [(40, ""), (41, "one"), (42, "word " * 3000)]
    got = {r.doc_id: r for r in fingerprints.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ordered = sorted(rows, reverse=True)
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(text) // 3
        own, edited, after = map(_plain_fingerprint, (text, text[:len(text) - n] + following[:n], following))
        assert (got[doc_id].fingerprint, got[doc_id].edited_fingerprint) == (f"{own:064x}", f"{edited:064x}")
        assert got[doc_id].near_edited == 1 - (own ^ edited).bit_count() / 256
        assert got[doc_id].near_next == 1 - (own ^ after).bit_count() / 256


@pytest.mark.parametrize(("radius", "full"), [(8, 4096), (8, 3), (0, 4096), (1, 2), (20, 4096)])
def test_search_finds_every_fingerprint_within_the_radius_once(spark, radius, full):
    rng = random.Random(6)
    base = [rng.getrandbits(256) for _ in range(5)] + [0]
    prints = sorted({f"{b ^ sum(1 << i for i in rng.sample(range(256), rng.randint(0, 14))):064x}" for b in base for _ in range(20)})
    rows = [*prints, prints[0], None]
    df = spark.createDataFrame([(p,) for p in rows], "fingerprint string")
    asked = spark.createDataFrame([(p,) for p in [*prints[::3], prints[0], None]], "fingerprint string")
    got = sorted(tuple(r) for r in fingerprints.within_radius(asked, df, radius, full).collect())
    want = [(a, b, (int(a, 16) ^ int(b, 16)).bit_count(), rows.count(b)) for a in prints[::3] for b in prints]
    assert got == [x for x in sorted(want) if x[2] <= radius]


def test_near_rows_are_counted_with_copies(spark):
    docs = spark.createDataFrame([(1, "0" * 64, "a"), (2, "0" * 63 + "3", "b"), (3, "f" * 64, "c"), (4, None, "d")], "doc_id long, fingerprint string, query string")
    prints = docs.unionByName(docs.where("doc_id = 2"))
    got = {r.doc_id: (r.n_near, r["query"]) for r in fingerprints.count_near(docs, prints, 2).collect()}
    assert got == {1: (3, "a"), 2: (3, "b"), 3: (1, "c"), 4: (0, "d")}
    assert fingerprints.count_near(docs, prints.limit(0)).agg({"n_near": "sum"}).first()[0] == 0


@pytest.mark.parametrize("sizes", [{}, {"cell": 20, "chunk": 8}])
def test_vector_links_match_all_pairs(spark, sizes):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(200):
        near = rng.normal(size=8) if i % 4 == 0 else near + rng.normal(size=8) * 0.1
        rows.append((i, near.tolist(), int(i % 8 // 4)))
    rows += [(300, rows[5][1], rows[5][2]), (301, rows[5][1], rows[5][2]), (302, [0.0] * 8, 0), (303, None, 0), (304, [None] + [1.0] * 7, 0),
             (305, [float("nan")] + [1.0] * 7, 0), (306, [float("inf")] + [1.0] * 7, 0), (307, rows[5][1], None), (308, [1.0], 0), (309, [2.0], 0), (310, [], 1)]

    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v) / np.linalg.norm(v)
    units = {i: (unit(v), label) for i, v, label in rows}
    links = [(a, b) for a, (u, k) in units.items() for b, (v, m) in units.items()
             if a != b and k is not None and k == m and u is not None and v is not None and len(u) == len(v) and u @ v >= 0.93]
    roots = _roots(units, links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "0 as kind", "'x' as cell")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(df, **sizes).collect())
    assert got == sorted((i, sum(a == i for a, _ in links), roots[i], roots[i] == i) for i in units)


def test_vectors_of_an_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
