"""Exact removal of repeated passages: every byte of a later copy goes, the first copy stays.

A byte is removed if a string of ``WINDOW`` bytes that covers it also starts
earlier in the corpus.  Suffix sorting the whole corpus at once is neither
possible nor needed:

1. Each window is filed under the least hash of its 32-byte substrings.  Equal
   windows share it, and neighbouring windows mostly do, so a text falls into
   runs of windows.  Runs whose hash occurs once in the corpus are done.
2. The other runs are dealt out by that hash.  In each share, the suffixes are
   sorted; the previous and the next smaller text position in suffix order
   are where the longest previous factor of a position can start.
3. Windows with an earlier match are sent back to their documents.

Texts travel once, in blocks of documents; each step joins its findings to the
same shuffled blocks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import bounded_batches

WINDOW, SEED_BYTES = 100, 32
#: Bytes of text in a block of documents, about.
BLOCK_BYTES = 4 << 20
#: Bytes of text for each share of the hashes, about.  A task holds one share at a time.
SHARE_BYTES = 32 << 20
#: A hash with more runs than this is shared out window by window, by the whole window's hash.
HOT = 2000
#: Bytes that are hashed at once, and whose suffixes are sorted at once, about.
SLAB, SORTED = 1 << 19, 1 << 21
#: A share of hashes has so many parts, which its task sorts one after the other.
PARTS = 256

_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_LAST = np.iinfo(np.int64).max


def _least_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mixed hash of every substring of ``SEED_BYTES`` bytes of ``data``, and the least of each window."""
    hashes, step, factor = _BYTE_CODES[data], 1, 0x9E3779B97F4A7C15
    while step < SEED_BYTES:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = step * 2, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least, wide, step = hashes, WINDOW - SEED_BYTES + 1, 1
    while step * 2 <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return hashes, np.minimum(least[:step - wide], least[wide - step:]) if step < wide else least


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The runs of windows that share a least hash: text number, first window, windows, hash, and
    whether the run may repeat itself (its least substring occurs again when the first one is past)."""
    found: list[tuple[np.ndarray, ...]] = []
    part: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        if len(text) >= WINDOW:
            part.append(i)
            size += len(text)
        if part and (size >= SLAB or i == len(texts) - 1):
            lengths = np.array([len(texts[j]) for j in part])
            starts = np.cumsum(lengths) - lengths
            hashes, least = _least_hashes(np.frombuffer(b"".join(texts[j] for j in part), np.uint8))
            windows = lengths - WINDOW + 1
            at = np.repeat(starts - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]])
            first = np.flatnonzero(new)
            of = np.searchsorted(starts, at[first], side="right") - 1
            again = (hashes[at] == least[at]) & ~np.append(new[1:], True)
            found.append((np.array(part)[of], at[first] - starts[of], np.diff(first, append=len(at)), least[at[first]],
                          np.logical_or.reduceat(again, first)))
            part, size = [], 0
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def have_earlier_match(data: np.ndarray, windows: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor of each window's position is at least ``WINDOW`` long.

    ``windows`` are positions in ``data``; ``age`` is their order in the corpus.
    Suffixes are sorted by their first ``WINDOW`` bytes, by doubling.  Common
    prefixes count up to that length, so the previous (next) smaller position
    of a suffix is close enough if it lies in the same stretch of equal prefixes.
    """
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)]).astype(np.uint64)
    ranks = padded[:len(data)].copy()
    for i in range(1, 8):
        ranks = (ranks << np.uint64(8)) | padded[i:i + len(data)]
    ranks, depth = np.unique(ranks, return_inverse=True)[1], 8
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        places = windows if depth + step == WINDOW else np.arange(len(data))
        further = np.minimum(places + step, len(data) - 1)
        ranks = np.unique((ranks[places].astype(np.int64) << 32) | ranks[further], return_inverse=True)[1]
        depth += step
    order = np.lexsort((windows, ranks))
    stretch, ages, n = ranks[order].astype(np.int64), age[order].astype(np.int64), len(order)
    falling, rising = ages + (n - stretch) * n, ages + stretch * n  # so that minima start afresh in each stretch
    previous_smaller = np.minimum.accumulate(falling) < falling
    next_smaller = np.minimum.accumulate(rising[::-1])[::-1] < rising
    out = np.zeros(n, dtype=bool)
    out[order] = previous_smaller | next_smaller
    return out


def _documents(block: pa.Table) -> tuple[list[int | None], list[bytes], np.ndarray]:
    """A block's doc_ids, texts and text hashes, in corpus order (missing ids last)."""
    block = block.combine_chunks()
    ids, hashes = block["doc_id"].fill_null(_LAST).to_numpy(), block["text_hash"].to_numpy()
    order = np.lexsort((hashes, ids))
    texts = block["text"].cast(pa.binary()).take(pa.array(order)).to_pylist()
    return block["doc_id"].take(pa.array(order)).to_pylist(), texts, hashes[order]


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(x).tobytes() for x in arrays]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


_HASHES = _schema(share=pa.int32(), block=pa.int32(), hashes=pa.binary(), runs=pa.binary())
_KNOWN = _schema(block=pa.int32(), hashes=pa.binary(), hot=pa.binary())
_RUNS = _schema(share=pa.int32(), block=pa.int32(), docs=pa.binary(), doc_ids=pa.binary(), text_hashes=pa.binary(),
                starts=pa.binary(), windows=pa.binary(), hashes=pa.binary(), wholes=pa.binary(), again=pa.binary(), content=pa.binary())
_COPIES = _schema(block=pa.int32(), docs=pa.binary(), starts=pa.binary(), ends=pa.binary())
_RESULT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove the later copies of all passages of ``WINDOW`` bytes or more from ``docs``.

    Earlier means a smaller doc_id (rows without one come last, rows that
    repeat one are ordered by a hash of their text), or an earlier start in the
    same document.  Matches are judged on the input, may overlap, and do not
    cross documents.  Returns for every row ``doc_id``, ``kept`` (the remaining
    bytes; null unless ``keep_text``: a cut may split a character), ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept_sha256``.  Null texts
    count as empty.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, shares = max(3 * tasks, size // BLOCK_BYTES + 1), max(tasks, size // SHARE_BYTES + 1)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text")).withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks)).cast("int"))

    def hash_runs(key: tuple, block: pa.Table) -> pa.Table:
        *_, hashes, again = window_runs(_documents(block)[1])
        hashes, runs = np.unique(np.concatenate([hashes, hashes[again]]), return_counts=True)
        share = (hashes % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        present, starts = np.unique(share[order], return_index=True)
        return _table([(s, key[0].as_py(), *_pack(hashes[own], runs[own].astype(np.uint32)))
                       for s, own in zip(present.tolist(), np.split(order, starts[1:]))], _HASHES)

    def dealt(df: DataFrame) -> DataFrame:
        """Rows of a share together, one share after the other in each task."""
        return df.repartitionById(tasks, F.col("share") % tasks).sortWithinPartitions("share")

    def each_share(batches):
        for _, rows in groupby((r for b in batches for r in b.to_pylist()), lambda r: r["share"]):
            yield list(rows)

    def find_shared(batches):
        for rows in each_share(batches):
            each = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
            known, of = np.unique(np.concatenate(each), return_inverse=True)
            runs = np.bincount(of, np.concatenate([np.frombuffer(r["runs"], np.uint32) for r in rows]), len(known))[of]
            end = 0
            for row, hashes in zip(rows, each):
                own, end = runs[end:end + len(hashes)], end + len(hashes)
                if (own > 1).any():
                    yield _table([(row["block"], *_pack(hashes[own > 1], own[own > 1] > HOT))], _KNOWN).to_batches()[0]

    def send_runs(block: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(shared) or not len(block):
            return _table([], _RUNS)
        number = block["block"][0].as_py()
        ids, data, text_hashes = _documents(block)
        known = np.frombuffer(b"".join(shared["hashes"].to_pylist()), np.uint64)
        hot = np.frombuffer(b"".join(shared["hot"].to_pylist()), bool)[np.argsort(known)]
        known = np.sort(known)
        of, start, windows, hashes, again = window_runs(data)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        seen: set[bytes] = set()
        firsts, copies = defaultdict(list), []

        def file(code: int, doc: int, begin: int, n: int, again: bool) -> None:
            content = data[doc][begin:begin + n + WINDOW - 1]
            if content in seen:  # the same run stands earlier in this block
                copies.append((doc, begin, n))
            else:
                seen.add(content)
                firsts[code % shares].append((doc, begin, n, code, xxhash.xxh3_64_intdigest(content), again, content))

        own = np.flatnonzero(known[place] == hashes)
        for doc, begin, n, code, more, split in zip(*(x[own].tolist() for x in (of, start, windows, hashes, again, hot[place]))):
            if split:
                for i in range(begin, begin + n):
                    file(xxhash.xxh3_64_intdigest(data[doc][i:i + WINDOW]), doc, i, 1, False)
            else:
                file(code, doc, begin, n, more)
        rows = []
        for share, found in firsts.items():
            docs_, starts, counts, codes, wholes, more, contents = zip(*found)
            own_ids = np.array([_LAST if ids[d] is None else ids[d] for d in docs_], np.int64)
            rows.append((share, number, *_pack(np.array(docs_, np.int32), own_ids, text_hashes[list(docs_)], np.array(starts, np.int32),
                                               np.array(counts, np.int32), np.array(codes, np.uint64), np.array(wholes, np.uint64), np.array(more, bool)), b"".join(contents)))
        if copies:
            rows.append((number % shares, number, *_pack(*np.array(copies, np.int32).T[:1]), None, None, *_pack(*np.array(copies, np.int32).T[1:]), None, None, None, None))
        return _table(rows, _RUNS)

    def match_runs(batches):
        for rows in each_share(batches):
            for row in rows:
                if row["content"] is None:
                    start, n = (np.frombuffer(row[c], np.int32) for c in ("starts", "windows"))
                    yield _table([(row["block"], row["docs"], *_pack(start, start + n + np.int32(WINDOW - 1)))], _COPIES).to_batches()[0]
            rows = [r for r in rows if r["content"] is not None]
            if rows:
                yield from match_share(rows)

    def match_share(rows):
        runs = {c: np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (
            ("docs", np.int32), ("doc_ids", np.int64), ("text_hashes", np.int64), ("starts", np.int32), ("windows", np.int32),
            ("hashes", np.uint64), ("wholes", np.uint64), ("again", bool))}
        runs["block"] = np.repeat([r["block"] for r in rows], [len(r["docs"]) // 4 for r in rows])
        data = np.frombuffer(b"".join(r["content"] for r in rows), np.uint8)
        rows.clear()
        sizes = runs["windows"].astype(np.int64) + WINDOW - 1
        place = np.cumsum(sizes) - sizes
        # Of runs with the same bytes, the oldest stays; the others are copies as a whole.
        order = np.lexsort((runs["starts"], runs["docs"], runs["text_hashes"], runs["doc_ids"], runs["wholes"]))
        copy = np.zeros(len(order), dtype=bool)
        copy[order[1:]] = runs["wholes"][order[1:]] == runs["wholes"][order[:-1]]
        own = np.flatnonzero(copy)
        yield from tell(runs["block"][own], runs["docs"][own], runs["starts"][own], runs["starts"][own] + runs["windows"][own] + WINDOW - 1)
        # A run that is then alone with its hash has no match, unless it repeats itself.
        _, of, count = np.unique(runs["hashes"][~copy], return_inverse=True, return_counts=True)
        left = np.flatnonzero(~copy)[(count[of] > 1) | runs["again"][~copy]]
        parts = (runs["hashes"][left] // np.uint64(shares) % np.uint64(PARTS)).astype(np.int64)
        turn = (np.cumsum(np.bincount(parts, sizes[left], PARTS)) // SORTED)[parts]
        for now in np.unique(turn):
            own = left[turn == now]
            own_sizes = sizes[own]
            begin = np.cumsum(own_sizes) - own_sizes
            content = data[np.repeat(place[own] - begin, own_sizes) + np.arange(own_sizes.sum())]
            yield from match_part({c: x[own] for c, x in runs.items()}, begin, content)

    def match_part(runs: dict[str, np.ndarray], begin: np.ndarray, content: np.ndarray):
        n = runs["windows"].astype(np.int64)
        run = np.repeat(np.arange(len(n)), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = runs["starts"][run] + inside
        # Runs of one document never overlap, so the order of runs is that of their windows too.
        in_order = np.lexsort((runs["starts"], runs["docs"], runs["text_hashes"], runs["doc_ids"]))
        old = np.empty(len(n), np.int64)
        old[in_order] = np.cumsum(n[in_order]) - n[in_order]
        later = np.flatnonzero(have_earlier_match(content, begin[run] + inside, old[run] + inside))
        if not len(later):
            return
        new = np.ones(len(later), dtype=bool)
        new[1:] = (np.diff(later) != 1) | (np.diff(run[later]) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(later)) - 1
        at, begins, ends = run[later[first]], start[later[first]], start[later[last]] + WINDOW
        yield from tell(runs["block"][at], runs["docs"][at], begins, ends)

    def tell(block: np.ndarray, docs_: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        order = np.argsort(block, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
            yield _table([(int(block[part[0]]), *_pack(docs_[part], begins[part].astype(np.int32), ends[part].astype(np.int32)))], _COPIES).to_batches()[0]

    def cut(block: pa.Table, copies: pa.Table) -> pa.Table:
        ids, data, _ = _documents(block)
        of, start, end = (np.frombuffer(b"".join(copies[c].to_pylist()), np.int32) for c in ("docs", "starts", "ends"))
        order = np.lexsort((start, of))
        removed: dict[int, list[list[int]]] = defaultdict(list)
        for doc, a, b in zip(of[order].tolist(), start[order].tolist(), end[order].tolist()):
            spans = removed[doc]
            if spans and a <= spans[-1][1]:
                spans[-1][1] = max(b, spans[-1][1])
            else:
                spans.append([a, b])
        out = []
        for i, (doc_id, text) in enumerate(zip(ids, data)):
            spans = removed.get(i, [])
            kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
            out.append((doc_id, kept if keep_text else None, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        return _table(out, _schema(doc_id=pa.int64(), kept=pa.binary(), n_bytes=pa.int64(), n_removed=pa.int64(), n_spans=pa.int64(), kept_sha256=pa.string()))

    by_block = texts.groupBy("block")
    shared = dealt(by_block.applyInArrow(hash_runs, _ddl(_HASHES))).mapInArrow(find_shared, _ddl(_KNOWN))
    runs = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_runs, _ddl(_RUNS))
    copies = dealt(runs).mapInArrow(match_runs, _ddl(_COPIES))
    return by_block.cogroup(copies.groupBy("block")).applyInArrow(cut, _RESULT)
