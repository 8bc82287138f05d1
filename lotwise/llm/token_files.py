"""Token-id files: documents in id order, each shard compressed by its own Re-Pair grammar.

A shard's frequent neighbouring ids are replaced by new ids (rules), again and
again.  The file keeps the rules, the length each rule expands to and where each
document starts in the compressed ids, so one document can be decoded without
the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.bpe import byte_letters
from lotwise.llm.ranges import number_ranges
from lotwise.llm.texts import bounded_batches, slabs, stored

#: Ids of a shard, at most (or one document, if that is longer).
SHARD_IDS = 1 << 20
#: Re-Pair rounds, new rules of a round, and uses that a rule needs.
ROUNDS, RULES, USES = 8, 1800, 12
#: Pairs are looked up among the rules after a first look at 2 ** SLOT_BITS slots.
SLOT_BITS = 18
#: Rounds end when the next one would shorten the ids by less than this share.
LEAST_GAIN = 0.01
#: Runs of white space of this length are encoded on their own.
LONG_BLANKS = 50_000

SHARD = ("shard_range int, shard int, doc_ids binary, doc_starts binary, doc_tokens binary, n_tokens long, "
         "first_rule int, rules binary, rule_lengths binary, ids binary")


class ByteCodec:
    """Encodes to the ids of the byte-level tokenizers file at ``path``.

    The file's vocabulary is run by tiktoken, which gives the same ids several
    times faster.  Special strings inside a text become their special ids.
    """

    #: Repeats never give back what they took, which spares the search for other matches.
    WORDS = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++\Z|\s+(?!\S)|\s"""
    #: Texts are cut before the last character of a long run of white space, which goes with what follows.  The search
    #: for words takes back white space one character at a time, and gives up after about a million.
    BLANKS = regex.compile(rf"\p{{White_Space}}{{{LONG_BLANKS},}}+")

    def __init__(self, path: str):
        library = Tokenizer.from_file(path)
        special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in library.get_vocab(with_added_tokens=False).items() if t not in special}
        self.size = library.get_vocab_size()
        self.encoding = tiktoken.Encoding("ids of a file", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        cuts = [0, *(m.end() - 1 for m in self.BLANKS.finditer(text) if m.end() < len(text)), len(text)] if len(text) > LONG_BLANKS else [0, len(text)]
        return np.concatenate([self.encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])])


@lru_cache(maxsize=2)
def codec(path: str) -> ByteCodec:
    """The one codec of this Python worker for a tokenizer."""
    return ByteCodec(path)


def _width(ids: int) -> type:
    """The narrowest integers that hold ``ids`` different ids."""
    return np.uint16 if ids <= 1 << 16 else np.uint32


def _slots(pairs: np.ndarray, half: int) -> np.ndarray:
    """A slot for each pair of ids that take ``half`` bits each."""
    word = pairs.dtype.type
    return ((pairs * word(0x9E3779B97F4A7C15 >> (64 - 2 * half) | 1)) >> word(2 * half - SLOT_BITS)).astype(np.intp)


def compress(ids: np.ndarray, starts: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the compressed ids, the documents' starts among them, and the rules (pairs of ids).

    Rule i stands for id ``first_rule + i``.  No rule spans two documents.
    Each round replaces the most frequent pairs at once, from left to right.
    """
    # Two ids fit one integer; half as wide a one is enough for most vocabularies, and faster.
    word, half = (np.uint32, 16) if first_rule + ROUNDS * RULES <= 1 << 16 else (np.uint64, 32)
    ids, rules = ids.astype(word), []
    ends = np.zeros(len(ids) + 1, dtype=bool)
    ends[starts] = True
    ends = ends[1:]
    for _ in range(ROUNDS):
        if len(ids) < 2:
            break
        pairs = (ids[:-1] << word(half)) | ids[1:]
        ordered = np.sort(pairs[~ends[:-1]])
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        uses = np.diff(first, append=len(ordered))
        best = np.flatnonzero(uses >= USES)
        if len(best) > RULES:
            best = np.sort(best[np.argpartition(-uses[best], RULES)[:RULES]])
        if not len(best) or uses[best].sum() < len(ids) * LEAST_GAIN:
            break
        chosen = ordered[first[best]]
        likely = np.zeros(1 << SLOT_BITS, dtype=bool)  # spares most other pairs the search
        likely[_slots(chosen, half)] = True
        at = np.flatnonzero(likely[_slots(pairs, half)] & ~ends[:-1])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        same = chosen[rule] == pairs[at]
        at, made = at[same], (first_rule + sum(map(len, rules)) + rule[same]).astype(word)
        rules.append(np.stack([chosen >> word(half), chosen & word((1 << half) - 1)], axis=1))
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # overlapping pairs: take every other one
        own = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0
        at = at[own]
        ids[at] = made[own]
        ends[at] = ends[at + 1]
        keep = np.ones(len(ids), dtype=bool)
        keep[at + 1] = False
        ids, ends = ids[keep], ends[keep]
    last = np.flatnonzero(ends) + 1
    return ids, np.concatenate([[0], last[:-1]]) if len(last) else last, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)


def expansions(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every id of a shard: where its expansion starts in a pool of plain ids, and its length."""
    sizes = np.ones(first_rule + len(rules), dtype=np.int64)
    parts = [np.arange(first_rule)]
    for i, (a, b) in enumerate(rules.tolist()):
        sizes[first_rule + i] = sizes[a] + sizes[b]
        parts.append(np.concatenate([parts[x - first_rule + 1] if x >= first_rule else [x] for x in (a, b)]))
    return np.concatenate(parts), np.cumsum(sizes) - sizes, sizes


def expand(ids: np.ndarray, grammar: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The plain ids behind any stretch of compressed ids."""
    pool, starts, sizes = grammar
    n = sizes[ids]
    before = np.cumsum(n) - n
    return pool[np.repeat(starts[ids] - before, n) + np.arange(n.sum())]


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many plain ids each rule stands for."""
    sizes: list[int] = []
    for a, b in rules.tolist():
        sizes.append((sizes[a - first_rule] if a >= first_rule else 1) + (sizes[b - first_rule] if b >= first_rule else 1))
    return np.array(sizes, dtype=np.uint32)


def expand_stretch(ids: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The plain ids behind a short stretch of compressed ids, by way of the rules it uses alone."""
    def size(x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), dtype=np.int64)
        out[x >= first_rule] = lengths[x[x >= first_rule] - first_rule]
        return out

    sizes = size(ids)
    places, out = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), dtype=np.int64)
    while len(ids):
        plain = ids < first_rule
        out[places[plain]] = ids[plain]
        left, right = rules[ids[~plain] - first_rule].T
        places = places[~plain]
        ids, places = np.concatenate([left, right]), np.concatenate([places, places + size(left)])
    return out


def encode_shards(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Encode every text, end it with ``end_id`` and pack all of them in ascending doc_id order into shards.

    Null texts count as empty; rows without a doc_id come last; rows that
    repeat a doc_id are ordered by their ids.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slabs(batches):
            words = codec(path)
            ids = [np.append(words.encode(x), end_id).astype(_width(words.size)).tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(ids, pa.binary())],
                                             ["doc_id", "shard_range", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = codec(path).size
        width = _width(size)
        shards: dict[int, int] = {}
        names = [x.split()[0] for x in SHARD.split(", ")]

        def shard(span: int, rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(x, width) for _, x in rows])
            tokens = np.array([len(x) // np.dtype(width).itemsize for _, x in rows], dtype=np.int64)
            packed, starts, rules = compress(ids, np.cumsum(tokens), size)
            shards[span] = shards.get(span, -1) + 1
            least = np.iinfo(np.int64).min  # stands for a missing doc_id
            values = [span, shards[span], np.array([least if d is None else d for d, _ in rows], np.int64).tobytes(),
                      starts.astype(np.int64).tobytes(), tokens.tobytes(), len(ids), size,
                      rules.astype(np.uint32).tobytes(), rule_lengths(rules, size).tobytes(), packed.astype(_width(size + len(rules))).tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(),
                                                           pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])], names)

        rows: list[tuple[int | None, bytes]] = []
        held, span = 0, None
        for batch in batches:
            for at, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("shard_range", "doc_id", "ids"))):
                if rows and (at != span or held + len(ids) > SHARD_IDS * np.dtype(width).itemsize):
                    yield shard(span, rows)
                    rows, held = [], 0
                span = at
                rows.append((doc_id, ids))
                held += len(ids)
        if rows:
            yield shard(span, rows)

    ranged = number_ranges(docs.select(F.col("doc_id").cast("long"), "text"), count, "shard_range")
    encoded = ranged.mapInArrow(encode, "doc_id long, shard_range int, ids binary")
    return (encoded.repartitionById(count + 1, F.col("shard_range"))
            .sortWithinPartitions("shard_range", F.col("doc_id").asc_nulls_last(), "ids").mapInArrow(pack, SHARD))


def read_shards(shards: DataFrame) -> DataFrame:
    """Decode shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of the ids as little-endian 32-bit integers) of every document."""
    sizes = shards.groupBy("shard_range").agg(F.sum("n_tokens").alias("size"))
    ranges = sizes.select("shard_range", (F.sum("size").over(Window.orderBy("shard_range")) - F.col("size")).alias("range_start"))
    within = Window.partitionBy("shard_range").orderBy("shard")
    placed = (shards.select("shard_range", "shard", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("before"))
              .join(ranges, "shard_range").select("shard_range", "shard", (F.col("before") + F.col("range_start")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2).astype(np.int64)
                grammar = expansions(rules, row["first_rule"])
                packed = np.frombuffer(row["ids"], _width(row["first_rule"] + len(rules))).astype(np.int64)
                doc_ids, tokens = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "doc_tokens"))
                plain, after = memoryview(expand(packed, grammar).astype("<u4")), np.cumsum(tokens)
                sums = [zlib.crc32(plain[i:j]) for i, j in zip((after - tokens).tolist(), after.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).min), pa.array(row["start"] + after - tokens),
                     pa.array(tokens), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.join(placed, ["shard_range", "shard"]).select(
        "start", "doc_ids", "doc_tokens", "first_rule", "rules", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(shards: DataFrame, doc_ids: list[int | None]) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents with the given ids (None: those without one); no other is decoded."""
    least = np.iinfo(np.int64).min
    wanted = np.array([least if d is None else d for d in doc_ids], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, starts = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "doc_starts"))
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2).astype(np.int64)
                lengths = np.frombuffer(row["rule_lengths"], np.uint32)
                packed = np.frombuffer(row["ids"], _width(row["first_rule"] + len(rules)))
                ends = np.append(starts[1:], len(packed))
                for i in np.flatnonzero(np.isin(held, wanted)):
                    ids = expand_stretch(packed[starts[i]:ends[i]].astype(np.int64), rules, lengths, row["first_rule"])
                    yield pa.RecordBatch.from_arrays([pa.array([None if held[i] == least else held[i]], pa.int64()),
                                                      pa.array([ids], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return shards.select("doc_ids", "doc_starts", "first_rule", "rules", "rule_lengths", "ids").mapInArrow(run, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Write the shards of ``docs`` to a new folder of the shared work area; returns the stored shards."""
    return stored(encode_shards(docs, path, end_id), "token-files")
