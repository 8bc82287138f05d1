"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

Tier one is a broadcast table of the pieces (text between spaces) that are
frequent in the corpus, with their token counts.  Tier two is each worker's
own cache, filled by encoding the pieces that tier one lacks.  No text or
piece is ever shuffled for counting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotwise.llm.texts import bounded_batches, slabs

#: Entries of the broadcast table, and letters of each, at most: some 3 MB.
FREQUENT, LETTERS = 50_000, 24
#: Pieces that a worker's own cache holds before it starts afresh from the broadcast table.
CACHED = 500_000
#: Each task reports so many of its most frequent pieces.
REPORTED = 5_000

PIECES = re.compile(r" *[^ ]+| +")


@lru_cache(maxsize=2)
def _processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


class PieceLengths:
    """Counts tokens of texts by the lengths of their pieces.

    No token of the vocabulary holds a space after another character, so the
    pieces of a text are encoded independently.
    """

    def __init__(self, path: str, frequent: dict[str, int]):
        self.model, self.frequent, self.known = _processor(path), frequent, dict(frequent)

    def learn(self, texts: list[str]) -> None:
        """Encode the pieces of ``texts`` that neither tier knows."""
        new: set[str] = set()
        for text in texts:
            new.update(text.split(" "))
        if len(self.known) > CACHED:
            self.known = dict(self.frequent)
        fresh = list(new.difference(self.known))
        self.known.update(zip(fresh, map(len, self.model.encode(fresh, num_threads=1))))

    def count(self, text: str) -> int:
        """Tokens of a learned text."""
        pieces = text.split(" ")
        if "▁" in text:  # the vocabulary's own sign for a space
            return len(self.model.encode(text))
        if "" in pieces:  # several spaces in a row, or one at an end, join the piece after them
            return sum(self._spaced(p) for p in PIECES.findall(" " + text)) if text else 0
        return sum(map(self.known.__getitem__, pieces))

    def _spaced(self, piece: str) -> int:
        """Tokens of a piece with all its leading spaces, the first of which the model adds itself."""
        return len(self.model.encode(piece[1:])) if len(piece) > 1 else 1


def frequent_pieces(docs: DataFrame, path: str, size: int = FREQUENT) -> dict[str, int]:
    """The most frequent pieces of the whole corpus with their token counts, at most ``size``.

    Every task counts the pieces of all its texts and reports its commonest
    ``REPORTED``; only those summaries are merged.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for _, texts in slabs(batches):
            for text in texts:
                counts.update(text.split(" "))
            if len(counts) > CACHED:
                counts = Counter(dict(counts.most_common(CACHED // 4)))
        top = [(p, n) for p, n in counts.most_common(REPORTED) if 0 < len(p) <= LETTERS and n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    rows = (docs.select("text").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "piece").limit(size).collect())
    pieces = [r.piece for r in rows]
    return dict(zip(pieces, map(len, _processor(path).encode(pieces, num_threads=1)))) if pieces else {}


#: Of this Python worker: the tokenizer and broadcast table last used, and their lookup.
_current: list = [None, None, None]


def _worker_lengths(path: str, frequent: Broadcast) -> PieceLengths:
    """The worker's lookup, kept between tasks of one job."""
    if _current[0] != path or _current[1] is not frequent:
        _current[:] = [path, frequent, PieceLengths(path, frequent.value)]
    return _current[2]


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``path`` names a sentencepiece model that every executor can read.  No
    begin or end tokens are counted.  Null and empty texts have 0 of both.
    """
    bounded_batches(docs.sparkSession)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _worker_lengths(path, frequent)
        for part, texts in slabs(batches):
            lengths.learn(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(map(lengths.count, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
