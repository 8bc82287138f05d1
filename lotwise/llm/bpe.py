"""BPE encoding that shares work between words with a common prefix, and the matching decoder.

The distinct words of a slab of texts form a trie.  It is walked depth first;
each node keeps only the last token of its prefix's encoding, which is enough
to extend the encoding by one more letter.  So a prefix that thousands of
words share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.texts import bounded_batches, slabs

#: Bytes that a worker's memory of encoded pieces and words may take, about, and pairs of tokens that it remembers.
REMEMBERED, PAIRS = 96 << 20, 200_000


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PrefixEncoder:
    """Encodes words by merge ranks, walking the trie of the words depth first."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], end: str = ""):
        self.vocab, self.end = vocab, end
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.longest = max(len(t.removesuffix(end) if end else t) for t in vocab)
        self.fits: dict[tuple[str, str], bool] = {}
        self.births: dict[str, tuple[int, str, str] | None] = {}
        self.states: dict[tuple[str, str], dict] = {}

    def _merge(self, symbols: list[str], least: int = 1) -> list[str]:
        """Merge the pair of the lowest rank, again and again, while more than ``least`` symbols are left."""
        while len(symbols) > least:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _birth(self, token: str) -> tuple[int, str, str] | None:
        """The merge that makes ``token`` out of its letters: rank and both halves; rank -1 for a letter, None if no merges make it."""
        if token not in self.births:
            letters = list(token.removesuffix(self.end)) if self.end else list(token)
            if self.end and token.endswith(self.end) and letters:
                letters[-1] += self.end
            halves = self._merge(letters, 2) if len(letters) > 1 else []
            rank = self.ranks.get(tuple(halves)) if len(halves) == 2 else None
            self.births[token] = (rank, *halves) if rank is not None else (-1, "", "") if len(letters) == 1 else None
        return self.births[token]

    def _follows(self, before: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own, and whole, after the token ``before``.

        Both are taken apart, latest merge first.  The tokens that then touch must not merge
        with each other before their own next merge; of equal merges the leftmost comes first.
        """
        key = (before, token)
        if len(self.fits) > PAIRS:
            self.fits.clear()
        self.fits[key] = known = self._birth(token) is not None and (not before or self._apart(before, token))
        return known

    def _apart(self, left: str, right: str) -> bool:
        never = left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right), never)
            if rank < left_until and rank <= right_until:
                return False
            (made_left, _, inner_left), (made_right, inner_right, _) = self._birth(left), self._birth(right)
            if made_left == made_right == -1:
                return True
            if made_right >= made_left:
                right, right_until = inner_right, made_right
            else:
                left, left_until = inner_left, made_left

    def _last(self, word: str, size: int, states: list[dict], end: str) -> str:
        """The last token of the encoding of the first ``size`` letters of ``word``.

        Exactly one token fits.  Mostly it is about as long as the last token
        before this letter, so such lengths are tried first.
        """
        grown, vocab, fits = len(states[size - 1][""]) + 1, self.vocab, self.fits
        for n in chain(range(grown, 0, -1), range(grown + 1, min(size, self.longest) + 1)):
            token = word[size - n:size] + end
            if token in vocab:
                before = states[size - n][""]
                fit = fits.get((before, token))
                if fit or fit is None and self._follows(before, token):
                    return token
        raise ValueError(f"the vocabulary lacks a letter of {word[:50]!r}")

    def _state(self, before: str, token: str) -> dict:
        """What is known of prefixes that end in these two tokens: ``token`` (under "") and what each next letter leads to."""
        found = self.states.get((before, token))
        if found is None:
            found = {"": token}
            if len(self.states) < PAIRS:
                self.states[before, token] = found
        return found

    def _next(self, word: str, size: int, states: list[dict], end: str = "") -> dict | str:
        """The state after the first ``size`` letters of ``word``, or the last token if the word ends there with ``end``.

        If the last token only grew, or the letter stands alone, the two last
        tokens before it settle that, so the state before remembers it.
        """
        token, earlier = self._last(word, size, states, end), states[size - 1]
        length = len(token) - len(end)
        found = token if end else self._state(states[size - length][""], token)
        if length == 1 or length == len(earlier[""]) + 1:
            earlier[word[size - 1] + end] = found
        return found

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its tokens.  Sorted words are the trie in depth-first order."""
        if len(self.states) >= PAIRS:
            self.states = {}
        before, end = "", self.end
        states = [self._state("", "")]
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word[:len(states) - 1]):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            at = len(word)
            state = states[-1]
            for size in range(shared + 1, at + (not end)):
                state = state.get(word[size - 1]) or self._next(word, size, states)
                states.append(state)
            before, tokens = word, []
            if end and at:
                token = states[at - 1].get(word[-1] + end) or self._next(word, at, states, end)
                tokens.append(token)
                at -= len(token) - len(end)
            while at:
                token = states[at][""]
                tokens.append(token)
                at -= len(token)
            tokens.reverse()
            yield word, tokens


class Memory:
    """Strings with what was worked out for them, in two halves: whatever is still in use moves to the newer half.

    Dropping the older half makes room without losing the frequent strings.
    """

    def __init__(self):
        self.newer: dict[str, str] = {}
        self.older: dict[str, str] = {}
        self.size = 0  # bytes of the newer half, about

    def add(self, new: dict[str, str]) -> None:
        self.newer.update(new)
        self.size += sum(map(sys.getsizeof, chain(new, new.values()))) + 50 * len(new)

    def unknown(self, wanted: set[str]) -> set[str]:
        """Those of ``wanted`` that are still to be worked out; the others are in the newer half afterwards."""
        missing = wanted.difference(self.newer)
        again = self.older.keys() & missing
        self.add({x: self.older[x] for x in again})
        return missing - again

    def age(self) -> None:
        self.newer, self.older, self.size = {}, self.newer, 0


class WordCodec:
    """Encodes and decodes like the tokenizer stored at ``path``: lower-case words with word-end marks."""

    #: Below this character no normalisation but lower-casing applies, and letter classes are settled.
    PLAIN = "ɐ"
    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^ \t\n\r\x0b\x0c\x85\xa0\p{L}\p{N}]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.library = Tokenizer.from_file(path)
        self.encoder = PrefixEncoder(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        self.names = {t: str(i) for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.tokens = {i: t for t, i in self.names.items()}
        self.letters = byte_letters()
        self.words, self.ids = Memory(), Memory()

    def _split(self, piece: str) -> list[str]:
        if piece.isascii() and piece.isalpha():
            return [piece if piece.islower() else piece.lower()]
        if piece.isascii() and piece.isprintable():  # such letters stand for themselves
            return self.WORDS.findall(piece.lower())
        if max(piece, default="") < self.PLAIN:
            return [w.encode().decode("latin-1").translate(self.letters) for w in self.WORDS.findall(piece.lower())]
        plain = self.library.normalizer.normalize_str(piece)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def _written(self, tokens: list[str]) -> str:
        """The ids of tokens in decimal, joined by spaces."""
        return " ".join(map(self.names.__getitem__, tokens))

    def learn(self, texts: list[str]) -> list[list[str]]:
        """Encode the pieces between spaces that are new in ``texts``, by way of the words that are new in them.

        Returns the pieces of each text, for ``encode``.
        """
        pieces = [text.split(" ") for text in texts]
        if self.words.size + self.ids.size > REMEMBERED // 2:
            self.words.age()
            self.ids.age()
        new = self.ids.unknown(set(chain.from_iterable(pieces)))
        special = [s for s in self.special if any(s in x for x in texts)]
        if special:
            marked = [p for p in new if any(s in p for s in special)]
            self.ids.add({p: self._written(self.library.encode(p, add_special_tokens=False).tokens) for p in marked})
            new.difference_update(marked)
        split = {p: self._split(p) for p in new}
        fresh = self.words.unknown(set(chain.from_iterable(split.values())))
        self.words.add({w: self._written(tokens) for w, tokens in self.encoder.encode(fresh)})
        known = self.words.newer
        self.ids.add({p: known[words[0]] if len(words) == 1 else " ".join([known[w] for w in words]) for p, words in split.items()})
        return pieces

    def encode(self, pieces: list[str]) -> str:
        """Decimal token ids of a learned text, joined by spaces."""
        return " ".join(filter(None, map(self.ids.newer.__getitem__, pieces)))

    def decode(self, ids: str) -> str:
        """The text of decimal token ids: their tokens, special ones too, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """The one codec of this Python worker for a tokenizer: words learned in one task serve the next."""
    return WordCodec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids and decoded text of every row: ``doc_id``, ``ids`` array<int>, ``decoded`` string.

    ``path`` names a tokenizers JSON file that every executor can read.  Null
    and blank texts give no ids and an empty string.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(path)
        for part, texts in slabs(batches, limit=1 << 20):
            ids = [words.encode(x) for x in words.learn(texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([np.array(x.split(), dtype=np.int32) for x in ids], pa.list_(pa.int32())),
                 pa.array(map(words.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per row: token count, and SHA-256 of the decimal ids (joined by a space) and of the decoded text.

    The digests are taken where the texts are encoded, so that neither ids nor
    decoded texts travel between processes.
    """
    bounded_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(path)
        for part, texts in slabs(batches, limit=1 << 20):
            ids = [words.encode(x) for x in words.learn(texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(words.decode(x).encode()).hexdigest() for x in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
