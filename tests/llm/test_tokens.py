"""Token ids, counts and files against the tokenizer libraries themselves."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm import bpe, token_counts, token_files
from lotwise.llm.texts import tokenizer_file

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    # Deliberately odd: runs of spaces, rare white space, look-alikes, marks and the tokenizers' own special strings.
    rng = random.Random(1)
    letters = "abcdefghinorst'      \n\t.,<|>Éßİñ0123²½  　\x1c中é́ΣσAЖ\x85▁\U0001F600"
    odd = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500)]
    words = ["".join(rng.choices(["th", "er", "on", "ing", "a", "Qu", "eau", "ß"], k=rng.randint(1, 6))) for _ in range(500)]
    plain = [" ".join(rng.choices(words, k=80)) + rng.choice(["", "\n", ".", "  x"]) for _ in range(60)]
    return [*odd, *plain, "", " ", "  ", "a<|endoftext|>b <|startoftext|>", "x" * 5000, " a", "a "]


def test_trie_encoding_equals_the_library(texts):
    codec = bpe.WordCodec(tokenizer_file("word_bpe_49k.json"))
    for text, pieces in zip(texts, codec.learn(texts)):
        ids = codec.library.encode(text, add_special_tokens=False).ids
        assert codec.encode(pieces) == " ".join(map(str, ids))
        assert codec.decode(codec.encode(pieces)) == codec.library.decode(ids, skip_special_tokens=False)


def test_decoding_reads_the_ids():
    codec = bpe.WordCodec(tokenizer_file("word_bpe_49k.json"))
    ids = codec.encode(codec.learn(["plain words only"])[0]).split()
    ids[1] = ids[0]
    assert codec.decode(" ".join(ids)) == codec.library.decode(list(map(int, ids)), skip_special_tokens=False)


def test_encoding_survives_a_full_memory(monkeypatch, texts):
    monkeypatch.setattr(bpe, "REMEMBERED", 10_000)
    monkeypatch.setattr(bpe, "PAIRS", 50)
    codec = bpe.WordCodec(tokenizer_file("word_bpe_49k.json"))
    for start in range(0, 600, 40):
        part = texts[start:start + 40]
        assert [codec.encode(x) for x in codec.learn(part)] == [
            " ".join(map(str, codec.library.encode(x, add_special_tokens=False).ids)) for x in part]


def test_frequent_words_stay_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20_000)
    codec, encoded = bpe.WordCodec(tokenizer_file("word_bpe_49k.json")), []
    plain = codec.encoder.encode
    monkeypatch.setattr(codec.encoder, "encode", lambda words: plain(encoded.extend(words) or words))
    rng = random.Random(3)
    for _ in range(50):
        rare = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(20)]
        codec.learn([" ".join(["often", "Often,", *rare])])
    assert encoded.count("often") == encoded.count(",") == 1
    assert len(codec.words.newer) + len(codec.words.older) < 200


def test_prefixes_are_encoded_like_plain_merging():
    merges = [("a", "b"), ("b", "c"), ("ab", "c"), ("c", "d</w>"), ("a", "b</w>"), ("bc", "cd</w>")]
    vocab = {t: i for i, t in enumerate([*"abcd", *(x + "</w>" for x in "abcd"), *(a + b for a, b in merges)])}
    encoder = bpe.PrefixEncoder(vocab, merges, "</w>")
    rng = random.Random(2)
    words = {"".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(500)}
    for word, tokens in encoder.encode(words):
        assert tokens == encoder._merge([*word[:-1], word[-1] + "</w>"])


def test_encoded_documents(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [*enumerate(texts[:200]), (900, None), (None, "no id"), (1, texts[1])]
    got = bpe.encode_documents(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as ids"), path).collect()
    library = bpe.codec(path).library
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    assert sorted(((r.doc_id, r.ids) for r in got), key=str) == sorted(want, key=str)


def test_piece_lengths_equal_the_library(texts):
    lengths = token_counts.PieceLengths(tokenizer_file("piece_bpe_32k.model"), {"the": 1})
    lengths.learn(texts)
    assert [lengths.count(t) for t in texts] == [len(lengths.model.encode(t)) for t in texts]


def test_counted_documents(spark, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = [*enumerate(texts), (None, None)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as n_bytes")
    model = token_counts._processor(path)
    want = sorted(((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(df, path).collect()), key=str) == want
    assert token_counts.token_counts(df.limit(0), path).count() == 0


def test_long_runs_of_white_space_are_encoded_like_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    codec, library = token_files.ByteCodec(path), Tokenizer.from_file(path)
    spaces, lines = " " * 3_000_000, "\n" * 1_200_000
    for text in (f"a{spaces}b", f"{lines}.{spaces}", f"x {lines} y\t\x1c", " " * 60_000 + "\x1c" + " " * 60_000 + "é"):
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("first_rule", [10, 1 << 17])
def test_grammar_round_trip_and_random_access(first_rule):
    rng = np.random.default_rng(3)
    docs = [rng.choice([5, 6, 7, 5, 5], size=n) for n in (0, 1, 2, 400, 3000, 7)]
    docs = [np.append(d, 2) for d in docs]
    ids = np.concatenate(docs)
    packed, starts, rules = token_files.compress(ids, np.cumsum([len(d) for d in docs]), first_rule)
    assert len(packed) < len(ids) / 3 and len(rules)
    grammar = token_files.expansions(rules, first_rule)
    assert (token_files.expand(packed, grammar) == ids).all()
    for doc, a, b in zip(docs, starts, [*starts[1:], len(packed)]):
        assert (token_files.expand(packed[a:b], grammar) == doc).all()


def test_frequent_pairs_are_never_passed_over():
    rng = np.random.default_rng(4)
    pairs = rng.permutation(3000).reshape(-1, 2)  # no two share an id, so each has to become a rule
    ids = np.concatenate([pairs[rng.permutation(len(pairs))].ravel() for _ in range(20)])
    _, _, rules = token_files.compress(ids, np.array([len(ids)]), 40_000)
    assert set(map(tuple, pairs.tolist())) <= set(map(tuple, rules.tolist()))


def test_token_files_hold_all_documents_in_id_order(spark, texts, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "SHARD_IDS", 4000)
    rows = [*((i * 7 % 1601, t) for i, t in enumerate(texts)), (None, "no id"), (3000, None)]
    shards = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), path, 2)
    got = token_files.read_shards(shards)
    library, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got.collect()), key=lambda r: r[1]) == want

    chosen = [None, 0, 3000, *(i * 7 % 1601 for i in range(1400, len(texts), 40)), 99_999]
    alone = [(r.doc_id, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in token_files.read_documents(shards, chosen).collect()]
    assert sorted(alone, key=str) == sorted(((d, n, crc) for d, _, n, crc in want if d in chosen), key=str)


def test_token_files_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_files.read_shards(token_files.write_token_files(empty, tokenizer_file("byte_bpe_50k.json"), 2)).count() == 0
