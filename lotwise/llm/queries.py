"""Corpus jobs over the stored tables: each takes a session and the folder that holds ``documents`` or ``embeddings``.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import bpe, decontamination, fingerprints, language, mixing, personal_data, repeats, simhash_dedup, token_counts, token_files, vector_dedup
from lotwise.llm.texts import stored, tokenizer_file
from lotwise.sources.tables import table_path

#: Tokens that fit the context of the models the corpus is for.
TOKEN_LIMIT = 4096
#: Ends each document in the token files.
END_ID = 2
#: One document in so many is looked up among all fingerprints.
ASKED = 100


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without later copies of passages of 100 bytes or more."""
    return repeats.remove_repeats(_documents(spark, root), keep_text=False).drop("kept")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, root)
    return language.identify_languages(docs, language.fit_language_model(docs))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, plain or disguised."""
    return personal_data.find_personal_data(_documents(spark, root))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context limit."""
    counts = token_counts.token_counts(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.taken_words(_documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    return bpe.encoding_digests(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token-id files; returns where each one starts, read back from them."""
    return token_files.read_shards(token_files.write_token_files(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), END_ID))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they and the next document's are.

    Documents whose id is divisible by ``ASKED`` are also looked up among all others: ``n_near`` is the number
    of other documents within 8 bits.  It is null for the rest.
    """
    told = stored(fingerprints.edited_likeness(_documents(spark, root)), "fingerprints")
    asked = F.coalesce(F.col("doc_id") % ASKED == 0, F.lit(False))
    near = fingerprints.count_near(told.where(asked), told)
    return near.withColumn("n_near", F.col("n_near") - 1).unionByName(told.where(~asked), allowMissingColumns=True)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by 3 or fewer differing bits."""
    return simhash_dedup.near_duplicates(_documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with equal labels that are linked by a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(spark.read.parquet(table_path(root, "embeddings")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items these are."""
    found = decontamination.find_contamination(_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
