"""From raw documents to a mixed, encoded training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last
keep the columns of ``docs``.  ``run`` writes each stage's result to the shared
work folder and hands the stored table to the next, so a lost executor costs no
more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.bpe import encode_documents
from lotwise.llm.language import UNKNOWN, fit_language_model, has_letters, language_of
from lotwise.llm.mixing import mixed_documents
from lotwise.llm.personal_data import redacted
from lotwise.llm.simhash_dedup import without_near_duplicates
from lotwise.llm.texts import bounded_batches, stored, tokenizer_file
from lotwise.sources.tables import table_path

#: Bytes of an Arrow batch and of a Parquet row group.  Whole texts pass through both, and every task holds several at a time.
BATCH, ROW_GROUP = 2 << 20, 32 << 20


def _small_buffers(spark: SparkSession) -> None:
    bounded_batches(spark, BATCH)
    spark.conf.set("parquet.block.size", str(ROW_GROUP))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no recognisable language: those without text or letters.

    Without labelled documents to learn from, no language is known, and all texts with letters stay.
    """
    _small_buffers(spark)
    model = fit_language_model(docs)
    return docs.where(language_of(spark, model)("text") != UNKNOWN if model.families else has_letters("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_buffers(spark)
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars``, where there is such a column, follows the new text."""
    _small_buffers(spark)
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources are near their target weights."""
    _small_buffers(spark)
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in the mix, and the text they decode to."""
    _small_buffers(spark)
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
