"""Language identification in two steps: the language family first, then the language within it.

Both steps are one-versus-one linear support vector machines over letter
n-grams.  Close relatives (say, French and Spanish) are told apart by machines
that have seen nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from lotwise.llm.texts import bounded_batches, slabs

#: Families of ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv", "uralic": "fi et hu", "turkic": "tr az kk uz", "indic": "hi bn ur mr gu pa ne",
    "celtic": "ga cy gd br", "semitic": "ar he mt am", "malayic": "id ms",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: n-grams are hashed to so many features.
FEATURES = 4096
#: Labelled documents per language that the machines are fitted on, at most.
TRAINING_DOCS = 500
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_KEPT = np.where(np.array([chr(b).isalpha() or b >= 128 for b in range(256)]), np.arange(256), 32).astype(np.uint8)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed runs of two and three bytes (all but letters are blank)."""
    data = _KEPT[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))].astype(np.uint32)
    two = data[:-1] * np.uint32(257) + data[1:]
    three = two[:-1] * np.uint32(263) + data[2:]
    counts = np.zeros(FEATURES)
    for grams in (two, three):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def _fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by accelerated gradient descent; y is 1 or -1."""
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]), y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)  # both sides count alike
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - (penalty * ahead - 2 * (share * y * slack) @ x) / (4 + penalty)
        ahead, w = step + np.float32(i / (i + 3)) * (step - w), step
    return w


class PairwiseMachines:
    """One machine for every two classes; the class with most wins is chosen, then the one with the larger margins."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        self.classes = sorted(set(labels))
        own = np.array(labels)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.array([_fit_machine(x[rows := np.isin(own, [self.classes[a], self.classes[b]])],
                                              np.where(own[rows] == self.classes[a], 1.0, -1.0)) for a, b in self.pairs])

    def choose(self, x: np.ndarray) -> tuple[str, float]:
        """The class of one document, and how clear the closest of its own decisions was (0 to 1)."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        wins, total, closest = (np.zeros(len(self.classes)) for _ in range(3))
        closest += np.inf
        for (a, b), m in zip(self.pairs, margins):
            wins[a if m > 0 else b] += 1
            for c, own in ((a, m), (b, -m)):
                total[c] += own
                closest[c] = min(closest[c], own)
        best = max(range(len(self.classes)), key=lambda c: (wins[c], total[c]))
        return self.classes[best], float(1 / (1 + np.exp(-3 * np.clip(closest[best], -20, 20))))


class LanguageModel:
    """Families, and the languages within each."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        families = [FAMILY.get(x, x) for x in languages]
        self.families = PairwiseMachines(x, families) if languages else None
        self.within = {f: PairwiseMachines(x[rows := np.array([o == f for o in families])], [y for y, r in zip(languages, rows) if r])
                       for f in set(families)}

    def predict(self, text: str) -> tuple[str, float]:
        """Language and score; ``und`` with score 0 for a text without letters, or if nothing was learned."""
        if self.families is None or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, clear = self.families.choose(x)
        language, within = self.within[family].choose(x)
        return language, min(clear, within)


def held_out() -> F.Column:
    """The fifth of documents (by the checksum of the id) that is never learned from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("long").cast("string")) % 5 == 0, F.lit(False))


def fit_language_model(docs: DataFrame, per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of documents that are not held out: per language at most about
    ``per_language``, drawn by a hash of the id and the text; rows that repeat both count once."""
    bounded_batches(docs.sparkSession)
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1_000_000)) * F.col("n") < F.lit(1_000_000 * per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slabs(batches):
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([features(x).tobytes() for x in texts], pa.binary())], ["lang", "x"])

    drawn = labelled.join(F.broadcast(counts), "lang").where(draw).dropDuplicates(["doc_id", "text", "lang"])
    rows = (drawn.select("text", "lang").mapInArrow(run, "lang string, x binary")
            .orderBy("lang", "x").collect())  # at most per_language rows for each language, about
    return LanguageModel(np.array([np.frombuffer(r.x, np.float32) for r in rows]), [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row of ``docs``, from its whole text alone."""
    bounded_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slabs(batches):
            found = [shared.value.predict(x) for x in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out")).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double")


def language_of(spark: SparkSession, model: LanguageModel):
    """A function of a text column that gives its language (``und`` for none)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def language(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.predict(x or "")[0] for x in texts.to_pylist()], pa.string())

    return language


@F.arrow_udf(BooleanType())
def has_letters(texts: pa.Array) -> pa.Array:
    """Whether a text holds any letter, and so may be in some language; false for null."""
    return pa.array([bool(_LETTER.search(x or "")) for x in texts.to_pylist()], pa.bool_())
