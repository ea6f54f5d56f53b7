"""Identify the language of texts: the family first, then the language within it.

Linear support vector machines decide between every two families, then
between every two languages of the family that won. Features are the byte
trigrams of the whole lower-cased text, hashed into a fixed number of bins.

A text that is null or has no letter is undetermined (`und`, score 0), as is
every text when there is nothing to learn from. Rows without a language are
never learnt from. Repeated rows each get their row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.llm.batches import lean, texts

BINS = 4_096
#: Labelled rows to learn from, at most about this many, the same number for each language.
TRAINING_ROWS = 2_000
UNDETERMINED = "und"

#: Language families by ISO 639-1 code; a code not listed here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tk tt uz",
    "indo-aryan": "bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "austronesian": "id jv mg mi ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family(language: str) -> str:
    """The family of a language code such as `de` or `pt-BR`."""
    return _FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


def features(text: str) -> np.ndarray:
    """Unit vector of square-rooted trigram counts."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    bins = (trigrams * np.uint32(2654435761)) >> np.uint32(32 - 12)
    counts = np.sqrt(np.bincount(bins, minlength=BINS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def _separate(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    x = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    y = np.where(positive, 1, -1).astype(x.dtype)
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):  # accelerated gradient descent; the loss has curvature 4 at most, as rows have norm 1 and a bias
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * (weight * y * slack) @ x) / (4 + penalty)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


class Model:
    """Pairwise separators of families, and of the languages within each family."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        names, families = np.array(languages), np.array([family(x) for x in languages])
        self.top = self._pairs(rows, families)
        self.within = {f: self._pairs(rows[families == f], names[families == f]) for f in set(families.tolist())}

    @staticmethod
    def _pairs(rows: np.ndarray, names: np.ndarray):
        classes = sorted(set(names.tolist()))
        pairs = list(combinations(range(len(classes)), 2))
        weights = [
            _separate(rows[(own := (names == classes[a]) | (names == classes[b]))], names[own] == classes[a]) for a, b in pairs
        ]
        return classes, pairs, np.array(weights, np.float32).reshape(len(pairs), BINS + 1)

    @staticmethod
    def _vote(x: np.ndarray, classes, pairs, weights) -> tuple[str, float]:
        """The class with most wins, and how sure it is against its closest rival."""
        if not pairs:
            return classes[0], 1.0
        margins = weights[:, :-1] @ x + weights[:, -1]
        wins, closest = np.zeros(len(classes)), np.full(len(classes), np.inf)
        for (a, b), m in zip(pairs, margins):
            wins[a if m > 0 else b] += 1
            closest[a], closest[b] = min(closest[a], m), min(closest[b], -m)
        best = max(range(len(classes)), key=lambda c: (wins[c], closest[c]))
        return classes[best], float(1 / (1 + np.exp(-4 * closest[best])))

    def predict(self, text: str) -> tuple[str, float]:
        """(language, score from 0 to 1)."""
        x = features(text)
        group, sure = self._vote(x, *self.top)
        language, surer = self._vote(x, *self.within[group])
        return language, min(sure, surer)


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """A model of `labelled` (text, lang), fitted on about `rows` sampled rows.

    None if no row has both a language and a letter.
    """
    usable = labelled.select(labelled["text"].alias("text"), labelled["lang"].alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = rows / len(counts)

    def describe(batches):
        for batch in lean(batches):
            rows = [features(t) for t in texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.list_(pa.float32()))], ["lang", "features"])

    sampled = usable.sampleBy("lang", {lang: min(1.0, share / n) for lang, n in counts.items()}, seed=11)
    table = sampled.mapInArrow(describe, "lang string, features array<float>").toArrow()
    if not len(table):
        return None
    matrix = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, BINS)
    return Model(matrix, table["lang"].to_pylist())


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """`docs`, which needs a `text` column, with lang_pred and lang_score added."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def predict(batches):
        known = shared.value
        for batch in lean(batches):
            found = [
                known.predict(t) if known and t and any(map(str.isalpha, t)) else (UNDETERMINED, 0.0) for t in texts(batch["text"])
            ]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, schema)


def _in_test_fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_on_documents(docs: DataFrame) -> Model | None:
    """A model of the documents outside the test fold (one in three, by id)."""
    return fit(docs.where(~_in_test_fold(docs["doc_id"])))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; held_out marks those never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    marked = docs.select("doc_id", _in_test_fold(docs["doc_id"]).alias("held_out"), "text")
    found = identify(marked, fit_on_documents(docs))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
