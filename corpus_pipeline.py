"""Turn a document table into clean, deduplicated, tokenised training text.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's `docs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import bpe, decontaminate, language, lines, simhash
from rollbook.session import fresh_folder


def _aside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` keeps of `docs`, with all columns of `docs` as they were.

    `work` sees doc_id, text, lang and `row`, which holds every column but
    the text, so that no name a step adds can clash with one of the documents.
    """
    lang = docs["lang"] if "lang" in docs.columns else F.lit(None).cast("string")
    others = F.struct(*(c for c in docs.columns if c != "text"))
    kept = work(docs.select("doc_id", "text", lang.alias("lang"), others.alias("row")))
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a key of its own for each row, row_key, as doc_id may repeat or be null.

    Stored, as the keys could differ when computed again.
    """
    folder = fresh_folder(spark, "numbered-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined: those without a letter.

    The others stay, also when no row has a language to learn from.
    """
    def known(rows: DataFrame) -> DataFrame:
        model = language.fit_on_documents(rows)
        if model is None:
            return rows.where(F.col("text").rlike(r"\p{L}"))
        return language.identify(rows, model).where(F.col("lang_pred") != language.UNDETERMINED)

    return _aside(docs, known)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and drop documents that had nothing else.

    `n_chars` follows the new text.
    """

    def cut(rows: DataFrame) -> DataFrame:
        found = lines.drop_repeated_lines(rows)
        emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
        kept = found.where(~emptied)
        if "n_chars" in docs.columns:
            kept = kept.withColumn("row", F.col("row").withField("n_chars", F.char_length("text").cast("bigint")))
        return kept

    return _aside(docs, cut)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component: that of the smallest doc_id, a null one only if there is no other."""

    def one_of_each(rows: DataFrame) -> DataFrame:
        rows = _numbered(spark, rows)
        found = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
        found = found.select(F.col("doc_id").alias("row_key"), "component_id")
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
        first = rows.select("row_key", "doc_id").join(found, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
        return rows.join(first, "row_key", "left_semi")

    return _aside(docs, one_of_each)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""

    def clean(rows: DataFrame) -> DataFrame:
        # Rows that share an id and a text share the verdict, so they need no keys of their own.
        keyed = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
        found = decontaminate.contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        return keyed.join(found.where("contaminated").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti")

    return _aside(docs, clean)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return bpe.round_trip(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of `sf_dir`."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
