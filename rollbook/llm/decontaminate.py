"""Find benchmark passages in documents by winnowed fingerprints.

Both sides are cut into words and hashed in runs of six. Of every eight
neighbouring hashes the smallest is kept, so any thirteen words that a
document shares with an item leave the same fingerprint on both sides.
Fingerprints are joined, and each match is extended to the windows around it
and checked word by word.

An item's windows are its runs of thirteen words; an item of fewer words is
one window. Short items have no room for a winnowed fingerprint: all runs of
their length are fingerprints. Words are lower-cased in A-Z only. A null or
empty text has no words: as a document it is clean, as an item it matches
nothing. Repeated rows each get their row, repeated items count once by id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.text import let, lower_ascii
from rollbook.session import fresh_folder

#: Words of a window, of a fingerprint, and neighbouring fingerprints of which one is kept.
WINDOW, RUN, NEIGHBOURS = 13, 6, 8
#: Fingerprints of the benchmark, at most, for which every task may hold them all (16 MB).
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII."""
    split = F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    # Only the first and the last piece can be empty.
    first = F.when(F.get(split, F.lit(0)) == "", 2).otherwise(1)
    last = F.size(split) - F.when((F.size(split) > 1) & (F.element_at(split, -1) == ""), 1).otherwise(0)
    return F.when(last >= first, F.slice(split, first, last - first + 1)).otherwise(F.array().cast("array<string>"))


def _paired(left: Column, right: Column, by: int, function: Callable[[Column, Column], Column]) -> Column:
    """function(left[i], right[i + by]) for each i; what runs over the end is cut off."""
    kept = F.greatest(F.least(F.size(left), F.size(right) - by), F.lit(0))
    return F.zip_with(F.slice(left, 1, kept), F.slice(right, by + 1, kept), lambda a, b: function(a, b))


def _run_hashes(words: Column) -> Column:
    """The hashes of all six-word runs."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
        _paired(one, one, 1, F.xxhash64), lambda two: let(
            _paired(two, two, 2, F.xxhash64), lambda four: _paired(four, two, 4, F.xxhash64)
        )
    ))


def _winnowed(words: Column) -> Column:
    """The smallest hash of each eight neighbouring runs, without repeats."""
    return let(_run_hashes(words), lambda runs: let(
        _paired(runs, runs, 1, F.least), lambda two: let(
            _paired(two, two, 2, F.least), lambda four: F.array_distinct(_paired(four, four, 4, F.least))
        )
    ))


def _whole_runs(words: Column, length: int) -> Column:
    """The distinct hashes of all runs of `length` words."""

    def runs(one: Column) -> Column:
        found = F.transform(one, lambda h: F.xxhash64(h, F.lit(length)))
        for n in range(1, length):
            left = F.greatest(F.size(one) - n, F.lit(0))
            found = F.zip_with(F.slice(found, 1, left), F.slice(one, n + 1, left), lambda a, b: F.xxhash64(a, b))
        return F.array_distinct(found)

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """(length, window array<string>, item_ids): each distinct window of the items once."""
    cut = items.select(items["item_id"].cast("string").alias("item_id"), words_of(items["text"]).alias("words"))
    cut = cut.where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    starts = cut.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    windows = starts.select("length", F.slice("words", F.col("start"), F.col("length")).alias("window"), "item_id")
    return windows.groupBy("length", "window").agg(F.collect_set("item_id").alias("item_ids"))


def contamination(docs: DataFrame, items: DataFrame, parts: int = 20) -> DataFrame:
    """One row for each row of `docs` (doc_id, text), against `items` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    item_ids (the items with occurring windows, sorted) and contaminated:
    some words are hit, and at least one in `parts` of all.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "decontamination")
    _benchmark_windows(items).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    short = sorted(r["length"] for r in windows.where(F.col("length") < WINDOW).select("length").distinct().collect())

    # A whole window keeps exactly one fingerprint, the one it leaves in every text that holds it.
    prints = windows.where(F.col("length") == WINDOW).select(_winnowed(F.col("window")).alias("kept"))
    for n in short:
        prints = prints.union(windows.where(F.col("length") == n).select(_whole_runs(F.col("window"), n)))
    # Stored before they are exploded: filters on an array would repeat all that computes it.
    prints.write.parquet(f"{folder}/fingerprints")
    known = spark.read.parquet(f"{folder}/fingerprints").select(F.explode("kept").alias("hash")).distinct()
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    # Rows are told apart by id and text, so repeated ids do no harm.
    text_key = F.xxhash64("text").alias("text_key")
    texts = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    cut = texts.select("doc_id", text_key, words_of(F.col("text")).alias("words"))
    kept = F.concat(_winnowed(F.col("words")), *[_whole_runs(F.col("words"), n) for n in short])
    cut.select("doc_id", "text_key", F.size("words").cast("bigint").alias("n_words"), kept.alias("kept")).write.parquet(f"{folder}/texts")
    marked = spark.read.parquet(f"{folder}/texts")
    met = (
        marked.select("doc_id", "text_key", F.explode("kept").alias("hash")).join(known, "hash")
        .groupBy("doc_id", "text_key").agg(F.collect_set("hash").alias("met"))
    )

    # Extend each match to the windows around it, in the few texts that have one.
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    keyed = texts.select("doc_id", text_key, "text")
    suspects = keyed.join(met, same(keyed, met)).select(keyed["doc_id"], keyed["text_key"], words_of(keyed["text"]).alias("words"), "met")
    suspects.withColumn("runs", _run_hashes(F.col("words"))).write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")
    around = F.expr(
        f"array_distinct(flatten(transform(filter(sequence(1, size(runs)), i -> array_contains(met, runs[i - 1])),"
        f" i -> sequence(greatest(i - {NEIGHBOURS - 1}, 1), i))))"
    )
    starts = F.when(F.size("runs") > 0, around).otherwise(F.array().cast("array<int>"))
    placed_windows = lambda at, n: F.transform(at, lambda i: F.struct(i.alias("start"), F.slice("words", i, n).alias("window")))
    places = [placed_windows(starts, WINDOW)]
    for n in short:
        every = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
        places.append(placed_windows(every, n))
    placed = suspects.select("doc_id", "text_key", F.explode(F.concat(*places)).alias("at")).select("doc_id", "text_key", "at.*")
    covered = F.expr(
        "aggregate(array_sort(spans), struct(0 as upto, 0L as n), (s, x) -> struct(greatest(s.upto, x.past) as upto,"
        " s.n + greatest(x.past - greatest(s.upto, x.start), 0) as n), s -> s.n)"
    )
    hits = (
        placed.join(windows, "window")
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("past"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
        .select("doc_id", "text_key", covered.alias("n_hit"), "item_ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return marked.join(hits, same(marked, hits), "left").select(
        marked["doc_id"], "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * parts >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
