"""Drop lines that repeat an earlier line of the corpus, up to one edited character.

Lines within one edit share a variant: the line itself, or the line with one
character deleted. Lines that share the deletion at the same place differ in
that character at most; a line equal to another's deletion lacks one
character. Variants are hashed keys, so near lines meet by an equality join,
and a key needs only its earliest line, never the pairs of its group.

Most lines have no near line, and a line of n characters has n deletions, so
variants are emitted only for lines that share their first or their second
half with another line, as lines within one edit must. In a long line the
characters around a deletion are hashed in blocks, so that a deletion costs the
length of its block, not of its line.

Lines are compared without the white space around them. Blank lines always
stay. A caller may give `min_chars`: lines of fewer characters then go only when
they repeat an earlier line exactly.
Earlier means a smaller doc_id (null first), then a smaller line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import fresh_folder

#: Lines of up to this many characters are hashed whole for each deletion.
BLOCK_CHARS = 256
#: More characters than a text can have after any place.
REST = 2**30
#: Lines with a possible near line, at most, for which every task may hold all names (about 50 MB).
BROADCAST_ROWS = 500_000


def _half_keys(line: Column) -> Column:
    """Keys of which two lines within one edit share at least one.

    An edit spares the first or the last half of the shorter line, so a line
    offers both halves for its own length and for one character less.
    """
    size = F.char_length(line)
    keys = []
    for base in (size, size - 1):
        half = F.floor(base / 2).cast("int")
        keys += [F.xxhash64(base, F.lit("first"), F.substring(line, F.lit(1), half)), F.xxhash64(base, F.lit("last"), F.right(line, half))]
    return F.array(*keys)


def _without(text: str, place: Column) -> Column:
    """The text without the character at a place from 1 on."""
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.lit(REST)))


def _in_blocks(lines: DataFrame, size: Column) -> DataFrame:
    """Long `lines` (id, line) once for each block that a line of `size` characters has: (..., block, from, width)."""
    width = F.greatest(F.lit(BLOCK_CHARS), F.ceil(F.sqrt(size)).cast("int"))
    blocks = F.explode(F.sequence(F.lit(0), F.floor((size - 1) / F.col("width")).cast("int")))
    return lines.withColumn("width", width).withColumn("block", blocks).withColumn("from", F.col("block") * F.col("width"))


def _offers(texts: DataFrame) -> DataFrame:
    """(id, key, cut): a key for each deletion from each line, and with cut 0 those of the line as another's deletion."""
    size = F.char_length("line")
    places = lambda text: F.explode(F.sequence(F.lit(1), F.char_length(text))).alias("cut")
    short = texts.where(size <= BLOCK_CHARS).select("id", "line", places("line"))
    short = short.select("id", F.xxhash64(_without("line", F.col("cut"))).alias("key"), "cut")
    whole = texts.where(size < BLOCK_CHARS).select("id", F.xxhash64("line").alias("key"), F.lit(0).alias("cut"))

    def around(after: Column) -> Column:
        return F.xxhash64("block", F.substring("line", F.lit(1), F.col("from")), F.substring("line", after, F.lit(REST))).alias("around")

    first, last = F.col("from") + 1, F.col("from") + F.col("width")
    long = _in_blocks(texts.where(size > BLOCK_CHARS), size)
    long = long.select("id", "from", around(last + 1), F.substring("line", first, F.col("width")).alias("inside"))
    long = long.select("id", "from", "around", "inside", places("inside"))
    long = long.select("id", F.xxhash64("around", _without("inside", F.col("cut"))).alias("key"), (F.col("from") + F.col("cut")).alias("cut"))
    # As the deletion of a line with one character more, whose blocks it takes.
    lacking = _in_blocks(texts.where(size >= BLOCK_CHARS), size + 1)
    lacking = lacking.select("id", around(last), F.substring("line", first, F.col("width") - 1).alias("inside"))
    lacking = lacking.select("id", F.xxhash64("around", "inside").alias("key"), F.lit(0).alias("cut"))
    return short.union(whole).union(long).union(lacking)


def repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """(doc_id, text_key, line_no, first_doc_id, first_line_no) of each line to drop.

    text_key is the XXH64 of the text, which tells rows of one doc_id apart;
    the last two columns name the earlier line.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    cut = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    place = F.struct("doc_id", "line_no", "text_key").alias("place")
    trimmed = F.btrim("line", F.lit(" \t\r\x0b\f")).alias("line")
    # Two independent hashes stand for a line: 128 bits do not collide in any corpus.
    name = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("name")
    full_lines = cut.select(place, trimmed).where("line != ''").select("place", name, "line")
    is_long = F.char_length("line") >= min_chars
    named = stored(full_lines.select("place", "name", F.when(is_long, _half_keys(F.col("line"))).alias("halves")), "places")
    firsts = named.groupBy("name").agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
    firsts = stored(firsts.withColumn("id", F.monotonically_increasing_id()), "firsts")

    def shared(keyed: DataFrame, key: str) -> DataFrame:
        """Rows of `keyed` whose key belongs to more than one line id."""
        ids = keyed.groupBy(key).agg(F.min("id").alias("_low"), F.max("id").alias("_high"))
        return keyed.join(ids.where("_low < _high").select(key), key)

    halves = shared(firsts.select("id", F.explode("halves").alias("half")), "half").select("id").distinct()
    suspects = stored(firsts.select("id", "name", "place").join(halves, "id"), "suspects")
    # Reading their texts again costs no shuffle while every task can hold the names.
    wanted = suspects.withColumnRenamed("place", "at")
    wanted = F.broadcast(wanted) if suspects.count() <= BROADCAST_ROWS else wanted
    texts = stored(full_lines.where(is_long).join(wanted, "name").where("place = at").select("id", "place", "line"), "texts")

    # Stored, as each deletion costs a pass over its line and is read twice.
    offered = stored(_offers(texts), "deletions")
    variants = stored(shared(offered, "key").join(texts.select("id", "place"), "id"), "variants")
    # Substitutions meet at the same deletion (key, cut); a missing character where a deletion equals a whole line.
    # Each meeting keeps its deletions, so that checking it costs no more than reading both lines.
    earliest = lambda df, *by: df.groupBy(*by).agg(F.min(F.struct("place", F.col("cut").alias("other_cut"))).alias("met"))
    cuts, wholes = variants.where("cut > 0"), variants.where("cut = 0")
    meetings = [(cuts, cuts, ["key", "cut"]), (cuts, wholes, ["key"]), (wholes, cuts, ["key"])]
    met = None
    for ours, others, by in meetings:
        some = ours.join(earliest(others, *by), by).select("place", F.col("met.place").alias("first"), "cut", "met.other_cut")
        met = some if met is None else met.union(some)
    met = met.where(F.col("first") < F.col("place")).groupBy("place", "first").agg(F.min(F.struct("cut", "other_cut")).alias("cuts"))
    left, right = texts.select("place", "line"), texts.select(F.col("place").alias("first"), F.col("line").alias("other"))
    shorn = lambda text, cut: F.when(cut == 0, F.col(text)).otherwise(_without(text, cut))
    same = shorn("line", F.col("cuts.cut")) == shorn("other", F.col("cuts.other_cut"))
    near = met.join(left, "place").join(right, "first").where(same)
    near = near.groupBy("place").agg(F.min("first").alias("near"))

    # A line goes if its text stood earlier, or if an earlier line is near the text's first place.
    judged = firsts.select("name", F.col("place").alias("first")).join(near.withColumnRenamed("place", "first"), "first", "left")
    earlier = F.coalesce("near", "first")
    return (
        named.select("name", "place").join(judged, "name").where(earlier < F.col("place"))
        .select("place.doc_id", "place.text_key", "place.line_no", earlier["doc_id"].alias("first_doc_id"), earlier["line_no"].alias("first_line_no"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """`docs` with repeated lines cut out of `text`, and n_dropped, the number of lines cut.

    Needs doc_id and text; other columns stay as they are. A null text stays
    null. Rows that repeat doc_id and text wholly lose the same lines.
    """
    dropped = repeated_lines(docs, min_chars).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set("line_no").alias("_lines")
    )
    same = docs["doc_id"].cast("bigint").eqNullSafe(dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_key"])
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(dropped["_lines"], i)), "\n")
    text = F.when(dropped["_lines"].isNull(), docs["text"]).otherwise(kept).alias("text")
    columns = [text if c == "text" else docs[c] for c in docs.columns]
    return docs.join(dropped, same, "left").select(*columns, F.coalesce(F.size(dropped["_lines"]), F.lit(0)).alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "text", "n_dropped")
