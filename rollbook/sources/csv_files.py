"""Readers for landed CSV exports.

Every cell is read as text, because inferred types lose leading zeros and
guess a different type per file. Input order is captured at the scan:
`src_file` is the file's path and `src_line` its 1-based data row number,
computed per file from the split offset and the row's position in the split
(Spark's CSV reader has no row index).

A single `spark.read.csv` over files whose headers differ binds columns by
position, so `read_csv_history` first reads each file's header line, reads
each group of files sharing a header with one scan, and unions the groups by
column name. The number of scans equals the number of distinct headers, not
the number of files.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, like the pandas defaults the exports were made for.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a glob, in name order."""
    jvm, p, fs = _jvm_fs(spark, pattern)
    found = fs.globStatus(p) or []
    return sorted(str(st.getPath().toString()) for st in found if st.isFile())


class Layout(NamedTuple):
    """What files must have in common to be read in one scan."""

    columns: tuple[str, ...]
    line_end: str
    preamble: int
    """Records before the header; empty lines are none."""


def first_lines(spark: SparkSession, path: str, n: int) -> list[str]:
    """The first `n` lines of a file with their line ends, read on the driver without scanning the rest."""
    _, p, fs = _jvm_fs(spark, path)
    stream, data = fs.open(p), b""
    try:
        while data.count(b"\n") < n and (chunk := bytes(stream.readNBytes(1 << 16))):
            data += chunk
    finally:
        stream.close()
    return re.findall(r"[^\n]*\n|[^\n]+", data.decode("utf-8-sig", "replace"))[:n]


def file_layout(spark: SparkSession, path: str, preamble_lines: int = 0) -> Layout | None:
    """The layout of a file whose header follows `preamble_lines` lines; None if it has no header."""
    head = first_lines(spark, path, preamble_lines + 1)
    if len(head) <= preamble_lines:
        return None
    line_end = "\r\n" if head[-1].endswith("\r\n") else "\n"
    preamble = sum(line != line_end for line in head[:-1])
    return Layout(tuple(split_header(head[-1].rstrip("\r\n"))), line_end, preamble)


def layout_groups(
    spark: SparkSession, files: Sequence[str], preamble_lines: int = 0, threads: int = 16
) -> dict[Layout, list[str]]:
    """Files grouped by their layout, in name order within each group.

    Only each file's first lines are read; the reads are I/O-bound, so a small
    thread pool overlaps them (many files on an object store otherwise take
    one round trip each, in series).
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(files)))) as pool:
        layouts = list(pool.map(lambda f: file_layout(spark, f, preamble_lines), files))
    groups: dict[Layout, list[str]] = {}
    for f, layout in zip(files, layouts):
        if layout:
            groups.setdefault(layout, []).append(f)
    return groups


def split_header(line: str) -> list[str]:
    """Column names of a CSV header line (double quotes, doubled to escape)."""
    return next(csv.reader([line]))


def na_to_null(df: DataFrame, tokens: Iterable[str] = NA_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Turn missing-value tokens into NULL in every text column but `keep`."""
    toks = list(tokens)
    fields = df.schema.fields
    return df.select(
        *[
            F.when(~column_named(f.name).isin(toks), column_named(f.name)).alias(f.name)
            if f.name not in keep and isinstance(f.dataType, T.StringType) else column_named(f.name)
            for f in fields
        ]
    )


def column_named(name: str) -> Column:
    """The column of exactly this name, which may hold dots, as in `No. of items`."""
    return F.col("`" + name.replace("`", "``") + "`")


def _with_position(df: DataFrame) -> DataFrame:
    """Add src_file and src_line, the row's 1-based position in its file.

    A split is read whole, in order, by one task, so within a split the
    monotonically increasing id grows by one per row. Rows are counted per
    (file, split) in a small aggregate, a running total over each file's
    splits gives every split its offset, and the row's line is offset plus
    its place in the split. That table has one small row for each split and is
    broadcast, so no row of a file is shuffled or sorted, however large it is.
    """
    base = df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = base.groupBy("src_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        F.col("src_file").alias("_file"),
        F.col("_block").alias("_split"),
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    joined = base.join(
        F.broadcast(splits), (base["src_file"] == splits["_file"]) & (base["_block"] == splits["_split"]), "inner"
    )
    line = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn("src_line", line).drop("_block", "_seq", "_file", "_split", "_first", "_offset")


def read_csv_group(spark: SparkSession, paths: Sequence[str], layout: Layout, line_breaks: bool = True) -> DataFrame:
    """Files of one layout, read in one scan with every column as text.

    Cells may hold line breaks, which makes one task read each file whole;
    large files without them are split among tasks with `line_breaks=False`.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in layout.columns])
    reader = spark.read.schema(schema).option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", line_breaks)
    # A given line end keeps line breaks inside cells as they are.
    reader = reader.option("lineSep", layout.line_end) if line_breaks else reader
    if not layout.preamble:
        return _with_position(reader.option("header", True).csv(list(paths)))
    rows = _with_position(reader.csv(list(paths)))
    before = layout.preamble + 1  # the preamble and the header
    return rows.where(F.col("src_line") > before).withColumn("src_line", F.col("src_line") - before)


def read_csv_history(
    spark: SparkSession,
    pattern: str,
    na_tokens: Iterable[str] | None = NA_TOKENS,
    keep_text: Sequence[str] = (),
    line_breaks: bool = True,
    preamble_lines: int = 0,
) -> DataFrame | None:
    """Every file matching `pattern`, aligned by column name, with input order.

    Each file's header follows `preamble_lines` lines of other text. Columns absent from some files are NULL there. Returns None when no
    file matches, so callers decide whether that is an error. See
    `read_csv_group` for `line_breaks`.
    """
    files = list_files(spark, pattern)
    if not files:
        return None
    out = None
    for layout, paths in layout_groups(spark, files, preamble_lines).items():
        part = read_csv_group(spark, paths, layout, line_breaks)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is not None and na_tokens is not None:
        out = na_to_null(out, na_tokens, keep=("src_file", *keep_text))
    return out


def read_csv_cells(spark: SparkSession, pattern: str, na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame | None:
    """(src_file, src_line, cells array<struct<header, value>>) of every file matching `pattern`.

    One scan reads files of any number of headers, which suits feeds where
    nearly every file has its own. Cells without a value are left out. Returns
    None when no file matches.
    """
    layouts = layout_groups(spark, list_files(spark, pattern))
    if not layouts:
        return None
    width = max(len(layout.columns) for layout in layouts)
    names = tuple(f"c{n}" for n in range(width))
    out = None
    for line_end in sorted({layout.line_end for layout in layouts}):
        paths = [path for layout, files in layouts.items() if layout.line_end == line_end for path in files]
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in names])
        reader = spark.read.schema(schema).option("escape", '"').option("multiLine", True).option("lineSep", line_end)
        part = _with_position(reader.csv(paths)).select("src_file", "src_line", F.array(*names).alias("values"))
        out = part if out is None else out.union(part)
    headers = out.where("src_line = 1").select(F.col("src_file").alias("_file"), F.col("values").alias("_headers"))
    rows = out.where("src_line > 1").join(F.broadcast(headers), F.col("src_file") == F.col("_file"))  # a row for each file
    cells = F.zip_with("_headers", "values", lambda header, value: F.struct(header.alias("header"), value.alias("value")))
    filled = F.filter(cells, lambda cell: cell["value"].isNotNull() & ~cell["value"].isin(list(na_tokens)))
    return rows.select("src_file", (F.col("src_line") - 1).alias("src_line"), filled.alias("cells"))


def read_csv_with_preamble(spark: SparkSession, path: str, preamble_lines: int) -> DataFrame:
    """One CSV whose header follows `preamble_lines` lines of other text.

    Rows are numbered from the one after the header; cells may hold line breaks.
    """
    layout = file_layout(spark, path, preamble_lines)
    if layout is None:
        raise ValueError(f"{path}: no header after {preamble_lines} preamble lines")
    return read_csv_group(spark, [path], layout)


def latest_file(spark: SparkSession, pattern: str) -> str:
    """The name-wise last file matching `pattern`; an error when none does."""
    files = list_files(spark, pattern)
    if not files:
        raise FileNotFoundError(pattern)
    return files[-1]


def value_from_path(pattern: str, group: int = 1, path: Column | str = "src_file") -> Column:
    """Text captured from each row's file path by a regular expression."""
    c = F.col(path) if isinstance(path, str) else path
    v = F.regexp_extract(c, pattern, group)
    return F.when(v != "", v)


def snake_case(name: str) -> str:
    """`Student State ID` to `student_state_id`."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv_years(
    spark: SparkSession,
    folder: str,
    years: Sequence[str] | None = None,
    na_tokens: Iterable[str] | None = NA_TOKENS,
) -> DataFrame:
    """One file per school year, `{folder}/{YY-YY}.csv`, with `school_year`
    taken from the file name.

    With `years`, only those files are read and missing ones are skipped;
    an error is raised when none of them exists.
    """
    if years is None:
        pattern = f"{folder.rstrip('/')}/*.csv"
    else:
        present = [y for y in years if list_files(spark, f"{folder.rstrip('/')}/{y}.csv")]
        if not present:
            raise FileNotFoundError(f"no yearly file in {folder} for {list(years)}")
        pattern = f"{folder.rstrip('/')}/{{{','.join(present)}}}.csv"
    df = read_csv_history(spark, pattern, na_tokens)
    if df is None:
        raise FileNotFoundError(pattern)
    return df.withColumn("school_year", value_from_path(r"([0-9]{2}-[0-9]{2})\.csv$"))


# Files of the state-test tree: subject and the grades it is given in.
STATE_TEST_FILES = {
    "ela": (3, 4, 5, 6, 7, 8),
    "math": (3, 4, 5, 6, 7, 8),
    "science": (4, 5, 6, 7, 8),
    "writing": (5, 8),
}


def read_state_test_tree(
    spark: SparkSession,
    root: str,
    years: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """`{root}/{YY-YY}/{subject}{grade}.csv` files, one table per subject.

    Headers are shortened from `Summative: {Subject} Grade {n} X` to
    `{Subject} X` (and the writing total to `Writing Score`) before the
    files of a subject are aligned by name, so every grade shares columns.
    The year comes from the folder; subjects without files are left out.
    """
    out: dict[str, DataFrame] = {}
    year_glob = "*" if years is None else "{" + ",".join(years) + "}"
    for subject, grades in STATE_TEST_FILES.items():
        names = ",".join(f"{subject}{g}" for g in grades)
        pattern = f"{root.rstrip('/')}/{year_glob}/{{{names}}}.csv"
        files = list_files(spark, pattern)
        if not files:
            continue
        table = None
        for layout, paths in layout_groups(spark, files).items():
            part = read_csv_group(spark, paths, layout)
            renamed = {c: short_state_test_header(c) for c in layout.columns if short_state_test_header(c) != c}
            part = part.withColumnsRenamed(renamed)
            table = part if table is None else table.unionByName(part, allowMissingColumns=True)
        table = na_to_null(table, keep=("src_file",))
        out[subject] = table.withColumn("school_year", value_from_path(r"/([0-9]{2}-[0-9]{2})/[^/]+\.csv$"))
    return out


def short_state_test_header(header: str) -> str:
    """`Summative: ELA Grade 3 Scale Score` to `ELA Scale Score`; the
    writing total (`Score` or `Scale Score`) to `Writing Score`."""
    m = re.match(r"^Summative: (\w+) Grade \d+ (.+)$", header)
    if not m:
        return header
    subject, rest = m.groups()
    if subject == "Writing":
        return "Writing Score"
    return f"{subject} {rest}"


def read_sheet_windows(
    spark: SparkSession,
    root: str,
    years: Sequence[str] | None = None,
    windows: Sequence[str] = ("BOY", "MOY", "EOY"),
) -> DataFrame | None:
    """Per-window sheets `{root}/{YY-YY}/{window}.csv`, tagged with year and
    window. Blank cells stay empty text, as the sheets have them; missing
    sheets are skipped (None when there are none)."""
    year_glob = "*" if years is None else "{" + ",".join(years) + "}"
    pattern = f"{root.rstrip('/')}/{year_glob}/{{{','.join(windows)}}}.csv"
    df = read_csv_history(spark, pattern, na_tokens=None)
    if df is None:
        return None
    filled = [
        column_named(c) if c in ("src_file", "src_line") else F.coalesce(column_named(c), F.lit("")).alias(c)
        for c in df.columns
    ]
    return df.select(*filled).withColumns(
        {
            "school_year": value_from_path(r"/([0-9]{2}-[0-9]{2})/[^/]+\.csv$"),
            "assessment_window": value_from_path(r"/([A-Za-z]+)\.csv$"),
        }
    )
