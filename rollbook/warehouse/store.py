"""Versioned Parquet tables: upsert, year replacement, append and overwrite.

Plain Parquet has no MERGE and no atomic replace, and a job must never
overwrite files it is still reading. Every write therefore lands in a new
commit folder and is never changed afterwards:

    {root}/{table}/commit={stamp}/[{partition}={value}/]part-*.parquet

A commit counts once Spark's `_SUCCESS` marker is in it, so a write that
dies halfway leaves the table exactly as before. For an unpartitioned table
the newest commit is the table; for a partitioned one each partition value
is read from the newest commit that holds it, so replacing a school year
writes only that year. Dimensions are partitioned by a hash of their key, so
that a small batch rewrites a small part of them. Append tables are the union of all commits.
Nothing is deleted: old commits stay until an operator removes them.

Folder listing goes through the Hadoop FileSystem of the path, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.warehouse.tables import BUCKET_COLUMN, TableSpec

COMMIT_PREFIX = "commit="
# In the name of a commit that replaces every partition.
WHOLE_TABLE = "-all-"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition values Spark writes into folder names without escaping.
_SAFE_VALUE = re.compile(r"^[A-Za-z0-9 _.-]+$")


def new_stamp() -> str:
    """A sortable, unique commit name: UTC time to the microsecond plus a random tail."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class FileSystem:
    """Thin access to the Hadoop FileSystem that owns a path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        """Whether `path` exists."""
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of `path` (empty when it does not exist)."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def mkdirs(self, path: str) -> None:
        """Create `path` and its parents."""
        p, fs = self._path(path)
        fs.mkdirs(p)


class TableStore:
    """Reads and writes the warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # ---------------------------------------------------------------- layout
    def table_dir(self, spec: TableSpec) -> str:
        """The folder that holds a table's commits."""
        return f"{self.root}/{spec.name}"

    def commits(self, spec: TableSpec) -> list[str]:
        """Committed commit folder names, oldest first."""
        base = self.table_dir(spec)
        names = [d for d in self.fs.list_dirs(base) if d.startswith(COMMIT_PREFIX)]
        return [d for d in names if self.fs.exists(f"{base}/{d}/_SUCCESS")]

    def current_paths(self, spec: TableSpec, partitions: Iterable[str] | None = None) -> list[str]:
        """Folders that make up the table now, optionally only some partition folders."""
        base = self.table_dir(spec)
        commits = self.commits(spec)
        if spec.mode == "append":
            return [f"{base}/{c}" for c in commits]
        if spec.folder_column is None:
            return [f"{base}/{commits[-1]}"] if commits else []
        whole = [n for n, c in enumerate(commits) if WHOLE_TABLE in c]
        latest: dict[str, str] = {}
        for c in commits[whole[-1] if whole else 0 :]:
            for d in self.fs.list_dirs(f"{base}/{c}"):
                if d.startswith(spec.folder_column + "="):
                    latest[d] = c
        wanted = None if partitions is None else set(partitions)
        return [
            f"{base}/{c}/{d}"
            for d, c in sorted(latest.items())
            if wanted is None or d in wanted
        ]

    def partition_dir_name(self, spec: TableSpec, value) -> str | None:
        """Folder name Spark gives a partition value, or None when the value
        holds characters Spark would escape."""
        if value is None:
            return f"{spec.folder_column}={DEFAULT_PARTITION}"
        text = str(value)
        if not _SAFE_VALUE.match(text):
            return None
        return f"{spec.folder_column}={text}"

    # ------------------------------------------------------------------ read
    def read(self, spec: TableSpec, partition_values: Iterable | None = None) -> DataFrame:
        """The table as it stands, in declared column order and types, or only
        the given partition values (bucket numbers where it has buckets)."""
        parts = None
        values = None if partition_values is None else list(partition_values)
        if values is not None and spec.folder_column is not None:
            names = [self.partition_dir_name(spec, v) for v in values]
            if all(n is not None for n in names):
                parts = names
        paths = self.current_paths(spec, parts)
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        folders = [T.StructField("commit", T.StringType(), True)]
        if spec.buckets:
            folders.append(T.StructField(BUCKET_COLUMN, T.IntegerType(), True))
        read_schema = T.StructType([*spec.schema.fields, *folders])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.table_dir(spec))
            .parquet(*paths)
        )
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if values is not None and parts is None and spec.partition_by is not None:
            p = F.col(spec.partition_by)
            keep = [v for v in values if v is not None]
            cond = p.isin(keep) if keep else F.lit(False)
            if len(keep) < len(values):
                cond = cond | p.isNull()
            df = df.where(cond)
        return df

    # ----------------------------------------------------------------- write
    def has_tag(self, spec: TableSpec, tag: str) -> bool:
        """Whether a committed write carries `tag` (used to apply a streaming
        micro-batch exactly once)."""
        return any(c.endswith(f"-{tag}") for c in self.commits(spec))

    def _write_commit(self, spec: TableSpec, df: DataFrame, tag: str | None = None, whole: bool = False) -> str:
        if tag is not None and not re.fullmatch(r"[A-Za-z0-9_.]+", tag):
            raise ValueError(f"commit tag must be letters, digits, '_' or '.': {tag!r}")
        name = new_stamp() + (f"-{tag}" if tag else "")
        name = name.replace("-", WHOLE_TABLE, 1) if whole else name
        path = f"{self.table_dir(spec)}/{COMMIT_PREFIX}{name}"
        if spec.buckets:
            df = df.withColumn(BUCKET_COLUMN, bucket_of(spec))
        if spec.folder_column is not None:
            # AQE sizes the files of each partition and splits a partition
            # value that holds a large share of the rows.
            df = df.hint("rebalance", spec.folder_column)
        if spec.key:
            # The writer sorts by the partition column anyway; extending that
            # sort with the key gives row groups tight min/max statistics on
            # the key, so lookups by student or date skip most of a file.
            order = [c for c in [spec.folder_column, *spec.key] if c]
            df = df.sortWithinPartitions(*order)
        writer = df.write.mode("errorifexists")
        if spec.folder_column is not None:
            writer = writer.partitionBy(spec.folder_column)
        writer.parquet(path)
        return path

    def conform(self, spec: TableSpec, df: DataFrame, partial: bool = False) -> DataFrame:
        """Cast a batch to the declared types and order.

        With `partial`, columns absent from the batch stay absent (an upsert
        must not overwrite them); otherwise they are added as typed NULLs.
        """
        present = set(df.columns)
        unknown = sorted(present - set(spec.column_names))
        if unknown:
            raise ValueError(f"{spec.name}: columns not in the table: {unknown}")
        cols = []
        for f in spec.schema.fields:
            if f.name in present:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif not partial:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def overwrite(self, spec: TableSpec, df: DataFrame, tag: str | None = None) -> None:
        """Make `df` the whole table (a new commit; older ones are ignored)."""
        if spec.partition_by is not None:
            raise ValueError(f"{spec.name} is partitioned; use replace_partitions")
        if spec.mode == "append":
            raise ValueError(f"{spec.name} is append-only")
        self._write_commit(spec, self.conform(spec, df), tag, whole=spec.buckets > 0)

    def append(self, spec: TableSpec, df: DataFrame, tag: str | None = None) -> None:
        """Add rows; nothing stored changes."""
        if spec.mode != "append":
            raise ValueError(f"{spec.name} is not an append table")
        self._write_commit(spec, self.conform(spec, df), tag)

    def replace_partitions(self, spec: TableSpec, df: DataFrame, tag: str | None = None) -> str:
        """Each partition value present in `df` becomes exactly `df`'s rows;
        other partitions stay as stored. An empty batch changes nothing.
        Returns the commit folder."""
        if spec.partition_by is None:
            raise ValueError(f"{spec.name} has no partition column")
        return self._write_commit(spec, self.conform(spec, df), tag)

    def commit_rows(self, spec: TableSpec, path: str) -> int:
        """Rows in one commit folder, read from the Parquet footers; 0 for an
        empty batch, which leaves no file to take a schema from."""
        return self.spark.read.schema(spec.schema).parquet(path).count()

    def upsert(self, spec: TableSpec, batch: DataFrame, tag: str | None = None) -> None:
        """Insert new keys, update matched ones, never delete.

        Only the batch's columns change on a matched key, and a NULL in the
        batch does overwrite; columns the batch lacks keep their stored value
        (NULL on insert). Only the partitions or buckets that the batch's rows
        fall in are read and rewritten.
        """
        key = list(spec.key)
        batch = self.conform(spec, batch, partial=True)
        batch_columns = set(batch.columns)
        missing_key = [k for k in key if k not in batch_columns]
        if missing_key:
            raise ValueError(f"{spec.name}: batch lacks key columns {missing_key}")
        if spec.partition_by is not None and spec.partition_by not in key:
            raise ValueError(f"{spec.name}: partition column must be part of the key")
        if not self.commits(spec):
            # Nothing stored yet: the batch is the table (absent columns are NULL).
            self._write_commit(spec, self.conform(spec, batch), tag)
            return
        stored = self.read_beside(spec, batch)
        if stored is None:
            return
        merged = merge_by_key(stored, batch, key, spec.column_names)
        self._write_commit(spec, merged, tag)

    def read_beside(self, spec: TableSpec, batch: DataFrame) -> DataFrame | None:
        """The stored partitions or buckets that the rows of `batch` fall in;
        None for an empty batch of a table that has any."""
        if spec.folder_column is None:
            return self.read(spec)
        folder = bucket_of(spec) if spec.buckets else F.col(spec.partition_by)
        values = [r[0] for r in batch.select(folder.alias("folder")).distinct().collect()]
        return self.read(spec, values) if values else None


def bucket_of(spec: TableSpec) -> Column:
    """The bucket of a row that has the table's types."""
    return F.pmod(F.xxhash64(*(spec.bucket_by or spec.key)), F.lit(spec.buckets)).cast("int")


def merge_by_key(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Stored rows overlaid by batch rows on `key` (NULL key parts match NULL).

    With every column in the batch this is an anti-join plus union. With a
    partial batch it is a full outer join with a presence marker: a batch
    column wins whenever the key is in the batch, even when its value is
    NULL (`coalesce` would wrongly keep the stored value).
    """
    key = list(key)
    bkeys = {k: f"_bk_{k}" for k in key}
    batch_columns = list(batch.columns)
    if set(columns) <= set(batch_columns):
        keys = batch.select(*[F.col(k).alias(bkeys[k]) for k in key])
        cond = [stored[k].eqNullSafe(keys[bkeys[k]]) for k in key]
        kept = stored.join(keys, on=cond, how="left_anti")
        return kept.select(*columns).unionByName(batch.select(*columns))
    b = batch.select(
        *[F.col(k).alias(bkeys[k]) for k in key],
        *[F.col(c).alias(f"_b_{c}") for c in batch_columns if c not in key],
        F.lit(True).alias("_in_batch"),
    )
    cond = [stored[k].eqNullSafe(b[bkeys[k]]) for k in key]
    j = stored.join(b, on=cond, how="full_outer")
    out = []
    for c in columns:
        if c in key:
            out.append(F.when(F.col("_in_batch"), F.col(bkeys[c])).otherwise(stored[c]).alias(c))
        elif c in batch_columns:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(stored[c]).alias(c))
        else:
            out.append(stored[c].alias(c))
    return j.select(*out)
