"""What changed in the student dimension between nights, from the stored raw exports.

Every nightly run appends the raw export, stamped with the run's time. The
dimension of any night follows from that night's rows alone, so changes and
history can be built, and built again after a rule has changed, without having
kept anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.plans.sis import RAW_SNAPSHOT, student_batch
from rollbook.plans.common import read_snapshot
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import DIM_STUDENTS, TableSpec, schema_of

CHANGES = "local_id bigint, field string, old_value string, new_value string"
HISTORY = TableSpec(
    "dim_students_history",
    schema_of(f"valid_from date, valid_to date, {DIM_STUDENTS.ddl}"),
    key=("local_id", "valid_from"),
    buckets=DIM_STUDENTS.buckets,
    bucket_by=("local_id",),
)


def changed_fields(old: DataFrame, new: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """(key, field, old_value, new_value) for each value that differs, as text.

    Two nulls are equal. A row that one side lacks gives a single row, with the
    key as its field and null on the other side. `key` is unique and not null.
    """
    old, new = (df.select(F.col(key).alias(f"{side}_key"), F.struct(*fields).alias(side)) for df, side in ((old, "old"), (new, "new")))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full_outer")

    def change(field: str, before: Column, after: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), before.cast("string").alias("old_value"), after.cast("string").alias("new_value"))

    differing = F.filter(
        F.array(*(change(f, F.col("old")[f], F.col("new")[f]) for f in fields)),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    one_sided = F.col("old_key").isNull() | F.col("new_key").isNull()
    changes = F.when(one_sided, F.array(change(key, F.col("old_key"), F.col("new_key")))).otherwise(differing)
    return both.select(F.coalesce("old_key", "new_key").alias(key), F.explode(changes).alias("change")).select(key, "change.*")


def latest_changes(store: TableStore, export: DataFrame) -> DataFrame:
    """What differs between the dimensions of the two latest raw exports in `store`.

    `export` is any raw export; it tells the snapshot's columns.
    """
    raw = read_snapshot(store, RAW_SNAPSHOT, export, keep_all=True)
    nights = [r[0] for r in raw.select("snapshot_at").distinct().orderBy(F.desc("snapshot_at")).limit(2).collect()]
    if len(nights) < 2:
        raise ValueError("changes need two raw exports")
    tonight, before = (student_batch(raw.where(F.col("snapshot_at") == F.lit(night))) for night in nights)
    return changed_fields(before, tonight, "local_id", [c for c in DIM_STUDENTS.column_names if c != "local_id"])


def student_history(store: TableStore, export: DataFrame) -> DataFrame:
    """One row for each student and longest run of nights without any change.

    valid_from is the run's first night, valid_to the night after its last, or
    null if it lasts to the newest export. A student missing on a night has no
    row for it.
    """
    raw = read_snapshot(store, RAW_SNAPSHOT, export, keep_all=True)
    # One row for each night; of several exports on a night the last one counts.
    nights = raw.groupBy(F.to_date("snapshot_at").alias("night")).agg(F.max("snapshot_at").alias("snapshot_at"))
    order = Window.orderBy("night")
    nights = nights.withColumns({"number": F.row_number().over(order), "next": F.lead("night").over(order)})
    values = F.struct(*DIM_STUDENTS.column_names)
    one = student_batch(raw.join(F.broadcast(nights), "snapshot_at"), per=("night", "number", "next")).withColumn("row", values)
    of_student = Window.partitionBy("local_id").orderBy("number")
    goes_on = (F.lag("number").over(of_student) == F.col("number") - 1) & F.lag("row").over(of_student).eqNullSafe(F.col("row"))
    begun = one.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    spans = begun.withColumn("span", F.sum("begins").over(of_student)).groupBy("local_id", "span").agg(
        F.min("night").alias("valid_from"), F.max_by("next", "number").alias("valid_to"), F.first("row").alias("row")
    )
    return spans.select("valid_from", "valid_to", "row.*")


def store_history(store: TableStore, export: DataFrame) -> None:
    """Build the history from all stored exports and keep it as `dim_students_history`."""
    store.overwrite(HISTORY, student_history(store, export))
