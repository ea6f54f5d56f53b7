"""Check every warehouse table against its rules.

The rules follow from the tables' declarations: keys are complete and unique,
students and schools are known to their dimensions, and the daily attendance
has no gaps in its counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.quality import rule_violations
from rollbook.warehouse.tables import ALL_TABLES, DIM_HOMEROOM, DIM_SCHOOLS, DIM_STUDENTS, FACT_ATTENDANCE_DAILY, TableSpec

REQUIRED = {
    FACT_ATTENDANCE_DAILY.name: ("school_year", "periods", "absences", "excused_absences", "unexcused_absences", "tardies"),
}
#: Tables whose school_id must be in the school dimension; others hold a track or a name.
WITH_SCHOOL_ID = (DIM_STUDENTS.name, DIM_HOMEROOM.name)


def student_column(spec: TableSpec) -> str | None:
    """What tells the student in a table: the local id, or the state id where there is none."""
    return next((c for c in ("local_id", "ssid") if c in spec.column_names), None)


def check_tables(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every dimension and fact and each rule that applies to it.

    `read` returns a table as it stands, such as `TableStore.read`.
    """
    found = None
    for name, spec in ALL_TABLES.items():
        if not name.startswith(("dim_", "fact_")):
            continue
        student, known = student_column(spec), {}
        if student and spec is not DIM_STUDENTS:
            known["unknown_student"] = student, read(DIM_STUDENTS).select(student)
        if name in WITH_SCHOOL_ID:
            known["unknown_school"] = "school_id", read(DIM_SCHOOLS).select("school_id")
        broken = rule_violations(read(spec), spec.key, REQUIRED.get(name, ()), known)
        broken = broken.select(F.lit(name).alias("table_name"), "rule", "violations")
        found = broken if found is None else found.union(broken)
    return found
