"""Each feed load, into an empty warehouse, against its plain-SQL statement."""

from __future__ import annotations

import pytest

from rollbook.operators import require_valid_keys
from rollbook.operators.quality import KeyViolation
from rollbook.plans import (
    aspire_plus,
    attendance,
    sis,
)
from rollbook.plans.common import fresh_store
from rollbook.sources import read_feed
from rollbook.warehouse.tables import FACT_ASPIRE_PLUS, FACT_ATTENDANCE_DAILY


# Loads whose batch in the odd tables repeats a key.
REFUSED_ODD = {"school_dimension", "acadience_pm"}


def test_only_columns_that_a_file_has_overwrite(spark):
    """On a reload, a present column overwrites, with null too; an absent one keeps its values. Judged for each file."""
    # Made-up scores of one student in two yearly files.
    columns = [
        "local_student_id", "statewide_student_id", "actual_grade_of_student", "reporting_school_number",
        "ela_scale_score", "math_scale_score", "math_proficiency_level",
    ]
    schema = "src_file string, src_line bigint, " + ", ".join(f"{c} string" for c in columns)
    first = [(f"aspire_plus/{year}.csv", 1, "7", "70", "9", "304", "500", "410", "3") for year in ("23-24", "24-25")]
    again = [
        ("aspire_plus/23-24.csv", 1, "7", "71", "9", "304", "--", None, "2"),  # unreadable, absent, present
        ("aspire_plus/24-25.csv", 1, "7", None, "9", "304", None, "", "--"),  # absent, present but empty, unreadable
    ]
    store = fresh_store(spark, "absent_columns")
    aspire_plus.load_aspire_plus(store, spark.createDataFrame(first, schema))
    for _ in range(2):  # loading again changes nothing
        aspire_plus.load_aspire_plus(store, spark.createDataFrame(again, schema))
        found = store.read(FACT_ASPIRE_PLUS).orderBy("school_year").select(
            "ssid", "ela_scale_score", "ela_class_rank", "math_scale_score", "math_class_rank", "math_proficiency", "composite_scale_score"
        )
        assert [tuple(r) for r in found.collect()] == [
            (71, None, None, 410.0, 1, 2.0, None), (70, 500.0, 1, None, None, None, None),
        ]


def test_year_without_rows_loads_as_zero_rows(spark, tiny_dir):
    store = fresh_store(spark, "empty_year")
    periods = read_feed(spark, tiny_dir, "attendance_periods")
    results = attendance.backfill_attendance(store, periods, [2025, 2031, 2026])
    assert [r.row_count > 0 for r in results] == [True, False, True] and all(r.ok for r in results)
    assert {r[0] for r in store.read(FACT_ATTENDANCE_DAILY).select("school_year").distinct().collect()} == {2025, 2026}


def test_every_bad_key_is_listed(spark):
    batch = spark.createDataFrame([(i // 2,) for i in range(100)], "k int")
    with pytest.raises(KeyViolation, match="50 null or repeated keys") as raised:
        require_valid_keys(batch, ["k"], "t")
    folder = str(raised.value).split("all in ")[1].split(": (")[0]
    assert spark.read.parquet(folder).count() == 50


def test_repeated_school_id_fails_the_load_and_is_audited(spark, odd_dir):
    from rollbook.plans.common import fresh_store
    from rollbook.sources import read_feed
    from rollbook.warehouse.tables import DIM_SCHOOLS, ETL_RUNS

    store = fresh_store(spark, "school_key_check")
    res = sis.load_sis(store, read_feed(spark, odd_dir, "student_export"), tables=("dim_schools",),
                       raise_on_failure=False)
    assert res.status == "failure" and "school_id=" in res.error_message
    assert store.read(DIM_SCHOOLS).count() == 0
    audit = store.read(ETL_RUNS).collect()
    assert [(r["source"], r["status"], r["row_count"]) for r in audit] == [("sis", "failure", 0)]
