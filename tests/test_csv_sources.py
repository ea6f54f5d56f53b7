"""CSV readers: header drift, quoting, NA tokens, preamble lines and input order."""

from __future__ import annotations

import pytest

from rollbook.sources import read_csv_history, read_csv_with_preamble


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_history_aligns_columns_by_name(spark, tmp_path):
    # made-up exports for the test: the second year swaps and adds columns
    _write(tmp_path / "x" / "2024.csv", 'id,x,y\n1,a,"b ""q"""\n2,NA,\n')
    _write(tmp_path / "x" / "2025.csv", "id,y,x,z\n3,yy,xx,zz\n")
    df = read_csv_history(spark, str(tmp_path / "x" / "*.csv"))
    rows = sorted((r["id"], r["x"], r["y"], r["z"], r["src_line"]) for r in df.collect())
    assert rows == [("1", "a", 'b "q"', None, 1), ("2", None, None, None, 2), ("3", "xx", "yy", "zz", 1)]
    assert all(r["src_file"].endswith(".csv") for r in df.collect())


def test_headers_may_hold_dots(spark, tmp_path):
    # made-up export for the test
    _write(tmp_path / "d" / "a.csv", "id,No. of items\n1,NA\n2,7\n")
    rows = read_csv_history(spark, str(tmp_path / "d" / "*.csv")).collect()
    assert sorted((r["id"], r["No. of items"]) for r in rows) == [("1", None), ("2", "7")]


def test_large_files_without_line_breaks_are_split(spark, tmp_path):
    # made-up export for the test, large enough to be split many times
    _write(tmp_path / "s" / "a.csv", "id,v\n" + "".join(f"{i},x{i}\n" for i in range(1, 30001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        df = read_csv_history(spark, str(tmp_path / "s" / "*.csv"), line_breaks=False)
        assert df.rdd.getNumPartitions() > 5
        assert df.count() == 30000 and df.where("cast(id as bigint) != src_line").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_rows_are_numbered_without_a_shuffle(spark, tmp_path):
    # made-up exports for the test
    _write(tmp_path / "n" / "a.csv", "id\n1\n2\n")
    _write(tmp_path / "n" / "b.csv", "id,x\n1,a\n")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large to broadcast
    try:
        df = read_csv_history(spark, str(tmp_path / "n" / "*.csv"))
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.where("cast(id as bigint) != src_line").isEmpty() and df.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_history_of_no_files_is_none(spark, tmp_path):
    assert read_csv_history(spark, str(tmp_path / "none" / "*.csv")) is None


def test_preamble_is_skipped_and_lines_numbered(spark, tmp_path):
    # made-up roster for the test, with a three-line preamble
    _write(tmp_path / "act_2025-03.csv", "Roster\nGenerated\n\nACT ID,Test Date\nA1,March 2025\nA2,Mar 2025\n")
    df = read_csv_with_preamble(spark, str(tmp_path / "act_2025-03.csv"), 3)
    assert sorted((r["ACT ID"], r["Test Date"], r["src_line"]) for r in df.collect()) == [
        ("A1", "March 2025", 1), ("A2", "Mar 2025", 2)
    ]


def test_cells_keep_line_breaks_commas_and_spaces(spark, tmp_path):
    # made-up rosters for the test, one with each kind of line end
    rows = 'ACT ID,Note\n" A1 ","one,\ntwo ""2"""\nA2,"three\r\nfour"\n'
    for name, text in (("a", f"Roster\n\nGenerated, today\n{rows}"), ("b", "Roster\r\n\r\nx\r\nNote,ACT ID\r\n\"p\nq\",A3\r\n")):
        (tmp_path / f"act_{name}.csv").write_bytes(text.encode())
    df = read_csv_history(spark, str(tmp_path / "act_*.csv"), preamble_lines=3)
    assert sorted((r["ACT ID"], r["Note"], r["src_line"]) for r in df.collect()) == [
        (" A1 ", 'one,\ntwo "2"', 1), ("A2", "three\r\nfour", 2), ("A3", "p\nq", 1)
    ]


def test_vendor_headers_name_landed_columns():
    from rollbook.sources.vendor import landed_name

    headers = ["Student State ID", "C&A Score", "ID_StateAssign", "LocalStudentID", "CompositePredictedACTScoreRangeLow", "SSID", "Contact1 Last Name", "ELAScaleScore"]
    assert [landed_name(h) for h in headers] == [
        "student_state_id", "ca_score", "id_stateassign", "local_student_id", "composite_predicted_act_score_range_low", "ssid", "contact1_last_name", "ela_scale_score",
    ]


def test_vendor_files_become_landed_feeds(spark, tmp_path):
    from rollbook.sources.vendor import read_vendor_feed

    # made-up vendor files for the test
    _write(tmp_path / "act" / "act_2025-03.csv", "Roster\nGenerated\n\nACT ID,Test Date,ACT STEM score\nA1,March 2025,NA\n")
    _write(tmp_path / "rise" / "24-25" / "ela3.csv", "Student ID,Grade,Enrolled School,Summative: ELA Grade 3 Scale Score,X\n7,3,\"A, B\",201,N/A\n")
    _write(tmp_path / "rise" / "24-25" / "math4.csv", "Grade,Student ID,Summative: Math Grade 4 Scale Score\n4,8,230\n")
    _write(tmp_path / "toscrf" / "24-25" / "BOY.csv", "ID,School Name\n1,\n2,NA\n")
    (act,) = read_vendor_feed(spark, str(tmp_path), "act_sittings").collect()
    assert (act.act_id, act.test_date, act.act_stem_score, act.act_math_score, act.src_line) == ("A1", "March 2025", None, None, 4)
    rise = read_vendor_feed(spark, str(tmp_path), "rise_scores").orderBy("student_id").collect()
    assert [(r.student_id, r.grade, r.enrolled_school, [tuple(a) for a in r.answers], r.src_line) for r in rise] == [
        ("7", "3", "A, B", [("Summative: ELA Grade 3 Scale Score", "201")], 1),
        ("8", "4", None, [("Summative: Math Grade 4 Scale Score", "230")], 1),
    ]
    sheet = read_vendor_feed(spark, str(tmp_path), "toscrf_scores").orderBy("id").collect()
    assert [(r.id, r.school_name, r.form) for r in sheet] == [("1", "", ""), ("2", "NA", "")]
    with pytest.raises(FileNotFoundError):
        read_vendor_feed(spark, str(tmp_path), "student_export")


def test_yearly_files_skip_missing_years(spark, tmp_path):
    import pytest

    from rollbook.sources.csv_files import read_csv_years

    # made-up yearly exports for the test
    _write(tmp_path / "y" / "23-24.csv", "id,s\n1,10\n")
    _write(tmp_path / "y" / "24-25.csv", "id,s,t\n2,20,x\n")
    df = read_csv_years(spark, str(tmp_path / "y"), ["24-25", "25-26"])
    assert [(r["id"], r["school_year"], r["t"]) for r in df.collect()] == [("2", "24-25", "x")]
    with pytest.raises(FileNotFoundError):
        read_csv_years(spark, str(tmp_path / "y"), ["19-20"])


def test_state_test_tree_aligns_grades(spark, tmp_path):
    from rollbook.sources.csv_files import read_state_test_tree

    # made-up state-test files for the test
    _write(tmp_path / "t" / "24-25" / "ela3.csv", "Student ID,Summative: ELA Grade 3 Scale Score\n7,201\n")
    _write(tmp_path / "t" / "24-25" / "ela4.csv", "Summative: ELA Grade 4 Scale Score,Student ID\n230,8\n")
    _write(tmp_path / "t" / "20-21" / "writing5.csv", "Student ID,Summative: Writing Grade 5 Scale Score\n9,3\n")
    tables = read_state_test_tree(spark, str(tmp_path / "t"))
    assert sorted(tables) == ["ela", "writing"]
    assert sorted((r["Student ID"], r["ELA Scale Score"], r["school_year"]) for r in tables["ela"].collect()) == [
        ("7", "201", "24-25"), ("8", "230", "24-25")
    ]
    assert tables["writing"].first()["Writing Score"] == "3"


def test_sheet_windows_keep_blanks_as_text(spark, tmp_path):
    from rollbook.sources.csv_files import read_sheet_windows

    # made-up fluency sheets for the test
    _write(tmp_path / "w" / "24-25" / "BOY.csv", "ID,School Name\n1,\n")
    _write(tmp_path / "w" / "24-25" / "EOY.csv", "ID,School Name\n2,NA\n")
    got = sorted((r["ID"], r["School Name"], r["assessment_window"]) for r in read_sheet_windows(spark, str(tmp_path / "w")).collect())
    assert got == [("1", "", "BOY"), ("2", "NA", "EOY")]


def test_strict_int_fails_on_null(spark):
    import pytest
    from pyspark.sql import functions as F

    from rollbook.functions.parse import strict_int

    ok = spark.createDataFrame([("7",)], "v string").select(strict_int("v").alias("o")).first()["o"]
    assert ok == 7
    with pytest.raises(Exception):
        spark.createDataFrame([(None,)], "v string").select(strict_int(F.col("v"), "id")).collect()


def test_line_numbers_survive_many_splits(spark, tmp_path):
    # made-up roster for the test, large enough to be split many times
    path = tmp_path / "big.csv"
    with open(path, "w") as f:
        f.write("pre1\npre2\npre3\nid,v\n")
        for i in range(1, 50001):
            f.write(f"{i},x{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 5
        df = read_csv_with_preamble(spark, str(path), 3)
        assert df.count() == 50000
        assert df.where("cast(id as bigint) != src_line").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
