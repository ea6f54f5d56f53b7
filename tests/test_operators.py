"""Hand-worked edge cases of the operators and column expressions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.functions import (
    display_name,
    last_first,
    performance_level,
    school_year_from_end_year,
    school_year_from_month,
    to_int_id,
    to_number,
)
from rollbook.operators import (
    add_rank_pair,
    add_rank_pairs,
    daily_attendance,
    keep_first,
    keep_first_by_priority,
    median_collapse,
)


def ranked(spark, rows, schema="g string, s double"):
    df = spark.createDataFrame(rows, schema)
    out = add_rank_pair(df, "s", ["g"])
    return sorted(((r["g"], r["s"], r["class_rank"], r["quartile"]) for r in out.collect()),
                  key=lambda x: (str(x[0]), -(x[1] or -1e9)))


def test_rank_and_quartile_with_ties_and_null(spark):
    got = ranked(spark, [("a", 100.0), ("a", 90.0), ("a", 90.0), ("a", 70.0), ("a", None)])
    assert [(r[2], r[3]) for r in got] == [(1, 4), (2, 2), (2, 2), (4, 1), (None, None)]


def test_quartiles_of_small_cohorts(spark):
    got = ranked(spark, [("a", 1.0), ("b", 2.0), ("b", 1.0), ("c", 3.0), ("c", 2.0), ("c", 1.0)])
    by = {}
    for g, _, _, q in got:
        by.setdefault(g, []).append(q)
    assert by == {"a": [1], "b": [3, 1], "c": [3, 2, 1]}


def test_four_equal_scores_share_rank_one_quartile_two(spark):
    got = ranked(spark, [("a", 5.0)] * 4)
    assert {(r[2], r[3]) for r in got} == {(1, 2)}


def test_null_cohort_key_gives_no_rank(spark):
    got = ranked(spark, [(None, 5.0), ("a", 5.0)])
    assert (None, 5.0, None, None) in got


def test_rank_pairs_share_one_histogram_and_match_single(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 5), ("a", 2, 5), ("a", 3, None), ("a", None, None), (None, 1, 1), ("b", 1, 1)], "g string, x int, y int"
    )
    many = add_rank_pairs(df, {"x_": "x", "y_": "y"}, ["g"])
    one = add_rank_pair(add_rank_pair(df, "x", ["g"], "x_class_rank", "x_quartile"), "y", ["g"],
                        "y_class_rank", "y_quartile")
    assert sorted(map(tuple, many.collect()), key=str) == sorted(map(tuple, one.select(*many.columns).collect()), key=str)


def test_rank_before_dedup_counts_repeats(spark):
    df = spark.createDataFrame(
        [("A", 30, "f", 1), ("A", 30, "f", 2), ("B", 20, "f", 3)], "id string, s int, src_file string, src_line bigint"
    ).withColumn("g", F.lit(1))
    out = keep_first(add_rank_pair(df, "s", ["g"]), ["id"])
    assert sorted((r["id"], r["class_rank"]) for r in out.collect()) == [("A", 1), ("B", 3)]


def test_median_rounds_half_to_even_and_first_monitor_level(spark):
    df = spark.createDataFrame(
        [("a", 10.0, None, "f", 1), ("a", 11.0, 2.0, "f", 2),
         ("b", 11.0, None, "f", 1), ("b", 12.0, None, "f", 2),
         ("c", 5.0, None, "f", 1), ("c", None, 2.0, "f", 2), ("c", 9.0, 3.0, "f", 3)],
        "k string, v double, m double, src_file string, src_line bigint",
    )
    out = median_collapse(df, ["k"], "v", first_non_null={"m": F.col("m")})
    assert sorted((r["k"], r["score"], r["m"]) for r in out.collect()) == [
        ("a", 10, 2.0), ("b", 12, None), ("c", 7, 2.0)
    ]


def test_daily_rollup_counts_null_inclass_as_present(spark):
    d = dt.date(2026, 1, 5)
    df = spark.createDataFrame(
        [(1, d, 2026, 1, 10, 1, 0, 0, 0), (1, d, 2026, 1, 10, 0, 1, 0, 1), (1, d, 2026, 1, 10, None, 0, 0, 0)],
        "suniq bigint, ddate date, school_year int, termnum int, trkuniq bigint, inclass int, "
        "excused_absence_flag int, unexcused_absence_flag int, istardy int",
    )
    r = daily_attendance(df).collect()[0]
    assert (r["periods"], r["absences"], r["excused_absences"], r["tardies"]) == (3, 1, 1, 1)


def test_priority_keeps_lowest_school_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, 304, "f", 1), (1, None, "f", 2), (1, 104, "f", 3)], "id int, school int, src_file string, src_line bigint"
    )
    assert keep_first_by_priority(df, ["id"], "school").collect()[0]["school"] == 104


def test_keep_first_groups_null_keys(spark):
    df = spark.createDataFrame([(None, "f", 2), (None, "f", 1)], "k int, src_file string, src_line bigint")
    out = keep_first(df, ["k"]).collect()
    assert len(out) == 1 and out[0]["src_line"] == 1


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", [("12.5", 12.5), ("<1", None), ("NaN", None), ("1d", None),
                                           (" 7 ", 7.0), ("-3", -3.0), ("", None), (None, None)])
def test_to_number(spark, text, expected):
    assert _one(spark, to_number, text) == expected


@pytest.mark.parametrize("text,expected", [("12", 12), ("12.0", 12), (" 1000000123.0 ", 1000000123),
                                           ("12.5", None), ("N/A", None), ("TBD", None)])
def test_to_int_id(spark, text, expected):
    assert _one(spark, to_int_id, text) == expected


@pytest.mark.parametrize("text,expected", [("3 - Proficient", 3), ("Above Standard", 3), ("2", 2),
                                           ("Insufficient to score", None), ("At/Near Standard", 2)])
def test_performance_level(spark, text, expected):
    assert _one(spark, performance_level, text) == expected


@pytest.mark.parametrize("text,expected", [("June 2025", "24-25"), ("July 2025", "25-26"),
                                           ("January 2000", "99-00"), ("Mar 2025", None), (None, None)])
def test_school_year_from_month(spark, text, expected):
    assert _one(spark, school_year_from_month, text) == expected


def test_school_year_from_end_year(spark):
    assert _one(spark, school_year_from_end_year, 2024, "int") == "23-24"
    assert _one(spark, school_year_from_end_year, None, "int") is None


def test_display_name_and_last_first(spark):
    df = spark.createDataFrame([(" \t ", " Sam ", "Lee", None)], "p string, l string, last string, first string")
    r = df.select(display_name("p", "l").alias("d"), last_first("last", "first").alias("n")).first()
    assert (r["d"], r["n"]) == ("Sam", None)


def test_writing_rubrics_merge(spark):
    from rollbook.plans.rise import writing_batch

    def row(line, cells):
        return ("rise/25-26/writing5.csv", line, "7000000001" if line == 1 else f"700000000{line}", "5", "S",
                [{"header": h, "value": v} for h, v in cells])

    raw = spark.createDataFrame(
        [
            row(1, [("Argument: Composition", "3"), ("Argument: Conventions", "2")]),
            row(2, [("Informative: Composition", "4"), ("Informative: Conventions", "Invalidated")]),
            row(3, [("Argument: Composition", "3"), ("Informative: Composition", "4")]),
        ],
        "src_file string, src_line bigint, student_id string, grade string, enrolled_school string, "
        "answers array<struct<header:string,value:string>>",
    )
    got = {r["ssid"] % 10: (r["writing_score"], r["composition_score"], r["writing_prompt_type"])
           for r in writing_batch(raw).collect()}
    assert got == {1: (5.0, 3.0, "argument"), 2: (None, 4.0, "informative"), 3: (None, 3.0, "informative")}


def test_first_valid_domain_score_wins(spark):
    from rollbook.plans.wida import wida_batch

    scores = spark.createDataFrame(
        [(1, 5, 2025, "WIDA ACCESS", "Proficiency Level - Reading", "NA"),
         (2, 5, 2025, "WIDA ACCESS", "Proficiency Level - Reading", "3.5"),
         (3, 5, 2025, "WIDA ACCESS", "Proficiency Level - Reading", "4.0")],
        "score_id bigint, student_id bigint, year int, short_title string, title string, score string",
    )
    assert wida_batch(scores).first()["reading"] == 3.5


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    from rollbook.operators import connected_components

    # made-up graph for the test: a 40-node path, a triangle and a lone node
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(39)]
    tri = [("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    edges = spark.createDataFrame(chain + tri, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for e in chain + tri for n in e] + [("lone",)], "node string")
    got = {r["node"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert {got[f"n{i:03d}"] for i in range(40)} == {"n000"}
    assert {got["t1"], got["t2"], got["t3"]} == {"t1"}
    assert got["lone"] == "lone"
