"""Property tests: results do not depend on partitioning, and ranks agree
with a brute-force definition."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollbook.operators import add_rank_pair, keep_first

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 5))),
    min_size=1, max_size=30,
)


def brute_force(rows):
    out = []
    for g, s in rows:
        if g is None or s is None:
            out.append((g, s, None, None))
            continue
        peers = [x for h, x in rows if h == g and x is not None]
        n = len(peers)
        rank = 1 + sum(1 for x in peers if x > s)
        at_least = sum(1 for x in peers if x >= s)
        t = 2 * (rank + at_least)
        q = 4 if t <= n else 3 if t <= 2 * n else 2 if t <= 3 * n else 1
        out.append((g, s, rank, q))
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_rank_matches_brute_force_under_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, s int").repartition(parts)
    got = sorted((tuple(r) for r in add_rank_pair(df, "s", ["g"]).collect()), key=str)
    assert got == brute_force(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(0, 3), min_size=1, max_size=30), parts=st.integers(1, 5))
def test_keep_first_is_earliest_row_under_any_partitioning(spark, keys, parts):
    rows = [(k, "f", i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, src_file string, src_line bigint").repartition(parts)
    got = sorted((r["k"], r["src_line"]) for r in keep_first(df, ["k"]).collect())
    expected = sorted((k, min(i for i, kk in enumerate(keys) if kk == k)) for k in set(keys))
    assert got == expected


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_loading_twice_equals_loading_once(spark, tiny_dir):
    from rollbook.plans import attendance, sis, wida
    from rollbook.plans.common import fresh_store
    from rollbook.sources import read_feed
    from rollbook.warehouse.tables import DIM_STUDENTS, FACT_ATTENDANCE_DAILY, FACT_WIDA

    once, twice = fresh_store(spark, "idempotent_once"), fresh_store(spark, "idempotent_twice")
    export = read_feed(spark, tiny_dir, "student_export")
    periods = read_feed(spark, tiny_dir, "attendance_periods")
    scores = read_feed(spark, tiny_dir, "wida_scores")
    for store, times in ((once, 1), (twice, 2)):
        for _ in range(times):
            sis.load_sis(store, export, tables=("dim_students",))
            attendance.load_attendance(store, periods, 2026)
            wida.load_wida(store, scores)
    for spec in (DIM_STUDENTS, FACT_ATTENDANCE_DAILY, FACT_WIDA):
        assert _rows(once.read(spec)) == _rows(twice.read(spec)), spec.name
