"""Student reports against plain SQL; identity groups against a union-find."""

from __future__ import annotations

import pytest

from rollbook.plans import student_reports as sr
from tests.compare import assert_same

REPORTS = [
    ("roster_counts", sr.school_roster_counts, sr.SCHOOL_ROSTER_COUNTS_SQL),
    ("dual_enrollment", sr.dual_enrollment_report, sr.DUAL_ENROLLMENT_SQL),
    ("shared_state_id", sr.shared_state_id_report, sr.SHARED_STATE_ID_SQL),
]


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf_dir, duck, name, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def _union_find_groups(con):
    """Brute-force identity groups with a Python union-find over SQL-built links."""
    from rollbook.plans import sqltext as q

    links = con.execute(
        f"""
        SELECT 'local:' || {q.int_id('student_id')}, 'state:' || {q.int_id('ssid')} FROM student_export
        UNION ALL SELECT 'local:' || student_id, 'state:' || ssid FROM enrollment_stints
        UNION ALL SELECT 'local:' || student_id, 'state:' || ssid FROM homeroom_roster
        UNION ALL SELECT 'act:' || id_act, 'state:' || {q.int_id('id_stateassign')} FROM act_crosswalk
        """
    ).fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        for n in (a, b):
            if n is not None:
                parent.setdefault(n, n)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    members: dict[str, list[str]] = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        locals_ = [int(n.split(":", 1)[1]) for n in group if n.startswith("local:")]
        gid = min(locals_) if locals_ else None
        for n in group:
            kind, ident = n.split(":", 1)
            out[(kind, ident)] = (gid, len(group))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_identity_groups_match_union_find(spark, sf_dir, odd_dir, duck, duck_odd, which):
    data, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    got = {
        (r["kind"], r["id"]): (r["group_id"], r["group_size"])
        for r in sr.student_identity_resolution(spark, data).collect()
    }
    assert got == _union_find_groups(con)
