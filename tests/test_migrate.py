"""Schema migration keeps stored rows, adds defaults, drops and widens."""

from __future__ import annotations

from rollbook.plans.common import fresh_store
from rollbook.warehouse.migrate import migrate
from rollbook.warehouse.tables import TableSpec, schema_of


def test_add_with_default_drop_and_widen_key(spark):
    store = fresh_store(spark, "migrate_test")
    old = TableSpec("t", schema_of("k bigint, a string, obsolete string"), key=("k",))
    new = TableSpec("t", schema_of("k bigint, year int, a string, b double"), key=("k", "year"),
                    partition_by="year")
    store.upsert(old, spark.createDataFrame([(1, "x", "o"), (2, None, "o")], "k bigint, a string, obsolete string"))
    out = migrate(store, old, new, {"year": 2026})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2026, "x", None), (2, 2026, None, None)]
    assert out.columns == ["k", "year", "a", "b"]
