"""The versioned table store: upsert, partial upsert, year replacement, append."""

from __future__ import annotations

import datetime as dt

import pytest

from rollbook.plans.common import fresh_store
from rollbook.warehouse.tables import TableSpec, schema_of

KV = TableSpec("kv", schema_of("k bigint, a bigint, b bigint"), key=("k",))
YEARLY = TableSpec("yearly", schema_of("k bigint, school_year int, v string"), key=("k",),
                   partition_by="school_year", mode="replace")
NULLABLE_KEY = TableSpec("nk", schema_of("k1 bigint, k2 string, v bigint"), key=("k1", "k2"))


@pytest.fixture()
def store(spark):
    return fresh_store(spark, "store_test")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partial_upsert_overwrites_only_batch_columns_nulls_included(spark, store):
    store.upsert(KV, spark.createDataFrame([(1, 5, 6), (2, 7, 8)], "k bigint, a bigint, b bigint"))
    store.upsert(KV, spark.createDataFrame([(1, None), (3, 9)], "k bigint, a bigint"))
    assert rows(store.read(KV)) == [(1, None, 6), (2, 7, 8), (3, 9, None)]


def test_full_upsert_replaces_matched_and_inserts_new(spark, store):
    store.upsert(KV, spark.createDataFrame([(1, 5, 6)], "k bigint, a bigint, b bigint"))
    batch = spark.createDataFrame([(1, 0, 0), (2, 1, 1)], "k bigint, a bigint, b bigint")
    store.upsert(KV, batch)
    store.upsert(KV, batch)
    assert rows(store.read(KV)) == [(1, 0, 0), (2, 1, 1)]


def test_replace_year_leaves_other_years(spark, store):
    store.replace_partitions(YEARLY, spark.createDataFrame(
        [(1, 2025, "a"), (2, 2026, "b"), (3, 2026, "c")], "k bigint, school_year int, v string"))
    store.replace_partitions(YEARLY, spark.createDataFrame([(9, 2026, "z")], "k bigint, school_year int, v string"))
    store.replace_partitions(YEARLY, spark.createDataFrame([], "k bigint, school_year int, v string"))
    assert rows(store.read(YEARLY)) == [(1, 2025, "a"), (9, 2026, "z")]


def test_null_key_parts_match_on_upsert(spark, store):
    schema = "k1 bigint, k2 string, v bigint"
    store.upsert(NULLABLE_KEY, spark.createDataFrame([(1, None, 1), (2, "x", 2)], schema))
    store.upsert(NULLABLE_KEY, spark.createDataFrame([(1, None, 10)], schema))
    store.upsert(NULLABLE_KEY, spark.createDataFrame([(1, None)], "k1 bigint, k2 string"))
    assert rows(store.read(NULLABLE_KEY)) == [(1, None, 10), (2, "x", 2)]


def test_half_written_commit_is_ignored(spark, store):
    store.upsert(KV, spark.createDataFrame([(1, 5, 6)], "k bigint, a bigint, b bigint"))
    junk = spark.createDataFrame([(7, 7, 7)], "k bigint, a bigint, b bigint")
    junk.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store.table_dir(KV) + "/commit=99999999T000000000000-partial"
    )
    assert rows(store.read(KV)) == [(1, 5, 6)]


def test_append_table_keeps_all_commits(spark, store):
    spec = TableSpec("log", schema_of("id string, at timestamp"), mode="append")
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    store.append(spec, spark.createDataFrame([("a", t)], spec.schema))
    store.append(spec, spark.createDataFrame([("b", t)], spec.schema))
    assert sorted(r["id"] for r in store.read(spec).collect()) == ["a", "b"]


BUCKETED = TableSpec("bk", schema_of("k bigint, a bigint"), key=("k",), buckets=8)


def bucket_folders(store, spec):
    """The newest commit's folders: what the last write rewrote."""
    return store.fs.list_dirs(f"{store.table_dir(spec)}/{store.commits(spec)[-1]}")


def test_small_upsert_rewrites_one_bucket(spark, store):
    store.upsert(BUCKETED, spark.range(1000).selectExpr("id AS k", "0L AS a"))
    assert len(bucket_folders(store, BUCKETED)) == 8
    store.upsert(BUCKETED, spark.createDataFrame([(7, 1)], "k int, a int"))
    assert len(bucket_folders(store, BUCKETED)) == 1
    found = store.read(BUCKETED)
    assert found.columns == ["k", "a"] and found.count() == 1000 and rows(found.where("a = 1")) == [(7, 1)]
    store.upsert(BUCKETED, found.limit(0))
    store.upsert(BUCKETED, spark.createDataFrame([(None, 2), (None, 3)], BUCKETED.schema).limit(1))
    assert store.read(BUCKETED).count() == 1001


def test_overwriting_a_bucketed_table_leaves_no_old_bucket(spark, store):
    store.upsert(BUCKETED, spark.range(100).selectExpr("id AS k", "0L AS a"))
    store.overwrite(BUCKETED, spark.createDataFrame([(7, 1)], BUCKETED.schema))
    store.upsert(BUCKETED, spark.createDataFrame([(8, 1)], BUCKETED.schema))
    assert rows(store.read(BUCKETED)) == [(7, 1), (8, 1)]
