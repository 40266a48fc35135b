"""Layer tables: versioned overwrite, checked append, idempotent registration."""

from __future__ import annotations

import pytest

from shelfwise.sources.tables import LakeStore, SchemaConflict


def test_overwrite_replaces_rows_and_schema(spark):
    store = LakeStore.fresh(spark, "test-overwrite")
    first = store.overwrite(spark.range(5).selectExpr("id", "id * 2 AS twice"), "silver", "t")
    assert first.count() == 5
    # Computed from the table itself: the new version never overwrites what it reads.
    second = store.overwrite(first.groupBy().sum("twice").withColumnRenamed("sum(twice)", "total"), "silver", "t")
    assert second.columns == ["total"] and second.collect()[0].total == 20
    assert store.read("silver", "t").columns == ["total"]


def test_append_admits_new_columns_and_rejects_conflicts(spark):
    store = LakeStore.fresh(spark, "test-append")
    store.append(spark.range(3).selectExpr("id", "'a' AS s"), "bronze", "raw")
    store.append(spark.range(2).selectExpr("id", "'b' AS s", "1.5 AS extra"), "bronze", "raw")
    t = store.read("bronze", "raw")
    assert t.count() == 5 and "extra" in t.columns
    assert t.where("extra IS NULL").count() == 3
    with pytest.raises(SchemaConflict):
        store.append(spark.range(1).selectExpr("'x' AS id"), "bronze", "raw")
    assert store.read_appended("bronze", "raw").count() == 5


def test_register_is_idempotent_and_follows_schema_changes(spark):
    store = LakeStore.fresh(spark, "test-register")
    p1, p2 = f"{store.root}/p1", f"{store.root}/p2"
    spark.range(4).write.parquet(p1)
    spark.range(2).selectExpr("id", "id AS other").write.parquet(p2)
    store.register("gold", "r", p1)
    store.register("gold", "r", p1)
    assert store.read("gold", "r").count() == 4
    store.register("gold", "r", p2)
    assert store.read("gold", "r").columns == ["id", "other"]
