"""Ledger invariants of the bulk mutations, on small invented tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.bulk import bulk_hard_delete, bulk_insert, bulk_soft_delete, bulk_update, bulk_upsert

TARGET_SCHEMA = "Id string, Name string, Ext bigint, IsDeleted boolean, LastModifiedDate timestamp"


def _target(spark):
    return spark.createDataFrame([
        ("01t000000000001QAA", "A", 1, False, None), ("01t000000000002QAA", "B", 2, False, None),
        ("01t000000000003QAA", "C", 3, True, None), ("01t000000000004QAA", "D", 2, False, None)], TARGET_SCHEMA)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_insert_checks_in_order_and_one_ledger_row_per_batch_row(spark):
    batch = spark.createDataFrame([
        ("N1", 10, "r1"), ("  ", 11, "r2"), ("N3", None, "r3"), ("N4", 10, "r4"), ("N5", 1, "r5"),
        ("N6", 3, "r6"), ("N1", 10, "r7")], "Name string, Ext bigint, ord string")
    res = bulk_insert(_target(spark), batch, job_id="j", order_col="ord", required=["Name", "Ext"],
                      max_lengths={"Name": 2}, unique_key="Ext")
    assert res.ledger.count() == batch.count()
    got = _rows(res.ledger, "Name", "Ext", "status", "error")
    assert got == sorted([("N1", 10, "inserted", None), ("  ", 11, "failed", "REQUIRED"),
                          ("N3", None, "failed", "REQUIRED"), ("N4", 10, "failed", "DUPLICATE_IN_BATCH"),
                          ("N5", 1, "failed", "ALREADY_EXISTS"), ("N6", 3, "inserted", None),
                          ("N1", 10, "failed", "DUPLICATE_IN_BATCH")], key=str)
    ids = [r.record_id for r in res.ledger.where("status = 'inserted'").collect()]
    assert len(set(ids)) == 2 and all(len(i) == 18 for i in ids)
    assert res.table.count() == 6 and res.table.select("Id").distinct().count() == 6


def test_insert_ids_of_one_run_do_not_depend_on_partitions(spark):
    batch = spark.createDataFrame([("N1", 10, "r1")], "Name string, Ext bigint, ord string")
    a = bulk_insert(_target(spark), batch, job_id="j", order_col="ord", run_id="r").ledger.first().record_id
    b = bulk_insert(_target(spark), batch.repartition(3), job_id="j", order_col="ord", run_id="r").ledger.first().record_id
    assert a == b


def test_upsert_updates_every_live_match_and_is_idempotent(spark):
    batch = spark.createDataFrame([("B2", 2, "r1"), (None, 3, "r2"), ("E", 5, "r3"), ("X", None, "r4"),
                                   ("B3", 2, "r5")], "Name string, Ext bigint, ord string")
    first = bulk_upsert(_target(spark), batch, key="Ext", update_cols=["Name"], job_id="j", order_col="ord")
    assert _rows(first.ledger, "Name", "Ext", "status", "error") == sorted([
        ("B2", 2, "updated", None), (None, 3, "inserted", None), ("E", 5, "inserted", None),
        ("X", None, "failed", "REQUIRED"), ("B3", 2, "failed", "DUPLICATE_IN_BATCH")], key=str)
    table = first.table.cache()
    assert _rows(table.where("Ext = 2"), "Id", "Name") == [("01t000000000002QAA", "B2"), ("01t000000000004QAA", "B2")]
    assert _rows(table.where("Ext = 3"), "Name", "IsDeleted") == sorted([(None, False), ("C", True)], key=str)
    again = bulk_upsert(table, batch, key="Ext", update_cols=["Name"], job_id="j", order_col="ord")
    cols = ["Id", "Name", "Ext", "IsDeleted"]
    assert _rows(again.table, *cols) == _rows(table, *cols)


def test_update_null_leaves_value_and_unknown_fails(spark):
    batch = spark.createDataFrame([("01t000000000001QAA", None, "r1"), ("01t000000000002QAA", "B2", "r2"),
                                   ("01t000000000003QAA", "C2", "r3"), ("nope", "Z", "r4")],
                                  "Id string, Name string, ord string")
    res = bulk_update(_target(spark), batch, job_id="j", order_col="ord")
    assert _rows(res.ledger, "Id", "status", "error") == [
        ("01t000000000001QAA", "updated", None), ("01t000000000002QAA", "updated", None),
        ("01t000000000003QAA", "failed", "NOT_FOUND"), ("nope", "failed", "NOT_FOUND")]
    assert _rows(res.table, "Id", "Name") == [("01t000000000001QAA", "A"), ("01t000000000002QAA", "B2"),
                                              ("01t000000000003QAA", "C"), ("01t000000000004QAA", "D")]


def test_deletes(spark):
    ids = spark.createDataFrame([("01t000000000002QAA", "a"), ("01t000000000002QAA", "b"),
                                 ("01t000000000003QAA", "c"), ("x", "d")], "Id string, ord string")
    hard = bulk_hard_delete(_target(spark), ids, job_id="j", order_col="ord")
    assert _rows(hard.ledger, "Id", "status", "error") == sorted([
        ("01t000000000002QAA", "deleted", None), ("01t000000000002QAA", "failed", "DUPLICATE_IN_BATCH"),
        ("01t000000000003QAA", "deleted", None), ("x", "failed", "NOT_FOUND")], key=str)
    assert _rows(hard.table, "Id") == [("01t000000000001QAA",), ("01t000000000004QAA",)]
    soft = bulk_soft_delete(_target(spark), ids, job_id="j", order_col="ord")
    assert _rows(soft.ledger, "Id", "error") == sorted([
        ("01t000000000002QAA", None), ("01t000000000002QAA", "DUPLICATE_IN_BATCH"),
        ("01t000000000003QAA", "NOT_FOUND"), ("x", "NOT_FOUND")], key=str)
    assert _rows(soft.table.where(F.col("IsDeleted")), "Id") == [("01t000000000002QAA",), ("01t000000000003QAA",)]


def test_new_ids_never_repeat_between_runs_but_do_within_one(spark):
    target = spark.createDataFrame([], "Id string, Name string, IsDeleted boolean, LastModifiedDate timestamp")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "Name string, n int")

    def ids(run_id=None):
        return [r.record_id for r in bulk_insert(target, batch, job_id="load", order_col="n", run_id=run_id).ledger.collect()]

    assert len({*ids(), *ids()}) == 4
    assert ids("r1") == ids("r1") != ids("r2")
