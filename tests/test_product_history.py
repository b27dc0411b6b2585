"""Product versions against a plain fold over the changes, for any batch boundaries and restarts."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timezone

import pytest
from oracle import spark_rows
from tidemark.streaming.buckets import BucketTable
from tidemark.streaming.product_history import  product_history
NOW = datetime(2024, 1, 2, tzinfo=timezone.utc)


def _event(seq, key, kind, **values):
    return (f"e{seq}", "s", json.dumps({"Id": key, "ChangeType": kind, "LastModifiedDate": "2024-01-02T00:00:00Z", **values}).encode(), None, b"", "/data/ProductChangeEvent", seq, NOW)


def test_a_small_batch_rewrites_only_its_buckets(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(1000).selectExpr("cast(id as string) AS Id", "id AS value")
    table = BucketTable(spark, folder, rows.schema, "Id", 10)
    table.write(rows, -1, list(range(10)))
    one = rows.where("Id = '7'")
    touched = table.touched_by(one)
    assert len(touched) == 1
    rest = table.read(before=0, buckets=touched).where("Id != '7'")
    table.write(rest, 0, touched)
    assert len([d for d in os.listdir(f"{folder}/rows/batch_id=0") if d.startswith("bucket=")]) == 1
    assert spark_rows(table.read()) == spark_rows(rows.where("Id != '7'"))
    table.write(rest.where("false"), 1, touched)  # an emptied bucket stays empty
    assert table.read(buckets=touched).count() == 0 and table.read().count() + table.read(before=1, buckets=touched).count() == 999
