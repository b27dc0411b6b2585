"""Round trips through the readers and writers keep zeros, quotes, spaces and nulls."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tidemark.plans.products import ROUND_TRIP_CSV, read_product_export
from tidemark.sources.documents import ACCOUNT_DOC_SCHEMA, flatten_accounts, read_account_docs_json
from tidemark.sources.sinks import write_csv, write_json_lines
from tidemark.sources.tables import read_csv_table, read_table

from conftest import data_root


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_round_trip_csv_keeps_zeros_quotes_spaces_and_nulls(spark):
    rows = [("00012", ' a "quoted", value ', None, ""), ("007", "  padded  ", "x", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(_tmp(), "out")
    df.write.options(**ROUND_TRIP_CSV).csv(path)
    back = read_product_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_export_csv_writes_empty_text_bare_and_keeps_spaces(spark):
    df = spark.createDataFrame([(" x ", "", None)], "a string, b string, c string").coalesce(1)
    path = os.path.join(_tmp(), "out")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines() == ["a,b,c", " x ,,"]


def test_csv_files_are_bounded(spark):
    path = os.path.join(_tmp(), "out")
    write_csv(spark.range(0, 25).coalesce(1), path, max_records_per_file=10)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 3


def test_json_lines_keep_null_fields(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string").select("x", F.struct("y").alias("s"))
    path = os.path.join(_tmp(), "out")
    write_json_lines(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert [json.loads(line) for line in text.splitlines() if line.strip()] == [{"x": "a", "s": {"y": None}}]


def test_account_documents_from_json(spark):
    root = _tmp()
    doc = {"doc_id": "d1", "organization": {"name": "Org", "accounts": [
        {"account": {"details": {"AccountName": "A", "Industry": None, "Type": "Vendor", "Rating": "Hot"},
                     "location": None, "contact": {"Phone": "1", "Website": None}}},
        {"account": {"details": None, "location": {"BillingCity": "C", "BillingState": "CA"}, "contact": None}}]}}
    with open(os.path.join(root, "d1.json"), "w") as f:
        json.dump(doc, f, indent=2)
    with open(os.path.join(root, "d2.json"), "w") as f:
        json.dump({"doc_id": "d2", "organization": {"name": "Empty", "accounts": []}}, f)
    flat = flatten_accounts(read_account_docs_json(spark, root)).orderBy("doc_id", "pos").collect()
    assert [tuple(r) for r in flat] == [
        ("d1", 0, "A", None, "Vendor", "Hot", None, None, "1", None),
        ("d1", 1, None, None, None, None, "C", "CA", None, None)]
    assert read_account_docs_json(spark, root).schema == ACCOUNT_DOC_SCHEMA


def test_contacts_csv_round_trip_keeps_text_and_reads_blank_as_null(spark):
    src = read_table(spark, os.path.join(data_root(), "odd"), "contacts")
    # A made-up row with a comma, quotes, a line break and leading zeros.
    odd = spark.createDataFrame([tuple(["0042", 'say "hi", then\nleave', " x "] + [None] * (len(src.columns) - 3))],
                                src.schema)
    both = src.unionByName(odd)
    path = os.path.join(_tmp(), "contacts_csv")
    write_csv(both, path)
    back = read_csv_table(spark, path, both.columns)
    want = sorted((tuple(None if v == "" else v for v in r) for r in both.collect()), key=str)
    assert sorted(map(tuple, back.collect()), key=str) == want
