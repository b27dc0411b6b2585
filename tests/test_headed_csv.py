"""CSV files placed by their own headers."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tidemark.plans.imports import gather_job_results, import_contacts
from tidemark.session import new_run_dir
from tidemark.sources.headed_csv import read_headed_csv

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType()), T.StructField("note", T.StringType())])


def _write(folder, name, text):
    path = os.path.join(str(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def test_values_follow_the_header_of_their_file(spark, tmp_path):
    _write(tmp_path, "a b.csv", 'name,size,note\n"Doe, J","007","line one\r\nline ""two"""\n  NA ,,null\n')
    _write(tmp_path, "b.csv", "﻿note,extra,name\nfirst,x,\nsecond,x,é\n")
    _write(tmp_path, "c.csv", "size,name\n12 ,z\n")
    _write(tmp_path, "only header.csv", "note,size,name\n")
    _write(tmp_path, "nothing.csv", "")
    rows = read_headed_csv(spark, str(tmp_path), SCHEMA).select("name", "size", "note").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("Doe, J", 7, 'line one\r\nline "two"'), ("  NA ", None, "null"), (None, None, "first"), ("é", None, "second"), ("z", 12, None)], key=str)


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    header = "FirstName,LastName,Email,Phone,MobilePhone,AccountName,Title,MailingCity,MailingState,LeadSource"
    _write(tmp_path, "in/one.csv", f'{header}\nA,B,C,D,E,F,G,H,I,J\n1,2,3,4,5,6,7,8,9,10,"11"\nonly,two\n')
    _write(tmp_path, "in/two.csv", ",".join(reversed(header.split(","))) + "\nJ,I,H,G,F,E,D,C,B,A\n")
    out = new_run_dir(spark, "test")
    assert [tuple(r) for r in import_contacts(spark, str(tmp_path / "in"), out).collect()] == [tuple("ABCDEFGHIJ")] * 2
    rejects = {r.line.strip(): os.path.basename(r.file) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {'1,2,3,4,5,6,7,8,9,10,"11"': "one.csv", "only,two": "one.csv"}


def test_results_of_jobs(spark, tmp_path):
    _write(tmp_path, "job_id=007/status=successful/a.csv", 'sf__Id,sf__Created,external_id,part_number\nx1,true,5," P "\n')
    _write(tmp_path, "job_id=007/status=failed/a.csv", "sf__Id,sf__Error,part_number,external_id\n,REQUIRED,,6\n")
    _write(tmp_path, "job_id=2024-01-01/status=successful/a.csv", "sf__Id,sf__Created,external_id,part_number\n")
    _write(tmp_path, "job_id=2024-01-01/status=failed/a.csv", 'sf__Id,sf__Error,part_number,external_id\n,"A, B",q,\n')
    out = new_run_dir(spark, "test")
    records = gather_job_results(spark, str(tmp_path), out)
    assert {tuple(r) for r in records.collect()} == {("007", "successful", "x1", None, " P ", 5), ("007", "failed", None, "REQUIRED", None, 6),
                                                     ("2024-01-01", "failed", None, "A, B", "q", None)}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/counts").collect()} == {("007", "successful", 1), ("007", "failed", 1), ("2024-01-01", "failed", 1)}
    assert [r.Id for r in spark.read.option("header", "true").csv(f"{out}/ids").collect()] == ["x1"]
