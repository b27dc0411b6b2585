"""Merged accounts against groups found by scoring every pair of names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from oracle import spark_rows
from tidemark.functions.similarity import name_score, sorted_tokens, token_set
from tidemark.operators.matching import THRESHOLD, name_forms
from tidemark.plans.account_merge import merge_accounts
from tidemark.plans.accounts import ACCOUNT_COLUMNS
from tidemark.session import new_run_dir


def plain(accounts, contacts):
    """Groups by following every pair of alike names, and their surviving values, in ordinary Python."""
    rows, carried = [r.asDict() for r in accounts.collect()], Counter(r.AccountName for r in contacts.collect())
    forms = name_forms(accounts, "AccountName").select("name", "norm", sorted_tokens("norm").alias("s"), token_set("norm").alias("t"))
    a, b = forms.toDF("an", "a", "sa", "ta"), forms.toDF("bn", "b", "sb", "tb")
    score = F.when(F.col("a") == F.col("b"), F.lit(100)).otherwise(name_score(*map(F.col, ["a", "b", "sa", "sb", "ta", "tb"])))
    alike = a.crossJoin(b).where((F.col("an") < F.col("bn")) & (score >= THRESHOLD)).select("an", "bn").collect()
    group = {r["AccountName"]: r["AccountName"] for r in rows if r["AccountName"] is not None}

    def top(name):
        while group[name] != name:
            name = group[name]
        return name

    for x, y in alike:
        group[top(x)] = top(y)
    out = []
    for g in {top(n) for n in group}:
        names = {n for n in group if top(n) == g}
        own = [r for r in rows if r["AccountName"] in names]
        mode = lambda c: min(((-n, v) for v, n in Counter(r[c] for r in own if r[c] is not None).items()), default=(0, None))[1]
        out.append((min(names, key=lambda n: (-carried[n], n)), *[mode(c) for c in ACCOUNT_COLUMNS[1:]], len(names), sum(carried[n] for n in names)))
    return Counter(out), {n: min((m for m in group if top(m) == top(n)), key=lambda m: (-carried[m], m)) for n in group}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_equals_groups_from_all_pairs(spark, scale):
    accounts, contacts = (spark.read.parquet(f"{tables_dir(scale)}/{t}.parquet") for t in ("accounts", "contacts"))
    out = new_run_dir(spark, "test")
    merged = merge_accounts(spark, accounts, contacts, out)
    expected, stays = plain(accounts, contacts)
    assert spark_rows(merged) == expected and len(expected) < len(stays)
    assert dict(map(tuple, spark.read.parquet(f"{out}/merged_names").collect())) == stays
    repointed = [r.asDict() | {"AccountName": stays.get(r.AccountName, r.AccountName)} for r in contacts.collect()]
    assert spark_rows(spark.read.parquet(f"{out}/contacts")) == Counter(tuple(r.values()) for r in repointed)


def test_names_without_letters_stay_apart(spark):
    schema = ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS)
    accounts = spark.createDataFrame([("!!!", *"abcdefg"), ("???", *[None] * 7), ("Acme", "x", *[None] * 6), ("acme", "y", *[None] * 6), (None, *"abcdefg")], schema)
    contacts = spark.createDataFrame([("acme",), (None,)], "AccountName string")
    merged = {r.AccountName: (r.Industry, r.names, r.contacts) for r in merge_accounts(spark, accounts, contacts, new_run_dir(spark, "test")).collect()}
    assert merged == {"!!!": ("a", 1, 0), "???": (None, 1, 0), "acme": ("x", 2, 1)}
