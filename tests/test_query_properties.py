"""Queries without a SQL statement of their result, checked by laws and by
brute-force versions over the small tables with nulls and repeated keys."""

from __future__ import annotations

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.catalog import parsed_prices
from tidemark.plans import accounts, bids, contacts, products
from tidemark.sources.tables import read_table

from conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_dedup_by_email_keeps_one_row_per_email(spark, tables):
    src = read_table(spark, tables, "contacts").select(contacts.CONTACT_COLUMNS)
    out = contacts.contacts_dedup_by_email(spark, tables)
    emails = [r.Email for r in src.select("Email").collect()]
    want = len({e for e in emails if e is not None}) + (1 if None in emails else 0)
    got = [r.Email for r in out.select("Email").collect()]
    assert len(got) == want
    assert len(set(got)) == len(got)
    assert out.columns == contacts.CONTACT_COLUMNS
    assert not _rows(out) - _rows(src)


def test_sample_is_exact_reproducible_and_drawn_from_input(spark, tables):
    src = _rows(read_table(spark, tables, "contacts").select(contacts.CONTACT_COLUMNS))
    total = sum(src.values())
    first = contacts.contact_sample(spark, tables, n=5, seed=7).collect()
    again = contacts.contact_sample(spark, tables, n=5, seed=7).collect()
    assert len(first) == min(5, total)
    assert collections.Counter(map(tuple, first)) == collections.Counter(map(tuple, again))
    assert not collections.Counter(map(tuple, first)) - src
    everything = contacts.contact_sample(spark, tables, n=total + 3, seed=7).collect()
    assert collections.Counter(map(tuple, everything)) == src


def test_manufacturer_rows_match_brute_force(spark, tables):
    out = bids.manufacturer_information(spark, tables).collect()
    niins = collections.Counter()
    for r in bids.bid_field_extraction(spark, tables).collect():
        if r.niin:
            niins[r.niin] += 1
    parts = read_table(spark, tables, "catalog_parts").collect()
    company = {r.CAGE_CODE: (r.COMPANY, r.CAGE_STATUS)
               for r in read_table(spark, tables, "catalog_companies").collect()}
    prices = collections.defaultdict(list)
    for r in parsed_prices(read_table(spark, tables, "catalog_prices")).collect():
        prices[r.NIIN].append((r.EFFECTIVE_DATE, r.UNIT_PRICE))

    groups = collections.defaultdict(set)
    for p in parts:
        name, status = company.get(p.CAGE_CODE, (None, None))
        groups[(p.NIIN, name)].add((p.PART_NUMBER, p.ITEM_NAME, p.FSC, p.CAGE_CODE, status))

    def latest(niin):
        rows = prices.get(niin, [])
        dated = [d for d, _ in rows if d is not None]
        if not rows:
            return {(None, None)}
        if dated:
            top = max(dated)
            return {(d, u) for d, u in rows if d == top}
        return {(d, u) for d, u in rows}

    want = collections.Counter()
    for (niin, name) in groups:
        want[(niin, name)] += niins.get(niin, 0)
    got = collections.Counter((r.NIIN, r.COMPANY) for r in out)
    assert got == +want
    for r in out:
        part = (r.PART_NUMBER, r.ITEM_NAME, r.FSC, r.CAGE_CODE, r.CAGE_STATUS)
        assert part in groups[(r.NIIN, r.COMPANY)]
        assert (r.EFFECTIVE_DATE, r.UNIT_PRICE) in latest(r.NIIN)


def test_get_or_create_resolves_every_name_and_second_run_creates_nothing(spark, tables):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    existing = read_table(spark, tables, "products").select(products.PRODUCT_COLUMNS)
    live = collections.defaultdict(set)
    for r in existing.collect():
        if not r.IsDeleted:
            live[r.Name].add(r.Id)
    all_ids = {r.Id for r in existing.select("Id").collect()}
    names = {(r.part_number or "").strip()
             for r in read_table(spark, tables, "part_uploads").select("part_number").collect()}
    names.discard("")

    names_df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    out, step = products.get_or_create(spark, existing, names_df, f"{out_dir}/first")
    rows = out.collect()
    assert sorted(r.name for r in rows) == sorted(names)
    for r in rows:
        if r.name in live:
            assert not r.created and r.product_id in live[r.name]
        else:
            assert r.created and r.product_id not in all_ids
    new_ids = [r.product_id for r in rows if r.created]
    assert len(set(new_ids)) == len(new_ids)
    assert step.ledger.where(F.col("status") == "inserted").count() == len(new_ids)

    again, _ = products.get_or_create(spark, step.table, names_df, f"{out_dir}/second")
    second = {r.name: (r.product_id, r.created) for r in again.collect()}
    assert not any(created for _, created in second.values())
    assert {r.name: r.product_id for r in rows if r.created} == \
        {n: second[n][0] for n in second if n not in live}


def test_clusters_match_union_find_over_the_pairs(spark, tables):
    pairs = [(r.AccountName, r.Match) for r in accounts.account_fuzzy_duplicates(spark, tables).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.Counter(find(n) for n in parent)
    want = {n: (find(n), members[find(n)]) for n in parent}
    got = {r.AccountName: (r.cluster_id, r.size)
           for r in accounts.duplicate_clusters(spark.createDataFrame(
               pairs, "AccountName string, Match string")).collect()} if pairs else {}
    assert got == want


def test_quote_lines_point_at_products_named_by_their_part_numbers(spark, tables):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = bids.bid_to_quote(spark, tables, out_dir).collect()
    targets = {r.bid_number: r for r in spark.read.parquet(f"{out_dir}/quote/targets").collect()}
    before = read_table(spark, tables, "products")
    live = collections.defaultdict(set)
    for r in before.collect():
        if not r.IsDeleted:
            live[r.Name].add(r.Id)
    after = {r.Id: r for r in spark.read.parquet(f"{out_dir}/quote/products/products").collect()}
    old_ids = {r.Id for r in before.select("Id").collect()}

    new_names = {ref for ref in {t.ref_pn for t in targets.values()} if ref not in live}
    created = {r.Id: r.Name for r in after.values() if r.Id not in old_ids}
    assert sorted(created.values()) == sorted(n for n in new_names if len(n) <= bids.PRODUCT_NAME_MAX)

    want_lines = {b for b, t in targets.items() if t.ref_pn in live or len(t.ref_pn) <= bids.PRODUCT_NAME_MAX}
    assert sorted(r.inscor__Customer_Reference_Line__c for r in lines) == sorted(want_lines)
    rejects = {r.bid_number for r in spark.read.parquet(f"{out_dir}/quote/rejects").collect()}
    assert rejects == set(targets) - want_lines
    assert len({r.inscor__Customer_Quote__c for r in lines}) <= 1
    for r in lines:
        t = targets[r.inscor__Customer_Reference_Line__c]
        pid = r.inscor__Product__c
        assert pid in live.get(t.ref_pn, set()) or created.get(pid) == t.ref_pn
        assert r.inscor__Quantity_Requested__c == t.qty_requested
        assert r.inscor__Lead_Time__c == t.lead_time[:24]
        assert r.inscor__Internal_Comments_rt__c == t["__audit"]
        assert r.inscor__Customer_Quote__c is not None


def test_sync_outcomes_count_every_batch_row_once(spark, tables):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    totals = collections.Counter()
    for r in products.product_sync_outcomes(spark, tables, out_dir).collect():
        assert r.status in {"inserted", "updated", "deleted", "failed"}
        assert (r.error is None) == (r.status != "failed")
        totals[r.job_id] += r.n
    uploads = read_table(spark, tables, "part_uploads").select("part_number").collect()
    part_numbers = {r.part_number for r in uploads}
    assert totals["sync-insert"] == len(part_numbers)
    assert totals["sync-upsert"] == len(part_numbers) + len(products.SYNC_EXTRA_RECORDS)
    touched = spark.read.parquet(f"{out_dir}/sync-touched").select("Id").collect()
    assert totals["sync-hard-delete"] == len(touched)
    deleted = spark.read.parquet(f"{out_dir}/sync-hard-delete/ledger")
    assert {r.status for r in deleted.select("status").collect()} <= {"deleted"}
