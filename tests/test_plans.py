"""Plan shape: pruned scans, pushed filters, no per-row Python, no cartesian
product in matching."""

from __future__ import annotations

import contextlib
import io

from conftest import tables_dir
from tidemark.plans import accounts, bids, contacts


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_region_report_reads_only_its_columns(spark):
    plan = _plan(contacts.contact_regions(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<Email:string,AccountName:string,MailingState:string>" in plan


def test_vendor_filter_reaches_the_scan(spark):
    plan = _plan(contacts.vendor_accounts(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(Type), EqualTo(Type,Vendor)]" in plan


def test_hot_leads_filters_both_sides_before_the_join(spark):
    plan = _plan(contacts.hot_leads(spark, tables_dir("sf0.001")))
    assert "EqualTo(Rating,Hot)" in plan and "In(MailingState, [CA,NY])" in plan


def test_no_python_evaluation_in_extraction_and_joins(spark):
    d = tables_dir("sf0.001")
    for df in (bids.bid_field_extraction(spark, d), contacts.account_contact_summary(spark, d),
               contacts.flag_duplicate_emails(spark, d)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fuzzy_matching_has_no_cartesian_product(spark):
    plan = _plan(accounts.account_fuzzy_duplicates(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fuzzy_top_k_is_cut_before_each_shuffle(spark):
    """Each best-k window keeps k rows per key inside every map task before the
    exchange, so a name with a huge number of partners ships only k rows per task."""
    plan = _plan(accounts.account_fuzzy_duplicates(spark, tables_dir("sf0.001")))
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if line.strip().startswith("+- Window (")]
    assert windows
    for i in windows:
        below = [line.strip() for line in lines[i + 1:i + 5]]
        assert any("WindowGroupLimit" in line for line in below[:2])
        assert any("Exchange" in line for line in below) and sum("WindowGroupLimit" in x for x in below) == 2
