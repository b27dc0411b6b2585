"""Null, order and text rules on small invented rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tidemark.functions.bids import reference_part_number
from tidemark.functions.text import lenient_int, parse_effective_date, parse_unit_price, region_of, strip_ws
from tidemark.operators.catalog import latest_price, live_quantity, niin_part_numbers
from tidemark.operators.dedup import dedup_keep_first, flag_duplicates
from tidemark.operators.joins import anti_join, left_join_suffixed
from tidemark.operators.profile import text_profile
from tidemark.operators.reshape import exclude_equal, pivot_count, replace_values
from tidemark.plans.bids import row_audit_text
from tidemark.plans.contacts import senior_contacts_frame


def test_exclude_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "e string")
    assert sorted(r.e or "" for r in exclude_equal(df, "e", "a").collect()) == ["", "b"]


def test_null_join_keys_match_and_suffixes(spark):
    left = spark.createDataFrame([("x", "1"), (None, "2")], "k string, Phone string")
    right = spark.createDataFrame([("x", "9"), (None, "8")], "k string, Phone string")
    out = left_join_suffixed(left, right, ["k"])
    assert out.columns == ["k", "Phone_x", "Phone_y"]
    assert sorted((r.Phone_x, r.Phone_y) for r in out.collect()) == [("1", "9"), ("2", "8")]


def test_anti_join_with_null_on_right_keeps_non_members(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.k for r in anti_join(left, right, ["k"]).collect()] == ["b"]


def test_pivot_zero_fills_and_drops_null_keys(spark):
    df = spark.createDataFrame([("F", "Hot", "a"), ("F", None, "b"), (None, "Hot", "c"), ("H", "Cold", None)],
                               "i string, r string, v string")
    out = {r.i: (r.Cold, r.Hot, r.Warm) for r in pivot_count(df, "i", "r", "v", ["Cold", "Hot", "Warm"]).collect()}
    assert out == {"F": (0, 1, 0), "H": (0, 0, 0)}


def test_replace_whole_values_only(spark):
    df = spark.createDataFrame([("Trade Show",), ("Trade Show East",), (None,), ("trade show",)], "s string")
    out = [r.s for r in replace_values(df, "s", {"Trade Show": "Event"}).collect()]
    assert out == ["Event", "Trade Show East", None, "trade show"]


def test_keep_first_uses_order_and_null_group(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 1, "w")],
                               "k string, o int, v string")
    out = {r.k: r.v for r in dedup_keep_first(df, ["k"], ["o"]).collect()}
    assert out == {"a": "y", None: "w"}


def test_flag_duplicates_counts_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "e string")
    assert sorted((r.e or "-") for r in flag_duplicates(df, ["e"]).collect()) == ["-", "-", "a", "a"]


def test_text_profile_ties_take_smallest_and_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)], "t string, n string")
    out = {r.column: (r["count"], r.unique, r.top, r.freq) for r in text_profile(df).collect()}
    assert out == {"t": (4, 2, "a", 2), "n": (0, 0, None, 0)}


def test_senior_titles_are_whole_words_any_case(spark):
    titles = ["VP Sales", "vp", "Vice President, Ops", "Director", "head of it", "VPN admin", "Headquarters",
              "Co-Director", None, "Sales_Head"]
    df = spark.createDataFrame([(t,) for t in titles], "Title string")
    kept = [r.Title for r in senior_contacts_frame(df).collect()]
    assert kept == ["VP Sales", "vp", "Vice President, Ops", "Director", "head of it", "Co-Director", "Sales_Head"]


def test_region_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("CA",), ("ca",), ("NY ",), (None,), ("TX",), ("NJ",)], "s string")
    assert [r.x for r in df.select(region_of("s").alias("x")).collect()] == [
        "West", "Other", "Other", "Other", "South", "Northeast"]


def test_scalar_parsers(spark):
    df = spark.createDataFrame([("1-MAY-2025", "000001234.56", " 12 "), ("31-FEB-2024", "", "1.5"),
                                ("UNKNOWN", None, "RQST"), ("05-jan-2020", "7", "-3")],
                               "d string, p string, q string")
    rows = df.select(parse_effective_date("d").alias("d"), parse_unit_price("p").alias("p"),
                     lenient_int("q").alias("q")).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2025, 5, 1), decimal.Decimal("1234.56"), 12), (None, None, 0), (None, None, 0),
        (None, decimal.Decimal("7.00"), -3)]


def test_strip_removes_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\t a b \n",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == "a b"


def test_reference_part_number_fallbacks(spark):
    df = spark.createDataFrame([(" P1 ", "C1,C2"), ("", " C3 ,C4"), ("  ", ""), (None, None)], "p string, c string")
    assert [r[0] for r in df.select(reference_part_number("p", "c")).collect()] == [
        "P1", "C3", "NO PART NUMBER", "NO PART NUMBER"]


def test_row_audit_text_keeps_positions(spark):
    df = spark.createDataFrame([("a", None, ["x", "y"], 3), ("b", "c", [], None)],
                               "s string, t string, arr array<string>, n int")
    out = [r[0] for r in df.select(row_audit_text(df, ["s", "t", "arr", "n"])).collect()]
    assert out == ["a |  | ['x', 'y'] | 3", "b | c | [] | "]


def test_catalog_lists_are_distinct_and_sorted(spark):
    parts = spark.createDataFrame([("000000001", "P2", "VALVE,CHECK"), ("000000001", "P1", "VALVE,CHECK"),
                                   ("000000001", "P2", "VALVE,CHECK")], "NIIN string, PART_NUMBER string, ITEM_NAME string")
    r = niin_part_numbers(parts).first()
    assert (r.part_numbers, r.item_names) == ("P1,P2", "VALVE,CHECK")


def test_latest_price_ties_nulls_and_invalid_dates(spark):
    prices = spark.createDataFrame([
        ("A", "000000010.00", "01-MAY-2025"), ("A", "000000012.00", "1-MAY-2025"), ("A", "000000099.00", "31-FEB-2026"),
        ("B", "", "01-JAN-2020"), ("B", "000000005.00", "UNKNOWN"), ("C", "", None)],
        "NIIN string, UNIT_PRICE string, EFFECTIVE_DATE string")
    out = {r.NIIN: (r.EFFECTIVE_DATE, r.UNIT_PRICE) for r in latest_price(prices).collect()}
    assert out == {"A": (dt.date(2025, 5, 1), decimal.Decimal("12.00")),
                   "B": (dt.date(2020, 1, 1), None), "C": (None, None)}
    out = {r.NIIN: (r.EFFECTIVE_DATE, r.UNIT_PRICE) for r in latest_price(prices, priced_first=True).collect()}
    assert out == {"A": (dt.date(2025, 5, 1), decimal.Decimal("12.00")),
                   "B": (None, decimal.Decimal("5.00")), "C": (None, None)}


def test_live_quantity_rules(spark):
    offers = spark.createDataFrame([
        ("P1", "NE", [("5",), (" 2 ",), ("RQST",), ("1.5",), (None,)]), ("P1", "AR", [("100",)]),
        ("P2", "SV", None), ("P3", "OH", [("7",)]), ("P4", "RD", [])],
        "part_number string, condition_code string, items array<struct<quantity:string>>")
    out = {r.part_number: r.total for r in live_quantity(offers).collect()}
    assert out == {"P1": 7, "P2": 0, "P4": 0}
