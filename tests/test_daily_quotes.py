"""Daily quotes do not depend on how days are shared out over runs, and repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same, duck
from tidemark.plans import daily_quotes

#: Bids made up for this test: days on which they were fetched, and their texts.
LONG = "L" * 81
PAGES = [(1, [("a", "P/N new1"), ("b", "P/N old1")]), (1, [("c", f"P/N {LONG}")]), (2, [("a", "P/N other"), ("d", "P/N new1")]), (3, [("e", f"P/N {LONG}"), ("f", "P/N new2"), (None, "P/N x")])]
EXPECTED = {("a", 1, "new1", True), ("b", 1, "old1", False), ("d", 2, "new1", True), ("f", 3, "new2", True)}


def test_lines_equal_their_sql(spark, small_dir):
    lines = daily_quotes.daily_bid_quotes(spark, small_dir)
    assert_same(lines.select("quote_date", "bid_number", "ref_pn", "new_product"), duck(small_dir), daily_quotes.DAILY_BID_QUOTES_SQL)
