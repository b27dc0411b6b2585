"""Part numbers mentioned in bids, against a plain search of every text."""

from __future__ import annotations

import pytest
from tidemark.operators.mentions import mentions
from tidemark.plans.bids import unmatched_bid_items, unmatched_bids

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mentioned(text: str, term: str) -> bool:
    text, term = text.translate(LOWER), term.translate(LOWER)
    at = text.find(term)
    while at >= 0:
        if not text[:at][-1:].isalnum() and not text[at + len(term):][:1].isalnum():
            return True
        at = text.find(term, at + 1)
    return False


def test_terms_with_signs_spaces_and_other_scripts(spark):
    terms = ["AB-12.5", "ab 12", "x", "É9-(7)", r"q\E+", "12", "-77-", "ab", "...", "AB-12.5"]
    texts = ["ab-12.5 and AB 12", "xAB-12.5", "AB-12.5é", "é9-(7),É9-(7)", r"Q\e+ (q\E+)", "a-77-b", "", None, "AB-12.55, ab-12.5."]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = mentions(rows, "text", spark.createDataFrame([(t,) for t in terms], "term string"), "term")
    expected = {(i, t) for i, text in enumerate(texts) for t in terms if text and t != "..." and mentioned(text, t)}
    assert {(r.i, r.term) for r in found.collect()} == expected and found.count() == len(expected)
