"""Bid-text extraction rules on invented descriptions."""

from __future__ import annotations

from tidemark.functions.bids import extract_bid_fields

# Invented bid texts in the feed's wording.
TEXTS = [
    "Proposed procurement for NSN 4820-00-000-0052 FILTER ELEMENT,QUICK DISCONNECT: Line 0001 Qty 87 UI EA. "
    "Deliver To: CASVAR SUPPLY DEPOT By: 0549 DAYS ADO. Line 0002 Qty 313 UI EA. Deliver To: NOULYOR SUPPLY DEPOT "
    "By: 0368 DAYS ADO. Approved sources are DD8K8 G4C00001G; 1YL2Q Z0A0000U0. Incumbent: KOYOROST YORTOR CORP "
    "Multiple awards may result from this solicitation.",
    "Proposed procurement for SPRING,TOGGLE: Line 0001 Qty 39 UI EA. Deliver To: X SUPPLY DEPOT By: 0479 DAYS ADO.",
    "Proposed procurement for NSN 6685000000080 FITTING,ANGLE: Line 0001 Qty 161 UI EA. P/N M0D000028",
    None,
]


def test_large_quantities_are_summed(spark):
    texts = ["Qty 3000000000 UI EA. Qty 5 UI EA.", "Qty 99999999999999999999 UI EA. Qty 5 UI EA."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(extract_bid_fields("t")["quantity"]).collect()
    assert [r[0] for r in rows] == [3_000_000_005, 2**63 - 1]


def test_extraction(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = [r.x.asDict() for r in df.select(extract_bid_fields("t").alias("x")).collect()]
    assert rows[0] == {"part_number": "", "nsn": "4820000000052", "fsc": "4820", "niin": "000000052",
                       "quantity": 400, "description": "FILTER ELEMENT,QUICK DISCONNECT",
                       "approved_source": "DD8K8 G4C00001G; 1YL2Q Z0A0000U0", "lead_time": "0549 DAYS ADO, 0368 DAYS ADO",
                       "incumbent": "KOYOROST YORTOR CORP", "multiple_award": "yes",
                       "approved_source_codes": ["DD8K8", "1YL2Q"]}
    assert (rows[1]["nsn"], rows[1]["niin"], rows[1]["description"], rows[1]["quantity"]) == ("", "", "", 39)
    assert (rows[2]["part_number"], rows[2]["approved_source_codes"], rows[2]["multiple_award"]) == (
        "M0D000028", [], "no")
    assert rows[3] == {"part_number": "", "nsn": "", "fsc": "", "niin": "", "quantity": 0, "description": "",
                       "approved_source": "", "lead_time": "", "incumbent": "", "multiple_award": "no",
                       "approved_source_codes": []}
