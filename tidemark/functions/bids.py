"""Rules that turn a bid's free-text description into eleven typed fields.

Every rule is one built-in regular-expression expression, so extraction is a
projection evaluated inside generated code; there is no per-row Python. Null
descriptions give blank fields (0 quantity, empty source-code list).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of, strip_ws

# A stock number: 'NSN' then 13 digits, optionally hyphenated as 4-2-3-4.
NSN_PATTERN = r"NSN\s*((?:[0-9]-?){12}[0-9])(?![0-9])"
# The item description runs from the stock number to the next colon.
DESCRIPTION_PATTERN = NSN_PATTERN + r"([^:]*)"
QUANTITY_PATTERN = r"Qty\s+([0-9]+)"
LEAD_TIME_PATTERN = r"By:\s*([0-9]+ DAYS ADO)"
APPROVED_SOURCE_PATTERN = r"Approved (?:source is|sources are) ([^.]*)"
PART_NUMBER_PATTERN = r"P/N\s+(\S+)"
# The incumbent runs to a sentence end, the next label, or the end of the text.
INCUMBENT_PATTERN = r"Incumbent:\s*(.*?)\s*(?:\.|Multiple awards|P/N |Approved source|$)"
MULTIPLE_AWARD_PHRASE = "multiple awards"

BID_FIELDS = ["part_number", "nsn", "fsc", "niin", "quantity", "description", "approved_source",
              "lead_time", "incumbent", "multiple_award", "approved_source_codes"]


def extract_bid_fields(text: Column | str) -> Column:
    """A struct of the eleven bid fields extracted from ``text``."""
    t = F.coalesce(col_of(text), F.lit(""))
    nsn = F.regexp_replace(F.regexp_extract(t, NSN_PATTERN, 1), "-", "")
    approved = strip_ws(F.regexp_extract(t, APPROVED_SOURCE_PATTERN, 1))
    sources = F.filter(F.split(approved, ";"), lambda s: strip_ws(s) != "")
    codes = F.transform(sources, lambda s: strip_ws(F.substring(strip_ws(s), 1, 5)))
    quantities = F.regexp_extract_all(t, F.lit(QUANTITY_PATTERN), 1)
    largest = F.lit(2**63 - 1)  # also stands for what is beyond it
    quantity = F.aggregate(quantities, F.lit(0).cast("long"), lambda acc, q: F.coalesce(F.try_add(acc, F.coalesce(q.try_cast("long"), largest)), largest))
    return F.struct(
        F.regexp_extract(t, PART_NUMBER_PATTERN, 1).alias("part_number"),
        nsn.alias("nsn"),
        F.substring(nsn, 1, 4).alias("fsc"),
        F.when(F.length(nsn) == 13, F.substring(nsn, 5, 9)).otherwise(F.lit("")).alias("niin"),
        quantity.alias("quantity"),
        strip_ws(F.regexp_extract(t, DESCRIPTION_PATTERN, 2)).alias("description"),
        approved.alias("approved_source"),
        F.array_join(F.regexp_extract_all(t, F.lit(LEAD_TIME_PATTERN), 1), ", ").alias("lead_time"),
        strip_ws(F.regexp_extract(t, INCUMBENT_PATTERN, 1)).alias("incumbent"),
        F.when(F.lower(t).contains(MULTIPLE_AWARD_PHRASE), F.lit("yes")).otherwise(F.lit("no"))
        .alias("multiple_award"),
        codes.alias("approved_source_codes"),
    )


def reference_part_number(parsed: Column | str, catalog_numbers: Column | str,
                          placeholder: str = "NO PART NUMBER") -> Column:
    """The part number a quote uses: the parsed one if not blank, else the first
    comma-separated catalog number if not blank, else ``placeholder``."""
    p = strip_ws(F.coalesce(col_of(parsed), F.lit("")))
    first = strip_ws(F.split_part(F.coalesce(col_of(catalog_numbers), F.lit("")), F.lit(","), F.lit(1)))
    return F.when(p != "", p).when(first != "", first).otherwise(F.lit(placeholder))
