"""Parts-catalog operators: per-item part lists, latest prices, supplier rows and
marketplace quantities.

The catalog is joined once for all bids instead of being queried per bid, and
price history is reduced to one row per item before it meets the part rows, so
the join never fans out over the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import lenient_int, parse_effective_date, parse_unit_price

# Marketplace condition codes whose offers count toward live quantity.
LIVE_CONDITION_CODES = ["SV", "NS", "NE", "FN", "RP", "RD"]


def distinct_joined(values: str, sep: str = ",") -> Column:
    """Distinct non-null values of a column, ascending, joined with ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(F.col(values))), sep)


def niin_part_numbers(parts: DataFrame) -> DataFrame:
    """Per NIIN: its distinct part numbers and distinct item names, each ascending
    and comma-joined. Sets are built with map-side partial aggregation."""
    return parts.groupBy("NIIN").agg(distinct_joined("PART_NUMBER").alias("part_numbers"),
                                     distinct_joined("ITEM_NAME").alias("item_names"))


def parsed_prices(prices: DataFrame) -> DataFrame:
    """Price rows with EFFECTIVE_DATE as DATE and UNIT_PRICE as DECIMAL(11,2)."""
    return prices.select("NIIN", parse_unit_price("UNIT_PRICE").alias("UNIT_PRICE"),
                         parse_effective_date("EFFECTIVE_DATE").alias("EFFECTIVE_DATE"))


def latest_price(prices: DataFrame, priced_first: bool = False) -> DataFrame:
    """Per NIIN: the greatest valid date and the largest price on that date (when
    no date is valid: null date and the largest price). ``max`` over the struct
    (date, price) orders nulls first, which is exactly that rule. With
    ``priced_first`` a row without a price only counts for items that have no other."""
    rank = [F.col("UNIT_PRICE").isNotNull().alias("priced")] if priced_first else []
    best = parsed_prices(prices).groupBy("NIIN").agg(
        F.max(F.struct(*rank, "EFFECTIVE_DATE", "UNIT_PRICE")).alias("b"))
    return best.select("NIIN", "b.EFFECTIVE_DATE", "b.UNIT_PRICE")


def supplier_rows(parts: DataFrame, companies: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (NIIN, COMPANY) with the item's latest price.

    Part rows are left-joined to companies on CAGE_CODE (unknown codes give null
    COMPANY and CAGE_STATUS and form one group) and reduced to one row per company
    of each item; then the item's latest price is attached."""
    comp = companies.select("CAGE_CODE", "COMPANY", "CAGE_STATUS")
    rows = parts.select("PART_NUMBER", "ITEM_NAME", "FSC", "NIIN", "CAGE_CODE").join(comp, "CAGE_CODE", "left")
    one = rows.groupBy("NIIN", "COMPANY").agg(
        F.min(F.struct("PART_NUMBER", "CAGE_CODE", "ITEM_NAME", "FSC", "CAGE_STATUS")).alias("r"))
    one = one.select("NIIN", "COMPANY", "r.*")
    priced = one.join(latest_price(prices), "NIIN", "left")
    return priced.select("PART_NUMBER", "ITEM_NAME", "FSC", "NIIN", "CAGE_CODE", "COMPANY", "CAGE_STATUS",
                         "UNIT_PRICE", "EFFECTIVE_DATE")


def unknown_cage_codes(parts: DataFrame, companies: DataFrame) -> DataFrame:
    """CAGE codes used by catalog rows but absent from the company table, with
    their catalog row counts (counted before the anti-join)."""
    counts = parts.groupBy("CAGE_CODE").agg(F.count(F.lit(1)).alias("n"))
    comp = companies.select("CAGE_CODE")
    return counts.join(comp, "CAGE_CODE", "left_anti")


def live_quantity(offers: DataFrame, condition_codes: Sequence[str] = LIVE_CONDITION_CODES) -> DataFrame:
    """Total offered quantity per part number over offers in ``condition_codes``.
    Each item's quantity counts when it is an integer, else 0; empty or null item
    lists add 0. Each offer is first summed in place (no explode), then totals are
    aggregated per part number."""
    allowed = offers.where(F.col("condition_code").isin(list(condition_codes)))
    summed = F.aggregate(F.col("items"), F.lit(0).cast("long"),
                         lambda acc, item: acc + lenient_int(item["quantity"]))
    per_offer = allowed.select("part_number", F.coalesce(summed, F.lit(0).cast("long")).alias("q"))
    return per_offer.groupBy("part_number").agg(F.sum("q").cast("long").alias("total"))
