"""Ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.profile import place_in_ranges


def rank_descending(rows: DataFrame, column: str, rank: str, ranges: int = 1024) -> DataFrame:
    """``rows`` with ``rank``: 1 and the number of rows with a greater value in ``column``; null where that is null.

    Rows are counted per distinct value, and the values dealt into at most ``ranges`` ranges. The totals of all ranges are one short list, which
    says how many rows lie above each; within a range, values are put in order on their own."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    placed = place_in_ranges(counts, ranges)
    totals = placed.groupBy("b").agg(F.sum("c").alias("n"))
    every = totals.agg(F.collect_list(F.struct("b", "n")).alias("every"))
    above = F.aggregate(F.filter("every", lambda r: r["b"] > F.col("b")), F.lit(0).cast("long"), lambda total, r: total + r["n"])
    offsets = totals.join(F.broadcast(every), F.lit(True)).select("b", above.alias("above"))
    greater = Window.partitionBy("b").orderBy(F.desc("v")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = placed.withColumn("within", F.coalesce(F.sum("c").over(greater), F.lit(0))).join(F.broadcast(offsets), "b") \
        .select("v", (F.col("above") + F.col("within") + 1).alias(rank))
    return rows.join(ranks, rows[column] == ranks["v"], "left").drop("v")
