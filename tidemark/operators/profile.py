"""Table profiles: row counts, non-null counts, text and numeric descriptions,
approximate profiles and heavy hitters.

Wide profiles are computed in one pass over the table: every column's statistic is
one aggregate expression of a single ``agg``, and per-value work goes through an
``unpivot`` so the whole table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row with one ``BIGINT`` count column per named table."""
    items = list(tables.items())
    first_name, first = items[0]
    scalars = [df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in items[1:]]
    return first.agg(F.count(F.lit(1)).alias(first_name)).select(first_name, *scalars)


def non_null_counts(df: DataFrame, column_col: str = "column", count_col: str = "non_null") -> DataFrame:
    """Non-null count of every column, one row per column (empty text counts)."""
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, column_col, count_col)


def _text_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(column, value)`` of the given columns, cast to text."""
    return df.select([F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column", "value")


def _every_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column name, so that an empty table still has a profile."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column"))


def text_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top and freq of each text column.

    ``top`` is the most frequent non-null value, ties broken by the smallest value in
    binary order; null (and freq 0) when the column is all null. Exact: values are
    counted per ``(column, value)`` with map-side partial aggregation, then reduced
    per column with bounded aggregates (``min_by`` over a struct key)."""
    columns = list(columns or df.columns)
    counts = _text_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    present = F.col("value").isNotNull()
    rank = F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v")))
    prof = counts.groupBy("column").agg(
        F.sum(F.when(present, F.col("cnt"))).alias("count"),
        F.count(F.col("value")).alias("unique"),
        F.min_by(F.col("value"), rank).alias("top"),
        F.max(F.when(present, F.col("cnt"))).alias("freq"),
    )
    number = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("count", "unique", "freq")}
    return _every_column(df, columns).join(prof, "column", "left").select(
        "column", number["count"], number["unique"], "top", number["freq"])


def exact_quantiles(values: DataFrame, value_col: str, probs: Sequence[float],
                    buckets: int = 1024) -> DataFrame:
    """Exact quantiles (linear interpolation between closest ranks) without
    gathering the values in one task.

    1. Count each distinct value (hash aggregate, so a value repeated on a third of
       the rows becomes one row).
    2. Cut the distinct values into about ``buckets`` ranges with an approximate
       percentile and total each range: a table of at most ``buckets`` rows.
    3. Running totals over that small table give each range its first rank; a
       window per range (each range holds ~1/buckets of the distinct values) gives
       every distinct value its rank interval.
    4. The ranks the interpolation needs are joined to those intervals.

    Returns one row: ``q0, q1, ...`` as doubles, null when there are no values.
    """
    v = F.col(value_col)
    counts = values.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    placed = place_in_ranges(counts, buckets)
    totals = placed.groupBy("b").agg(F.sum("c").alias("bc"))
    whole = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("b", F.coalesce(F.sum("bc").over(whole), F.lit(0)).alias("off"),
                            F.sum("bc").over(Window.partitionBy()).alias("n"))
    inside = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("within", F.coalesce(F.sum("c").over(inside), F.lit(0))) \
        .join(F.broadcast(offsets), "b") \
        .select("v", (F.col("off") + F.col("within")).alias("start"), F.col("c"), "n")
    n_total = counts.agg(F.sum("c").alias("n"))
    targets = n_total.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"),
                 ((F.col("n") - 1) * F.lit(float(p))).alias("pos"))
        for i, p in enumerate(probs)])).alias("t")).select("t.*")
    targets = targets.select("i", "pos", F.floor("pos").cast("long").alias("lo"),
                             F.ceil("pos").cast("long").alias("hi"))
    ends = targets.select("i", "pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("lo").alias("k")),
        F.struct(F.lit("hi").alias("side"), F.col("hi").alias("k")))).alias("e")).select("i", "pos", "e.*")
    hit = ends.join(ranked, (ends["k"] >= ranked["start"]) & (ends["k"] < ranked["start"] + ranked["c"])) \
        .select("i", "pos", "side", F.col("v").cast("double").alias("v"))
    per_q = hit.groupBy("i").agg(
        F.first("pos").alias("pos"),
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi_v"))
    per_q = per_q.select("i", (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) *
                               (F.col("pos") - F.floor("pos"))).alias("q"))
    one = per_q.agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return one


def place_in_ranges(values: DataFrame, ranges: int) -> DataFrame:
    """Add ``b``: the range, of at most ``ranges`` about equally full ones in ascending order, that each value ``v`` falls into."""
    ladder = [i / ranges for i in range(1, ranges)]
    # The cut list is one row; attaching it is a broadcast of that single row.
    cuts = values.agg(F.percentile_approx("v", ladder, 10 * ranges).alias("cuts"))
    return _bucket_by_cuts(values.join(F.broadcast(cuts), F.lit(True)), ranges - 1).drop("cuts")


def _bucket_by_cuts(df: DataFrame, n_cuts: int) -> DataFrame:
    """Add ``b``: how many of the ascending ``cuts`` lie below ``v``, found by a
    binary search of about log2(n_cuts) generated-code steps per row rather than a
    scan of every cut. Each step is its own projection, so no step's expression
    is repeated inside the next."""
    df = df.withColumn("b", F.lit(0))
    step = 1 << max(n_cuts.bit_length() - 1, 0)
    while step >= 1:
        probe = F.try_element_at(F.col("cuts"), F.col("b") + step)
        below = F.coalesce(probe < F.col("v"), F.lit(False))
        df = df.withColumn("b", F.col("b") + F.when(below, F.lit(step)).otherwise(F.lit(0)))
        step //= 2
    return df


def numeric_profile(values: DataFrame, value_col: str) -> DataFrame:
    """count, mean, std (sample), min, q25, median, q75 and max of a numeric column,
    as doubles; nulls are excluded. Quartiles are exact (:func:`exact_quantiles`)."""
    x = F.col(value_col).cast("double")
    moments = values.agg(
        F.count(x).cast("long").alias("count"), F.avg(x).alias("mean"),
        F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    quart = exact_quantiles(values.select(F.col(value_col).alias("x")), "x", [0.25, 0.5, 0.75])
    # Both sides are single rows; the quantile plan runs once for all three.
    one = F.lit(0)
    both = moments.withColumn("__k", one).join(quart.withColumn("__k", one), "__k")
    return both.select("count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("median"),
                       F.col("q2").alias("q75"), "max")


#: Counters of a frequent-items sketch. Its estimates exceed the true count by at most 3.5 / 16384
#: (0.022%) of the values: 16,384 is the power of two that holds this many counters three quarters full.
SKETCH_ITEMS = 10_000


def frequent_values(c: str, k: int) -> F.Column:
    """The ``k`` most frequent non-null values with estimated counts, as an array of
    ``(item, count)``. One sketch of bounded size per task is merged."""
    return F.expr(f"approx_top_k(`{c}`, {k}, {SKETCH_ITEMS}) FILTER (WHERE `{c}` IS NOT NULL)")


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Per column: exact non-null count, HyperLogLog distinct count (relative
    standard deviation ``rsd``) and an approximate most frequent value with its
    estimated frequency (see :data:`SKETCH_ITEMS` for the error)."""
    columns = list(columns or df.columns)
    # One sketch per column group of the long form: a single buffer per group keeps
    # the aggregation row small (a wide row of many sketches does not).
    stats = _text_values(df, columns).groupBy("column").agg(
        F.count("value").alias("count"),
        F.approx_count_distinct("value", rsd).alias("approx_unique"),
        F.try_element_at(frequent_values("value", 1), F.lit(1)).alias("best"), F.min("value").alias("any"))
    # The sketch names no value when none stands out from its error. All are rare then, so any of them will do.
    rare = F.when(F.col("any").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return _every_column(df, columns).join(stats, "column", "left").select(
        "column", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("count", "approx_unique")],
        F.coalesce("best.item", "any").alias("top"), F.coalesce("best.count", rare).cast("long").alias("approx_freq"))
