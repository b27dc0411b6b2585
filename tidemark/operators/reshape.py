"""Pivots, shares, renames and value replacement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pivot_count(df: DataFrame, index: str, columns: str, values: str,
                pivot_values: Sequence[str]) -> DataFrame:
    """Non-null ``values`` counted per ``index`` row and ``columns`` value, wide and
    zero-filled. Rows with a null index or pivot key are dropped; pivot values are
    passed explicitly so Spark plans one aggregate instead of a distinct pass."""
    base = df.where(F.col(index).isNotNull() & F.col(columns).isNotNull())
    wide = base.groupBy(index).pivot(columns, list(pivot_values)).agg(F.count(F.col(values)))
    return wide.na.fill(0, subset=list(pivot_values)).select(
        index, *[F.col(v).cast("long").alias(v) for v in pivot_values])


def share_matrix(counts: DataFrame, group: str, category: str, count_col: str,
                 categories: Sequence[str]) -> DataFrame:
    """From pre-aggregated ``(group, category, count)`` rows: the share of each
    category within its group, wide, 0.0 where absent. Categories not listed count
    toward the denominator only. The per-group total is a window over the already
    aggregated counts, so it never sees raw rows."""
    per = counts.groupBy(group, category).agg(F.sum(count_col).alias("__c"))
    total = F.sum("__c").over(Window.partitionBy(group))
    shares = per.withColumn("__s", F.col("__c") / total)
    wide = shares.groupBy(group).pivot(category, list(categories)).agg(F.first("__s"))
    return wide.na.fill(0.0, subset=list(categories)).select(
        group, *[F.col(c).cast("double").alias(c) for c in categories])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (targets may contain spaces); unknown names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values (not substrings) of one column; other values, nulls
    included, stay as they are. Comparison is exact and case-sensitive."""
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
    return df.withColumn(column, expr.otherwise(c) if expr is not None else c)


def exclude_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows where the column is null are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` aligned by column name; columns missing on either side are null."""
    return df.unionByName(rows, allowMissingColumns=True).select(df.columns)
