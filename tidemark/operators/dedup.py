"""Duplicate handling: keep-first, flag repeats, repeated keys and distinct rows.

All of these avoid windows partitioned by the key: a hot key (one email or account
holding a large share of the rows) would put that whole group in one task. They
aggregate per key instead (partial aggregation collapses a hot key map-side) and,
where rows must be returned, join the small per-key result back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import semi_join


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Row count per key value; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return key_counts(df, keys, count_col).where(F.col(count_col) > 1)


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on two or more rows (null keys are one value)."""
    repeated = duplicate_keys(df, keys).select(*keys)
    return semi_join(df, repeated, keys)


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value, any row of the group (null keys are one group).
    Planned as a hash aggregate with map-side partial aggregation."""
    return df.dropDuplicates(list(keys))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row per key by ``order_by`` (ascending, nulls last).

    Computed as ``min(struct(order..., row))`` per key, which is a partial
    aggregation, rather than a ``row_number`` window over the key."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.struct(F.col(o).isNull().alias("n"), F.col(o).alias("v")) for o in order_by])
    best = F.min(F.struct(order_struct.alias("__o"), F.struct(*others).alias("__r"))).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.__r.*").select(df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exactly repeated rows (null equals null)."""
    return df.distinct()


def most_frequent_values(rows: DataFrame, group: str, columns: Sequence[str], weight: str) -> DataFrame:
    """Per ``group`` each column's most frequent non-null text, counted by ``weight``; ties take the smallest, and a column
    without any is null. Equal values are added up before they are compared, so a large group is one row per distinct value."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    counted = rows.select(group, weight, values.alias("x")).where(F.col("x.value").isNotNull()) \
        .groupBy(group, "x.column", "x.value").agg(F.sum(weight).alias("n"))
    best = counted.groupBy(group).agg(*[F.min(F.when(F.col("column") == c, F.struct(-F.col("n"), "value")))["value"].alias(c) for c in columns])
    return rows.select(group).distinct().join(best, group, "left")
