"""Ordered limits and reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_n(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, equally likely.

    Each row gets a pseudo-random key: a 64-bit hash of the seed and the row's
    identity columns (which must be unique per row, e.g. file and row index). The
    rows with the ``n`` smallest keys are kept. The same seed on the same input
    draws the same rows however the data is partitioned; the planner runs this
    as a per-task top-n followed by a merge of n rows per task."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    return df.withColumn("__key", key).orderBy("__key", *identity).limit(n).drop("__key")


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """First ``n`` rows by ``order_by``."""
    return df.orderBy(*order_by).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order."""
    return df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n).orderBy(*order_by)
