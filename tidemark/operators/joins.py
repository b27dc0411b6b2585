"""Join building blocks with the null and naming rules the record work needs.

Joins are left to Catalyst and adaptive execution: a side that turns out small at
run time is broadcast (``spark.sql.autoBroadcastJoinThreshold`` is the size check),
and a hot key on the streamed side is split by the skew-join rule. Only tables with
a known, fixed size are broadcast explicitly, and only after their row count is
checked against a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_suffixed(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on ``keys`` (null keys match each other). Non-key columns present
    on both sides get ``suffixes``; output is the left columns then the right ones."""
    keys = list(keys)
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    lcols = [c + suffixes[0] if c in shared else c for c in left.columns]
    rcols = [c + suffixes[1] if c in shared else c for c in right.columns]
    l = left.toDF(*lcols)
    r_keys = [f"__rk_{i}" for i in range(len(keys))]
    r = right.toDF(*rcols)
    for k, rk in zip(keys, r_keys):
        r = r.withColumnRenamed(k, rk)
    cond = None
    for k, rk in zip(keys, r_keys):
        c = l[k].eqNullSafe(r[rk])
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "left")
    out = [l[c] for c in lcols] + [r[c] for c in rcols if c not in keys]
    return joined.select(out)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              right_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``. Unlike ``NOT IN``, a
    null in ``right`` does not empty the result; null keys match only null keys."""
    return _keyed(left, right, keys, right_keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              right_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` whose key matches some row of ``right`` (null matches null)."""
    return _keyed(left, right, keys, right_keys, "left_semi")


def _keyed(left: DataFrame, right: DataFrame, keys: Sequence[str],
           right_keys: Sequence[str] | None, how: str) -> DataFrame:
    keys = list(keys)
    right_keys = list(right_keys or keys)
    tmp = [f"__k_{i}" for i in range(len(keys))]
    r = right.select([F.col(rk).alias(t) for rk, t in zip(right_keys, tmp)])
    cond = None
    for k, t in zip(keys, tmp):
        c = left[k].eqNullSafe(r[t])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)
