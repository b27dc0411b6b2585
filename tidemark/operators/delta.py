"""What changed between two full copies of a table, and the way back from the changes to the later copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_delta(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that differs: ``action`` (created, updated or deleted), ``changed`` (for an update the columns
    that differ, in order of name, else empty), and the later values, null for a deleted key.

    Null equals null, and text is compared exactly. ``key`` is never null and unique in both; both have the same columns."""
    columns = [c for c in before.columns if c != key]
    old = before.select(F.col(key).alias("_old_key"), *[F.col(c).alias(f"_old_{c}") for c in columns])
    both = old.join(after, old["_old_key"] == after[key], "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in sorted(columns)]))
    action = F.when(F.col("_old_key").isNull(), F.lit("created")).when(F.col(key).isNull(), F.lit("deleted")).when(F.size(changed) > 0, F.lit("updated"))
    none = F.array().cast("array<string>")
    return both.select(F.coalesce(key, "_old_key").alias(key), action.alias("action"), F.when(action == "updated", changed).otherwise(none).alias("changed"), *columns) \
        .where(F.col("action").isNotNull())


def apply_delta(before: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """The later copy of a table, from the earlier one and :func:`table_delta`."""
    kept = before.join(delta.select(key), key, "left_anti")
    return kept.select(*before.columns).unionByName(delta.where("action != 'deleted'").select(*before.columns))
