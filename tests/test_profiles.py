"""Exact quantiles against numpy, and the error bounds of the approximate profile."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators.profile import approx_profile, exact_quantiles, frequent_values, numeric_profile, text_profile


def test_exact_quantiles_match_numpy_with_heavy_repeats(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 50) for _ in range(3000)] + [25] * 2000 + [rng.random() * 1e6 for _ in range(500)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs, buckets=16).first()
    want = np.quantile(np.array(values), probs)
    assert [round(got[f"q{i}"], 6) for i in range(len(probs))] == [round(float(w), 6) for w in want]


def test_numeric_profile_small_inputs(spark):
    one = numeric_profile(spark.createDataFrame([(3.0,), (None,)], "x double"), "x").first()
    assert (one["count"], one["mean"], one["std"], one["median"]) == (1, 3.0, None, 3.0)
    none = numeric_profile(spark.createDataFrame([(None,)], "x double"), "x").first()
    assert none["count"] == 0 and none["q25"] is None


def test_frequent_values_error_bound(spark):
    """More distinct values than the sketch has counters, beside a hot and a warm one."""
    frame = spark.range(60_000).select(F.expr("CASE WHEN id % 5 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' WHEN id % 50 = 2 THEN null "
                                              "ELSE concat('v', id) END").alias("c")).repartition(9)
    found = {r["item"]: r["count"] for r in frame.agg(frequent_values("c", 2).alias("f")).first()["f"]}
    assert set(found) == {"hot", "warm"}
    assert 0 <= found["hot"] - 12_000 <= 0.001 * 60_000 and 0 <= found["warm"] - 1_200 <= 0.001 * 60_000


def test_approx_profile_names_a_value_where_all_are_rare(spark):
    frame = spark.range(60_000).select(F.concat(F.lit("v"), F.col("id") % 50_000).alias("c")).repartition(4)
    row = approx_profile(frame).first()
    assert row["count"] == 60_000 and row["top"].startswith("v") and 1 <= row["approx_freq"] <= 2 + 0.001 * 60_000


def test_profiles_of_an_empty_table_have_a_row_per_column(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert sorted(map(tuple, text_profile(none).collect())) == [("a", 0, 0, None, 0), ("b", 0, 0, None, 0)]
    assert sorted(map(tuple, approx_profile(none).collect())) == [("a", 0, 0, None, 0), ("b", 0, 0, None, 0)]


def test_approx_profile_bounds(spark):
    rng = random.Random(5)
    rows = [(f"a{rng.randint(0, 3000)}", None if i % 3 else "k") for i in range(12000)]
    df = spark.createDataFrame(rows, "a string, b string").repartition(4)
    out = {r.column: r for r in approx_profile(df).collect()}
    exact_a = len({a for a, _ in rows})
    assert out["a"]["count"] == 12000 and abs(out["a"]["approx_unique"] - exact_a) <= 0.05 * exact_a
    assert out["b"]["top"] == "k" and abs(out["b"]["approx_freq"] - 4000) <= 0.001 * 12000
