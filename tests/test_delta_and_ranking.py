"""Table differences lead from one copy to the other; ranks over a whole table need no single task."""

from __future__ import annotations

from oracle import spark_rows
from tidemark.operators.delta import apply_delta, table_delta
from tidemark.operators.ranking import rank_descending

SCHEMA = "key string, b string, a long"


def test_delta_by_hand_and_back(spark):
    before = spark.createDataFrame([("same", "x", None), ("gone", "y", 1), ("new text", "x", 2), ("to null", "x", 3), ("both", None, None)], SCHEMA)
    after = spark.createDataFrame([("both", "", 0), ("same", "x", None), ("new text", "X", 2), ("to null", "x", None), ("made", None, 9)], SCHEMA)
    delta = table_delta(before, after, "key")
    assert {tuple(map(str, r)) for r in delta.collect()} == {
        ("gone", "deleted", "[]", "None", "None"), ("new text", "updated", "['b']", "X", "2"), ("to null", "updated", "['a']", "x", "None"),
        ("both", "updated", "['a', 'b']", "", "0"), ("made", "created", "[]", "None", "9")}
    assert spark_rows(apply_delta(before, delta, "key")) == spark_rows(after)
    assert table_delta(after, after.orderBy("key"), "key").count() == 0


def test_equal_values_share_a_rank(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", -1), ("f", 5), ("g", 9)], "name string, value long")
    ranked = rank_descending(rows, "value", "place", ranges=4)
    assert {r.name: r.place for r in ranked.collect()} == {"g": 1, "b": 2, "a": 3, "c": 3, "f": 3, "e": 6, "d": None}
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and "windowspecdefinition(v" not in plan  # every window has a partition of its own
    assert rank_descending(rows.where("value IS NULL"), "value", "place").collect()[0].place is None
