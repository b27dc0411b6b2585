"""Blocked fuzzy matching equals scoring every pair."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conftest import tables_dir
from tidemark.functions.similarity import name_score, sorted_tokens, token_set
from tidemark.operators.matching import THRESHOLD, TOP_K, _containment_candidates, connected_components, fuzzy_matches, name_forms
from tidemark.plans.accounts import duplicate_clusters

# Invented company names covering reordered words, dropped letters, case, suffixes,
# short names contained in longer ones and names that normalize alike.
NAMES = ["Acme Widgets", "Widgets Acme", "ACME WIDGETS", "Acme Widget", "Acme Widgets, Inc.", "acme-widgets",
         "  Acme Widgets  ", "AB", "AB Holdings", "ab", "X", "X Y Z", "Globex", "Globex Corporation",
         "Initech Solutions", "Initech Solution", "Solutions Initech", "Umbrella", "Umbrella Co", "Umbr",
         "!!!", "", "Vandelay Industries", "Vandelay Industries Vandelay Industries Vandelay", "Q"]


def all_pairs_matches(names: DataFrame, name_col: str, threshold: int = THRESHOLD, top_k: int = TOP_K) -> DataFrame:
    """The matches by scoring every pair of names."""
    forms = name_forms(names, name_col).select(
        "name", "norm", sorted_tokens("norm").alias("s"), token_set("norm").alias("t"))
    a = forms.select(F.col("name").alias("an"), F.col("norm").alias("a"), F.col("s").alias("sa"), F.col("t").alias("ta"))
    b = forms.select(F.col("name").alias("bn"), F.col("norm").alias("b"), F.col("s").alias("sb"), F.col("t").alias("tb"))
    scored = a.crossJoin(b).select("an", "bn", F.when(F.col("a") == F.col("b"), F.lit(100)).otherwise(
        name_score(F.col("a"), F.col("b"), F.col("sa"), F.col("sb"), F.col("ta"), F.col("tb"))).alias("score"))
    rank = Window.partitionBy("an").orderBy(F.desc("score"), (F.col("bn") != F.col("an")).cast("int"), "bn")
    top = scored.withColumn("i", F.row_number().over(rank)).where(F.col("i") <= top_k)
    return top.where((F.col("bn") != F.col("an")) & (F.col("score") >= threshold)).select(
        F.col("an").alias("AccountName"), F.col("bn").alias("Match"), F.col("score").cast("int").alias("Score"))


def _set(df):
    return set(map(tuple, df.collect()))


def test_blocked_equals_all_pairs_on_invented_names(spark):
    names = spark.createDataFrame([(n,) for n in NAMES] + [(None,)], "AccountName string")
    assert _set(fuzzy_matches(names, "AccountName")) == _set(all_pairs_matches(names, "AccountName"))


def test_blocked_equals_all_pairs_on_table(spark):
    accounts = spark.read.parquet(f"{tables_dir('sf0.001')}/accounts.parquet").select("AccountName")
    assert _set(fuzzy_matches(accounts, "AccountName")) == _set(all_pairs_matches(accounts, "AccountName"))


WORDS = ["acme", "corp", "inc", "global", "tech", "a", "b", "ab", "abc", "abcd", "systems", "system", "sys"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=1, max_size=4).map(" ".join), min_size=2, max_size=25),
       st.integers(0, 2 ** 16))
def test_blocked_equals_all_pairs_random(spark, phrases, seed):
    rng = random.Random(seed)
    names = []
    for p in phrases:
        if rng.random() < 0.3 and len(p) > 2:
            i = rng.randrange(len(p))
            p = p[:i] + p[i + 1:]
        names.append(p.upper() if rng.random() < 0.2 else p)
    df = spark.createDataFrame([(n,) for n in names], "AccountName string")
    assert _set(fuzzy_matches(df, "AccountName")) == _set(all_pairs_matches(df, "AccountName"))


def test_blocked_equals_all_pairs_on_edited_names(spark):
    """Names made up at every length, each with copies of one to four edits, and lists of many words."""
    rng = random.Random(5)
    letters, names = "abcdefg ", []
    for length in range(7, 45):
        own = "".join(rng.choices(letters, k=length))
        for edits in range(5):
            text = list(own)
            for _ in range(edits):
                at = rng.randrange(len(text))
                text[at:at + 1] = rng.choice([[], [rng.choice(letters)], [text[at], rng.choice(letters)]])
            names.append("".join(text))
    words = [f"w{i}" for i in range(16)]
    names += [" ".join(rng.sample(words, k)) for k in (11, 12, 13, 14, 15, 16)] + ["w1", "w1 w", "w2 w2", "w2"]
    df = spark.createDataFrame([(n,) for n in names], "AccountName string")
    found = _set(fuzzy_matches(df, "AccountName", top_k=300))
    assert found == _set(all_pairs_matches(df, "AccountName", top_k=300)) and len(found) > 150


def test_names_are_never_broadcast(spark, capsys):
    """Spark takes the exploded grams of all names for small, so it must not choose to send them through the driver."""
    names = spark.createDataFrame([(n,) for n in NAMES], "AccountName string")
    forms = name_forms(names, "AccountName").select("norm", F.length("norm").alias("len"), token_set("norm").alias("tokens")).checkpoint()
    fuzzy_matches(names, "AccountName").explain()
    _containment_candidates(forms).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_matches_have_at_most_four_per_name_and_no_self(spark):
    names = spark.createDataFrame([(f"Acme Widgets{' ' * i}",) for i in range(8)] + [("ACME widgets",)],
                                  "AccountName string")
    rows = fuzzy_matches(names, "AccountName").collect()
    per = {}
    for r in rows:
        assert r.AccountName != r.Match and r.Score == 100
        per.setdefault(r.AccountName, []).append(r.Match)
    assert set(len(v) for v in per.values()) == {4}


def test_connected_components(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("c", "a")], "src string, dst string")
    out = {r.node: r.component for r in connected_components(edges).collect()}
    assert out == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}


def test_connected_components_long_chain_and_union_find(spark):
    rng = random.Random(11)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    extra = [(f"m{rng.randint(0, 40):03d}", f"m{rng.randint(0, 40):03d}") for _ in range(50)]
    edges = chain[::-1] + extra
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for e in edges for n in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.component for r in connected_components(df).collect()} == want


def test_clusters_are_found_without_broadcasts(spark):
    """With no size allowed for a broadcast, any that a round or the cluster sizes still made would fail."""
    matches = spark.createDataFrame([("a", "b"), ("b", "c"), ("e", "d")], "AccountName string, Match string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        found = _set(duplicate_clusters(matches))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2)}
