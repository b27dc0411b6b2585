"""Fuzzy duplicate detection over names, and clustering of the matches.

Candidate pairs come from exact blocking, so no pair that can score 90 or more is
missed and no all-pairs comparison is made:

* edit-distance pairs (``sim`` or the sorted-token ``sim`` reaching 90) that allow up
  to three edits have a beginning in common once as many characters are left out of
  each. Nearly only alike names share one, so candidates grow as the names do;
* longer texts allow more edits. They share a gram in the prefixes of their gram sets
  ordered rarest first; the prefix length follows from the largest edit distance the
  threshold allows (count filter: each edit removes at most as many grams as a gram
  has characters);
* token-set containment: the contained name's rarest pair of tokens occurs in the other;
* text containment: the shorter name's rarest gram occurs in the longer.

Matching is done on distinct normalized forms; raw names that normalize alike
score 100 with each other. Each form keeps its five best partner names, so a raw
name's four best matches (after dropping itself) never need more.

Every join here can have all names on both sides, and grams multiply them, which Spark's
size estimates do not see. So these joins are hinted to merge, never to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.similarity import FAR_RATIO, NEAR_RATIO, name_score, normalize_name, sorted_tokens, \
    token_set

THRESHOLD = 90
TOP_K = 5
# Largest edit distance per character that still rounds to the threshold, and the
# length ratio it implies, for plain and sorted-token similarity.
_SIM_EDIT = (100 - THRESHOLD + 0.5) / 100
_SORTED_EDIT = 1 - (THRESHOLD - 0.5) / 95
# Texts by the length of a pair's longer one: (shortest, longest, edits that the threshold allows, characters
# looked at). These are at most as many as the shortest has. Longer pairs than the last are found by grams.
_SIM_BANDS = [(10, 13, 1, 10), (14, 19, 1, 14), (20, 28, 2, 16), (29, 38, 3, 14)]
_SORTED_BANDS = [(18, 34, 1, 18), (35, 51, 2, 18), (52, 69, 3, 14)]
# Gram lengths: a text of n characters with d allowed edits needs length * (d + 1) <= n.
_SIM_GRAM = 5
_SORTED_GRAM = 9
# Names of more tokens are looked up by single tokens, since pairs of them would be many.
_MANY_TOKENS = 12
# Names of at least 8 characters are looked up in longer ones by 8-grams, those of 3 to 7 by trigrams.
_CONTAINED_GRAM = 8
_SHORT_GRAM = 3


def _grams(c: str, size: int) -> F.Column:
    """Distinct substrings of ``size`` characters; a shorter text is its own only gram."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - size + 1, F.lit(1))),
                                        lambda i: F.substring(F.col(c), i, size)))


def name_forms(names: DataFrame, name_col: str) -> DataFrame:
    """Distinct raw names with their normalized form; empty forms are dropped."""
    return names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct() \
        .withColumn("norm", normalize_name("name")).where(F.col("norm") != "")


def _left_out(text: F.Column, count: int) -> F.Column:
    """The distinct texts that are left of ``text`` without ``count`` of its characters."""
    left = F.array(F.struct(text.alias("s"), F.lit(1).alias("i")))
    for _ in range(count):  # characters are left out from left to right, so that each choice of them comes once
        left = F.flatten(F.transform(left, lambda x: F.transform(
            F.filter(F.sequence(x["i"], F.greatest(F.length(x["s"]), x["i"])), lambda i: i <= F.length(x["s"])),
            lambda i: F.struct(F.concat(F.substring(x["s"], F.lit(1), i - 1), F.substring(x["s"], i + 1, F.length(x["s"]))).alias("s"), i.alias("i")))))
    return F.array_distinct(F.transform(left, lambda x: x["s"]))


def _hashed(texts: F.Column, band: int) -> F.Column:
    return F.transform(texts, lambda s: F.xxhash64(F.lit(band), s))


def _beginning_candidates(forms: DataFrame, text: str, bands: list[tuple[int, int, int, int]]) -> DataFrame:
    """Pairs of forms whose ``text`` begins alike but for the edits that their length allows.

    Texts within d edits are equal once at most d characters are left out of each; so are the first characters of what is left.
    A text that is too short for a band by k characters has k insertions in its partner, so at most d - k are left out of it."""
    keys = []
    for band, (shortest, longest, edits, window) in enumerate(bands):
        for out in range(edits + 1):
            length = shortest - edits + out
            fits = F.col("len").between(length, longest) if out == edits else F.col("len") == length
            left = _left_out(F.substring(F.col(text), 1, window - edits + out), out)
            keys.append(F.when(fits, _hashed(left, band)).otherwise(F.array().cast("array<bigint>")))
    held = forms.select("norm", "len", F.explode(F.concat(*keys)).alias("k"))
    left, right = held.toDF("a", "la", "k"), held.toDF("b", "lb", "k")
    most = max(edits for _, _, edits, _ in bands)
    return left.hint("merge").join(right, "k").where((F.col("a") < F.col("b")) & (F.abs(F.col("la") - F.col("lb")) <= most)).select("a", "b")


def _prefix_candidates(forms: DataFrame, text: str, gram_size: int, edit_per_char: float) -> DataFrame:
    """Pairs of forms whose rarest-first gram prefixes share a gram."""
    grams = forms.select("norm", "len", F.explode(_grams(text, gram_size)).alias("g"))
    freq = grams.groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    k_factor = edit_per_char / (1 - edit_per_char)
    max_ratio = 1 / (1 - edit_per_char)
    ranked = grams.hint("merge").join(freq, "g").groupBy("norm", "len").agg(
        F.array_sort(F.collect_list(F.struct("f", "g"))).alias("gs"))
    max_edits = F.floor(F.col("len") * F.lit(k_factor) + F.lit(1e-9)).cast("int")
    prefix_len = F.least(F.size("gs"), max_edits * gram_size + 1)
    prefixes = ranked.select("norm", "len", F.explode(F.slice("gs", 1, prefix_len)).alias("p")) \
        .select("norm", "len", F.col("p.g").alias("g"))
    left = prefixes.select(F.col("norm").alias("a"), F.col("len").alias("la"), "g")
    right = prefixes.select(F.col("norm").alias("b"), F.col("len").alias("lb"), "g")
    pairs = left.hint("merge").join(right, "g").where(
        (F.col("a") < F.col("b")) &
        (F.greatest("la", "lb").cast("double") <= F.lit(max_ratio + 1e-9) * F.least("la", "lb").cast("double")))
    return pairs.select("a", "b")


def _edit_candidates(forms: DataFrame, text: str, bands: list[tuple[int, int, int, int]], gram_size: int, edit_per_char: float) -> DataFrame:
    """Pairs of forms that may be within the allowed edits by ``text``."""
    _, longest, edits, _ = bands[-1]
    long = forms.where(F.col("len") >= longest + 1 - (edits + 1))
    return _beginning_candidates(forms, text, bands).unionByName(_prefix_candidates(long, text, gram_size, edit_per_char))


def _holders(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Each probing form with the forms of ``index`` that hold its item ``t`` that is rarest there (ties: smallest item)."""
    freq = index.groupBy("t").agg(F.count(F.lit(1)).alias("f"))
    rarest = probes.hint("merge").join(freq, "t").groupBy("a", "la").agg(F.min(F.struct("f", "t")).alias("r")) \
        .select("a", "la", F.col("r.t").alias("t"))
    return rarest.hint("merge").join(index, "t").where(F.col("a") != F.col("b"))


def _token_pairs(tokens: str) -> F.Column:
    """Each two of the distinct ``tokens``, in order."""
    own = F.array_sort(tokens)
    return F.flatten(F.transform(own, lambda x, i: F.transform(F.slice(own, i + 2, F.size(own)), lambda y: F.concat_ws(" ", x, y))))


def _containment_candidates(forms: DataFrame) -> DataFrame:
    """Pairs where one form may contain the other's tokens (ratio < 1.5) or text
    (ratio 1.5 to 8), found through the contained form's rarest item."""
    probe = [F.col("norm").alias("a"), F.col("len").alias("la")]
    index = [F.col("norm").alias("b"), F.col("len").alias("lb")]
    few, one = F.size("tokens") <= _MANY_TOKENS, F.size("tokens") == 1
    by_pair = _holders(forms.where(few).select(*probe, F.explode(F.when(one, F.col("tokens")).otherwise(_token_pairs("tokens"))).alias("t")),
                       forms.where(few).select(*index, F.explode(F.concat("tokens", _token_pairs("tokens"))).alias("t")))
    by_token = _holders(forms.select(*probe, F.explode("tokens").alias("t")), forms.where(~few).select(*index, F.explode("tokens").alias("t")))
    near = by_pair.unionByName(by_token).where((F.col("lb").cast("double") < F.lit(NEAR_RATIO) * F.col("la")) &
                                               (F.col("la").cast("double") < F.lit(NEAR_RATIO) * F.col("lb")))

    # Short grams are only indexed for forms that are not too long to match a short name.
    own = F.when(F.col("len") >= _CONTAINED_GRAM, _grams("norm", _CONTAINED_GRAM)) \
        .when(F.col("len") >= _SHORT_GRAM, _grams("norm", _SHORT_GRAM)).otherwise(F.array("norm"))
    longest = {size: size for size in range(1, _SHORT_GRAM)} | {_SHORT_GRAM: _CONTAINED_GRAM - 1}
    held = F.concat(_grams("norm", _CONTAINED_GRAM), *[
        F.when(F.col("len") <= int(FAR_RATIO * name), _grams("norm", size)).otherwise(F.array().cast("array<string>"))
        for size, name in longest.items()])
    by_gram = _holders(forms.select(*probe, F.explode(own).alias("t")), forms.select(*index, F.explode(held).alias("t"))).where(
        (F.col("lb").cast("double") >= F.lit(NEAR_RATIO) * F.col("la")) & (F.col("lb").cast("double") <= F.lit(FAR_RATIO) * F.col("la")))
    return near.select("a", "b").unionByName(by_gram.select("a", "b"))


def scored_form_pairs(forms: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Ordered pairs of distinct normalized forms scoring at least ``threshold``."""
    # Reused by every candidate path: checkpoint once. Each name becomes up to hundreds of rows, so names are dealt to all tasks, however small they are.
    tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    f = forms.select("norm").distinct().repartition(tasks, "norm").select(
        "norm", F.length("norm").alias("len"), sorted_tokens("norm").alias("sorted"), token_set("norm").alias("tokens")).checkpoint()
    near = _edit_candidates(f, "norm", _SIM_BANDS, _SIM_GRAM, _SIM_EDIT)
    near_sorted = _edit_candidates(f, "sorted", _SORTED_BANDS, _SORTED_GRAM, _SORTED_EDIT)
    cands = near.unionByName(near_sorted).unionByName(_containment_candidates(f))
    both = cands.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    scored = both.select("a", "b", name_score(F.col("a"), F.col("b"), sorted_tokens("a"), sorted_tokens("b"), token_set("a"), token_set("b")).alias("score"))
    kept = scored.where(F.col("score") >= threshold).checkpoint()
    return kept.unionByName(kept.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))


def fuzzy_matches(names: DataFrame, name_col: str, threshold: int = THRESHOLD, top_k: int = TOP_K) -> DataFrame:
    """``(AccountName, Match, Score)``: for each distinct raw name, its best
    ``top_k`` names by score (ties: smallest name; the name itself ranks first
    among equals), with itself removed and scores below ``threshold`` dropped."""
    forms = name_forms(names, name_col).checkpoint()
    by_name = Window.partitionBy("norm").orderBy("name")
    smallest = forms.withColumn("i", F.row_number().over(by_name)).where(F.col("i") <= top_k).drop("i")
    pairs = scored_form_pairs(forms, threshold)
    partners = pairs.hint("merge").join(smallest.select(F.col("norm").alias("b"), F.col("name").alias("m")), "b") \
        .select(F.col("a").alias("norm"), "m", "score") \
        .unionByName(smallest.select("norm", F.col("name").alias("m"), F.lit(100).alias("score")))
    best = Window.partitionBy("norm").orderBy(F.desc("score"), "m")
    top = partners.withColumn("i", F.row_number().over(best)).where(F.col("i") <= top_k).drop("i")
    per_name = forms.hint("merge").join(top, "norm").where(F.col("m") != F.col("name"))
    own = Window.partitionBy("name").orderBy(F.desc("score"), "m")
    kept = per_name.withColumn("i", F.row_number().over(own)).where(F.col("i") <= top_k - 1)
    return kept.where(F.col("score") >= threshold).select(
        F.col("name").alias("AccountName"), F.col("m").alias("Match"), F.col("score").cast("int").alias("Score"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_iterations: int = 64) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list, where the
    component id is the smallest node of the component.

    Each round a node takes the smallest label among its own and its neighbours'
    labels, then jumps to its label's label (pointer jumping), which halves
    long chains each round. Rounds stop when no label changes; each round's
    labels are checkpointed to the session's checkpoint folder to bound lineage.
    The joins merge, since each round has several of them and even a small table with
    text keys takes tens of MB of the driver's memory when it is broadcast.
    Raises if the labels have not settled after ``max_iterations`` rounds, rather
    than return a partial answer."""
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")) \
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))) \
        .where(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint()
    labels = both.select(F.col("u").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_iterations):
        pushed = both.hint("merge").join(labels, both["u"] == labels["node"]).select(F.col("v").alias("node"), "label")
        spread = labels.unionByName(pushed).groupBy("node").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        jumped = spread.hint("merge").join(parent, spread["label"] == parent["__p"], "left") \
            .select("node", F.least("label", F.coalesce("__pl", "label")).alias("label")).checkpoint()
        changed = jumped.hint("merge").join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not settle within {max_iterations} rounds")


def name_groups(names: DataFrame, name_col: str, threshold: int = THRESHOLD) -> DataFrame:
    """``(name, grp)``: every distinct non-null raw name with its group of alike names, followed transitively over all
    pairs scoring at least ``threshold``. A name like no other, one without letters or digits too, is a group of its own."""
    raw = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct().withColumn("norm", normalize_name("name")).checkpoint()
    linked = connected_components(scored_form_pairs(raw.where(F.col("norm") != ""), threshold), "a", "b")
    bare = F.col("norm") == ""
    grp = F.struct(bare.alias("bare"), F.when(bare, F.col("name")).otherwise(F.coalesce("component", "norm")).alias("of"))
    return raw.hint("merge").join(linked, raw["norm"] == linked["node"], "left").select("name", grp.alias("grp"))
