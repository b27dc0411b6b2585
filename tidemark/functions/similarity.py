"""Name normalization and the 0-100 similarity score, as built-in expressions.

Score of two normalized names a and b (L and S are the longer and shorter
length, r = L / S, sim(x, y) = 100 * (1 - levenshtein(x, y) / L)):

* r < 1.5: the largest of sim(a, b), 0.95 * sim of their sorted-token forms, and
  95 when one token set contains the other;
* 1.5 <= r <= 8: 90 when one name contains the other, else sim(a, b);
* r > 8: sim(a, b).

The result is rounded half up. Scores are computed from integer numerators so a
score that is exactly x.5 is not pushed across the rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of

SORTED_WEIGHT = 95
CONTAINED_TOKENS_SCORE = 95
CONTAINED_TEXT_SCORE = 90
NEAR_RATIO = 1.5
FAR_RATIO = 8.0


def normalize_name(c: Column | str) -> Column:
    """Lower case, each run of characters that are not letters or digits to one
    space, then trimmed."""
    return F.trim(F.regexp_replace(F.lower(col_of(c)), r"[^\p{L}\p{N}]+", " "))


def sorted_tokens(norm: Column | str) -> Column:
    """The normalized name's tokens sorted and joined with single spaces."""
    return F.array_join(F.array_sort(F.split(col_of(norm), " ")), " ")


def token_set(norm: Column | str) -> Column:
    return F.array_distinct(F.split(col_of(norm), " "))


def _ratio(distance: Column, longer: Column, weight: int = 100) -> Column:
    return (F.lit(weight) * (longer - distance)).cast("double") / longer.cast("double")


def name_score(a: Column, b: Column, a_sorted: Column, b_sorted: Column,
               a_tokens: Column, b_tokens: Column) -> Column:
    """Integer 0-100 similarity of two normalized names (see module docstring)."""
    la, lb = F.length(a), F.length(b)
    longer, shorter = F.greatest(la, lb), F.least(la, lb)
    sim = _ratio(F.levenshtein(a, b), longer)
    sorted_sim = _ratio(F.levenshtein(a_sorted, b_sorted), F.greatest(F.length(a_sorted), F.length(b_sorted)),
                        SORTED_WEIGHT)
    contains_tokens = (F.size(F.array_except(a_tokens, b_tokens)) == 0) | \
                      (F.size(F.array_except(b_tokens, a_tokens)) == 0)
    contains_text = F.contains(a, b) | F.contains(b, a)
    near = F.greatest(sim, sorted_sim, F.when(contains_tokens, F.lit(float(CONTAINED_TOKENS_SCORE)))
                      .otherwise(F.lit(0.0)))
    ratio_ok = longer.cast("double") < F.lit(NEAR_RATIO) * shorter.cast("double")
    mid = longer.cast("double") <= F.lit(FAR_RATIO) * shorter.cast("double")
    raw = F.when(ratio_ok, near).when(mid & contains_text, F.lit(float(CONTAINED_TEXT_SCORE))).otherwise(sim)
    return F.round(raw, 0).cast("int")
