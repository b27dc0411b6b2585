"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once. A row keeps the
measurements and one bit per failed rule, so a policy is only a mask over those
bits: a new policy, or the question what one rule alone removes, needs no second
look at the texts.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import NOT_SPACE, annotate, gram_hashes, grams_within, mix, span_hashes, split_words
from tidemark.sources.tables import read_table

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[[ord(c) for c in SYMBOLS]] = 1
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True


def rules() -> dict[str, Column]:
    """Name and failure condition of each rule, in bit order.

    New rules go to the end, so that a stored bit never changes its meaning."""
    words = F.col("n_words")
    return {
        "few_words": words < 10,
        "repeated_passages": 100 * F.col("n_repeat_words") > 20 * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "short_words": F.col("word_chars") < 2 * words,
        "long_words": F.col("word_chars") > 25 * words,
        "shouting": 100 * F.col("n_shouted") > 60 * words,
    }


#: Rules that reject a text, by policy version. A version is never edited, only followed by another.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "short_words", "long_words", "shouting"),
}
CURRENT_POLICY = "v1"


def policy_mask(version: str) -> int:
    """The bits that reject a text under a policy."""
    names = list(rules())
    return functools.reduce(operator.or_, (1 << names.index(rule) for rule in POLICIES[version]), 0)


def _count_repeats(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each item: how many items of the same owner have its hash."""
    _, inverse, counts = np.unique(mix(owner.astype(np.uint64) + np.uint64(1)) ^ hashes, return_inverse=True, return_counts=True)
    return counts[inverse]


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each slice ``first[i]:first[i + 1]``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """The measurements named in ``MEASURES`` for a block of texts."""
    words = split_words(data, offsets)
    n_texts = len(offsets) - 1
    char_starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    letters = np.concatenate(([0], np.cumsum(_CAPITAL[data])))
    chars = char_starts[words.ends] - char_starts[words.starts]
    shouted = (letters[words.ends] - letters[words.starts]) * 2 > chars

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)].astype(np.int64)  # a block of empty texts has no lines
    line_ends -= data[line_ends - 1] == 0x0A
    has_word = np.searchsorted(words.starts, line_starts) < np.searchsorted(words.starts, line_ends)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    n_lines = np.bincount(line_text, minlength=n_texts)
    distinct = np.unique(np.stack((line_text.astype(np.uint64), span_hashes(data, line_starts, line_ends))), axis=1)
    n_dup_lines = n_lines - np.bincount(distinct[0].astype(np.int64), minlength=n_texts)

    windows = grams_within(words, WINDOW)
    found = _count_repeats(words.text_of()[windows], gram_hashes(words.hashes, WINDOW)[windows]) if len(windows) else windows
    edges = np.zeros(len(words.hashes) + WINDOW + 1, dtype=np.int64)
    repeated = windows[found > 1]
    edges[repeated] += 1
    edges[repeated + WINDOW] -= 1
    covered = np.cumsum(edges)[:len(words.hashes)] > 0

    by_word = words.first
    measured = (np.diff(by_word), _per_text(chars, by_word), _per_text(_SYMBOL[data], offsets), n_dup_lines,
                _per_text(covered, by_word), n_lines, _per_text(shouted, by_word))
    return [pa.array(m, pa.int64()) for m in measured]


def rule_ledger(docs: DataFrame, keep: tuple[str, ...] | list[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: ``keep`` columns, the measurements, and ``failed_rules``, a bit per failed rule.

    Null and empty texts have no words and fail ``few_words``. An input column named
    like a measurement is replaced by it. Repeated rows are measured alike, each once."""
    measured = annotate(docs, text, measure_texts, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]), keep)
    bits = [F.when(failed, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(rules().values())]
    return measured.withColumn("failed_rules", functools.reduce(operator.add, bits).cast("long"))


def passes(version: str = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_ablation(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted per distinct set of failed bits, at most one row
    for each combination of rules, and the rules are looked up in those counts."""
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    listed = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                       for bit, name in enumerate(rules()) if mask >> bit & 1])
    each = patterns.select("bits", "n", F.inline(listed))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document.

    ``base_failed`` marks texts of under ten words or with over a fifth of their words
    in passages that repeat within the text; ``kept`` is the verdict of the current policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes()).alias("kept"),
        "failed_rules", F.lit(CURRENT_POLICY).alias("policy"))
