"""Which of many short texts, such as part numbers, occur in which long ones, as words of their own."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]+"


def plain(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_mentioned(text: Column, term: Column) -> Column:
    """Whether ``term`` occurs in ``text`` with no letter or digit directly before or after it, ignoring the case of A to Z."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(plain(term), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(plain(text), F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])")))


def mentions(texts: DataFrame, text: str, terms: DataFrame, term: str) -> DataFrame:
    """``texts`` joined with each of the distinct ``terms`` that its column ``text`` mentions.

    Every word within a mentioned term is a whole word of the text. So a term meets only texts that have its longest word, and
    is then looked for as it stands. Terms without a letter or digit are not looked for."""
    words = F.array_distinct(F.regexp_extract_all(plain(F.col(text)), F.lit(_WORD), 0))
    own = F.regexp_extract_all(plain(F.col(term)), F.lit(_WORD), 0)
    longest = F.array_max(F.transform(own, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))["w"]
    keyed = terms.select(term).distinct().withColumn("_word", longest).where(F.col("_word").isNotNull())
    return texts.withColumn("_word", F.explode(words)).join(keyed, "_word").where(is_mentioned(F.col(text), F.col(term))).drop("_word")
