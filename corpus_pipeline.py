"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before kept, as a stored table, and returns the columns of
``documents``; the last returns the token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import encode_texts, read_definition
from tidemark.llm.decontamination import find_benchmark_passages
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.pseudonyms import pseudonym_key, pseudonymize
from tidemark.llm.quality_rules import passes, rule_ledger
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

ROW_KEY = "_row_key"


def _select_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps. It sees all columns but ``text`` under other names, so none of its own can replace one of them."""
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    return choose(docs.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy."""
    return _select_rows(docs, lambda rows: rule_ledger(rows, keep=rows.columns).where(passes()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each repeated row.

    Rows are told apart by id and text together, so an id that is null or used twice takes no other text with it."""
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    others = near_duplicate_groups(keyed, ROW_KEY).where("doc_id != component_id").select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(others.hint("shuffle_hash"), ROW_KEY, "left_anti").dropDuplicates([ROW_KEY]).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    items = read_table(spark, tables_dir, "benchmark")
    return _select_rows(docs, lambda rows: find_benchmark_passages(rows, items, keep=rows.columns).where(F.size("hit_words") == 0))


def hide_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal numbers, dates, mail names and keys; every document stays."""
    hidden = pseudonymize(docs, pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with its id, language and source."""
    return encode_texts(docs, read_definition(), keep=["doc_id", "lang", "source"]).drop("decoded")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal values", hide_personal_values),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is stored in a new folder below the
    checkpoint folder and read back, so a lost executor costs no more than its stage."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
