"""The corpus pipeline and its stages on small rows, odd ones included. All texts and personal values are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import bpe, decontamination, language_model, license_scan, near_duplicates, pseudonyms, quality_rules, sharding, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    """Distinct words without rhyme or reason."""
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdgk')}{draw.choice('aeiou')}{draw.randrange(10_000):x}n" for _ in range(n))


def table(spark, texts: dict[int | None, str | None] | list[tuple]):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, "web", None if t is None else len(t)) for i, t in rows], SCHEMA)


def ids(frame) -> list:
    return sorted((r["doc_id"] for r in frame.collect()), key=lambda i: (i is None, i))


@pytest.fixture(scope="module")
def leaked() -> str:
    return prose(900, 14)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory, leaked):
    """Documents of each kind that a stage decides on, and a benchmark of one item."""
    changed = prose(1).split()
    changed[30] = "changed"
    texts = {1: prose(1), 2: prose(1), 3: " ".join(changed), 4: prose(4), 5: f"{prose(5)} {leaked} {prose(6)}", 6: f"{prose(7)} born 1984-02-29",
             7: "too short", 8: None, 9: "", 10: " ".join(["round and round it goes"] * 20), 11: prose(11, 3000)}
    folder = tmp_path_factory.mktemp("tables")
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, leaked), (1, None), (None, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tables_dir):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables_dir).collect()}
    assert len(rows.keys() & {1, 2, 3}) == 1 and rows.keys() - {1, 2, 3} == {4, 6, 11}
    encoder = bpe.WordEncoder(bpe.read_definition())
    decoded = encoder.decode(np.frombuffer(rows[6]["token_ids"], "<u4").tolist())
    assert "born" in decoded and "1984-02-29" not in decoded.replace("</w>", "").replace(" ", "")


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_repeated_rows_and_ids_keep_one_row_of_each_group(spark):
    same, other = prose(1), prose(2)
    docs = table(spark, [(1, same), (1, same), (None, same), (None, same), (2, other), (2, prose(3)), (None, prose(4)), (5, None), (5, None), (6, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    texts = sorted(r["text"] or "" for r in kept if r["text"])
    assert texts == sorted([same, other, prose(3), prose(4)])
    assert sorted(r["doc_id"] for r in kept if not r["text"]) == [5, 6]


def test_stages_return_the_columns_they_were_given(spark, tables_dir, leaked):
    docs = table(spark, {1: prose(1), 2: None, 3: leaked})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables_dir).schema.simpleString() == docs.schema.simpleString()


#: Every operator as one call on documents.
OPERATORS = {
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.Model(0.0, np.empty(0, np.int64), np.empty(0))),
    "token counts": lambda docs: token_counts.count_text_tokens(docs, token_counts_model()),
    "benchmark passages": lambda docs: decontamination.find_benchmark_passages(docs, docs.selectExpr("doc_id item_id", "text")),
    "token ids": lambda docs: bpe.encode_texts(docs, bpe.read_definition()),
    "near duplicates": near_duplicates.near_duplicate_groups,
    "language model": lambda docs: language_model.score_texts(docs, docs["doc_id"] > 0),
    "pseudonyms": lambda docs: pseudonyms.pseudonymize(docs, "key"),
    "quality rules": quality_rules.rule_ledger,
    "licenses": lambda docs: license_scan.find_licenses(docs, license_scan.TEMPLATES),
    "shards": sharding.assign_shards,
}


def token_counts_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        return file.read()


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    """Null ids and texts, repeated rows, and input columns named like results: one row out for each row in."""
    clashing = ["score", "n_tokens", "size", "words", "shard", "items", "component_id", "shingles", "licenses", "failed_rules", "training", "block", "row", "kept_0", "Piece"]
    rows = [(None, None), (None, None), (None, "a b"), (1, "a b"), (1, "a b"), (2, ""), (3, " \n"), (4, prose(1, 3000)), (5, "é　x 😀")]
    docs = table(spark, rows).selectExpr("*", *[f"'x' as {c}" for c in clashing])
    assert ids(OPERATORS[name](docs)) == ids(docs)
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_columns_named_like_measurements_pass_every_stage(spark, tmp_path):
    """An input column may have the name of one that a stage computes."""
    text = " ".join(f"word{i} of a text" for i in range(60))
    docs = spark.createDataFrame([(1, text, "en", "web", len(text), -7, "mine")], "doc_id long, text string, lang string, source string, n_chars long, n_words long, hit_words string")
    spark.createDataFrame([("a", "nothing in common with it")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        row = docs.first()
        assert (row.n_words, row.hit_words, row.text) == (-7, "mine", text)
