"""Repeated passages against a plain search through all earlier texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import repeated_passages
from tidemark.llm.repeated_passages import cut_repeated_passages, document_repeats
from tidemark.session import new_run_dir

SCHEMA = "doc_id long, text string, kept string"


def plain(rows, length):
    """What is left of each text, by looking up every string among the texts with smaller ids."""
    out = []
    for key, text in rows:
        data = (text or "").encode()
        earlier = {t[i:i + length] for k, v in rows if k is not None and (key is None or k < key)
                   for t in [(v or "").encode()] for i in range(len(t) - length + 1)}
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in earlier:
                gone[i:i + length] = b"\x01" * length
        runs = len([i for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1])])
        out.append((key, len(data), sum(gone), runs, bytes(b for b, x in zip(data, gone) if not x)))
    return sorted(out, key=str)


def found(spark, rows, length):
    docs = spark.createDataFrame([(k, t, "clashes") for k, t in rows], SCHEMA).repartition(3)
    cut = cut_repeated_passages(spark, docs, new_run_dir(spark, "test"), length=length).collect()
    return sorted(((r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in cut), key=str)


def texts(seed):
    """Made-up texts of few letters, so that strings of any length repeat by chance, with copies, shared passages and odd rows."""
    draw = random.Random(seed)
    word = lambda n: "".join(draw.choice("abé") for _ in range(n))
    shared = [word(n) for n in (9, 10, 11, 40, 90)]
    rows = [(i, "".join(draw.choice([word(draw.randint(0, 30)), draw.choice(shared)]) for _ in range(draw.randint(0, 6)))) for i in range(-5, 60)]
    return rows + [(100, None), (101, ""), (102, rows[7][1]), (7, "twice " + shared[4]), (7, shared[4]), (None, shared[3]), (None, shared[3] + "x"), (103, "a" * 200)]


@pytest.mark.parametrize("length", [2, 7, 10, 33, 50])
def test_equals_a_plain_search(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "STEP", 64)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 300)
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 500)
    rows = texts(length)
    assert found(spark, rows, length) == plain(rows, length)


def test_no_rows_and_no_text(spark):
    assert found(spark, [], 50) == []
    assert found(spark, [(1, None), (2, "")], 50) == [(1, 0, 0, 0, b""), (2, 0, 0, 0, b"")]


def test_documents_table(spark, tmp_path):
    rows = [(3, "x" * 49 + "tail"), (1, "y" + "x" * 49 + "t"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    result = document_repeats(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = {r.doc_id: tuple(r)[1:] for r in result.orderBy(F.col("doc_id")).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert got == {1: (51, 0, 0, digest(rows[1][1].encode())), 2: (0, 0, 0, digest(b"")), 3: (53, 50, 1, digest(b"ail"))}
