"""Vector codes against a plain comparison of every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import vector_codes
from tidemark.llm.vector_codes import PartTrie, compress_vectors, embedding_codes
from tidemark.session import new_run_dir


def plain(rows, entries, rounds=4, parts=4):
    """Codes, errors and codebooks of (id, label, vector) rows in ordinary Python."""
    kept = sorted((k, label, [math.floor(1024 * x) for x in v]) for k, label, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    books = [[list(cut(v)[p]) for _, _, v in kept[:entries]] for p in range(parts)]

    def near(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        own = defaultdict(list)
        for _, _, v in kept:
            for p, part in enumerate(cut(v)):
                own[p, near(p, part)[1]].append(part)
        for (p, i), members in own.items():
            books[p][i] = [sum(c) // len(members) for c in zip(*members)]
    found = {k: [near(p, part) for p, part in enumerate(cut(v))] for k, _, v in kept}
    return found, {k: label for k, label, _ in kept}, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_table_equals_plain_comparison(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i * 7 % 400, draw.choice([1, 2, None]), [float(np.float32(draw.gauss(0, 0.2))) for _ in range(8)]) for i in range(400)]
    rows += [(500 + i, 1, rows[3][2]) for i in range(60)]  # one vector that many rows have
    rows += [(600, 1, None), (601, 1, [None] + [0.5] * 7), (602, 2, [float("nan")] * 8), (603, 2, [float("inf")] + [0.0] * 7), (604, None, [-0.0001] * 8)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    found, label, digest = plain(rows, 256)
    assert got.keys() == found.keys()
    by_label = defaultdict(int)
    for k, near in found.items():
        by_label[label[k]] += sum(d for d, _ in near)
    for k, near in found.items():
        assert tuple(got[k]) == (k, "".join(f"{i:02x}" for _, i in near), sum(d for d, _ in near), by_label[label[k]], digest)


@pytest.mark.parametrize("reach", [3, 2**27])
def test_trie_finds_the_first_nearest_entry(monkeypatch, reach):
    monkeypatch.setattr(vector_codes, "BUNCH", 5)
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-reach, reach, (300, 4)), draw.integers(-reach, reach, (17, 4))
    trie = PartTrie(parts)
    best, distance = trie.nearest(entries)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (best[trie.leaf_of] == every.argmin(axis=1)).all() and (distance[trie.leaf_of] == every.min(axis=1)).all()
    assert trie.leaves()[1].sum() == 300


def test_odd_vectors(spark):
    run = lambda rows, **more: compress_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string"), new_run_dir(spark, "test"), **more)
    assert run([])[0].count() == 0
    codes, books = run([(1, [1.0, 2.0, 3.0], "clashes"), (None, [], "x"), (1, [1.0, 2.0, 3.0], "again"), (2, [1e30], "too large")], entries=2)
    assert books.shape == (4, 2, 1)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect())[1:] == [(1, 0), (1, 0)] and codes.count() == 3
