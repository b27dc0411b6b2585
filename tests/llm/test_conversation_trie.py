"""The trie of conversation beginnings against plain dictionaries of prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie
from tidemark.llm.conversation_trie import shared_conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, length string"


def plain(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        way = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(way) + 1):
            members[tuple(way[:d])].append(c)
        ends[tuple(way)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(folder / "conversations.parquet"))
    return sorted(tuple(-1 if x is None else x for x in r) for r in shared_conversation_prefixes(spark, str(folder)).collect())


@pytest.mark.parametrize("height,piece", [(2, 3), (3, 10), (16, 1000)])
def test_equals_plain_prefixes(spark, tmp_path, monkeypatch, height, piece):
    """Made-up turns of few words, so that beginnings repeat; some conversations are long, some lack their first."""
    monkeypatch.setattr(conversation_trie, "HEIGHT", height)
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    draw = random.Random(height)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["é", "no", "", None]) if t else "hello", "clashes")
            for c in [*range(0, 40), *range(100, 110), *range(205, 220)] for t in range(draw.choice([1, 2, 4, 9]))]
    rows += [(300 + c, t, "user", "same", "x") for c in range(3) for t in range(30)]
    rows += [(100, None, "user", "first of all", "x"), (101, 0, "a", "tie", "x"), (101, 0, "a", "tie", "x"), (None, 1, "user", "nobody's", "x")]
    assert run(spark, tmp_path, rows) == plain(rows)


def test_no_conversations_and_one_without_turns_left(spark, tmp_path):
    assert run(spark, tmp_path / "none", []) == []
    one = next(c for c in range(1, 100) if zlib.crc32(str(c).encode()) % 6)
    rows = [(one, 0, "user", "gone", "x")]
    assert run(spark, tmp_path / "one", rows) == plain(rows) == [(one, 0, -1, 1, 0, 1, 0, hashlib.sha256(str(one).encode()).hexdigest())]
