"""Token counts under a unigram vocabulary, by a best-path search shared between words.

The distinct words of a block are walked in sorted order, which is a depth-first walk of
their trie: what was computed for a prefix serves every word that begins with it.
"""

from __future__ import annotations

import functools
import math
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.llm.words import annotate, split_words
from tidemark.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Distinct words whose counts a worker process keeps.
KEPT_WORDS = 2_000_000


class Vocabulary(NamedTuple):
    """Log-probability of each piece, all beginnings of pieces, and the score of a byte outside them."""
    scores: dict[str, float]
    beginnings: set[str]
    byte_score: float


def vocabulary_of(pieces: list[str]) -> Vocabulary:
    """Pieces in order of frequency. Their shares follow Zipf's law, as the file has ranks but no counts."""
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    scores = {piece: -math.log(rank) - total for rank, piece in reversed(list(enumerate(pieces, start=1)))}
    return Vocabulary(scores, {p[:k] for p in scores for k in range(1, len(p) + 1)}, 2 * (-math.log(len(pieces) + 1) - total))


def count_tokens(words: list[str], vocabulary: Vocabulary) -> list[int]:
    """Tokens on the best path of each word; ``words`` are distinct and sorted.

    A character that no piece holds is one token for each of its bytes."""
    scores, beginnings, byte_score = vocabulary
    best, count, active = [0.0], [0], [[0]]  # by prefix length; active: where a piece that goes on may have begun
    out, last = [], ""
    for word in words:
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1:], count[shared + 1:], active[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            n_bytes = len(word[end - 1].encode())
            top, tokens = best[end - 1] + n_bytes * byte_score, count[end - 1] + n_bytes
            going = []
            for start in active[end - 1]:
                piece = word[start:end]
                if piece in beginnings:
                    going.append(start)
                    score = scores.get(piece)
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
            best.append(top)
            count.append(tokens)
            active.append([*going, end])
        out.append(count[len(word)])
        last = word
    return out


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> tuple[Vocabulary, dict[int, int]]:
    """One vocabulary, and the counts found so far, for each worker process."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(reader.get_piece_size()) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))]
    return vocabulary_of([reader.id_to_piece(i) for i in ids]), {}


def count_text_tokens(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns with ``n_words`` and ``n_tokens`` of every whole text. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        vocabulary, known = _vocabulary(shared.value)
        words = split_words(data, offsets)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(known) > KEPT_WORDS:
            known.clear()
        new = sorted((WORD_START + data[words.starts[f]:words.ends[f]].tobytes().decode(), h) for h, f in zip(hashes.tolist(), first.tolist()) if h not in known)
        known.update(zip((h for _, h in new), count_tokens([w for w, _ in new], vocabulary)))
        tokens = np.array([known[h] for h in hashes.tolist()], dtype=np.int64)[which]
        return [pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(np.concatenate(([0], np.cumsum(tokens)))[words.first]), pa.int64())]

    return annotate(docs, text, count, T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "n_tokens")]), keep)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return count_text_tokens(read_table(spark, tables_dir, "documents"), file.read())
