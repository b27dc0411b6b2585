"""Byte-pair encoding and decoding with a given vocabulary file.

Each distinct word of a block is encoded once. A word is a contiguous array of symbols
beside an array with the merge rank of each neighbouring pair: the smallest rank is
merged, its boundary deleted, and the two ranks beside it looked up again.
"""

from __future__ import annotations

import functools
import heapq
import json
import math
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import annotate, split_words
from tidemark.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words longer than this merge by a queue instead of repeated scans.
SHORT_WORD = 128
#: Distinct words kept encoded by a task.
KEPT_WORDS = 200_000
WORD_END = "</w>"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words (runs without white space) by the vocabulary and merges of a tokenizer file's text."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(parts["model"]["merges"])}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pretoken = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.byte_characters = _byte_characters()
        self.encode_pretoken = functools.lru_cache(maxsize=1 << 17)(self._encode_pretoken)
        self.known: dict[int, int] = {}
        self.encoded: list[bytes] = []
        self.decoded: list[bytes] = []

    def _encode_pretoken(self, text: str) -> tuple[int, ...]:
        characters = [self.byte_characters[b] for b in text.encode()]
        characters[-1] += WORD_END
        return tuple(self.merge([self.ids[c] for c in characters]))

    def merge(self, parts: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no pair has a rank."""
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        none = (math.inf, 0)
        ranks = [self.merges.get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest is none:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [lowest[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.merges.get((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = self.merges.get((parts[at], parts[at + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with a queue of pairs, for words where repeated scans would be slow."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(parts) and (found := self.merges.get((parts[left], parts[right]))):
                heapq.heappush(queue, (found[0], left, parts[left], parts[right], found[1]))

        for left in range(len(parts) - 1):
            offer(left)
        while queue:
            _, left, a, b, merged = heapq.heappop(queue)
            right = after[left]
            if parts[left] != a or right >= len(parts) or parts[right] != b:
                continue  # one of the two has been merged since
            parts[left], parts[right] = merged, -1
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a run of text; white space beyond ASCII in it only separates."""
        out: list[int] = []
        for piece in self.split_special.split(word) if "<|" in word else (word,):
            if piece in self.special:
                out.append(self.special[piece])
                continue
            if piece.isascii():
                piece = piece.lower()
            else:  # one character at a time, so that none depends on its neighbours
                piece = "".join(map(str.lower, unicodedata.normalize("NFC", piece)))
            for pretoken in self.pretoken.findall(piece):
                out += self.encode_pretoken(pretoken)
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens' own text, with a space between tokens."""
        return " ".join([self.tokens[i] for i in ids])

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> list[int]:
        """Where each of some distinct words is kept; new words are encoded."""
        if len(self.known) > KEPT_WORDS:
            self.known, self.encoded, self.decoded = {}, [], []
        out = []
        for key, start, end in zip(hashes.tolist(), starts.tolist(), ends.tolist()):
            place = self.known.get(key)
            if place is None:
                ids = self.encode_word(data[start:end].tobytes().decode())
                place = self.known[key] = len(self.encoded)
                self.encoded.append(np.array(ids, "<u4").tobytes())
                self.decoded.append(self.decode(ids).encode() + b" " if ids else b"")
            out.append(place)
        return out


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of the task that runs."""
    return WordEncoder(definition)


_ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])


def encode_texts(docs: DataFrame, definition: str, keep: tuple[str, ...] | list[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` columns with ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (UTF-8), for every whole text.

    ``definition`` is the text of a tokenizer file. Null and empty texts have no tokens. Strings of special
    tokens in a text become those tokens; nothing is added at either end."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        encoder = _encoder(shared.value)
        words = split_words(data, offsets)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        places = encoder.places(data, words.starts[first], words.ends[first], hashes)
        ids, decoded = [np.array([kept[p] for p in places], dtype=object)[which].tolist() if places else [] for kept in (encoder.encoded, encoder.decoded)]
        cuts = words.first.tolist()
        token_ids = [b"".join(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
        texts = [b"".join(decoded[a:b])[:-1] for a, b in zip(cuts, cuts[1:])]
        return [pa.array([len(t) // 4 for t in token_ids], pa.int64()), pa.array(token_ids, pa.binary()), pa.array(texts, pa.binary())]

    return annotate(docs, text, encode, _ENCODED, keep, done=_encoder.cache_clear)


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_definition()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
