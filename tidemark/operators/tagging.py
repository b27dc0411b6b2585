"""A trained tagger for words in text: which words belong to which field, and whether a text says something as a whole.

Each word has a score for each tag, summed over features of the word, its neighbours and their shapes; each step
from tag to tag has a score too. The tags of a text are the path with the best sum. Learning is the averaged
perceptron's: where the best path under the present scores differs from the right one, the scores of both are corrected.
Features are hashed into a table of fixed size, so a trained tagger is a few megabytes whatever it learned from.

Everything runs on many texts at once, as arrays: a step of the path search is one operation for a whole batch.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Words with inner hyphens, dots or slashes, and single signs.
WORD = re.compile(r"[^\W_]+(?:[-./][^\W_]+)*|[^\w\s]|_")
TABLE = 1 << 17
#: Padded word places decoded at once.
BATCH_WORDS = 1 << 16
#: Words whose hashes are remembered.
KNOWN_WORDS = 200_000

#: Features: the kinds (word, shape) and places, relative to the word itself, that are looked at together.
FEATURES = [[("word", 0)], [("word", 0), ("word", 1)], [("word", -1), ("word", 0)], [("word", -1)], [("word", 1)], [("word", -2)], [("word", 2)], [("shape", 0)],
            [("shape", 0), ("word", -1)], [("shape", 0), ("word", 1)], [("shape", 0), ("word", -2), ("word", -1)], [("shape", 0), ("word", 1), ("word", 2)],
            [("shape", -1), ("shape", 0), ("shape", 1)], [("shape", 0), ("word", -3), ("word", -2)]]
#: The first of them, which also speak for the text as a whole.
WHOLE = 2
_EDGE = 3  # empty places around each text, so that neighbours never come from another

_known: dict[str, tuple[int, int]] = {}


def _hashes(word: str) -> tuple[int, int]:
    """Hashes of a word without regard to case, and of its shape: runs of letters and of digits by length."""
    if (found := _known.get(word)) is None:
        if len(_known) >= KNOWN_WORDS:
            _known.clear()
        plain = word.lower()
        shape = re.sub(r"[^\W\d_]+", lambda m: "a" if len(m[0]) > 1 else "b", re.sub(r"\d+", lambda m: f"9{min(len(m[0]), 6)}", plain))
        found = _known[word] = zlib.crc32(plain.encode("utf-8", "replace")) + 1, zlib.crc32(shape.encode("utf-8", "replace")) + 1
    return found


class Words(NamedTuple):
    """The words of some texts: their spans, where each text's begin, and a row of features for each."""
    spans: list[list[tuple[int, int]]]
    first: np.ndarray
    features: np.ndarray


def read_words(texts: Sequence[str]) -> Words:
    spans = [[m.span() for m in WORD.finditer(text)] for text in texts]
    edge = [(0, 0)] * _EDGE
    hashes = np.array(edge + [h for text, own in zip(texts, spans) for h in [_hashes(text[a:b]) for a, b in own] + edge], np.uint64)
    sizes = np.array([len(own) for own in spans], np.int64)
    first = np.r_[0, np.cumsum(sizes)]
    at = np.arange(first[-1]) + _EDGE * (1 + np.repeat(np.arange(len(texts)), sizes))
    columns = []
    for number, parts in enumerate(FEATURES, start=1):
        x = np.full(len(at), number, np.uint64)
        for kind, place in parts:
            x = (x ^ hashes[at + place, 0 if kind == "word" else 1]) * np.uint64(0x9E3779B97F4A7C15)
            x ^= x >> np.uint64(32)
        columns.append((x % np.uint64(TABLE)).astype(np.int32))
    return Words(spans, first, np.stack(columns, axis=1) if columns else np.empty((0, 0), np.int32))


class Tagger(NamedTuple):
    """Scores by feature and tag, by tag and next tag, and by feature for what texts say as a whole."""
    scores: np.ndarray
    steps: np.ndarray
    whole: np.ndarray

    @classmethod
    def blank(cls, n_tags: int) -> Tagger:
        return cls(np.zeros((TABLE, n_tags), np.float32), np.zeros((n_tags, n_tags), np.float32), np.zeros(TABLE, np.float32))

    def tag(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The best tag of each word, and whether each text says what was learned of it as a whole."""
        tags, sizes = np.zeros(words.first[-1], np.int64), np.diff(words.first)
        for group in _alike(sizes):
            longest = int(sizes[group].max(initial=0))
            if longest:
                inside = np.arange(longest) < sizes[group, None]
                at = np.where(inside, words.first[group, None] + np.arange(longest), 0)
                tags[at[inside]] = self._best_paths(words.features[at], inside)[inside]
        points = self.whole[words.features[:, :WHOLE]].sum(axis=1, dtype=np.float64)
        sums = np.r_[0, np.cumsum(points)]
        return tags, sums[words.first[1:]] - sums[words.first[:-1]] > 1e-6

    def _best_paths(self, features: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Best tags for texts of about the same length; a place behind a text's end keeps its tag and costs nothing."""
        own = self.scores[features[:, :, 0]]
        for k in range(1, features.shape[2]):
            own += self.scores[features[:, :, k]]
        n_tags, stay = len(self.steps), np.arange(len(self.steps))
        best, came = own[:, 0], np.empty((*inside.shape, n_tags), np.int8)
        for k in range(1, inside.shape[1]):
            ways = best[:, :, None] + self.steps
            came[:, k] = np.where(inside[:, k, None], ways.argmax(axis=1), stay)
            best = np.where(inside[:, k, None], ways.max(axis=1) + own[:, k], best)
        tags, rows = np.empty(inside.shape, np.int64), np.arange(len(inside))
        tags[:, -1] = best.argmax(axis=1)
        for k in range(inside.shape[1] - 1, 0, -1):
            tags[:, k - 1] = came[rows, k, tags[:, k]]
        return tags


def _alike(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of texts of similar length, so that little is padded."""
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and sizes[order[stop]] * (stop + 1 - start) <= BATCH_WORDS:
            stop += 1
        yield order[start:stop]
        start = stop


def train(texts: Sequence[str], tags: Sequence[np.ndarray], says: Sequence[bool], n_tags: int, epochs: int = 12, batch: int = 6, seed: int = 1) -> Tagger:
    """A tagger from ``texts`` with a tag for each word of :func:`read_words`, and what each text ``says`` as a whole.

    Scores are averaged over all batches. The same examples in the same order give the same tagger."""
    now, past, seen = Tagger.blank(n_tags), Tagger.blank(n_tags), 1
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            words = read_words([texts[i] for i in chosen])
            right, found = np.concatenate([tags[i] for i in chosen]).astype(np.int64), now.tag(words)
            inner = np.ones(len(right), bool)
            inner[words.first[:-1][np.diff(words.first) > 0]] = False  # a text's first word follows none
            wrong = right != found[0]
            off = np.flatnonzero(wrong)
            after = np.flatnonzero(inner & (wrong | np.roll(wrong, 1)))
            said = np.array([says[i] for i in chosen])
            for sign, path in ((1, right), (-1, found[0])):
                for table, weight in ((now, sign), (past, sign * seen)):
                    np.add.at(table.scores, (words.features[off], path[off, None]), weight)
                    np.add.at(table.steps, (path[after - 1], path[after]), weight)
            for i in np.flatnonzero(said != found[1]):
                own = words.features[words.first[i]:words.first[i + 1], :WHOLE]
                for table, weight in ((now, 1), (past, seen)):
                    np.add.at(table.whole, own, weight if said[i] else -weight)
            seen += 1
    return Tagger(*(a - b / seen for a, b in zip(now, past)))
