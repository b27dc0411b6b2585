"""Word splitting and hashing over whole Arrow text columns.

Texts stay in the Arrow buffer they arrive in: a column is one run of UTF-8 bytes
plus offsets, so words are found and hashed for many texts at once. A block of
texts is bounded in bytes; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once. Scratch memory is about 40 times this.
BLOCK_BYTES = 2 << 20

#: Bytes hashed at once: few enough for a processor's cache.
HASHED_BYTES = 1 << 15

#: Lower-cases A-Z only; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that end at white space: all but space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, lower-case letters and anything beyond ASCII.
WORD_CHARS = np.zeros(256, dtype=bool)
WORD_CHARS[0x30:0x3A] = WORD_CHARS[0x61:0x7B] = WORD_CHARS[0x80:] = True

_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM = np.random.default_rng(77).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal bytes, equal hash.

    Each byte is mixed with its place in the span before a span's bytes are added up."""
    sizes = ends - starts
    upto, sums, low = np.cumsum(sizes), np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(upto, upto[low] - sizes[low] + HASHED_BYTES, side="right")))
        own = sizes[low:high]
        first = np.cumsum(own) - own
        place = np.arange(first[-1] + own[-1]) - np.repeat(first, own)
        x = _BYTE_VALUE[data[place + np.repeat(starts[low:high], own)]]
        x ^= place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x94D049BB133111EB)
        total = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(x, out=total[1:])
        sums[low:high] = total[first + own] - total[first]
        low = high
    return mix(sums + sizes.astype(np.uint64))


class Words(NamedTuple):
    """The words of a block of texts: byte spans, hashes, and where each text's words begin.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the runs of ``in_word`` bytes within each text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]  # a word never reaches from one text into the next
    both = cuts[inside[cuts] & inside[cuts + 1]]
    opens[both] = closes[both] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, across text borders; empty if there are fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:size] * _GRAM[0]
    for k in range(1, n):
        total += hashes[k:k + size] * _GRAM[k]
    return mix(total + np.uint64(n))


def grams_within(words: Words, n: int) -> np.ndarray:
    """Positions from which ``n`` words follow within the same text."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    return np.flatnonzero(left >= n)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: first row, row after the last, bytes, offsets. Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, upto, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def annotate(docs: DataFrame, text: str, measure: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]],
             fields: T.StructType, keep: Sequence[str], done: Callable[[], None] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, for each row, ``fields`` computed from its whole text.

    ``measure`` gets the bytes and offsets of a block of texts and returns one array
    per field. A computed column replaces a kept column of the same name. ``done`` is called when a task has no more
    texts, to free what it remembers: worker processes live on and serve other operators."""
    taken = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    # A kept text is sent once: it is the column that is measured.
    place = next((i for i, c in enumerate(kept) if c == text), len(kept))
    rows = docs.select(*[docs[c].alias(f"kept_{i}") for i, c in enumerate(kept)], *([docs[text].alias("text")] if place == len(kept) else []))
    schema = T.StructType([*rows.schema.fields[:len(kept)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, upto, data, offsets in text_blocks(batch.column(place)):
                own = [batch.column(i).slice(row, upto - row) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, *measure(data, offsets)], names=schema.names)
        if done:
            done()

    return rows.mapInArrow(run, schema).toDF(*kept, *fields.names)
