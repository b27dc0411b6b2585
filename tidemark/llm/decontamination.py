"""Find benchmark passages in documents by a prefix-filtered containment join.

An item's windows must occur in a document whole. For full containment one shingle
of a window is all the prefix that is needed, so each window is represented by its
rarest shingle, by count over all documents. A document position that holds that
shingle fixes where the window would start; the window's length and the text's
borders are checked next, and at last every word of the window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import LOWER, WORD_CHARS, Words, annotate, gram_hashes, split_words, text_blocks
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bytes of benchmark text held by every task at once; a larger benchmark takes more passes over the documents.
INDEX_BYTES = 8 << 20
_ROW = "_passage_row"


class Windows(NamedTuple):
    """Distinct windows of a set of items: their words, and the items each occurs in."""
    words: np.ndarray  # (window, WINDOW_WORDS) word hashes, 0 beyond the window's length
    lengths: np.ndarray
    item: np.ndarray  # pairs (item, window), by window
    of_window: np.ndarray


def _windows(texts: Sequence[str], window_words: int) -> Windows:
    """All windows of the items; an item of fewer words is one window of its own length."""
    found: dict[tuple[int, ...], list[int]] = {}
    for first, upto, data, offsets in text_blocks(pa.array(texts, pa.string())):
        words = split_words(LOWER[data], offsets, WORD_CHARS)
        for row in range(upto - first):
            own = words.hashes[words.first[row]:words.first[row + 1]].tolist()
            for k in range(max(1, len(own) - window_words + 1) if own else 0):
                found.setdefault(tuple(own[k:k + window_words]), []).append(first + row)
    table = np.zeros((len(found), window_words), dtype=np.uint64)
    for i, window in enumerate(found):
        table[i, :len(window)] = window
    pairs = np.array([(i, item) for i, items in enumerate(found.values()) for item in sorted(set(items))], dtype=np.int64).reshape(-1, 2)
    return Windows(table, np.array([len(w) for w in found], dtype=np.int64), pairs[:, 1], pairs[:, 0])


class Lookup(NamedTuple):
    """Sorted hashes with a bitmap over their leading bits, to test many values at once."""
    keys: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Lookup:
        bitmap = np.zeros(1 << 20, dtype=bool)
        bitmap[(keys >> np.uint64(44)).astype(np.int64)] = True
        return cls(keys, bitmap)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and the key's place."""
        near = np.flatnonzero(self.bitmap[(values >> np.uint64(44)).astype(np.int64)])
        if not len(near) or not len(self.keys):
            return near[:0], near[:0]
        place = np.minimum(np.searchsorted(self.keys, values[near]), len(self.keys) - 1)
        same = self.keys[place] == values[near]
        return near[same], place[same]


def _shingles(windows: Windows, shingle_words: int) -> dict[int, np.ndarray]:
    """Shingle hashes of each window by shingle length: (window, offset), for windows long enough."""
    sizes = np.minimum(windows.lengths, shingle_words)
    out = {}
    for size in np.unique(sizes).tolist():
        columns = [gram_hashes(windows.words[:, k:k + size].reshape(-1), size)[::size] for k in range(windows.words.shape[1] - size + 1)]
        out[size] = np.stack(columns, axis=1)
    return out


def _count_shingles(texts: DataFrame, keys: dict[int, Lookup]) -> dict[int, np.ndarray]:
    """How often each given shingle occurs over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(lookup.keys), dtype=np.int64) for size, lookup in shared.value.items()}
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                hashes = split_words(LOWER[data], offsets, WORD_CHARS).hashes
                for size, lookup in shared.value.items():
                    totals[size] += np.bincount(lookup.find(gram_hashes(hashes, size))[1], minlength=len(lookup.keys))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size), pa.int32()), pa.array(seen, pa.int64()), pa.array(total[seen])], names=["size", "place", "n"])

    rows = texts.mapInArrow(count, "size int, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n"))
    out = {size: np.zeros(len(lookup.keys), dtype=np.int64) for size, lookup in keys.items()}
    for row in rows.toLocalIterator():
        out[row["size"]][row["place"]] = row["n"]
    return out


class Probes(NamedTuple):
    """For one shingle length: the probing shingles, and the windows each stands for."""
    lookup: Lookup
    first: np.ndarray  # windows of key i: first[i] to first[i + 1] - 1
    window: np.ndarray
    offset: np.ndarray  # of the shingle in the window


def _probes(texts: DataFrame, windows: Windows, shingle_words: int) -> list[tuple[int, Probes]]:
    """Represent each window by its rarest shingle."""
    shingles = _shingles(windows, shingle_words)
    keys = {size: Lookup.of(np.unique(grid)) for size, grid in shingles.items()}
    counts = _count_shingles(texts, keys)
    out = []
    for size, grid in shingles.items():
        own = np.flatnonzero(np.minimum(windows.lengths, shingle_words) == size)
        rarity = counts[size][np.searchsorted(keys[size].keys, grid[own])]
        rarity[np.arange(grid.shape[1]) > (windows.lengths[own] - size)[:, None]] = np.iinfo(np.int64).max
        offset = rarity.argmin(axis=1)
        probe = grid[own, offset]
        order = np.argsort(probe, kind="stable")
        distinct, first = np.unique(probe[order], return_index=True)
        out.append((size, Probes(Lookup.of(distinct), np.append(first, len(order)), own[order], offset[order])))
    return out


def _occurrences(words: Words, windows: Windows, probes: list[tuple[int, Probes]]) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every window occurrence in a block of texts."""
    starts, which = [], []
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    text_start = np.repeat(words.first[:-1], np.diff(words.first))
    for size, probe in probes:
        at, key = probe.lookup.find(gram_hashes(words.hashes, size))
        n = probe.first[key + 1] - probe.first[key]
        entry = np.repeat(probe.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, window = np.repeat(at, n), probe.window[entry]
        start = at - probe.offset[entry]
        fits = (start >= text_start[at]) & (start + windows.lengths[window] <= text_end[at])
        start, window = start[fits], window[fits]
        for k in range(windows.words.shape[1]):
            inside = k < windows.lengths[window]
            same = ~inside | (words.hashes[np.where(inside, start + k, 0)] == windows.words[window, k])
            start, window = start[same], window[same]
        starts.append(start)
        which.append(window)
    return np.concatenate(starts), np.concatenate(which)


_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
                       T.StructField("items", T.ArrayType(T.StringType()))])


def _find_items(docs: DataFrame, items: list[tuple[str, str]], keep: Sequence[str], text: str, window_words: int, shingle_words: int) -> DataFrame:
    """One pass over the documents for a bounded set of items."""
    windows = _windows([body for _, body in items], window_words)
    probes = _probes(docs.select(docs[text].alias("text")), windows, shingle_words) if len(windows.lengths) else []
    shared = docs.sparkSession.sparkContext.broadcast((np.array([name for name, _ in items], dtype=object), windows, probes))

    def find(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        names, windows, probes = shared.value
        words = split_words(LOWER[data], offsets, WORD_CHARS)
        hits, found = [[] for _ in offsets[1:]], [[] for _ in offsets[1:]]
        start, window = _occurrences(words, windows, probes) if probes else (offsets[:0], offsets[:0])
        if len(start):
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + windows.lengths[window], -1)
            hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
            owner = np.searchsorted(words.first, start, side="right") - 1
            for row in np.unique(owner).tolist():
                low, high = words.first[row], words.first[row + 1]
                hits[row] = hit[np.searchsorted(hit, low):np.searchsorted(hit, high)] - low
                own = np.isin(windows.of_window, window[owner == row])
                found[row] = sorted(set(names[windows.item[own]]))
        return [pa.array(np.diff(words.first), pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]

    return annotate(docs, text, find, _FOUND, keep)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                            window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``keep`` columns of every document, with ``n_words``, ``hit_words`` (positions of words inside
    an occurring window) and ``items`` (ids of the items with occurring windows, as sorted text).

    Null and empty texts have no words. Items without an id or without words are no items;
    items that repeat an id count once. A benchmark of over ``index_bytes`` is taken in parts,
    one pass over the documents for each, so what tasks hold does not grow with it. The documents are
    then stored once below the checkpoint folder, with a key for each row, by which the parts are joined."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("body")).where("item is not null and body is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    n_parts = -(-total // index_bytes) or 1
    part = F.pmod(F.xxhash64("body"), F.lit(n_parts))

    def find(rows: DataFrame, k: int, keep: Sequence[str]) -> DataFrame:
        return _find_items(rows, [tuple(r) for r in items.where(part == k).collect()], keep, text, window_words, shingle_words)

    if n_parts == 1:
        return find(docs, 0, keep)
    keyed = docs.select(*dict.fromkeys([*keep, text])).withColumn(_ROW, F.monotonically_increasing_id())
    folder = new_run_dir(docs.sparkSession, "benchmark-passages")
    keyed.write.parquet(folder)
    rows = docs.sparkSession.read.schema(keyed.schema).parquet(folder)
    found = find(rows, 0, [*keep, _ROW])
    names = [c for c in found.columns if c not in (*_FOUND.names, _ROW)]
    for k in range(1, n_parts):
        found = found.unionByName(find(rows, k, [_ROW]).where(F.size("items") > 0), allowMissingColumns=True)
    # Only the first part has the kept columns.
    return found.groupBy(_ROW).agg(*[F.first(c, ignorenulls=True).alias(c) for c in names], F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop(_ROW)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside ten-word passages that a benchmark item also has, and those items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
