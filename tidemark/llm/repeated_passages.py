"""Passages that an earlier document has already: found byte for byte, across the whole corpus, and cut out.

Every position of a text starts a string of ``length`` bytes. Positions are compared by prefix
doubling: the rank of a position says what its next 1, 2, 4 ... bytes are, and the pair of ranks at a
position and further on ranks twice as many bytes. Ranks are fingerprints of 64 bits (up to 8 bytes
they are the bytes themselves), so a task forms the pairs of its own texts alone, and Spark only has to
bring equal ranks together, in order:

1. Prefixes of half the length, at one position for each string: the half with the smallest rank. Equal
   strings choose equal halves, so a string whose half is unique is unique too and drops out. So do whole
   texts that an earlier document has: nothing of them stays.
2. Pairs of half ranks, for all strings that are left. Whoever has a pair with the smallest document id keeps it.

Texts travel in blocks of bounded size, and a block sends each rank once, so a passage that a third
of all documents share is one entry a block. Ranges of ranks are as many as the corpus needs for each to
stay small. A chance match of two fingerprints is the only error, one in 2**64 for each pair of strings.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Positions ranked at once: few enough for a processor's cache, and for texts of any length to need little memory.
STEP = 1 << 15
#: Bytes of text for each range of ranks, so at most that many entries meet in one group.
RANGE_BYTES = 4 << 20
#: Stands for a missing id, which comes after every other.
NO_ID = np.iinfo(np.int64).max

BLOCKS = "block string, n_bytes long, texts binary, sizes binary, ids binary"
ASKED = "slot long, block string, n long, ranks binary, owners binary"
ANSWERED = "block string, slot long, bits binary"
FOUND = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                         ("kept", pa.binary())])


def _pairs(ranks: np.ndarray, offset: int) -> np.ndarray:
    """The rank of each pair (rank here, rank ``offset`` further on)."""
    x = ranks[:len(ranks) - offset] * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += ranks[offset:]
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def half_ranks(data: np.ndarray, half: int) -> np.ndarray:
    """The rank of the ``half`` bytes from each position on, by doubling."""
    ranks, n = data.astype(np.uint64), 1
    while 2 * n <= min(half, 8):
        ranks = (ranks[:-n] << np.uint64(8 * n)) | ranks[n:]
        n *= 2
    while n < half:
        step = min(n, half - n)
        ranks, n = _pairs(ranks, step), n + step
    return ranks


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    n = 1
    while n < width:
        step = min(n, width - n)
        values, n = np.minimum(values[:-step], values[step:]), n + step
    return values


class Block:
    """The texts of a block, and the strings of ``length`` bytes that start in them."""

    def __init__(self, row: dict, length: int):
        self.name = row["block"]
        self.text = pa.decompress(row["texts"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b""
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
        self.length, self.half = length, (length + 1) // 2
        #: Where strings end and begin to fit into a text: each text's last ``length - 1`` positions start none.
        self.short = np.maximum(self.ends - length + 1, self.ends - np.frombuffer(row["sizes"], np.int64))
        self.first, self.count, self.chosen = self._choose_halves()

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The text that each position lies in."""
        return np.searchsorted(self.ends, at, side="right")

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """The half ranks of at most ``STEP`` strings at a time, and the position of the first."""
        data = np.frombuffer(self.text, np.uint8)
        for low in range(0, len(data) - self.length + 1, STEP):
            yield low, half_ranks(data[low:low + STEP + self.length - 1], self.half)

    def _choose_halves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring strings with the same smallest half: first position, number of strings, rank of that half."""
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for low, ranks in self._steps():
            smallest = _smallest(ranks, self.length - self.half + 1)
            near = slice(*np.searchsorted(self.ends, [low, low + len(smallest) + self.length], side="right"))
            misses = np.zeros(len(smallest) + 1, np.int32)
            np.add.at(misses, np.clip(self.short[near] - low, 0, len(smallest)), 1)
            np.add.at(misses, np.clip(self.ends[near] - low, 0, len(smallest)), -1)
            at = np.flatnonzero(np.cumsum(misses[:-1]) == 0)
            smallest, at = smallest[at], at + low
            new = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (np.diff(at) > 1)][:len(at)])
            runs.append((at[new], np.diff(np.r_[new, len(at)]), smallest[new]))
        first, count, chosen = zip(*runs)
        return np.concatenate(first), np.concatenate(count), np.concatenate(chosen)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct half in order of rank, and whether two texts of this block have it."""
        ranks, several, _ = _owned(self.chosen, self.text_of(self.first))
        return ranks, several

    def texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rank of each whole text, and the distinct ones in order with their smallest ids."""
        ranks = np.array([int.from_bytes(hashlib.blake2b(self.text[a:b], digest_size=8).digest(), "little") for a, b in zip([0, *self.ends[:-1]], self.ends)], np.uint64)
        distinct, _, least = _owned(ranks, self.ids)
        return ranks, distinct, least

    def strings(self, repeated: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and ranks of the strings whose half is ``repeated`` (one flag for each of :meth:`halves`), but for texts that are ``copies``."""
        keep = repeated[np.searchsorted(self.halves()[0], self.chosen)] & ~copies[self.text_of(self.first)]
        first, count = self.first[keep], self.count[keep]
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        full = np.empty(len(at), np.uint64)
        for low, ranks in self._steps():
            own = slice(*np.searchsorted(at, [low, low + STEP]))
            full[own] = _pairs(ranks, self.length - self.half)[at[own] - low]
        return at, full


def _owned(ranks: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ranks in order, whether they have several owners, and their smallest owner."""
    order = np.argsort(ranks)
    ranks, owner = ranks[order], owner[order]
    first = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]][:len(ranks)])
    if not len(first):
        return ranks, np.empty(0, bool), owner
    low = np.minimum.reduceat(owner, first)
    return ranks[first], np.maximum.reduceat(owner, first) > low, low


def pack_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of whole texts as bytes, each in the order of its document ids. Null text is empty."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        size = 0

        def block() -> pa.RecordBatch:
            held.sort(key=lambda x: x[0])
            data = b"".join(x[1] for x in held)
            row = {"block": uuid.uuid4().hex, "n_bytes": len(data), "texts": pa.compress(data, "zstd", asbytes=True) if data else b"",
                   "sizes": np.array([len(x[1]) for x in held], np.int64).tobytes(), "ids": np.array([x[0] for x in held], np.int64).tobytes()}
            held.clear()
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_buffer().to_pybytes() if value.is_valid else b""
                if held and size + len(value) > BLOCK_BYTES:
                    yield block()
                    size = 0
                held.append((NO_ID if key is None else key, value))
                size += len(value)
        if held:
            yield block()

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(pack, BLOCKS)


def _squeeze(values: np.ndarray) -> bytes:
    """64-bit values, byte by byte of all, so that the upper bytes of small ones take no room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unsqueeze(packed: bytes, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def _ask(block: str, ranks: np.ndarray, owners: np.ndarray | None, bits: int, whole: bool = False) -> pa.Table:
    """One row for each range of ranks: the sorted ``ranks`` in it and, if they matter, the smallest ids that have them.

    Ranges of ``whole`` texts are numbered apart, after those of strings."""
    slots = (ranks >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(ranks), np.int64)
    cuts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]][:len(slots)])
    runs = [slice(a, b) for a, b in zip(cuts, np.r_[cuts[1:], len(slots)])]
    own = [None if owners is None else _squeeze(owners[run]) for run in runs]
    return pa.table({"slot": slots[cuts] + (whole << bits), "block": pa.array([block] * len(runs), pa.string()), "n": pa.array([run.stop - run.start for run in runs], pa.int64()),
                     "ranks": pa.array([_squeeze(np.diff(ranks[run], prepend=np.uint64(0))) for run in runs], pa.binary()), "owners": pa.array(own, pa.binary())})


def _answer(rows: pa.Table) -> pa.Table:
    """For each rank that a block asks for: has another block the same under a smaller id? Without ids: has another block the same?"""
    sizes = rows["n"].to_pylist()
    ranks = np.concatenate([np.cumsum(_unsqueeze(x, n)) for x, n in zip(rows["ranks"].to_pylist(), sizes)])
    order = np.argsort(ranks)
    new = np.r_[True, np.diff(ranks[order]) > 0]
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    bits = np.empty(len(ranks), bool)
    if rows["owners"].null_count:
        bits[order] = np.diff(np.r_[first, len(ranks)])[group] > 1
    else:
        owners = np.concatenate([_unsqueeze(x, n).view(np.int64) for x, n in zip(rows["owners"].to_pylist(), sizes)])[order]
        bits[order] = np.minimum.reduceat(owners, first)[group] < owners
    parts = np.split(bits, np.cumsum(sizes)[:-1])
    return pa.table({"block": rows["block"], "slot": rows["slot"], "bits": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})


def _flags(answers: pa.Table, ranks: np.ndarray, bits: int, whole: bool = False) -> np.ndarray:
    """The answers for the sorted ``ranks`` that a block asked for, as one flag each."""
    flags = np.zeros(len(ranks), bool)
    for slot, packed in zip(answers["slot"].to_pylist(), answers["bits"].to_pylist()):
        if slot >> bits != whole:
            continue
        slot -= whole << bits
        low = np.searchsorted(ranks, np.uint64(slot << (64 - bits) if bits else 0))
        high = np.searchsorted(ranks, np.uint64((slot + 1) << (64 - bits))) if bits and slot + 1 < 1 << bits else len(ranks)
        flags[low:high] = np.unpackbits(np.frombuffer(packed, np.uint8), count=high - low)
    return flags


def _without(block: Block, copies: np.ndarray, gone: np.ndarray) -> pa.Table:
    """The texts of a block without the strings that start at the positions ``gone``; of ``copies`` nothing is left, unless they are shorter than a string."""
    text_of = block.text_of(gone)
    # Strings that overlap or touch make one run; a run never leaves its text.
    new = np.flatnonzero(np.r_[True, (np.diff(gone) > block.length) | (np.diff(text_of) > 0)][:len(gone)])
    starts, ends = gone[new].tolist(), (gone[np.r_[new[1:], len(gone)][:len(new)] - 1] + block.length).tolist()
    rows, begin = [], 0
    for i, (key, end) in enumerate(zip(block.ids.tolist(), block.ends.tolist())):
        runs = [(starts[k], ends[k]) for k in range(*np.searchsorted(text_of[new], [i, i + 1]))]
        if copies[i] and end - begin >= block.length:
            runs = [(begin, end)]
        edges = [begin, *(x for run in runs for x in run), end]
        rows.append({"doc_id": None if key == NO_ID else key, "n_bytes": end - begin,
                     "removed": [{"start": a - begin, "end": b - begin} for a, b in runs],
                     "kept": b"".join(block.text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        begin = end
    return pa.Table.from_pylist(rows, schema=FOUND_ARROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                          length: int = 50) -> DataFrame:
    """Each document without the bytes that lie in a string of ``length`` bytes which also starts in a document with a smaller id.

    One row for each row of ``docs``: ``doc_id``, ``n_bytes`` of its text, the ``removed`` runs of bytes and what is ``kept``
    (bytes, since a run may end inside a character). Other columns are not read. Rows with the same id, repeated rows among them,
    take nothing from each other; a null id comes after all others. Null text is empty; shorter texts stay whole. An empty table gives
    no rows. ``folder``, below the shared checkpoint folder, takes the intermediate tables."""
    if length < 2:
        raise ValueError("length must be at least 2")
    pack_texts(docs, doc_id, text).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    n_bytes = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bits = max(0, int(n_bytes // RANGE_BYTES).bit_length())

    def ask_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, length)
                yield from _ask(block.name, block.halves()[0], None, bits).to_batches()
                yield from _ask(block.name, *block.texts()[1:], bits, whole=True).to_batches()

    def left(texts: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
        """A block, which of its texts an earlier document has whole, and the strings of the others whose half occurs in another text too."""
        block = Block(texts.to_pylist()[0], length)
        whole, distinct, least = block.texts()
        which = np.searchsorted(distinct, whole)
        copies = (block.ids > least[which]) | _flags(answers, distinct, bits, whole=True)[which]
        ranks, several = block.halves()
        return block, copies, *block.strings(several | _flags(answers, ranks, bits), copies)

    def ask_strings(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, _, at, full = left(texts, answers)
        ranks, _, owners = _owned(full, block.ids[block.text_of(at)])
        return _ask(block.name, ranks, owners, bits)

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        first_round = pc.equal(answers["round"], 1)
        block, copies, at, full = left(texts, answers.filter(first_round))
        owners = block.ids[block.text_of(at)]
        ranks, _, least = _owned(full, owners)
        which = np.searchsorted(ranks, full)
        return _without(block, copies, at[(owners > least[which]) | _flags(answers.filter(pc.invert(first_round)), ranks, bits)[which]])

    blocks.mapInArrow(ask_halves, ASKED).groupBy("slot").applyInArrow(_answer, ANSWERED).write.parquet(f"{folder}/halves")
    halves = spark.read.parquet(f"{folder}/halves").withColumn("round", F.lit(1))
    blocks.groupBy("block").cogroup(halves.groupBy("block")).applyInArrow(ask_strings, ASKED) \
        .groupBy("slot").applyInArrow(_answer, ANSWERED).write.parquet(f"{folder}/strings")
    answers = halves.unionByName(spark.read.parquet(f"{folder}/strings").withColumn("round", F.lit(2)))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, FOUND)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, what earlier documents already have of it, and a digest of the rest."""
    found = cut_repeated_passages(spark, read_table(spark, tables_dir, "documents"), new_run_dir(spark, "repeated_passages"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
