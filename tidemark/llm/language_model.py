"""Text probability under an interpolated word-pair model, with weights learned on deleted text.

The probability of a word mixes its share after the word before it, its share of all
words, and an even share. The mix depends on how often the word before was seen. Its
weights come from expectation-maximisation over all training texts, each scored by
counts from which its own are deleted.

Texts are dealt into blocks. A block asks for the counts of its distinct words and
pairs, packed by hash range; each range is summed over all blocks and answers them. No
task holds more than a block or a range, and no table of counts is sent to every task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, mix, split_words, text_blocks
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

#: Bytes of text in a block.
BLOCK_TEXT = 10 << 20
#: Least number of blocks, so that small tables are shared out too.
MIN_BLOCKS = 20
CONTEXT_BUCKETS = 48
_SHARES = 64  # steps of a factor of two in which shares are counted while learning; 0 stands for no share
_KEY_BYTES = 6
_END, _START = np.uint64(0x1D5C3B9F00A1), np.uint64(0x2E6D4CA0113)


class Totals(NamedTuple):
    """Training tokens (ends of texts count as tokens), and how many are distinct."""
    tokens: int
    distinct: int


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a batch by block, compressed for the shuffle."""
    for batch in batches:
        block = batch.column(0).to_numpy(zero_copy_only=False)
        packed, found = [], np.unique(block)
        for b in found:
            sink = io.BytesIO()
            part = pa.record_batch(batch.columns[1:], names=batch.schema.names[1:]).take(pa.array(np.flatnonzero(block == b)))
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            packed.append(sink.getvalue())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], names=["block", "texts"])


class Block(NamedTuple):
    """The tokens of a block: the place of each token, of its pair with the token before, and of that token, among ``keys``."""
    keys: np.ndarray
    ranges: np.ndarray  # of the keys, ascending
    word: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    first: np.ndarray
    texts: pa.Table


def _read_block(packed: pa.Table, n_ranges: int) -> Block:
    """Unpack and tokenize. Keys are ordered by range: ranges of words, then as many of pairs."""
    texts = pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in packed.column("texts").to_pylist()]).sort_by("doc_id").combine_chunks()
    tokens, sizes = [], []
    for _, _, data, offsets in text_blocks(texts.column("text").combine_chunks() if texts.column("text").num_chunks != 1 else texts.column("text").chunk(0)):
        words = split_words(LOWER[data], offsets)
        tokens.append(np.insert(words.hashes, words.first[1:], _END))
        sizes.append(np.diff(words.first) + 1)
    word = np.concatenate(tokens)
    first = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    before = np.roll(word, 1)
    before[first[:-1]] = _START

    def ranges(keys: np.ndarray) -> np.ndarray:
        half = np.uint64(32)
        return ((keys >> half) * np.uint64(n_ranges) >> half).astype(np.int32)

    start = mix(np.array([_START]))  # counted like a pair, as it is no token
    words, word_place = np.unique(mix(word), return_inverse=True)
    pairs, pair_place = np.unique(np.concatenate((mix(before * np.uint64(3) + word), start)), return_inverse=True)
    keys, place = np.concatenate((words, pairs)), np.concatenate((word_place, pair_place + len(words)))
    n = len(word)
    context = np.roll(place[:n], 1)
    context[first[:-1]] = place[-1]
    return Block(keys, np.concatenate((ranges(words), ranges(pairs) + np.int32(n_ranges))), place[:n], place[n:2 * n], context, first, texts)


def _training(block: Block) -> np.ndarray:
    return np.repeat(block.texts.column("training").to_numpy(), np.diff(block.first))


def _narrow(values: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _widen(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"<u{len(packed) // n}").astype(np.int64)


def _ask(key: tuple, packed: pa.Table, n_ranges: int) -> pa.Table:
    """A block's own training counts, packed by range; they also say which counts the block needs."""
    block = _read_block(packed, n_ranges)
    used = _training(block)
    n = len(block.keys)
    own = np.bincount(block.word[used], minlength=n) + np.bincount(block.pair[used], minlength=n)
    own[block.context[0]] = block.texts.column("training").to_numpy().sum()
    ranges, first = np.unique(block.ranges, return_index=True)
    cuts = np.append(first, n)
    short = np.ascontiguousarray(block.keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES])
    return pa.table({"range": pa.array(ranges, pa.int32()), "block": pa.array(np.full(len(ranges), key[0].as_py()), pa.int32()),
                     "keys": pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     "counts": pa.array([_narrow(own[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _answer(key: tuple, asked: pa.Table, n_ranges: int) -> pa.Table:
    """Sum a range over all blocks and give each block the sums it asked for. Block -1 gets the range's totals of words."""
    short = [np.frombuffer(k, np.uint8).reshape(-1, _KEY_BYTES) for k in asked.column("keys").to_pylist()]
    sizes = [len(s) for s in short]
    keys = np.zeros((sum(sizes), 8), dtype=np.uint8)
    keys[:, :_KEY_BYTES] = np.concatenate(short)
    counts = np.concatenate([_widen(c, n) for c, n in zip(asked.column("counts").to_pylist(), sizes)])
    distinct, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    answers = [_narrow(a) for a in np.split(totals[place], np.cumsum(sizes)[:-1])]
    part = key[0].as_py()
    words = totals if part < n_ranges else totals[:0]
    return pa.table({"block": pa.array([*asked.column("block").to_pylist(), -1], pa.int32()), "range": pa.array([part] * (len(sizes) + 1), pa.int32()),
                     "n": pa.array([*sizes, 2], pa.int64()), "counts": pa.array([*answers, np.array([words.sum(), (words > 0).sum()], "<u8").tobytes()], pa.binary())})


def _counts(answers: pa.Table) -> np.ndarray:
    """A block's answers in the order of its keys."""
    rows = answers.sort_by("range")
    return np.concatenate([_widen(c, n) for c, n in zip(rows.column("counts").to_pylist(), rows.column("n").to_pylist())])


def _context_bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(count + 1.0)).astype(np.int64), CONTEXT_BUCKETS - 1)


def _share_step(share: np.ndarray) -> np.ndarray:
    """The share's size as a power of two, counted from 1; 0 for no share."""
    return np.where(share > 0, np.clip(1 - np.floor(np.log2(np.maximum(share, 1e-300))), 1, _SHARES - 1), 0).astype(np.int64)


def _held_out_shares(packed: pa.Table, answers: pa.Table, n_ranges: int, totals: Totals) -> pa.Table:
    """How often each combination of context bucket, pair share and word share occurs in training texts, their own counts deleted."""
    block = _read_block(packed, n_ranges)
    counts = _counts(answers)
    text = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first)).astype(np.uint64)

    def others(place: np.ndarray) -> np.ndarray:
        _, at, own = np.unique(text << np.uint64(40) | place.astype(np.uint64), return_inverse=True, return_counts=True)
        return np.maximum(counts[place] - own[at], 0)

    pair, context, word = others(block.pair), others(block.context), others(block.word)
    cell = (_context_bucket(context) * _SHARES + _share_step(pair / np.maximum(context, 1))) * _SHARES + _share_step(word / max(totals.tokens, 1))
    cells, n = np.unique(cell[_training(block)], return_counts=True)
    return pa.table({"cell": pa.array(cells, pa.int64()), "n": pa.array(n, pa.int64())})


def learn_weights(cells: np.ndarray, n: np.ndarray, totals: Totals, steps: int = 200) -> np.ndarray:
    """Weights of the pair share, the word share and the even share for each context bucket, by expectation-maximisation."""
    bucket, pair, word = cells // _SHARES**2, cells // _SHARES % _SHARES, cells % _SHARES
    value = lambda step: np.where(step > 0, 1.5 * 2.0 ** -step, 0)
    shares = np.stack((value(pair), value(word), np.full(len(cells), 1 / (totals.distinct + 1))), axis=1)
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(steps):
        parts = weights[bucket] * shares
        parts *= (n / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        summed = np.stack([np.bincount(bucket, weights=parts[:, k], minlength=CONTEXT_BUCKETS) for k in range(3)], axis=1) + 0.01
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def _score(packed: pa.Table, answers: pa.Table, n_ranges: int, totals: Totals, weights: np.ndarray) -> pa.Table:
    block = _read_block(packed, n_ranges)
    counts = _counts(answers)
    pair, context, word = counts[block.pair], counts[block.context], counts[block.word]
    mixed = weights[_context_bucket(context)]
    share = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(totals.tokens, 1) + mixed[:, 2] / (totals.distinct + 1)
    base = (word + 0.1) / (totals.tokens + 0.1 * (totals.distinct + 1))
    add = lambda values: np.add.reduceat(values, block.first[:-1])
    return pa.table({"doc_id": block.texts.column("doc_id"), "n_tokens": pa.array(np.diff(block.first), pa.int64()), "n_known": pa.array(add((word > 0).astype(np.int64)), pa.int64()),
                     "base_score": add(np.log10(base)), "score": add(np.log10(share))})


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (both log10) of every text.

    Counts come from the rows for which ``training`` holds. Words are lower-cased (A-Z) and end at
    white space; the end of a text is a token too, so null and empty texts have one. ``base_score``
    is that of single words with 0.1 added to each count. Repeated rows are scored, and counted, each.
    The counts asked for by each block are written below the checkpoint folder."""
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = n_ranges = max(MIN_BLOCKS, -(-size // BLOCK_TEXT))
    packed = rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"), "doc_id", "text", "training") \
        .mapInArrow(_pack_texts, "block int, texts binary")
    asked = packed.groupBy("block").applyInArrow(lambda key, t: _ask(key, t, n_ranges), "range int, block int, keys binary, counts binary")
    folder = new_run_dir(spark, "language-model")
    asked.groupBy("range").applyInArrow(lambda key, t: _answer(key, t, n_ranges), "block int, range int, n long, counts binary").write.parquet(f"{folder}/counts")
    answers = spark.read.schema("block int, range int, n long, counts binary").parquet(f"{folder}/counts")
    sums = np.zeros(2, dtype=np.int64)
    for row in answers.where("block = -1").select("counts").toLocalIterator():
        sums += np.frombuffer(row["counts"], "<u8").astype(np.int64)
    totals = Totals(*sums.tolist())

    # The result has a row for each combination of steps, at most CONTEXT_BUCKETS * _SHARES**2 at any size of the input.
    cells = packed.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        lambda t, a: _held_out_shares(t, a, n_ranges, totals), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    weights = learn_weights(np.array([r["cell"] for r in cells], np.int64), np.array([r["n"] for r in cells], np.float64), totals)
    scored = packed.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInArrow(
        lambda t, a: _score(t, a, n_ranges, totals, weights), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """A tenth of all documents, by id, whose words are not counted."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0


def document_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents not held out."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
