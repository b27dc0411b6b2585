"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents with equal shingle sets are one class. Between classes the join runs in
three steps, none of which can lose a link:

1. Screen. A class linked to another shares at least three quarters of its shingles,
   so at most a quarter are its own. Shingles with a low hash are looked up over all
   classes; a class with more own ones among them has no link.
2. Adaptive prefixes. Shingles of the remaining classes are ordered by rarity. If two
   classes link, prefixes that are k - 1 shingles longer than necessary share at least k.
   Each class takes the k with the least estimated cost: common shingles make a longer
   prefix and more required matches worthwhile. Of two classes the smaller is found by a
   shorter part of its prefix, since a partner of its size or more must share more of it. So
   documents made from one template, with more of their own than a link allows, don't meet.
3. Verification on the whole sets. Each class is first compared with one hub per prefix
   shingle, which joins most groups by a few comparisons for each member; after that only
   pairs from different groups are left to compare.

The result is each document's group of directly or indirectly linked documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.words import LOWER, Words, annotate, gram_hashes, mix, split_words, text_blocks
from tidemark.operators.matching import connected_components
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity as a fraction: two sets link when 4 * |a and b| >= 3 * |a or b|.
NUMERATOR, DENOMINATOR = 3, 4
#: Part of the hash range looked up by the screen, in sixteenths. It must exceed the quarter that may be a document's own.
SCREEN_SIXTEENTHS = 5
#: Longest step of a prefix: the largest number of matches that a document asks for.
MAX_MATCHES = 6
#: Cost of comparing two whole sets, in matches of single shingles.
VERIFY_COST = 20
#: Shingles handled by one task of an exchange.
TASK_SHINGLES = 1_000_000


def shingle_sets(words: Words, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    grams = gram_hashes(words.hashes, n)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= n:
            yield np.unique(grams[low:high - n + 1])
        else:
            yield gram_hashes(words.hashes[low:high], high - low) if high > low else grams[:0]


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _low(shingles: np.ndarray) -> np.ndarray:
    """The part of a sorted set that the screen looks up."""
    return shingles[:np.searchsorted(shingles, np.uint64(SCREEN_SIXTEENTHS << 60))]


def _describe_sets(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    sets = [(len(s), len(_low(s)), _set_key(s)) for s in shingle_sets(split_words(LOWER[data], offsets))]
    return [pa.array(column, pa.int64()) for column in zip(*sets)]


_DESCRIPTION = T.StructType([T.StructField(c, T.LongType()) for c in ("n_shingles", "n_low", "set_key")])


def _packed(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Low shingles of whole texts, packed by bucket: 32 bits of each shingle, and its set's key.

    The bucket takes further bits, so the part of chance matches stays the same at every size."""
    def flush() -> pa.RecordBatch:
        keys = np.repeat(np.array(owners, dtype=np.int64), [len(s) for s in held])
        shingles = np.concatenate(held)
        bucket = ((shingles >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        short, keys = shingles[order].astype(np.uint32), keys[order]
        full = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
        return pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.array([short[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
            pa.array([keys[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())], names=["bucket", "shingles", "keys"])

    held: list[np.ndarray] = []
    owners: list[int] = []
    seen: set[int] = set()
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            for shingles in shingle_sets(split_words(LOWER[data], offsets)):
                low = _low(shingles)
                if len(low) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    held.append(low)
                    owners.append(key)
            if sum(map(len, held)) > 2 * TASK_SHINGLES:
                yield flush()
                held, owners = [], []
                seen = set() if len(seen) > TASK_SHINGLES else seen
    if held:
        yield flush()


def _shared_low(group: pa.Table) -> pa.Table:
    """For each set in a bucket: how many of its shingles another set has too."""
    joined = [np.frombuffer(b"".join(group.column(c).to_pylist()), dtype=kind) for c, kind in (("shingles", np.uint32), ("keys", np.int64))]
    order = np.lexsort((joined[1], joined[0]))
    shingles, keys = joined[0][order], joined[1][order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
    shingles, keys = shingles[new], keys[new]
    same = shingles[1:] == shingles[:-1]
    shared = np.zeros(len(keys), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    owner, n = np.unique(keys[shared], return_counts=True)
    return pa.table({"set_key": pa.array(owner, pa.int64()), "n_shared": pa.array(n, pa.int64())})


def _screened(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes that can have a link: ``set_key``, ``node`` and ``n_shingles``."""
    n_low = classes.agg(F.coalesce(F.sum("n_low"), F.lit(0))).first()[0]
    n_buckets = max(32, math.ceil(n_low / TASK_SHINGLES))
    packed = texts.mapInArrow(lambda batches: _packed(batches, n_buckets), "bucket int, shingles binary, keys binary")
    shared = packed.groupBy("bucket").applyInArrow(_shared_low, "set_key long, n_shared long").groupBy("set_key").agg(F.sum("n_shared").alias("n_shared"))
    own = F.col("n_low") - F.coalesce("n_shared", F.lit(0))
    return classes.join(shared, "set_key", "left").where((F.col("n_shingles") > 0) & (DENOMINATOR * own <= (DENOMINATOR - NUMERATOR) * F.col("n_shingles"))) \
        .select("set_key", "node", "n_shingles")


def _read_sets(docs: DataFrame, screened: DataFrame) -> DataFrame:
    """The whole shingle sets of the screened classes: ``node``, ``n_shingles`` and ``shingles``."""
    texts = docs.join(screened.hint("shuffle_hash").withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "set_key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, upto, data, offsets in text_blocks(batch.column(2)):
                sets = list(shingle_sets(split_words(LOWER[data], offsets)))
                same = [_set_key(s) == key for s, key in zip(sets, batch.column(1).slice(row, upto - row).to_pylist())]
                kept = [s.view(np.int64) for s, ok in zip(sets, same) if ok]
                bounds = np.concatenate(([0], np.cumsum([len(s) for s in kept]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, upto - row).filter(pa.array(same)), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept or [np.empty(0, np.int64)])))], names=["node", "n_shingles", "shingles"])

    return texts.mapInArrow(run, "node long, n_shingles long, shingles array<long>")


def _by_bucket(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """Whole sets, packed by bucket: shingles and their nodes."""
    for batch in batches:
        lists = batch.column(1)
        shingles = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        nodes = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
        bucket = (shingles % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        shingles, nodes = shingles[order], nodes[order]
        full = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.array([shingles[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
            pa.array([nodes[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())], names=["bucket", "shingles", "nodes"])


def _frequencies(group: pa.Table) -> pa.Table:
    """For each node in a bucket: its shingles that other nodes have too, packed with their number of nodes."""
    shingles, nodes = [np.frombuffer(b"".join(group.column(c).to_pylist()), dtype=np.int64) for c in ("shingles", "nodes")]
    _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[place] > 1)
    shared = shared[np.argsort(nodes[shared], kind="stable")]
    owner, first = np.unique(nodes[shared], return_index=True)
    both = np.stack((counts[place[shared]], shingles[shared]), axis=1).astype(np.int64)
    cuts = np.append(first, len(shared))
    return pa.table({"node": pa.array(owner, pa.int64()), "shared": pa.array([both[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def choose_prefix(n: int, frequencies: np.ndarray) -> tuple[int, int]:
    """How many of a set's ``n`` shingles, rarest first, to look up, and how many matches to ask for.

    ``frequencies`` are those of its shared shingles, ascending; the others come first.
    Asking for k matches takes a prefix k - 1 longer. Each shared shingle meets as many sets as
    its frequency says, and at most (sum of frequencies) / k sets share k of them and go on
    to verification. The estimate takes partners to be of the set's own size."""
    own = n - len(frequencies)
    total = np.concatenate(([0], np.cumsum(frequencies)))

    def shared(overlap: int, k: int) -> int:
        return max(0, min(len(frequencies), n - overlap + k - own))

    equal = -(-2 * NUMERATOR * n // (NUMERATOR + DENOMINATOR))
    cost = [total[shared(equal, k)] * (1 + VERIFY_COST / k) for k in range(1, MAX_MATCHES + 1)]
    k = int(np.argmin(cost)) + 1
    return shared(-(-NUMERATOR * n // DENOMINATOR), k), k


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared shingles in each node's prefix, with their place in its order, after its ``own`` ones."""
    for batch in batches:
        parts: list[tuple[np.ndarray, ...]] = []
        for node, n, packed in zip(*(c.to_pylist() for c in batch.columns)):
            both = np.frombuffer(b"".join(packed), dtype=np.int64).reshape(-1, 2)
            both = both[np.lexsort((both[:, 1], both[:, 0]))]
            size, matches = choose_prefix(n, both[:, 0])
            parts.append((both[:size, 1], np.full(size, node), np.full(size, n), n - len(both) + np.arange(size), np.full(size, n - len(both)), np.full(size, matches)))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "node", "n", "place", "own", "matches"])


def _postings(sets: DataFrame) -> DataFrame:
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    n_buckets = max(32, math.ceil(total / TASK_SHINGLES))
    shared = sets.select("node", "shingles").mapInArrow(lambda batches: _by_bucket(batches, n_buckets), "bucket int, shingles binary, nodes binary") \
        .groupBy("bucket").applyInArrow(_frequencies, "node long, shared binary").groupBy("node").agg(F.collect_list("shared").alias("shared"))
    return shared.join(sets.select("node", "n_shingles"), "node").select("node", "n_shingles", "shared") \
        .mapInArrow(_prefixes, "shingle long, node long, n long, place long, own long, matches long")


def _similar_size(a: str, b: str) -> F.Column:
    return DENOMINATOR * F.least(a, b) >= NUMERATOR * F.greatest(a, b)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets link."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(one, "a").join(other, "b").where(DENOMINATOR * both >= NUMERATOR * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Each node with one other: of the nodes that have the fewest shingles of their own before a
    shared one, that with which it shares most of its prefix."""
    hubs = postings.groupBy("shingle").agg(F.min(F.struct("place", "node", "n")).alias("hub"))
    met = postings.join(hubs, "shingle").where((F.col("node") != F.col("hub.node")) & _similar_size("n", "hub.n"))
    return met.groupBy("node", F.col("hub.node").alias("hub")).agg(F.count(F.lit(1)).alias("k")) \
        .groupBy("node").agg(F.max(F.struct("k", "hub")).alias("best")).select(F.col("node").alias("a"), F.col("best.hub").alias("b"))


def _meetings(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Nodes ``a`` that meet nodes ``b`` at a shingle, for pairs of which ``a`` is the smaller.

    ``a`` is looked up by the part of its prefix that it must share with nodes of its size or more.
    For each shingle its largest group is only met by the nodes outside it."""
    labelled = postings.join(groups.withColumnRenamed("component", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    largest = labelled.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("k")).groupBy("shingle") \
        .agg(F.max(F.struct("k", "label")).alias("top"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("shingle", F.col("top.label").alias("top"))
    met = labelled.join(largest, "shingle")
    least = F.ceil(2 * NUMERATOR * F.col("n") / (NUMERATOR + DENOMINATOR))
    small, outside = F.col("place") < F.col("n") - least + F.col("matches"), F.col("label") != F.col("top")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "n", "place", "own", "matches", "label")])

    return side(met.where(small & outside), "a").join(side(met, "b"), "shingle") \
        .unionByName(side(met.where(small & ~outside), "a").join(side(met.where(outside), "b"), "shingle"))


def _open_pairs(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs from different groups that share as many prefix shingles as a link needs.

    A match is passed over where the shingles before and after it could not add up to a link."""
    overlap = F.ceil(NUMERATOR * (F.col("n_a") + F.col("n_b")) / (NUMERATOR + DENOMINATOR))
    needed = F.least("matches_a", "matches_b")
    reach = [F.col(f"place_{x}") < F.col(f"n_{x}") - overlap + needed for x in "ab"]
    before = F.least(*[F.col(f"place_{x}") - F.col(f"own_{x}") for x in "ab"])
    after = F.least(*[F.col(f"n_{x}") - F.col(f"place_{x}") for x in "ab"])
    once = F.struct("n_a", "node_a") < F.struct("n_b", "node_b")
    pairs = _meetings(postings, groups).where((F.col("label_a") != F.col("label_b")) & once & _similar_size("n_a", "n_b") & reach[0] & reach[1] & (before + after >= overlap))
    return pairs.groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("k"), F.first(F.least(needed, overlap)).alias("needed")).where("k >= needed").select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for every document.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of
    at least 0.75; words are lower-cased (A-Z) and end at white space. A text of one to four
    words is one shingle. Null and empty texts link with nothing. Rows without an id can
    neither lead a group nor be compared unless another row has the same words.
    The sets of documents that may have a link are written below the checkpoint folder."""
    spark = docs.sparkSession
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    described = annotate(docs, "text", _describe_sets, _DESCRIPTION, ["doc_id"]).checkpoint()
    full = described.where("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("n_low").alias("n_low"))
    screened = _screened(docs.select("text"), classes).where("node is not null").checkpoint()
    folder = new_run_dir(spark, "near-duplicates")
    _read_sets(docs, screened).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    postings = _postings(sets).checkpoint()
    links = _verified(_hub_pairs(postings), sets).checkpoint()
    more = _verified(_open_pairs(postings, connected_components(links, "a", "b")), sets)
    groups = connected_components(links.unionByName(more), "a", "b").withColumnRenamed("component", "group")
    leaders = classes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("group", "node").alias("component_id"))
    return full.join(leaders, "set_key").select("doc_id", "n_shingles", "component_id") \
        .unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
