"""Vectors as short codes: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are learned in rounds of assigning and averaging, in whole numbers, so the result doesn't depend on
how the vectors are dealt out. The distances of a part to all entries are sums over its dimensions. Sorted
parts form a trie: parts that begin alike share the sum up to where they part. A task walks this trie depth
first over the distinct parts it holds, so repeated vectors and common beginnings are measured once.

A round moves one number for each codebook dimension and task, however many vectors there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

#: Trie nodes walked together. Each level of the trie holds one bunch of distance rows.
BUNCH = 256


class PartTrie:
    """The distinct rows of ``parts``, in lexicographic order, as a trie with a level for each column."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        self.rows = parts[order]
        new = np.ones(parts.shape, bool)
        new[1:] = np.logical_or.accumulate(self.rows[1:] != self.rows[:-1], axis=1)
        #: For each level: the node that each row lies under, and the first row of each node.
        self.node_of = np.cumsum(new, axis=0, dtype=np.int32) - 1
        self.first = [np.flatnonzero(new[:, level]) for level in range(parts.shape[1])]
        self.leaf_of = np.empty(len(parts), np.int64)
        self.leaf_of[order] = self.node_of[:, -1]

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct parts and how often each occurs."""
        return self.rows[self.first[-1]], np.diff(np.r_[self.first[-1], len(self.rows)])

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf the nearest entry (the first of equals) and its squared distance."""
        reach = 2 * max(int(np.abs(self.rows).max()), int(np.abs(entries).max()))
        kind = np.int32 if reach**2 * entries.shape[1] < 2**31 else np.int64
        rows, columns = self.rows.astype(kind), np.ascontiguousarray(entries.T.astype(kind))
        best, distance = np.empty(len(self.first[-1]), np.int64), np.empty(len(self.first[-1]), np.int64)

        def walk(level: int, low: int, high: int, above: np.ndarray) -> None:
            """Go through the nodes ``low`` to ``high - 1`` of a level; ``above`` has the distances summed up to their parents."""
            sums = rows[self.first[level][low:high], level, None] - columns[level]
            sums *= sums
            sums += above
            if level + 1 == len(columns):
                best[low:high] = sums.argmin(axis=1)
                distance[low:high] = sums[np.arange(high - low), best[low:high]]
                return
            below = self.first[level + 1]
            end = self.first[level][high] if high < len(self.first[level]) else len(rows)
            start, stop = np.searchsorted(below, [self.first[level][low], end])
            cuts = np.linspace(start, stop, -(-(stop - start) // BUNCH) + 1).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:]):
                walk(level + 1, a, b, sums[self.node_of[below[a:b], level] - low])

        for low in range(0, len(self.first[0]), BUNCH):
            high = min(low + BUNCH, len(self.first[0]))
            walk(0, low, high, np.zeros((high - low, len(entries)), kind))
        return best, distance


def whole_vectors(vectors: DataFrame, vector: str, scale: int, dims: int) -> DataFrame:
    """``vectors`` with the column ``vector`` in whole numbers, ``floor(scale * x)``, and zeros up to ``dims``.

    Rows without a vector, with a null or non-finite component, or with one so large that a squared distance
    could pass 64 bits, are left out."""
    largest = math.isqrt((2**63 - 1) // (4 * dims)) // scale
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < largest, F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    padded = F.concat(numbers, F.array_repeat(F.lit(0), F.lit(dims) - F.size(vector)))
    return vectors.where(F.col(vector).isNotNull() & fits).withColumn(vector, padded)


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as (part, vector, dimension within the part)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def learn_codebooks(whole: DataFrame, vec_id: str, vector: str, dims: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, dimension), begun with the vectors of the smallest ids and refined in ``rounds``."""
    start = whole.orderBy(F.col(vec_id).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    books = np.array([r[0] for r in start], np.int64).reshape(len(start), parts, dims // parts).transpose(1, 0, 2)
    shape = (parts, books.shape[1], books.shape[2] + 1)
    for _ in range(rounds if len(start) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            """Sums over the parts nearest to each entry, and last their number."""
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                for part, rows in enumerate(_matrix(batch.column(0), parts)) if len(batch) else ():
                    trie = PartTrie(rows)
                    best, _ = trie.nearest(books[part])
                    leaves, copies = trie.leaves()
                    for k, values in enumerate([*leaves.T, np.ones(len(leaves), np.int64)]):
                        totals[part, :, k] += np.bincount(best, values * copies, shape[1]).astype(np.int64)
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_pydict({"place": used, "total": totals.ravel()[used]})

        sums = np.zeros(shape, np.int64)
        found = whole.select(vector).mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        sums.ravel()[[r[0] for r in found]] = [r[1] for r in found]
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(whole: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """``whole`` with ``code``, a byte for each part, and ``error``, the squared distance to what the code stands for, in place of the vector."""
    kept = [c for c in whole.columns if c.lower() not in (vector.lower(), "code", "error")]
    rows = whole.select(*kept, vector)
    schema = rows.drop(vector).schema.add("code", "binary").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, errors = np.empty((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            for part, own in enumerate(_matrix(batch.column(len(kept)), len(books))):
                trie = PartTrie(own)
                best, distance = trie.nearest(books[part])
                codes[:, part] = best[trie.leaf_of]
                errors += distance[trie.leaf_of]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], names=schema.names)

    return rows.mapInArrow(encode, schema)


def compress_vectors(spark: SparkSession, vectors: DataFrame, folder: str, vec_id: str = "vec_id", vector: str = "embedding",
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes for all ``vectors``, and the codebooks behind them.

    Each row keeps its other columns (but any named ``code`` or ``error``) and gets those two. Left out are rows that
    :func:`whole_vectors` can't take. Vectors shorter than the longest count as followed by zeros, as do those
    that don't divide evenly into ``parts``. Equal distances take the lower entry; entries that no part is near
    stay as they are. Rows with equal or null ids are all encoded. With fewer vectors than ``entries`` the
    codebooks have that many; an empty table gives no rows. ``folder``, below the shared checkpoint folder, takes the tables in between."""
    if not 1 <= entries <= 256:
        raise ValueError("entries must be 1 to 256, so that a byte holds each number")
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    dims = -(-max(longest, 1) // parts) * parts
    whole_vectors(vectors, vector, scale, dims).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    books = learn_codebooks(whole, vec_id, vector, dims, parts, entries, rounds)
    encode_vectors(whole, vector, books).write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: its code in hexadecimal digits, its error, that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = compress_vectors(spark, vectors, new_run_dir(spark, "vector_codes"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
