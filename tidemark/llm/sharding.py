"""Shards that balance bytes, words and rows together, by vector bin packing.

Equal texts form a group, and a group stays in one shard. Groups are placed from the
largest down, each in the shard whose free capacity has the greatest dot product with
the group's own vector, both in proportion to what is still to be placed. A group too large for that is cut into pieces first.

Many groups are packed by many tasks. Groups that are large for one task are placed before, all together,
and each task starts with the room that they leave.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: A group of over this part of a shard is cut into pieces. At most N_SHARDS times as many groups can be.
PIECES_PER_SHARD = 4
#: Weights of bytes, words and rows in the dot product. Bytes come first: they are to be near equal.
WEIGHTS = (64, 1, 1)
#: Groups packed by one task. Each task fills the room of all shards evenly.
TASK_GROUPS = 100_000
_GROUP = ["text_hash", "text_crc32", "size", "piece"]
_MEASURES = ["bytes", "words", "rows"]
_PLACED = "text_hash long, text_crc32 long, size long, piece long, shard int"


def _room(placed: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Room of each shard (row) for ``rest`` on top of ``placed``, so that all get as level as they can; 1 on average."""
    levels = (rest + np.cumsum(np.sort(placed, axis=0), axis=0)) / np.arange(1, len(placed) + 1)[:, None]
    return np.where(rest > 0, np.maximum(levels.min(axis=0) - placed, 0) * len(placed) / np.maximum(rest, 1), 1.0)


def _packer(room: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    n_shards = len(room)

    def pack(groups: pd.DataFrame) -> pd.DataFrame:
        totals = groups[_MEASURES].sum().clip(lower=1)
        parts = groups[_MEASURES] / totals * n_shards
        groups = groups.assign(largest=parts.max(axis=1)).sort_values(["largest", *_GROUP], ascending=False)
        free = room.tolist()
        left = [float(n_shards)] * 3
        shards = []
        for vector in parts.loc[groups.index].to_numpy().tolist():
            scaled = [weight * part / max(rest, 1e-9) ** 2 for weight, part, rest in zip(WEIGHTS, vector, left)]
            best = max(range(n_shards), key=lambda s: scaled[0] * free[s][0] + scaled[1] * free[s][1] + scaled[2] * free[s][2])
            free[best] = [room - part for room, part in zip(free[best], vector)]
            left = [rest - part for rest, part in zip(left, vector)]
            shards.append(best)
        return groups[_GROUP].assign(shard=shards)

    return pack


def assign_shards(docs: DataFrame, n_shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot`` of every row.

    Sizes of the shards are near equal. Slots number the rows of a shard from 0 without gaps.
    Null texts count as empty. Repeated rows are rows of their own, placed with their equals."""
    body = F.coalesce(docs[text], F.lit(""))
    measured = docs.select(
        docs[doc_id].alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"), F.regexp_count(body, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    total = measured.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    limit = F.lit(1 / (n_shards * PIECES_PER_SHARD))
    part = F.greatest(F.sum("size") / max(1, total["bytes"]), F.count(F.lit(1)) / max(1, total["rows"])) / limit
    texts = ["text_hash", "text_crc32", "size"]
    large = measured.groupBy(*texts).agg(F.ceil(part).alias("pieces")).where("pieces > 1")
    # Each large group takes over 1 / (n_shards * PIECES_PER_SHARD) of all bytes or rows, so there are few.
    pieces = measured.join(F.broadcast(large), texts, "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("row"), "pieces"), F.lit(0))).drop("pieces")
    groups = pieces.groupBy(*_GROUP).agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).checkpoint()
    return _with_slots(pieces.join(_place(groups, n_shards), _GROUP).select("doc_id", "size", "text_crc32", "shard"))


def _place(groups: DataFrame, n_shards: int) -> DataFrame:
    """The shard of every group."""
    sums = groups.agg(F.count(F.lit(1)).alias("groups"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES]).first()
    n_tasks = -(-sums["groups"] // TASK_GROUPS) or 1
    level = np.ones((n_shards, len(_MEASURES)))
    if n_tasks == 1:
        return groups.groupBy().applyInPandas(_packer(level), _PLACED)
    # At most n_shards * n_tasks groups can be over this part of each measure, so one task places them all.
    is_large = F.greatest(*[F.col(m) / max(1, sums[m]) for m in _MEASURES]) > 1 / (n_shards * n_tasks)
    large = groups.where(is_large).groupBy().applyInPandas(_packer(level), _PLACED).checkpoint()
    placed = np.zeros_like(level)
    for row in groups.join(F.broadcast(large), _GROUP).groupBy("shard").agg(*[F.sum(m).alias(m) for m in _MEASURES]).collect():
        placed[row["shard"]] = [row[m] for m in _MEASURES]
    room = _room(placed, np.array([sums[m] for m in _MEASURES], float) - placed.sum(axis=0))
    small = groups.where(~is_large).groupBy(F.pmod(F.xxhash64("text_crc32", "piece"), F.lit(n_tasks)).alias("task")).applyInPandas(_packer(room), _PLACED)
    return large.unionByName(small)


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard without gathering a shard: within stored partitions, plus the rows before."""
    stored = rows.withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return stored.withColumn("own", own).join(starts, ["shard", "part"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("own")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal size in bytes."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
