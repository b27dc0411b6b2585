"""Conversations that begin alike, as a trie of turns: what could be computed once for all that share a beginning.

A node is a distinct sequence of first turns. Sums over the subtree of every node are rolled up in bands of
``HEIGHT`` levels: a node adds its values to its ancestors in the same band only, and each band's top then
passes its completed total on. The tops form a smaller trie of the same kind, so the number of rounds grows with the
logarithm of the depth, and no node is multiplied more than ``HEIGHT`` times.

A node is known by two 64-bit fingerprints, each the exclusive or of those of its turns with their
places. So a conversation's own turns never have to meet in one task: long ones are numbered and
fingerprinted in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

#: Levels in a band.
HEIGHT = 16
#: Turn numbers, or conversation ids, that are put in order together.
PIECE = 1000

ROOT = "named_struct('a', 0L, 'b', 0L) AS node"


def _running(rows: DataFrame, group: str, piece: str, order: list[Column], columns: list[str],
             fold: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold ``columns`` over the rows of a group up to each row. Only rows of one ``piece`` of a group meet; pieces follow each other in order."""
    within = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(group, piece).agg(*[fold(c).alias(c) for c in columns])
    before = pieces.select(group, piece, *[fold(c).over(earlier).alias(f"{c}_before") for c in columns]).where(F.col(f"{columns[0]}_before").isNotNull())
    return rows.withColumns({c: fold(c).over(within) for c in columns}).join(before, [group, piece], "left") \
        .withColumns({c: add(F.col(c), F.coalesce(f"{c}_before", F.lit(0))) for c in columns}).drop(*[f"{c}_before" for c in columns])


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation in order, from 1. A missing turn number comes
    first, equal ones follow role and text; missing role or text is empty. Rows without ``conv_id`` belong to no conversation and are left out."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).cast("long").alias("position"),
        F.coalesce(F.floor(F.col("turn") / PIECE), F.lit(-2**63)).alias("piece"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return _running(rows, "conv_id", "piece", order, ["position"], F.sum, lambda a, b: a + b).select("conv_id", "position", "role", "text")


def share_beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, length, depth, role, text``: each conversation c rebuilt from the first h turns of the first of its hundred
    and its own turns after its first h, with h = crc32(c) % 6. One without any turns left has a single row of depth 0."""
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"))
    first = sizes.select(F.col("conv_id").alias("first_id"), F.col("own").alias("first_own"))
    plans = sizes.select("*", h.alias("h"), (F.col("conv_id") - F.pmod("conv_id", F.lit(100))).alias("first_id")).join(first, "first_id", "left") \
        .withColumn("taken", F.least("h", F.coalesce("first_own", F.lit(0)))) \
        .select("conv_id", "first_id", "h", "taken", (F.col("taken") + F.greatest(F.col("own") - F.col("h"), F.lit(0))).alias("length"))
    openings = turns.where("position <= 5 AND pmod(conv_id, 100) = 0").withColumnRenamed("conv_id", "first_id")
    taken = plans.join(openings, "first_id").where("position <= h").select("conv_id", "length", F.col("position").alias("depth"), "role", "text")
    own = turns.join(plans, "conv_id").where("position > h").select("conv_id", "length", (F.col("position") - F.col("h") + F.col("taken")).alias("depth"), "role", "text")
    none = plans.where("length = 0").select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit("").alias("role"), F.lit("").alias("text"))
    return taken.unionByName(own).unionByName(none)


def prefix_steps(turns: DataFrame) -> DataFrame:
    """``conv_id, length, depth, chars, node, parent``: the node that each turn of each conversation leads to, and where from.

    Takes ``conv_id, length, depth, role, text``."""
    links = {"a": F.xxhash64(F.lit(1), "depth", "role", "text"), "b": F.xxhash64(F.lit(2), "text", "role", "depth")}
    rows = turns.where("depth > 0").select("conv_id", "length", "depth", F.length("text").cast("long").alias("chars"), *[c.alias(n) for n, c in links.items()],
                                           *[c.alias(f"link_{n}") for n, c in links.items()], F.floor((F.col("depth") - 1) / PIECE).alias("piece"))
    ways = _running(rows, "conv_id", "piece", [F.col("depth")], ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return ways.select("conv_id", "length", "depth", "chars", F.struct("a", "b").alias("node"),
                       F.struct(F.col("a").bitwiseXOR(F.col("link_a")).alias("a"), F.col("b").bitwiseXOR(F.col("link_b")).alias("b")).alias("parent"))


def subtree_sums(steps: DataFrame, values: DataFrame, deepest: int, folder: str) -> DataFrame:
    """For every node the sums of ``values`` over its subtree, itself included.

    ``steps`` has ``conv_id, depth, node, parent`` for each node on each conversation's way down, to the depth ``deepest``;
    ``values`` has ``node`` and the columns to sum up, for the root too. ``folder`` takes the places of nodes, once for each trie of tops."""
    if deepest <= 0:
        return values
    names = [c for c in values.columns if c != "node"]
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / HEIGHT)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = steps.select("conv_id", "depth", "node", F.first("parent").over(band).alias("top"), F.collect_list("node").over(band).alias("path"))
    nodes = placed.groupBy("node").agg(F.first("depth").alias("depth"), F.first("top").alias("top"), F.first("path").alias("path"))
    values.join(nodes, "node", "left").write.parquet(f"{folder}/nodes-{deepest}")
    own = steps.sparkSession.read.parquet(f"{folder}/nodes-{deepest}")
    # The root and the last level of each band are tops: they gather what lies below them, up to the next tops.
    is_top = F.coalesce(F.col("depth") % HEIGHT == 0, F.lit(True))
    gathered = own.groupBy(F.when(is_top, F.col("node")).otherwise(F.col("top")).alias("node")).agg(*[F.sum(c).alias(c) for c in names])
    tops = placed.where(F.col("depth") % HEIGHT == 0).select("conv_id", (F.col("depth") / HEIGHT).cast("long").alias("depth"), "node", F.col("top").alias("parent"))
    totals = subtree_sums(tops, gathered, deepest // HEIGHT, folder)
    # Within a band, completed tops count like any other node, but for themselves.
    completed = totals.join(own.where(is_top & F.col("path").isNotNull()).select("node", F.slice("path", 1, HEIGHT - 1).alias("path")), "node")
    inner = own.where(~is_top).select("path", *names).unionByName(completed.select("path", *names)) \
        .select(F.explode("path").alias("node"), *names).groupBy("node").agg(*[F.sum(c).alias(c) for c in names])
    return totals.unionByName(inner)


def digest_ids(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ascending, comma-joined ``conv_id`` values of each node. Ids are joined in pieces,
    and a digest is fed one piece after the other, so no list of a node's ids is ever held whole."""
    pieces = ends.groupBy("node", (F.col("conv_id") - F.pmod("conv_id", F.lit(PIECE))).alias("piece")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    rows = pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abd", x)) for x in done], schema=out)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "d": digest.hexdigest()}], schema=out)

    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("d", pa.string())])
    return rows.mapInArrow(feed, "a long, b long, d string").select(F.struct("a", "b").alias("node"), F.col("d").alias("ends_sha256"))


def conversation_trie(spark: SparkSession, turns: DataFrame, folder: str) -> DataFrame:
    """One row for each node of the trie over ``turns`` (``conv_id, length, depth, role, text``; depth 0 for a conversation without turns).

    ``conv_id`` is the smallest member, which with ``depth`` names the node; ``parent_conv_id`` names its parent (null for the root);
    ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` childless nodes in the subtree; ``saved_tokens`` are the
    characters there that members after the first repeat; ``ends_sha256`` digests the members that end here. Repeated
    conversations are members of the same nodes. Without conversations there are no rows.
    ``folder``, below the shared checkpoint folder, takes the tables in between."""
    turns.select("conv_id", "length").where("length = 0").write.parquet(f"{folder}/turnless")
    prefix_steps(turns).write.parquet(f"{folder}/steps")
    steps, turnless = spark.read.parquet(f"{folder}/steps"), spark.read.parquet(f"{folder}/turnless")
    members = steps.where("depth = 1").select("conv_id", "length").unionByName(turnless)
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest")).where("n_convs > 0") \
        .select(F.expr(ROOT), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("depth"),
                "conv_id", "n_convs", "longest", F.lit(0).cast("long").alias("chars"))
    nodes = steps.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"))
    nodes.unionByName(root).write.parquet(f"{folder}/trie")
    nodes = spark.read.parquet(f"{folder}/trie")

    values = nodes.select("node", F.when(F.col("longest") == F.col("depth"), 1).otherwise(0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = subtree_sums(steps.select("conv_id", "depth", "node", "parent"), values, deepest, folder)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = digest_ids(steps.where("depth = length").select("node", "conv_id").unionByName(turnless.select(F.expr(ROOT), "conv_id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def shared_conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie over all conversations, after each hundred of them were given beginnings in common."""
    folder = new_run_dir(spark, "conversation_trie")
    number_turns(read_table(spark, tables_dir, "conversations")).write.parquet(f"{folder}/turns")
    return conversation_trie(spark, share_beginnings(spark.read.parquet(f"{folder}/turns")), folder)
