"""The list of bids kept current from landed JSON search responses.

A page is counted once however often it is delivered. Bids lie in buckets by number, and a micro-batch merges what its
pages say into the buckets they touch. Newest copy, earliest and latest time and number of copies can be merged in any
order, so arrival order, batch boundaries and restarts don't matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.feeds import BID_FIELDS, BID_PAGE_SCHEMA, bid_feed_rejects
from tidemark.streaming.buckets import BucketTable
from tidemark.streaming.change_stream import run_stream

_VALUES = T.StructType([T.StructField(f, T.StringType()) for f in BID_FIELDS[1:]])
#: What decides which copy is newest, then that copy's values.
_NEWEST = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("search_id", T.StringType()), T.StructField("page", T.IntegerType()),
                        T.StructField("pos", T.IntegerType()), T.StructField("bid", _VALUES)])
STATE = T.StructType([T.StructField("bidNumber", T.StringType()), T.StructField("newest", _NEWEST), T.StructField("first_fetched_at", T.TimestampType()),
                      T.StructField("last_fetched_at", T.TimestampType()), T.StructField("copies", T.LongType())])

#: Tasks that list the files of a batch.
LISTING_TASKS = 32


def bid_copies(pages: DataFrame) -> DataFrame:
    """Each numbered bid on each successful page, as a state of one copy."""
    found = pages.where(F.col("error").isNull() & F.col("result").isNotNull()).select("fetched_at", "search_id", "page", F.posexplode("result").alias("pos", "b"))
    newest = F.struct("fetched_at", "search_id", "page", "pos", F.struct(*[F.col("b")[f].alias(f) for f in _VALUES.fieldNames()]).alias("bid"))
    return found.where(F.col("b.bidNumber").isNotNull()).select(
        F.col("b.bidNumber").alias("bidNumber"), newest.alias("newest"), F.col("fetched_at").alias("first_fetched_at"), F.col("fetched_at").alias("last_fetched_at"),
        F.lit(1).cast("long").alias("copies"))


def merged(states: DataFrame) -> DataFrame:
    """One state per bid number. Copies are merged within each task before they are shuffled."""
    return states.groupBy("bidNumber").agg(F.max("newest").alias("newest"), F.min("first_fetched_at").alias("first_fetched_at"),
                                           F.max("last_fetched_at").alias("last_fetched_at"), F.sum("copies").alias("copies"))


def keep_bids_current(spark: SparkSession, path: str, out_dir: str, buckets: int = 32, max_files_per_trigger: int = 1000) -> DataFrame:
    """One row per bid number found in the JSON files below ``path``, from its newest copy.

    A page that is delivered again (same search, page and time) changes nothing. Failed pages go to ``rejects/`` in ``out_dir``.
    Running again with the same ``out_dir`` goes on with files that landed since."""
    table = BucketTable(spark, f"{out_dir}/bids", STATE, "bidNumber", buckets)
    pages = spark.readStream.schema(BID_PAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).json(path).dropDuplicates(["search_id", "page", "fetched_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bid_feed_rejects(batch).write.mode("overwrite").parquet(f"{out_dir}/rejects/batch_id={batch_id}")
        new = merged(bid_copies(batch))
        touched = table.touched_by(new)
        table.write(merged(table.read(batch_id, touched).unionByName(new)), batch_id, touched)
        batch.unpersist()

    # Spark lists a batch's files by a task for each, and every task reports to the driver: a few tasks list them as well.
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, LISTING_TASKS)
    try:
        run_stream(pages, out_dir, handle)
    finally:
        spark.conf.set(tasks, before)
    return table.read().select("bidNumber", *[F.col("newest.bid")[f].alias(f) for f in _VALUES.fieldNames()], "first_fetched_at", "last_fetched_at", "copies")
