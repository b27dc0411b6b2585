"""Every version of every product, rebuilt from the change stream.

Decoded changes are kept in buckets by product. A micro-batch adds its changes and works out anew the versions of
only those buckets, from all their changes in delivery order, so late changes find their place and neither
batch boundaries nor restarts matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.timeline import carry_forward
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.buckets import START, BucketTable
from tidemark.streaming.change_stream import CHANGED_FIELDS, PRODUCT_FIELDS, PRODUCT_TOPIC, EventSource, decoded_stream, run_stream, table_source

#: Delivery numbers that are put in order together, so at most that many changes of one product meet.
PIECE = 1_000_000

_TYPES = dict(PRODUCT_FIELDS)
_VALUES = [T.StructField(c, _TYPES[c]) for c in [*CHANGED_FIELDS, "LastModifiedDate"]]
CHANGES = T.StructType([T.StructField("Id", T.StringType()), T.StructField("event_id", T.StringType()), T.StructField("from_seq", T.LongType()),
                        T.StructField("ChangeType", T.StringType()), *_VALUES])
VERSIONS = T.StructType([T.StructField("Id", T.StringType()), T.StructField("event_id", T.StringType()), T.StructField("from_seq", T.LongType()),
                         T.StructField("to_seq", T.LongType()), *_VALUES])


def product_versions(changes: DataFrame) -> DataFrame:
    """One row per version of each product.

    ``changes`` has the columns :data:`CHANGES`: distinct events, and for products known from the start a row without
    ``event_id``, ``from_seq`` and ``ChangeType``, which comes first. A CREATE or UPDATE replaces the values it gives; a DELETE ends a version and
    what comes after it starts from nulls. ``to_seq`` is the number of the next event, null for the present version."""
    piece = F.coalesce(F.floor(F.col("from_seq") / PIECE), F.lit(-2**63))
    deleted = F.coalesce(F.col("ChangeType") == "DELETE", F.lit(False))
    held = carry_forward(changes, "Id", piece, ["from_seq", "event_id"], CHANGED_FIELDS, deleted, "from_seq")
    return held.where(~deleted).withColumnRenamed("next", "to_seq").select(*VERSIONS.fieldNames())


def keep_history(spark: SparkSession, source: EventSource, schemas: DataFrame, products: DataFrame, out_dir: str, buckets: int = 32) -> DataFrame:
    """Keep the versions of all products current from the change stream, in ``out_dir``; running again goes on from there."""
    changes = BucketTable(spark, f"{out_dir}/changes", CHANGES, "Id", buckets)
    versions = BucketTable(spark, f"{out_dir}/versions", VERSIONS, "Id", buckets)
    stream = decoded_stream(spark, source, schemas, PRODUCT_TOPIC, PRODUCT_FIELDS) \
        .where(F.col("reason").isNull() & F.col("Id").isNotNull() & F.col("ChangeType").isin("CREATE", "UPDATE", "DELETE")) \
        .select("Id", F.col("id").alias("event_id"), F.col("seq").alias("from_seq"), "ChangeType", *[f.name for f in _VALUES])
    if versions.is_new():
        known = products.where(F.col("Id").isNotNull()).select("Id", *[F.lit(None).cast(t).alias(c) for c, t in (("event_id", "string"), ("from_seq", "long"), ("ChangeType", "string"))],
                                *[F.col(f.name).cast(f.dataType) for f in _VALUES])
        changes.write(known, START, list(range(buckets)))
        versions.write(product_versions(known), START, list(range(buckets)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        touched = versions.touched_by(batch)
        changes.write(batch, batch_id, touched)
        batch.unpersist()
        versions.write(product_versions(changes.read_all_batches(batch_id, touched)), batch_id, touched)

    run_stream(stream, out_dir, handle)
    return versions.read()


def product_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each product, to see what it looked like at any position of the change stream."""
    return keep_history(spark, table_source(tables_dir), read_table(spark, tables_dir, "event_schemas"), read_table(spark, tables_dir, "products"),
                        out_dir or new_run_dir(spark, "product_history"))
