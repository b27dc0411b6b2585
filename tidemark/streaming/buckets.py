"""A table in buckets by key, of which a micro-batch rewrites only those that it touches.

``rows/batch_id=<n>/bucket=<b>`` has a bucket as batch ``n`` left it, and ``touched/batch_id=<n>`` names the buckets
that the batch wrote, the emptied ones too. A bucket's newest batch has its present rows. A batch that is
run again after a failure reads what was there before it and overwrites its own folders only."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: What a table holds before its first batch.
START = -1


@dataclass(frozen=True)
class BucketTable:
    """``schema`` is that of the rows; ``buckets`` is fixed when the table is first written. Each should hold what one batch can well rewrite."""
    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int = 32

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into: at most as many numbers as there are buckets."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def write(self, rows: DataFrame, batch_id: int, touched: list[int]) -> None:
        """Make ``rows`` the present contents of the buckets ``touched``, into which they all must fall."""
        dealt = rows.select(*self.schema.fieldNames()).withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch_id={batch_id}")
        numbers = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
        numbers.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/touched/batch_id={batch_id}")

    def _stored(self, part: str, schema: T.StructType, batches: list[int] | None = None) -> DataFrame:
        """What all batches, or only ``batches``, wrote. The folders of others are not even listed."""
        places = T.StructType([*schema, *([] if "bucket" in schema.fieldNames() else [T.StructField("bucket", T.IntegerType())]), T.StructField("batch_id", T.LongType())])
        if batches == []:
            return self.spark.createDataFrame([], places)
        folder = f"{self.path}/{part}"
        folders = [folder] if batches is None else [f"{folder}/batch_id={b}" for b in batches]
        try:
            return self.spark.read.schema(places).option("basePath", folder).parquet(*folders).select(*places.fieldNames())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], places)

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The present rows, or those ``before`` a batch, of all buckets or only some. Only their newest folders are read."""
        marks = self._stored("touched", T.StructType([T.StructField("bucket", T.IntegerType())]))
        marks = marks if before is None else marks.where(F.col("batch_id") < before)
        newest: dict[int, list[int]] = {}
        for bucket, batch_id in marks.groupBy("bucket").agg(F.max("batch_id")).collect():
            if buckets is None or bucket in buckets:
                newest.setdefault(batch_id, []).append(bucket)
        present = [(F.col("batch_id") == batch_id) & F.col("bucket").isin(own) for batch_id, own in newest.items()]
        return self._stored("rows", self.schema, sorted(newest)).where(reduce(Column.__or__, present, F.lit(False))).select(*self.schema.fieldNames())

    def read_all_batches(self, upto: int, buckets: list[int]) -> DataFrame:
        """Whatever any batch up to ``upto`` wrote to ``buckets``: for tables to which batches only add."""
        return self._stored("rows", self.schema).where((F.col("batch_id") <= upto) & F.col("bucket").isin(buckets)).select(*self.schema.fieldNames())

    def is_new(self) -> bool:
        return self._stored("touched", T.StructType([T.StructField("bucket", T.IntegerType())])).where(F.col("batch_id") == START).isEmpty()
