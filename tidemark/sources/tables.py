"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a tables folder.
Parquet carries its own schema, so digit-like identifiers (NIIN, CAGE codes,
zero-padded prices) stay text and keep their leading zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_ID = "_row_id"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def row_identity() -> Column:
    """A stable identity for each scanned Parquet row: ``file path:row index``.

    Spark has no row order; operators that need "first" or a reproducible draw take
    an explicit order key. This one survives repartitioning and task retries
    because it comes from the file, not from the partition layout.
    """
    return F.concat_ws(":", F.col("_metadata.file_path"),
                       F.lpad(F.col("_metadata.row_index").cast("string"), 20, "0"))


def read_table_with_identity(spark: SparkSession, tables_dir: str, name: str,
                             column: str = ROW_ID) -> DataFrame:
    """Read a table and add ``column`` holding :func:`row_identity`."""
    df = read_table(spark, tables_dir, name)
    return df.withColumn(column, row_identity())


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headed CSV files (a file or a folder of them) as an all-text table.

    The schema is given, never inferred: inference is an extra pass over the
    data, and it would turn identifiers with leading zeros into numbers. Fields
    are matched to ``columns`` by position (the header line is skipped); empty
    fields are null, surrounding spaces are kept, quoted fields may span lines."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("multiLine", "true").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
