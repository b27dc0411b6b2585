"""Landed CSV files into tables: contact files in any column order, and the result files of bulk jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.headed_csv import FILE, MALFORMED, read_headed_csv
from tidemark.sources.sinks import write_csv, write_parquet

CONTACTS = T.StructType([T.StructField(c, T.StringType()) for c in ["FirstName", "LastName", "Email", "Phone", "MobilePhone", "AccountName", "Title", "MailingCity",
                                                                    "MailingState", "LeadSource"]])
RESULTS = T.StructType([T.StructField("sf__Id", T.StringType()), T.StructField("sf__Error", T.StringType()), T.StructField("part_number", T.StringType()),
                        T.StructField("external_id", T.LongType())])
#: Result files lie in ``job_id=<id>/status=<successful or failed>/``.
RESULT_FOLDERS = T.StructType([T.StructField("job_id", T.StringType()), T.StructField("status", T.StringType())])


def import_contacts(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """All contacts of the CSV files below ``path``, repeated ones too, whatever order each file's columns have.

    Lines whose number of fields differs from their file's header go to ``rejects/`` in ``out_dir``, with file and text; they are not repaired."""
    write_parquet(read_headed_csv(spark, path, CONTACTS), f"{out_dir}/landed")
    landed = spark.read.parquet(f"{out_dir}/landed")
    write_parquet(landed.where(F.col(MALFORMED).isNotNull()).select(F.col(FILE).alias("file"), F.col(MALFORMED).alias("line")), f"{out_dir}/rejects")
    return landed.where(F.col(MALFORMED).isNull()).select(*CONTACTS.fieldNames())


def gather_job_results(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Every record of every bulk job whose result files lie below ``path``, with its job and outcome from the folder names.

    Also writes ``counts/`` (records per job and outcome), ``ids/`` (the ids of successful records as headed CSV, ready for a deletion) and
    ``rejects/`` (lines that don't fit their header)."""
    write_parquet(read_headed_csv(spark, path, RESULTS, RESULT_FOLDERS), f"{out_dir}/landed")
    landed = spark.read.parquet(f"{out_dir}/landed")
    write_parquet(landed.where(F.col(MALFORMED).isNotNull()).select(F.col(FILE).alias("file"), F.col(MALFORMED).alias("line")), f"{out_dir}/rejects")
    succeeded = F.col("status") == "successful"
    records = landed.where(F.col(MALFORMED).isNull()).select(
        "job_id", "status", F.when(succeeded, F.col("sf__Id")).alias("sf__Id"), F.when(~succeeded, F.col("sf__Error")).alias("sf__Error"), "part_number", "external_id")
    write_parquet(records.groupBy("job_id", "status").agg(F.count(F.lit(1)).alias("records")), f"{out_dir}/counts")
    write_csv(records.where("sf__Id IS NOT NULL").select(F.col("sf__Id").alias("Id")), f"{out_dir}/ids")
    return records
