"""Merging accounts that likely name the same company, and pointing their contacts to the account that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import most_frequent_values
from tidemark.operators.matching import name_groups
from tidemark.plans.accounts import ACCOUNT_COLUMNS
from tidemark.session import new_run_dir
from tidemark.sources.sinks import write_parquet
from tidemark.sources.tables import read_table


def merge_accounts(spark: SparkSession, accounts: DataFrame, contacts: DataFrame, out_dir: str) -> DataFrame:
    """One account per group of alike names.

    The name that most contacts carry stays (ties: the smallest); every other column takes its most frequent value over
    the group's rows, column by column. ``names`` counts the group's distinct names, ``contacts`` the contacts that carry one. Accounts without a name are left out.
    Writes ``merged_names/`` (each name with the one that stays) and ``contacts/`` (all contacts, with each merged name replaced)."""
    carried = contacts.where(F.col("AccountName").isNotNull()).groupBy(F.col("AccountName").alias("name")).agg(F.count(F.lit(1)).alias("contacts"))
    # Both sides of these joins can have every account, and few columns of a wide file look small to Spark: merged, never broadcast.
    names = name_groups(accounts, "AccountName").hint("merge").join(carried, "name", "left").withColumn("contacts", F.coalesce("contacts", F.lit(0)))
    write_parquet(names, f"{out_dir}/names")
    names = spark.read.parquet(f"{out_dir}/names")
    groups = names.groupBy("grp").agg(F.min(F.struct(-F.col("contacts"), "name"))["name"].alias("AccountName"), F.count(F.lit(1)).alias("names"), F.sum("contacts").alias("contacts"))
    write_parquet(names.hint("merge").join(groups.select("grp", "AccountName"), "grp").select("name", "AccountName"), f"{out_dir}/merged_names")
    stays = spark.read.parquet(f"{out_dir}/merged_names")

    renamed = contacts.join(stays.where("name != AccountName").select("name", F.col("AccountName").alias("_stays")), contacts["AccountName"] == F.col("name"), "left")
    write_parquet(renamed.withColumn("AccountName", F.coalesce("_stays", "AccountName")).select(*contacts.columns), f"{out_dir}/contacts")

    # Rows repeat: each distinct one is counted first, so an account with very many rows reaches its group as a few.
    details = ACCOUNT_COLUMNS[1:]
    rows = accounts.where(F.col("AccountName").isNotNull()).groupBy(*ACCOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumnRenamed("AccountName", "name")
    values = most_frequent_values(rows.hint("merge").join(stays, "name"), "AccountName", details, "copies")
    return values.hint("merge").join(groups, "AccountName").select(*ACCOUNT_COLUMNS, "names", "contacts")


def account_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts that likely name the same company, merged into one record each."""
    return merge_accounts(spark, read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "contacts"), out_dir or new_run_dir(spark, "account_merge"))
