"""Profiling jobs: row counts, non-null counts, text and numeric descriptions,
approximate profiles and heavy account names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import parse_unit_price
from tidemark.operators.profile import approx_profile, frequent_values, non_null_counts, \
    numeric_profile, row_counts, text_profile
from tidemark.plans.contacts import CONTACT_COLUMNS
from tidemark.sources.tables import read_table

COUNTED_TABLES = ["accounts", "contacts", "products", "part_uploads"]


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each input table, in one row."""
    return row_counts({t: read_table(spark, tables_dir, t) for t in COUNTED_TABLES})


TABLE_ROW_COUNTS_SQL = "SELECT " + ", ".join(f"(SELECT count(*) FROM {t}) AS {t}" for t in COUNTED_TABLES)


def column_non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of non-null values in every contacts column."""
    return non_null_counts(read_table(spark, tables_dir, "contacts").select(CONTACT_COLUMNS))


COLUMN_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS non_null FROM contacts" for c in CONTACT_COLUMNS)


def contact_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, distinct values, most frequent value and its frequency per contacts column."""
    return text_profile(read_table(spark, tables_dir, "contacts").select(CONTACT_COLUMNS))


CONTACT_TEXT_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS "column",
       (SELECT count({c}) FROM contacts) AS count,
       (SELECT count(DISTINCT {c}) FROM contacts) AS "unique",
       (SELECT {c} FROM contacts WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top,
       coalesce((SELECT count(*) FROM contacts WHERE {c} IS NOT NULL GROUP BY {c}
                 ORDER BY count(*) DESC LIMIT 1), 0) AS freq""" for c in CONTACT_COLUMNS)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast approximate profile of every contacts column: exact non-null count,
    HyperLogLog distinct count (1% standard error) and a frequent value whose
    frequency is estimated within 0.1% of the non-null count."""
    return approx_profile(read_table(spark, tables_dir, "contacts").select(CONTACT_COLUMNS))


def heavy_accounts(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Account names holding at least ``share`` of all contacts, with approximate counts.

    Estimated counts are never too low and exceed the true ones by at most 0.022% of
    the rows, so every name at or above ``share`` is reported and none that is
    further below it than that."""
    contacts = read_table(spark, tables_dir, "contacts")
    # At most 1 / share names can reach the share; twice as many leave room for estimates that are too high.
    found = contacts.agg(F.count(F.lit(1)).alias("total"), frequent_values("AccountName", int(2 / share)).alias("names"))
    return found.select("total", F.explode("names").alias("name")).where(F.col("name.count") >= F.col("total") * F.lit(share)) \
        .select(F.col("name.item").alias("AccountName"), F.col("name.count").alias("approx_count"))


def price_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of catalog unit prices."""
    prices = read_table(spark, tables_dir, "catalog_prices").select(
        parse_unit_price("UNIT_PRICE", "decimal(28,2)").alias("price"))
    return numeric_profile(prices, "price")


PRICE_NUMERIC_PROFILE_SQL = r"""
WITH v AS (SELECT CAST(trim(UNIT_PRICE) AS DECIMAL(18, 2))::DOUBLE AS x FROM catalog_prices
           WHERE regexp_matches(trim(UNIT_PRICE), '^[+-]?[0-9]+(\.[0-9]+)?$'))
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max FROM v
"""
