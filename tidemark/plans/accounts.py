"""Account jobs: fuzzy duplicate names and their clusters, nested document
flattening and nested JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.matching import connected_components, fuzzy_matches
from tidemark.session import new_run_dir
from tidemark.sources.documents import CONTACT, flatten_accounts, nest_contact, read_account_docs_parquet
from tidemark.sources.sinks import write_json_lines, write_parquet
from tidemark.sources.tables import read_table, table_path

ACCOUNT_COLUMNS = ["AccountName", "Industry", "Type", "Rating", "BillingCity", "BillingState", "Website", "Phone"]


def account_fuzzy_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different account names that likely name the same company."""
    return fuzzy_matches(read_table(spark, tables_dir, "accounts").select("AccountName"), "AccountName")


def duplicate_clusters(matches: DataFrame) -> DataFrame:
    """Connected components of the match pairs, as ``(AccountName, cluster_id, size)``."""
    comp = connected_components(matches, "AccountName", "Match")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.hint("merge").join(sizes, "component").select(
        F.col("node").alias("AccountName"), F.col("component").alias("cluster_id"), F.col("size").cast("long"))


def account_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names grouped into clusters of likely duplicates."""
    return duplicate_clusters(account_fuzzy_duplicates(spark, tables_dir))


def account_docs_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One flat account row per array element of the organization documents;
    the flat table is written to ``accounts_flat/`` and returned from there."""
    out_dir = out_dir or new_run_dir(spark, "account_docs_flatten")
    docs = read_account_docs_parquet(spark, table_path(tables_dir, "account_docs"))
    write_parquet(flatten_accounts(docs), f"{out_dir}/accounts_flat")
    return spark.read.parquet(f"{out_dir}/accounts_flat")


ACCOUNT_DOCS_FLATTEN_SQL = """
SELECT doc_id, (pos - 1)::INTEGER AS pos, e.account.details.AccountName, e.account.details.Industry,
       e.account.details."Type", e.account.details.Rating, e.account.location.BillingCity,
       e.account.location.BillingState, e.account.contact.Phone, e.account.contact.Website
FROM (SELECT doc_id, unnest(organization.accounts) AS e, generate_subscripts(organization.accounts, 1) AS pos
      FROM account_docs)
"""


def accounts_nested_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts as nested records with a contact sub-object, written as JSON Lines
    (null fields kept) and returned as read back from those files."""
    out_dir = out_dir or new_run_dir(spark, "accounts_nested_export")
    accounts = read_table(spark, tables_dir, "accounts").select(ACCOUNT_COLUMNS)
    nested = nest_contact(accounts)
    write_json_lines(nested, f"{out_dir}/accounts_json")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ACCOUNT_COLUMNS[:6]] +
                          [T.StructField("contact", CONTACT)])
    return spark.read.schema(schema).json(f"{out_dir}/accounts_json")


ACCOUNTS_NESTED_EXPORT_SQL = """
SELECT AccountName, Industry, "Type", Rating, BillingCity, BillingState,
       {'Phone': Phone, 'Website': Website} AS contact FROM accounts
"""
