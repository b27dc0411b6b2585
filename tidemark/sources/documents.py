"""Nested organization documents: declared schema, JSON reading and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


DETAILS = _strings("AccountName", "Industry", "Type", "Rating")
LOCATION = _strings("BillingCity", "BillingState")
CONTACT = _strings("Phone", "Website")
ACCOUNT_ENTRY = T.StructType([T.StructField("account", T.StructType([
    T.StructField("details", DETAILS), T.StructField("location", LOCATION), T.StructField("contact", CONTACT)]))])
ORGANIZATION = T.StructType([T.StructField("name", T.StringType()),
                             T.StructField("accounts", T.ArrayType(ACCOUNT_ENTRY))])
ACCOUNT_DOC_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()),
                                   T.StructField("organization", ORGANIZATION)])
SECTIONS = [("details", DETAILS), ("location", LOCATION), ("contact", CONTACT)]
FLAT_COLUMNS = [f.name for _, s in SECTIONS for f in s.fields]


def read_account_docs_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Organization documents stored as Parquet, read with the declared schema."""
    return spark.read.schema(ACCOUNT_DOC_SCHEMA).parquet(path)


def read_account_docs_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Organization documents stored as JSON files (one document per file with
    ``multi_line``, else one per line), read with the declared schema."""
    return spark.read.schema(ACCOUNT_DOC_SCHEMA).option("multiLine", str(multi_line).lower()).json(path)


def flatten_accounts(docs: DataFrame) -> DataFrame:
    """One row per element of ``organization.accounts``: ``doc_id``, ``pos`` and the
    fields of the details, location and contact sections side by side. A missing
    section or field is null; when two sections share a field name, the later
    section wins. Null or empty arrays give no rows."""
    exploded = docs.select("doc_id", F.posexplode("organization.accounts").alias("pos", "entry"))
    fields: dict[str, F.Column] = {}
    for section, schema in SECTIONS:
        for f in schema.fields:
            fields[f.name] = F.col("entry.account")[section][f.name]
    return exploded.select("doc_id", F.col("pos").cast("int").alias("pos"),
                           *[c.alias(n) for n, c in fields.items()])


def nest_contact(accounts: DataFrame) -> DataFrame:
    """Flat account rows with Phone and Website moved into a ``contact`` struct."""
    keep = [c for c in accounts.columns if c not in ("Phone", "Website")]
    return accounts.select(*keep, F.struct("Phone", "Website").alias("contact"))
