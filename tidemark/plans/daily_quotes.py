"""Quotes for the bids that landed since the last run, one quote for each day.

A folder holds what earlier runs did: the bids they looked at, and the products, quotes and lines they made. A run reads
all of it but writes only its own part. The part counts once its name stands in ``runs/``, which is written last, so a
run that fails leaves nothing behind that a later one would see. Ids follow from the name of the series and the day,
part number or bid, so the same work done again gives the same ids.

A run takes any number of days at once. Runs on the same folder must follow each other, in the order of the days."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bulk import LEDGER_FIELDS, ObjectTable, bulk_insert, outcome_summary
from tidemark.operators.dedup import dedup_keep_first
from tidemark.plans.bids import BID_TARGET_LIST_SQL, KEYWORD_LENGTH, PRODUCT_NAME_MAX, QUOTE_HEADER_DEFAULTS, TARGET_LIST_COLUMNS, \
    extracted_bids, quote_line_fields, row_audit_text, target_rows
from tidemark.plans.products import PRODUCT, live_products
from tidemark.session import new_run_dir
from tidemark.sources.feeds import bid_feed_rejects
from tidemark.sources.sinks import write_parquet
from tidemark.sources.tables import read_table
from tidemark.streaming.current_bids import bid_copies

QUOTE = ObjectTable(name="inscor__Customer_Quote__c", id_prefix="a0Q", modified_col=None)
LINE = ObjectTable(name="inscor__Customer_Quote_Line__c", id_prefix="a0R", modified_col=None)
RESULT_COLUMNS = ["quote_date", "bid_number", "ref_pn", "inscor__Product__c", "inscor__Customer_Quote__c", "new_product"]

_LEDGER = "job_id string, status string, record_id string, error string"
_TABLES = {
    "bids": "bid_number string, quote_date date",
    "product_ledger": f"Name string, {_LEDGER}",
    "headers": "Id string, " + "".join(f"{c} string, " for c in QUOTE_HEADER_DEFAULTS) + "quote_date date, IsDeleted boolean",
    "lines": "Id string, inscor__Customer_Reference_Line__c string, inscor__Quantity_Requested__c long, inscor__Lead_Time__c string, "
             "inscor__Quote_Due__c timestamp, inscor__Product__c string, inscor__Internal_Comments_rt__c string, inscor__Customer_Quote__c string, "
             "quote_date date, bid_number string, ref_pn string, new_product boolean, IsDeleted boolean",
}


def _finished_runs(spark: SparkSession, folder: str) -> list[str]:
    runs = spark.createDataFrame([], "run string")
    runs.write.mode("append").parquet(f"{folder}/runs")  # so that the first run finds a table
    return sorted({r["run"] for r in spark.read.schema("run string").parquet(f"{folder}/runs").collect()})


def _made(spark: SparkSession, folder: str, runs: list[str], table: str) -> DataFrame:
    """The rows of ``table`` that ``runs`` wrote."""
    if not runs:
        return spark.createDataFrame([], _TABLES[table])
    return spark.read.schema(_TABLES[table]).parquet(*[f"{folder}/parts/{run}/{table}" for run in runs])


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def first_copies(pages: DataFrame) -> DataFrame:
    """Each numbered bid as it was first fetched, with the UTC day of that. Equal times go by search, page and place."""
    first = bid_copies(pages).groupBy("bidNumber").agg(F.min("newest").alias("first"))
    return first.select("bidNumber", "first.bid.*", F.col("first.fetched_at").alias("fetched_at")).withColumn("quote_date", _utc_day("fetched_at")).drop("fetched_at")


def _without_known(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``rows`` whose key is not in ``known``, of which only keys that occur in ``rows`` are compared: a day is small, its history is not."""
    again = known.select(key).join(rows.select(key), key, "left_semi").distinct()
    return rows.join(again, key, "left_anti")


def quote_new_bids(spark: SparkSession, pages: DataFrame, parts: DataFrame, offers: DataFrame, products: DataFrame, folder: str, series: str = "daily") -> DataFrame:
    """Quote every bid in ``pages`` that no earlier run on ``folder`` has seen, and return the lines of all runs.

    A bid belongs to the day on which it was first fetched, and later copies of it change nothing. Each day with lines has one quote.
    A part number that neither ``products`` nor an earlier run has is made a product once; where that fails, its bids are rejected for good.
    ``new_product`` says that ``products`` itself has no live row of that name. Each run writes ``products``, ``headers`` and ``lines`` (its new
    rows), a ledger for each, ``summary``, and as rejects ``rejects`` (bids without a product) and ``failed_pages``. Pages may be
    given again and may repeat; without new bids a run writes empty tables."""
    runs = _finished_runs(spark, folder)
    run = uuid.uuid4().hex
    part = f"{folder}/parts/{run}"

    def save(rows: DataFrame, name: str) -> DataFrame:
        write_parquet(rows, f"{part}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{part}/{name}")

    save(bid_feed_rejects(pages), "failed_pages")
    first = _without_known(first_copies(pages).withColumn("bid_number", F.col("bidNumber")), "bid_number", _made(spark, folder, runs, "bids"))
    first = save(first, "new_bids")
    days = save(first.select("bid_number", "quote_date"), "bids")
    targets = target_rows(extracted_bids(first), parts, offers).join(days, "bid_number")
    targets = save(targets.withColumn("__audit", row_audit_text(targets, TARGET_LIST_COLUMNS)), "targets")

    wanted = dedup_keep_first(targets.select("ref_pn", "parse_desc", "NSN", "quote_date", "bid_number"), ["ref_pn"], ["quote_date", "bid_number"])
    given = live_products(products).select(F.col("Name").alias("ref_pn"), F.col("Id").alias("id"), F.lit(False).alias("new"))
    earlier = _made(spark, folder, runs, "product_ledger").select(F.col("Name").alias("ref_pn"), F.col("record_id").alias("id"), F.lit(True).alias("new"))
    missing = _without_known(wanted, "ref_pn", given.unionByName(earlier)).select(
        F.col("ref_pn").alias("Name"), F.substring("parse_desc", 1, KEYWORD_LENGTH).alias("inscor__Keyword__c"), F.col("NSN").alias("inscor__NSN1__c"), F.col("ref_pn").alias("_row_id"))
    made = bulk_insert(products.limit(0), save(missing, "missing_products"), job_id=f"{series}-products", order_col="_row_id", required=["Name"],
                       max_lengths={"Name": PRODUCT_NAME_MAX}, obj=PRODUCT, job_time=F.current_timestamp(), run_id=series)
    save(made.table, "products")
    product_ledger = save(made.ledger.select("Name", *LEDGER_FIELDS), "product_ledger")

    now = product_ledger.select(F.col("Name").alias("ref_pn"), F.col("record_id").alias("id"), F.lit(True).alias("new"))
    # Products given come before those made.
    found = given.unionByName(earlier).unionByName(now).join(wanted.select("ref_pn"), "ref_pn", "left_semi") \
        .groupBy("ref_pn").agg(F.min(F.struct("new", "id")).alias("product"))
    resolved = save(targets.join(found, "ref_pn", "left").select(targets["*"], F.col("product.id").alias("__pid"), F.col("product.new").alias("new_product")), "resolved")
    save(resolved.where("__pid is null").select(*TARGET_LIST_COLUMNS), "rejects")
    lines = resolved.where("__pid is not null")

    quoted = _made(spark, folder, runs, "headers")
    new_days = lines.select("quote_date").distinct().join(quoted.select("quote_date"), "quote_date", "left_anti").select(
        *[F.lit(value).cast("string").alias(name) for name, value in QUOTE_HEADER_DEFAULTS.items()], "quote_date", F.col("quote_date").cast("string").alias("_row_id"))
    opened = bulk_insert(spark.createDataFrame([], _TABLES["headers"]), new_days, job_id=f"{series}-headers", order_col="_row_id", obj=QUOTE, run_id=series)
    headers = save(opened.table, "headers").unionByName(quoted).select("quote_date", F.col("Id").alias("inscor__Customer_Quote__c"))
    header_ledger = save(opened.ledger.select("quote_date", *LEDGER_FIELDS), "header_ledger")

    batch = lines.join(headers, "quote_date").select(*quote_line_fields(), "inscor__Customer_Quote__c", "quote_date", "bid_number", "ref_pn", "new_product",
                                                     F.col("bid_number").alias("_row_id"))
    added = bulk_insert(spark.createDataFrame([], _TABLES["lines"]), batch, job_id=f"{series}-lines", order_col="_row_id", obj=LINE, run_id=series)
    save(added.table, "lines")
    line_ledger = save(added.ledger.select("bid_number", *LEDGER_FIELDS), "line_ledger")
    save(outcome_summary(product_ledger.select(*LEDGER_FIELDS).unionByName(header_ledger.select(*LEDGER_FIELDS)).unionByName(line_ledger.select(*LEDGER_FIELDS))), "summary")

    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    return _made(spark, folder, [*runs, run], "lines").select(*RESULT_COLUMNS)


def daily_bid_quotes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One quote line per bid, under the quote of the day on which the bid landed. With the ``out_dir`` of an earlier run, goes on from there."""
    tables = [read_table(spark, tables_dir, name) for name in ("bid_pages", "catalog_parts", "offers", "products")]
    return quote_new_bids(spark, *tables, folder=out_dir or new_run_dir(spark, "daily_bid_quotes"))


#: What the lines say, but for their ids.
DAILY_BID_QUOTES_SQL = f"""
WITH copies AS (SELECT fetched_at, search_id, page, generate_subscripts(result, 1) AS pos, unnest(result) AS b
                FROM bid_pages WHERE error IS NULL AND result IS NOT NULL),
firsts AS (SELECT fetched_at, b FROM copies WHERE b.bidNumber IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY b.bidNumber ORDER BY fetched_at, search_id, page, pos) = 1),
first_pages AS (SELECT [b] AS result, NULL AS error FROM firsts),
targets AS ({BID_TARGET_LIST_SQL.replace("bid_pages", "first_pages")}),
live AS (SELECT DISTINCT Name FROM products WHERE NOT coalesce(IsDeleted, false))
SELECT CAST(f.fetched_at AS DATE) AS quote_date, t.bid_number, t.ref_pn, live.Name IS NULL AS new_product
FROM targets t JOIN firsts f ON f.b.bidNumber = t.bid_number LEFT JOIN live ON live.Name = t.ref_pn
WHERE live.Name IS NOT NULL OR length(t.ref_pn) <= {PRODUCT_NAME_MAX}
"""
