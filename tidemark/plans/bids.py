"""Bid pipeline jobs: landed bid pages to typed bids, catalog enrichment, the
target list, supplier pricing and quote creation.

Each lookup is one join for all bids. Bids that request a hot stock number are a skewed join key;
adaptive execution splits those partitions, and the catalog side is reduced to
one row per item (or per item and company) before the join so the hot key never
multiplies rows beyond what the output itself holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.bids import BID_FIELDS, extract_bid_fields, reference_part_number
from tidemark.functions.text import strip_ws
from tidemark.operators.catalog import latest_price, live_quantity, niin_part_numbers, supplier_rows, \
    unknown_cage_codes as unknown_codes_frame
from tidemark.operators.mentions import is_mentioned, mentions
from tidemark.operators.ranking import rank_descending
from tidemark.session import new_run_dir
from tidemark.sources.feeds import bid_feed_rejects, bid_feed_rows
from tidemark.sources.sinks import text_array, write_csv, write_parquet
from tidemark.sources.tables import read_table

TARGET_LIST_COLUMNS = ["bid_number", "ref_pn", "parse_desc", "qty_requested", "num_qty_on_pb", "approved_source",
                       "lead_time", "incumbent", "multiple_award", "approved_source_codes", "date_create",
                       "date_due", "psc_code", "set_aside", "NSN", "flis_pn", "parse_pn", "flis_desc"]
MANUFACTURER_COLUMNS = ["PART_NUMBER", "ITEM_NAME", "FSC", "NIIN", "CAGE_CODE", "COMPANY", "CAGE_STATUS",
                        "UNIT_PRICE", "EFFECTIVE_DATE"]


# ---------------------------------------------------------------- operators

def distinct_bids(feed: DataFrame) -> DataFrame:
    """One feed row per bid number (a re-fetched bid counts once)."""
    return feed.dropDuplicates(["bidNumber"])


def extracted_bids(bids: DataFrame) -> DataFrame:
    """Bid feed rows with the eleven extracted fields, keyed by ``bid_number``."""
    x = extract_bid_fields("description")
    return bids.select(F.col("bidNumber").alias("bid_number"), "postedDate", "dueDate", "PSCCode", "setAside",
                       x.alias("x")).select("bid_number", "postedDate", "dueDate", "PSCCode", "setAside", "x.*")


def target_list(bids: DataFrame, parts: DataFrame, offers: DataFrame) -> DataFrame:
    """One enriched target-list row per distinct bid, by fields extracted from its text."""
    return target_rows(extracted_bids(distinct_bids(bids)), parts, offers)


def target_rows(ext: DataFrame, parts: DataFrame, offers: DataFrame) -> DataFrame:
    """One enriched target-list row per row of extracted fields, whoever extracted them.

    flis_pn / flis_desc are the item's distinct catalog part numbers and item
    names (ascending, comma-joined; '' when unknown); ref_pn is the parsed part
    number, else the first catalog one, else 'NO PART NUMBER'; num_qty_on_pb is
    the live marketplace quantity of ref_pn (0 when there are no offers)."""
    items = niin_part_numbers(parts).withColumnRenamed("NIIN", "__item")
    with_items = ext.join(items, (ext["niin"] == items["__item"]) & (ext["niin"] != ""), "left")
    flis_pn = F.coalesce(F.col("part_numbers"), F.lit(""))
    enriched = with_items.select(
        "*", flis_pn.alias("flis_pn"), F.coalesce(F.col("item_names"), F.lit("")).alias("flis_desc"),
        reference_part_number("part_number", flis_pn).alias("ref_pn"))
    qty = live_quantity(offers)
    priced = enriched.join(qty, enriched["ref_pn"] == qty["part_number"], "left")
    return priced.select(
        "bid_number", "ref_pn", F.col("description").alias("parse_desc"),
        F.col("quantity").alias("qty_requested"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("num_qty_on_pb"),
        "approved_source", "lead_time", "incumbent", "multiple_award", "approved_source_codes",
        F.col("postedDate").alias("date_create"), F.col("dueDate").alias("date_due"),
        F.col("PSCCode").alias("psc_code"), F.col("setAside").alias("set_aside"),
        F.col("nsn").alias("NSN"), "flis_pn", enriched["part_number"].alias("parse_pn"), "flis_desc")


def manufacturer_rows(bids: DataFrame, parts: DataFrame, companies: DataFrame, prices: DataFrame) -> DataFrame:
    """For each distinct bid with a NIIN: each supplying company of that item
    with one of its part rows and the item's latest price. Two bids for one item
    repeat its rows; bids with an unknown or missing NIIN give nothing."""
    ext = extracted_bids(distinct_bids(bids)).where(F.col("niin") != "") \
        .select("bid_number", F.col("niin").alias("__niin"))
    sup = supplier_rows(parts, companies, prices)
    return ext.join(sup, ext["__niin"] == sup["NIIN"], "inner").select(MANUFACTURER_COLUMNS)


def unmatched_bid_rows(bids: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct bids whose stock number is missing (NO_NSN) or unknown to the
    catalog (UNKNOWN_NIIN)."""
    ext = extracted_bids(distinct_bids(bids)).select("bid_number", "niin")
    known = parts.select(F.col("NIIN").alias("__kn")).distinct()
    joined = ext.join(known, (ext["niin"] == known["__kn"]) & (ext["niin"] != ""), "left")
    reason = F.when(F.col("niin") == "", F.lit("NO_NSN")).when(F.col("__kn").isNull(), F.lit("UNKNOWN_NIIN"))
    return joined.select("bid_number", "niin", reason.alias("reason")).where(F.col("reason").isNotNull())


def item_supplier_count_rows(bids: DataFrame, parts: DataFrame, companies: DataFrame) -> DataFrame:
    """Per requested catalog item: distinct bids asking for it, distinct known
    companies supplying it and distinct part numbers."""
    ext = extracted_bids(distinct_bids(bids)).where(F.col("niin") != "")
    asked = ext.groupBy(F.col("niin").alias("NIIN")).agg(F.count_distinct("bid_number").alias("bids"))
    comp = companies.select("CAGE_CODE", "COMPANY")
    per_item = parts.select("NIIN", "PART_NUMBER", "CAGE_CODE").join(comp, "CAGE_CODE", "left") \
        .groupBy("NIIN").agg(F.count_distinct("COMPANY").alias("companies"),
                             F.count_distinct("PART_NUMBER").alias("part_numbers"))
    return asked.join(per_item, "NIIN", "inner").select(
        "NIIN", F.col("bids").cast("long"), F.col("companies").cast("long"), F.col("part_numbers").cast("long"))


# ---------------------------------------------------------------- jobs

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bid_feed_rows(read_table(spark, tables_dir, "bid_pages"))


def bid_feed_flatten(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per bid of every successful landed page; failed pages are written
    to ``rejects/`` under ``out_dir``."""
    out_dir = out_dir or new_run_dir(spark, "bid_feed_flatten")
    pages = read_table(spark, tables_dir, "bid_pages")
    write_parquet(bid_feed_rejects(pages), f"{out_dir}/rejects")
    return bid_feed_rows(pages)


BID_FEED_FLATTEN_SQL = """
SELECT search_id, page, (u.pos - 1)::INTEGER AS pos, u.b.bidNumber, u.b.description, u.b.postedDate,
       u.b.dueDate, u.b.PSCCode, u.b.setAside
FROM (SELECT search_id, page, unnest(result) AS b, generate_subscripts(result, 1) AS pos
      FROM bid_pages WHERE error IS NULL AND result IS NOT NULL) u
"""


def bid_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bid pages that failed (an error or no result), for quarantine and refetch."""
    return bid_feed_rejects(read_table(spark, tables_dir, "bid_pages"))


BID_PAGE_REJECTS_SQL = """
SELECT search_id, page, error, details FROM bid_pages WHERE error IS NOT NULL OR result IS NULL
"""


def bid_field_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven typed fields of each distinct bid, extracted by fixed text rules."""
    ext = extracted_bids(distinct_bids(_feed(spark, tables_dir)))
    return ext.select("bid_number", *BID_FIELDS)


_EXTRACT_SQL_BODY = r"""
WITH f AS (SELECT u.b.bidNumber AS bid_number, coalesce(u.b.description, '') AS t
           FROM (SELECT unnest(result) AS b FROM bid_pages WHERE error IS NULL AND result IS NOT NULL) u),
d AS (SELECT bid_number, any_value(t) AS t FROM f GROUP BY bid_number),
n AS (SELECT *, replace(regexp_extract(t, 'NSN\s*((?:[0-9]-?){12}[0-9])([^0-9]|$)', 1), '-', '') AS nsn,
             trim(regexp_extract(t, 'Approved (?:source is|sources are) ([^.]*)', 1)) AS approved FROM d)
SELECT bid_number,
       regexp_extract(t, 'P/N\s+(\S+)', 1) AS part_number,
       nsn, substr(nsn, 1, 4) AS fsc, CASE WHEN length(nsn) = 13 THEN substr(nsn, 5, 9) ELSE '' END AS niin,
       coalesce((SELECT sum(CAST(q AS BIGINT)) FROM unnest(regexp_extract_all(t, 'Qty\s+([0-9]+)', 1)) AS x(q)), 0)::BIGINT
         AS quantity,
       CASE WHEN nsn = '' THEN '' ELSE
         trim(regexp_extract(t, 'NSN\s*(?:[0-9]-?){12}[0-9]([^:]*)', 1)) END AS description,
       approved AS approved_source,
       array_to_string(regexp_extract_all(t, 'By:\s*([0-9]+ DAYS ADO)', 1), ', ') AS lead_time,
       trim(regexp_extract(t, 'Incumbent:\s*(.*?)\s*(?:\.|Multiple awards|P/N |Approved source|$)', 1)) AS incumbent,
       CASE WHEN contains(lower(t), 'multiple awards') THEN 'yes' ELSE 'no' END AS multiple_award,
       CASE WHEN approved = '' THEN []::VARCHAR[] ELSE
         list_transform(list_filter(string_split(approved, ';'), lambda s: trim(s) <> ''),
                        lambda s: trim(substr(trim(s), 1, 5)))
       END AS approved_source_codes
FROM n
"""
BID_FIELD_EXTRACTION_SQL = _EXTRACT_SQL_BODY


def item_part_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog item: its distinct part numbers and item names, comma-joined."""
    return niin_part_numbers(read_table(spark, tables_dir, "catalog_parts")).select(
        "NIIN", "part_numbers", "item_names")


NIIN_PART_NUMBERS_SQL = """
SELECT NIIN, array_to_string(list_sort(list(DISTINCT PART_NUMBER)), ',') AS part_numbers,
       array_to_string(list_sort(list(DISTINCT ITEM_NAME)), ',') AS item_names
FROM catalog_parts GROUP BY NIIN
"""


def latest_price_per_niin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest effective unit price of each catalog item."""
    return latest_price(read_table(spark, tables_dir, "catalog_prices"), priced_first=True)


_PRICE_SQL = r"""
SELECT NIIN,
       CASE WHEN regexp_matches(trim(UNIT_PRICE), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN CAST(trim(UNIT_PRICE) AS DECIMAL(11, 2)) END AS price,
       try_strptime(EFFECTIVE_DATE, '%d-%b-%Y')::DATE AS d
FROM catalog_prices
"""
LATEST_PRICE_PER_NIIN_SQL = f"""
WITH p AS ({_PRICE_SQL})
SELECT NIIN, EFFECTIVE_DATE, UNIT_PRICE FROM (
  SELECT NIIN, d AS EFFECTIVE_DATE, price AS UNIT_PRICE,
         row_number() OVER (PARTITION BY NIIN ORDER BY price IS NULL, d DESC NULLS LAST, price DESC NULLS LAST) AS rn FROM p)
WHERE rn = 1
"""


def unknown_cage_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog CAGE codes with no company record, with their catalog row counts."""
    return unknown_codes_frame(read_table(spark, tables_dir, "catalog_parts"),
                               read_table(spark, tables_dir, "catalog_companies"))


UNKNOWN_CAGE_CODES_SQL = """
SELECT CAGE_CODE, count(*) AS n FROM catalog_parts
WHERE CAGE_CODE NOT IN (SELECT CAGE_CODE FROM catalog_companies WHERE CAGE_CODE IS NOT NULL)
GROUP BY CAGE_CODE
"""


def live_quantity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total marketplace quantity per part number in the allowed condition codes."""
    return live_quantity(read_table(spark, tables_dir, "offers"))


LIVE_QUANTITY_SQL = r"""
SELECT part_number, sum(q)::BIGINT AS total FROM (
  SELECT o.part_number,
         coalesce((SELECT sum(CASE WHEN regexp_matches(trim(i.quantity), '^[+-]?[0-9]+$')
                                   THEN CAST(trim(i.quantity) AS BIGINT) ELSE 0 END)
                   FROM unnest(o.items) AS t(i)), 0) AS q
  FROM offers o WHERE o.condition_code IN ('SV', 'NS', 'NE', 'FN', 'RP', 'RD')) GROUP BY part_number
"""


def unmatched_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids the target list cannot enrich: no stock number, or an unknown one."""
    return unmatched_bid_rows(_feed(spark, tables_dir), read_table(spark, tables_dir, "catalog_parts"))


UNMATCHED_BIDS_SQL = f"""
WITH e AS ({_EXTRACT_SQL_BODY})
SELECT bid_number, niin, CASE WHEN niin = '' THEN 'NO_NSN' ELSE 'UNKNOWN_NIIN' END AS reason FROM e
WHERE niin = '' OR niin NOT IN (SELECT NIIN FROM catalog_parts)
"""


def mentioned_items(bids: DataFrame, parts: DataFrame, shortest: int = 5) -> DataFrame:
    """Catalog items for the bids of :func:`unmatched_bid_rows`, by the part numbers that their text mentions.

    Part numbers under ``shortest`` characters are not looked for, since quantities and line numbers would match them.
    ``name_mentioned`` says whether the text has a name of the item too, which tells apart items that share a part number."""
    texts = distinct_bids(bids).select(F.col("bidNumber").alias("bid_number"), "description")
    open_bids = unmatched_bid_rows(bids, parts).select("bid_number", "reason").join(texts, "bid_number")
    found = mentions(open_bids, "description", parts.where(F.length("PART_NUMBER") >= shortest), "PART_NUMBER")
    items = found.join(parts.select("NIIN", "PART_NUMBER").distinct(), "PART_NUMBER").groupBy("bid_number", "reason", "NIIN") \
        .agg(F.array_sort(F.collect_set("PART_NUMBER")).alias("part_numbers"), F.first("description").alias("description"))
    names = parts.where("ITEM_NAME != ''").select("NIIN", "ITEM_NAME").distinct()
    return items.join(names, "NIIN", "left").groupBy("bid_number", "reason", "NIIN", "part_numbers") \
        .agg(F.coalesce(F.bool_or(is_mentioned(F.col("description"), F.col("ITEM_NAME"))), F.lit(False)).alias("name_mentioned"))


def unmatched_bid_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog items for bids without a usable stock number."""
    return mentioned_items(_feed(spark, tables_dir), read_table(spark, tables_dir, "catalog_parts"))


def item_supplier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested catalog item: bids, supplying companies and part numbers."""
    return item_supplier_count_rows(_feed(spark, tables_dir), read_table(spark, tables_dir, "catalog_parts"),
                                    read_table(spark, tables_dir, "catalog_companies"))


ITEM_SUPPLIER_COUNTS_SQL = f"""
WITH e AS ({_EXTRACT_SQL_BODY}),
a AS (SELECT niin AS NIIN, count(DISTINCT bid_number) AS bids FROM e WHERE niin <> '' GROUP BY niin),
p AS (SELECT p.NIIN, count(DISTINCT c.COMPANY) AS companies, count(DISTINCT p.PART_NUMBER) AS part_numbers
      FROM catalog_parts p LEFT JOIN catalog_companies c ON p.CAGE_CODE = c.CAGE_CODE GROUP BY p.NIIN)
SELECT a.NIIN, a.bids, p.companies, p.part_numbers FROM a JOIN p ON a.NIIN = p.NIIN
"""


def bid_target_list_from_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Target-list rows of the bids whose fields a person or a model has already extracted.

    Bids without such fields have no row. Writes ``target_list/`` (Parquet, the returned
    table) and ``target_list_csv/`` (headed CSV)."""
    out_dir = out_dir or new_run_dir(spark, "bid_target_list_from_fields")
    bids = read_table(spark, tables_dir, "bid_texts_labeled").where(F.col("fields").isNotNull()) \
        .select(F.col("bidNumber").alias("bid_number"), "postedDate", "dueDate", "PSCCode", "setAside", "fields.*")
    rows = target_rows(bids, read_table(spark, tables_dir, "catalog_parts"), read_table(spark, tables_dir, "offers"))
    write_parquet(rows, f"{out_dir}/target_list")
    result = spark.read.parquet(f"{out_dir}/target_list")
    write_csv(result, f"{out_dir}/target_list_csv")
    return result


def bid_target_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed bid as one enriched target-list row.

    Writes ``rejects/`` (failed pages), ``target_list/`` (Parquet, the returned
    table) and ``target_list_csv/`` (headed CSV, arrays as ``['a', 'b']``)."""
    out_dir = out_dir or new_run_dir(spark, "bid_target_list")
    pages = read_table(spark, tables_dir, "bid_pages")
    write_parquet(bid_feed_rejects(pages), f"{out_dir}/rejects")
    rows = target_list(bid_feed_rows(pages), read_table(spark, tables_dir, "catalog_parts"),
                       read_table(spark, tables_dir, "offers"))
    write_parquet(rows, f"{out_dir}/target_list")
    result = spark.read.parquet(f"{out_dir}/target_list")
    write_csv(result, f"{out_dir}/target_list_csv")
    return result


BID_TARGET_LIST_SQL = f"""
WITH e AS ({_EXTRACT_SQL_BODY}),
f AS (SELECT b.bidNumber AS bidNumber, b.postedDate AS postedDate, b.dueDate AS dueDate, b.PSCCode AS PSCCode,
             b.setAside AS setAside
      FROM (SELECT unnest(result) AS b FROM bid_pages WHERE error IS NULL AND result IS NOT NULL) u),
fd AS (SELECT bidNumber, any_value(postedDate) AS postedDate, any_value(dueDate) AS dueDate,
              any_value(PSCCode) AS PSCCode, any_value(setAside) AS setAside FROM f GROUP BY bidNumber),
items AS ({NIIN_PART_NUMBERS_SQL}),
q AS ({LIVE_QUANTITY_SQL}),
t AS (SELECT e.*, fd.postedDate, fd.dueDate, fd.PSCCode, fd.setAside,
             coalesce(items.part_numbers, '') AS flis_pn, coalesce(items.item_names, '') AS flis_desc
      FROM e JOIN fd ON e.bid_number IS NOT DISTINCT FROM fd.bidNumber
      LEFT JOIN items ON e.niin = items.NIIN AND e.niin <> ''),
r AS (SELECT *, CASE WHEN trim(part_number) <> '' THEN trim(part_number)
                     WHEN trim(split_part(flis_pn, ',', 1)) <> '' THEN trim(split_part(flis_pn, ',', 1))
                     ELSE 'NO PART NUMBER' END AS ref_pn FROM t)
SELECT bid_number, ref_pn, description AS parse_desc, quantity AS qty_requested,
       coalesce(q.total, 0)::BIGINT AS num_qty_on_pb, approved_source, lead_time, incumbent, multiple_award,
       approved_source_codes, postedDate AS date_create, dueDate AS date_due, PSCCode AS psc_code,
       setAside AS set_aside, nsn AS NSN, flis_pn, r.part_number AS parse_pn, flis_desc
FROM r LEFT JOIN q ON r.ref_pn = q.part_number
"""


def bid_value_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All target-list bids ranked by estimated value (requested quantity times the item's latest price); equal values share a
    rank, and bids without a price stay, without value and rank."""
    out_dir = out_dir or new_run_dir(spark, "bid_value_ranking")
    prices = latest_price(read_table(spark, tables_dir, "catalog_prices"), priced_first=True).select("NIIN", F.col("UNIT_PRICE").alias("unit_price"))
    bids = bid_target_list(spark, tables_dir, f"{out_dir}/targets")
    item = F.when(F.col("NSN") != "", F.substring("NSN", -9, 9))
    valued = bids.join(prices, item == prices["NIIN"], "left").select(
        "bid_number", "ref_pn", "qty_requested", "num_qty_on_pb", "unit_price",
        (F.col("qty_requested").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("value"))
    write_parquet(valued, f"{out_dir}/valued")
    return rank_descending(spark.read.parquet(f"{out_dir}/valued"), "value", "value_rank")


BID_VALUE_RANKING_SQL = f"""
WITH t AS ({BID_TARGET_LIST_SQL}), p AS ({LATEST_PRICE_PER_NIIN_SQL}),
v AS (SELECT bid_number, ref_pn, qty_requested, num_qty_on_pb, p.UNIT_PRICE AS unit_price,
             CAST(qty_requested AS DECIMAL(20, 0)) * p.UNIT_PRICE AS value
      FROM t LEFT JOIN p ON t.NSN <> '' AND right(t.NSN, 9) = p.NIIN)
SELECT *, CASE WHEN value IS NOT NULL THEN rank() OVER (ORDER BY value DESC NULLS LAST) END AS value_rank FROM v
"""


def manufacturer_information(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per bid's stock item, each supplying company with its part, status and the
    item's latest price. Writes ``manufacturer_information/`` (Parquet) and, when
    there are rows, ``manufacturer_information_csv/`` (headed CSV)."""
    out_dir = out_dir or new_run_dir(spark, "manufacturer_information")
    rows = manufacturer_rows(_feed(spark, tables_dir), read_table(spark, tables_dir, "catalog_parts"),
                             read_table(spark, tables_dir, "catalog_companies"),
                             read_table(spark, tables_dir, "catalog_prices"))
    write_parquet(rows, f"{out_dir}/manufacturer_information")
    result = spark.read.parquet(f"{out_dir}/manufacturer_information")
    if not result.isEmpty():
        write_csv(result, f"{out_dir}/manufacturer_information_csv")
    return result


# ---------------------------------------------------------------- quotes

QUOTE_HEADER_DEFAULTS = {"inscor__Customer__c": None, "inscor__Reference__c": None,
                         "inscor__Contact__c": None, "Division__c": None}
QUOTE_LINE_COLUMNS = ["inscor__Customer_Reference_Line__c", "inscor__Quantity_Requested__c", "inscor__Lead_Time__c",
                      "inscor__Quote_Due__c", "inscor__Product__c", "inscor__Internal_Comments_rt__c",
                      "inscor__Customer_Quote__c"]
KEYWORD_LENGTH = 14
LEAD_TIME_LENGTH = 24
PRODUCT_NAME_MAX = 80


def row_audit_text(df: DataFrame, columns: list[str], sep: str = " | ") -> Column:
    """All ``columns`` as text joined by ``sep``: null as '', arrays as ``['a', 'b']``.
    Every position is kept, so the text can be split back into its fields."""
    parts = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = text_array(F.col(name)) if isinstance(dtype, T.ArrayType) else F.col(name).cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws(sep, *parts)


def quote_line_fields() -> list[Column]:
    """The columns that a quote line takes from its target-list row, which has its product in ``__pid`` and its text in ``__audit``."""
    return [F.col("bid_number").alias("inscor__Customer_Reference_Line__c"),
            F.col("qty_requested").cast("long").alias("inscor__Quantity_Requested__c"),
            F.substring("lead_time", 1, LEAD_TIME_LENGTH).alias("inscor__Lead_Time__c"),
            F.col("date_due").try_cast("timestamp").alias("inscor__Quote_Due__c"),
            F.col("__pid").alias("inscor__Product__c"),
            F.col("__audit").alias("inscor__Internal_Comments_rt__c")]


def quote_from_targets(spark: SparkSession, targets: DataFrame, products: DataFrame, out_dir: str,
                       header: dict[str, str | None] | None = None, job_prefix: str = "quote") -> DataFrame:
    """Create missing products, one quote header and one quote line per target row.

    A row's product is a live product named exactly its ref_pn. Each ref_pn with
    no product is inserted once (keyword: first 14 characters of the description,
    NSN from the row; a name over 80 characters fails). Rows whose product could
    not be resolved are written to ``rejects/``. Writes ``products/``, ``header/``,
    ``lines/``, both ledgers and ``summary/`` under ``out_dir``; returns the lines."""
    from tidemark.operators.bulk import ObjectTable, bulk_insert, outcome_summary
    from tidemark.operators.dedup import dedup_keep_first
    from tidemark.plans.products import PRODUCT, live_products, save_step

    audited = targets.withColumn("__audit", row_audit_text(targets, TARGET_LIST_COLUMNS))
    write_parquet(audited, f"{out_dir}/targets")
    audited = spark.read.parquet(f"{out_dir}/targets")

    ids = live_products(products).groupBy(F.col("Name").alias("__pn")).agg(F.min("Id").alias("__pid"))
    wanted = dedup_keep_first(audited.select("ref_pn", "parse_desc", "NSN", "bid_number"), ["ref_pn"], ["bid_number"])
    missing = wanted.join(ids, wanted["ref_pn"] == ids["__pn"], "left_anti").select(
        F.col("ref_pn").alias("Name"), F.substring("parse_desc", 1, KEYWORD_LENGTH).alias("inscor__Keyword__c"),
        F.col("NSN").alias("inscor__NSN1__c"), F.col("ref_pn").alias("_row_id"))
    created = bulk_insert(products, missing, job_id=f"{job_prefix}-products", order_col="_row_id",
                          required=["Name"], max_lengths={"Name": PRODUCT_NAME_MAX}, obj=PRODUCT,
                          job_time=F.current_timestamp())
    step = save_step(spark, created, out_dir, "products")
    new_ids = step.ledger.where(F.col("status") == "inserted").select(
        F.col("Name").alias("__pn"), F.col("record_id").alias("__pid"))
    name_map = ids.unionByName(new_ids)

    quote = ObjectTable(name="inscor__Customer_Quote__c", id_prefix="a0Q", modified_col=None)
    fields = dict(QUOTE_HEADER_DEFAULTS, **(header or {}))
    header_row = spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in fields.items()],
                                       F.lit(f"{job_prefix}-header").alias("_row_id"))
    header_table = spark.range(0).select(F.lit(None).cast("string").alias("Id"),
                                         *[F.lit(None).cast("string").alias(k) for k in fields],
                                         F.lit(False).alias("IsDeleted"))
    made = bulk_insert(header_table, header_row, job_id=f"{job_prefix}-header", order_col="_row_id", obj=quote)
    header_step = save_step(spark, made, out_dir, "header")
    header_id = header_step.ledger.where(F.col("status") == "inserted").select(
        F.col("record_id").alias("inscor__Customer_Quote__c"))

    resolved = audited.join(name_map, audited["ref_pn"] == name_map["__pn"], "left")
    write_parquet(resolved.where(F.col("__pid").isNull()).select(*TARGET_LIST_COLUMNS), f"{out_dir}/rejects")
    lines = resolved.where(F.col("__pid").isNotNull()).join(F.broadcast(header_id), F.lit(True)).select(
        *quote_line_fields(), "inscor__Customer_Quote__c", F.col("bid_number").alias("_row_id"))
    line_obj = ObjectTable(name="inscor__Customer_Quote_Line__c", id_prefix="a0R", modified_col=None)
    line_table = lines.limit(0).drop("_row_id").select(F.lit(None).cast("string").alias("Id"), "*",
                                                       F.lit(False).alias("IsDeleted"))
    inserted_lines = bulk_insert(line_table, lines, job_id=f"{job_prefix}-lines", order_col="_row_id", obj=line_obj)
    line_step = save_step(spark, inserted_lines, out_dir, "lines")
    summary = outcome_summary(step.ledger).unionByName(outcome_summary(header_step.ledger)) \
        .unionByName(outcome_summary(line_step.ledger))
    write_parquet(summary, f"{out_dir}/summary")
    return line_step.table.select(QUOTE_LINE_COLUMNS)


def bid_to_quote(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the bid target list into products, one quote header and quote lines."""
    out_dir = out_dir or new_run_dir(spark, "bid_to_quote")
    targets = bid_target_list(spark, tables_dir, f"{out_dir}/target")
    return quote_from_targets(spark, targets, read_table(spark, tables_dir, "products"), f"{out_dir}/quote")


QUOTE_SUMMARY_COLUMNS = ["job_id", "status", "error", "n"]


def quote_outcome_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successes and failures per job (products, header, lines) of one quote run,
    read from the ledgers the run wrote."""
    out_dir = out_dir or new_run_dir(spark, "quote_outcome_summary")
    bid_to_quote(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/quote/summary").select(QUOTE_SUMMARY_COLUMNS)


QUOTE_OUTCOME_SUMMARY_SQL = f"""
WITH t AS ({BID_TARGET_LIST_SQL}),
live AS (SELECT DISTINCT Name FROM products WHERE NOT coalesce(IsDeleted, false)),
miss AS (SELECT DISTINCT ref_pn FROM t WHERE ref_pn NOT IN (SELECT Name FROM live)),
outcomes AS (
  SELECT 'quote-products' AS job_id, CASE WHEN length(ref_pn) > {PRODUCT_NAME_MAX} THEN 'failed' ELSE 'inserted' END
           AS status, CASE WHEN length(ref_pn) > {PRODUCT_NAME_MAX} THEN 'TOO_LONG' END AS error FROM miss
  UNION ALL SELECT 'quote-header', 'inserted', NULL
  UNION ALL SELECT 'quote-lines', 'inserted', NULL FROM t
  WHERE ref_pn IN (SELECT Name FROM live) OR ref_pn IN (SELECT ref_pn FROM miss WHERE length(ref_pn) <= {PRODUCT_NAME_MAX}))
SELECT job_id, status, error, count(*) AS n FROM outcomes GROUP BY job_id, status, error
"""
