"""Product table jobs: bulk insert, upsert, update, deletes, export, name
conflicts, get-or-create and the full upload-to-delete sync.

Every step writes the next product table to a new path and its ledger
partitioned by ``job_id``, then reads both back: the written table is the cut in
lineage between steps, and a lost executor costs at most the current step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.bulk import BulkResult, ObjectTable, bulk_hard_delete, bulk_insert, bulk_soft_delete, \
    bulk_update, bulk_upsert, outcome_summary
from tidemark.operators.dedup import dedup_keep_first
from tidemark.operators.reshape import rename_columns, replace_values
from tidemark.operators.sampling import head_rows, tail_rows
from tidemark.session import new_run_dir
from tidemark.sources.sinks import CSV_WRITE_OPTIONS, write_csv, write_parquet
from tidemark.sources.tables import ROW_ID, read_table, read_table_with_identity

PRODUCT = ObjectTable(name="Product2", id_col="Id", deleted_col="IsDeleted",
                      modified_col="LastModifiedDate", id_prefix="01t")
PRODUCT_COLUMNS = ["Id", "Name", "Manufacturer_Name__c", "inscor__Keyword__c", "BD_ExternalId__c",
                   "inscor__NSN1__c", "IsDeleted", "LastModifiedDate"]
# Upload file columns and the product fields they load into.
UPLOAD_TO_PRODUCT = {"part_number": "Name", "manufacturer": "Manufacturer_Name__c",
                     "description": "inscor__Keyword__c", "external_id": "BD_ExternalId__c"}
UPLOAD_FIELDS = list(UPLOAD_TO_PRODUCT.values())
EXTERNAL_ID = "BD_ExternalId__c"
UPSERT_COLUMNS = ["Name", "Manufacturer_Name__c", "inscor__Keyword__c"]
# Rows the sync appends to the upload batch before its upsert.
SYNC_EXTRA_RECORDS = [("ABC123", "JAMCO", "WIDGET", 99999), ("XYZ789", "JAMCO", "GADGET", 88888)]
SYNC_MANUFACTURER_FIXES = {"TBA": "Boeing"}
UNSPECIFIED_MANUFACTURER = "None Specified"
DEFAULT_LABEL = "Aviation Unassigned"
SYNC_EXPORT_MAX_RECORDS = 200_000
CACHE_EXPORT_MAX_RECORDS = 2_000_000
EXPORT_COLUMNS = ["Id", "Name", "BD_ExternalId__c", "Manufacturer_Name__c", "inscor__Keyword__c",
                  "inscor__NSN1__c"]
# Round-trip CSV: null is a bare empty field, empty text a quoted one.
ROUND_TRIP_CSV = dict(CSV_WRITE_OPTIONS, emptyValue='""')


@dataclass
class StepOutput:
    table: DataFrame
    ledger: DataFrame


def save_step(spark: SparkSession, result: BulkResult, out_dir: str, step: str) -> StepOutput:
    """Write one step's product table and ledger, and read them back.

    Both are read back under the schema they were written with: an empty batch
    writes no ledger files (the ledger is partitioned by ``job_id``), and the
    step must still return an empty ledger rather than fail."""
    write_parquet(result.table, f"{out_dir}/{step}/products")
    write_parquet(result.ledger, f"{out_dir}/{step}/ledger", partition_by=["job_id"])
    ledger = read_back(spark, f"{out_dir}/{step}/ledger", result.ledger.schema)
    write_parquet(outcome_summary(ledger), f"{out_dir}/{step}/summary")
    return StepOutput(read_back(spark, f"{out_dir}/{step}/products", result.table.schema), ledger)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table this job wrote, read under its own schema and column order."""
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def live_products(products: DataFrame) -> DataFrame:
    return products.where(~F.coalesce(F.col("IsDeleted"), F.lit(False)))


def upload_batch(uploads: DataFrame) -> DataFrame:
    """Upload rows renamed to product fields (the row identity column is kept)."""
    return rename_columns(uploads, UPLOAD_TO_PRODUCT).select(*UPLOAD_FIELDS, ROW_ID)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products").select(PRODUCT_COLUMNS)


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_with_identity(spark, tables_dir, "part_uploads")


# ---------------------------------------------------------------- single operations

def insert_products(spark: SparkSession, products: DataFrame, batch: DataFrame, out_dir: str,
                    job_id: str = "insert", job_time: Column | None = None) -> StepOutput:
    """Insert a batch of product rows: Name and external id are required, the
    external id must be new among live products and unique in the batch."""
    result = bulk_insert(products, batch, job_id=job_id, order_col=ROW_ID, required=["Name", EXTERNAL_ID],
                         unique_key=EXTERNAL_ID, obj=PRODUCT, job_time=job_time or F.current_timestamp())
    return save_step(spark, result, out_dir, job_id)


def upsert_products(spark: SparkSession, products: DataFrame, batch: DataFrame, out_dir: str,
                    job_id: str = "upsert", job_time: Column | None = None) -> StepOutput:
    """Upsert on the external id, updating name, manufacturer and keyword."""
    result = bulk_upsert(products, batch, key=EXTERNAL_ID, update_cols=UPSERT_COLUMNS, job_id=job_id,
                         order_col=ROW_ID, obj=PRODUCT, job_time=job_time or F.current_timestamp())
    return save_step(spark, result, out_dir, job_id)


def update_products(spark: SparkSession, products: DataFrame, batch: DataFrame, out_dir: str,
                    job_id: str = "update", job_time: Column | None = None) -> StepOutput:
    """Update the supplied columns of products matched by Id. Other columns,
    the modification time included unless ``job_time`` is given, stay as they are."""
    result = bulk_update(products, batch, job_id=job_id, order_col=ROW_ID, obj=PRODUCT, job_time=job_time)
    return save_step(spark, result, out_dir, job_id)


def hard_delete_products(spark: SparkSession, products: DataFrame, ids: DataFrame, out_dir: str,
                         job_id: str = "hard_delete") -> StepOutput:
    """Remove the products listed in ``ids`` (columns Id and the row identity)."""
    return save_step(spark, bulk_hard_delete(products, ids, job_id=job_id, order_col=ROW_ID, obj=PRODUCT),
                     out_dir, job_id)


def soft_delete_products(spark: SparkSession, products: DataFrame, ids: DataFrame, out_dir: str,
                         job_id: str = "soft_delete", job_time: Column | None = None) -> StepOutput:
    """Mark the listed live products deleted; no other column changes unless
    ``job_time`` is given for the modification time."""
    result = bulk_soft_delete(products, ids, job_id=job_id, order_col=ROW_ID, obj=PRODUCT, job_time=job_time)
    return save_step(spark, result, out_dir, job_id)


def read_id_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV id list (column ``Id``) with a stable row identity."""
    schema = T.StructType([T.StructField("Id", T.StringType())])
    df = spark.read.schema(schema).option("header", "true").csv(path)
    return df.withColumn(ROW_ID, F.concat_ws(":", F.col("_metadata.file_path"),
                                             F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"),
                                             F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")))


def export_products(products: DataFrame, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
                    max_records_per_file: int = CACHE_EXPORT_MAX_RECORDS) -> None:
    """Write the given product columns as headed CSV files of bounded size, in a
    form that reads back exactly (nulls bare, empty text quoted)."""
    (products.select(list(columns)).write.options(**ROUND_TRIP_CSV)
     .option("maxRecordsPerFile", str(max_records_per_file)).csv(path))


def read_product_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`export_products`. A bare empty field is null and
    a quoted empty field is empty text (the reader's null marker is a control
    character that product text does not contain)."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("nullValue", "\u0001").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


# ---------------------------------------------------------------- jobs

def product_bulk_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        job_id: str = "insert-uploads") -> DataFrame:
    """Insert uploaded parts as new products; returns the per-row ledger."""
    out_dir = out_dir or new_run_dir(spark, "product_bulk_insert")
    step = insert_products(spark, _products(spark, tables_dir), upload_batch(_uploads(spark, tables_dir)),
                           out_dir, job_id)
    return step.ledger.select(*UPLOAD_FIELDS, "job_id", "status", "record_id", "error")


def product_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   job_id: str = "upsert-uploads") -> DataFrame:
    """Upsert the distinct uploaded rows on the external id; returns the new table."""
    out_dir = out_dir or new_run_dir(spark, "product_upsert")
    distinct_batch = dedup_keep_first(upload_batch(_uploads(spark, tables_dir)), UPLOAD_FIELDS, [ROW_ID])
    step = upsert_products(spark, _products(spark, tables_dir), distinct_batch, out_dir, job_id)
    return step.table.drop("LastModifiedDate")


def product_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every live product for the name-to-id cache; returns the files read back."""
    out_dir = out_dir or new_run_dir(spark, "product_export")
    products = _products(spark, tables_dir)
    export_products(live_products(products), f"{out_dir}/export")
    schema = T.StructType([products.schema[c] for c in EXPORT_COLUMNS])
    return read_product_export(spark, f"{out_dir}/export", schema)


PRODUCT_EXPORT_SQL = """
SELECT Id, Name, BD_ExternalId__c, Manufacturer_Name__c, inscor__Keyword__c, inscor__NSN1__c FROM products
WHERE NOT coalesce(IsDeleted, false)
"""


def name_conflicts(products: DataFrame) -> DataFrame:
    """Names held by two or more live products, with their ids ascending."""
    return live_products(products).groupBy("Name").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("Id")).alias("ids")).where(F.col("n") >= 2)


def product_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products that were left unchanged for longest and the ``n`` changed last, to look over a table after a load."""
    products = read_table(spark, tables_dir, "products").select("LastModifiedDate", "Id", "Name", "IsDeleted")
    order = ["LastModifiedDate", "Id"]
    return head_rows(products, n, order).select(F.lit("oldest").alias("part"), "*").unionByName(tail_rows(products, n, order).select(F.lit("newest").alias("part"), "*"))


PRODUCT_PREVIEW_SQL = """
(SELECT 'oldest' AS part, LastModifiedDate, Id, Name, IsDeleted FROM products ORDER BY LastModifiedDate, Id LIMIT 20)
UNION ALL
(SELECT 'newest', LastModifiedDate, Id, Name, IsDeleted FROM products ORDER BY LastModifiedDate DESC, Id DESC LIMIT 20)
"""


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names held by more than one live product."""
    return name_conflicts(_products(spark, tables_dir))


PRODUCT_NAME_CONFLICTS_SQL = """
SELECT Name, count(*) AS n, list_sort(list(Id)) AS ids FROM products
WHERE NOT coalesce(IsDeleted, false) GROUP BY Name HAVING count(*) >= 2
"""


def resolve_names(products: DataFrame, names: DataFrame, name_col: str = "name") -> DataFrame:
    """``names`` with ``product_id`` of a live product of that exact name (the
    smallest id when several), null when none."""
    ids = live_products(products).groupBy(F.col("Name").alias("__pn")).agg(F.min("Id").alias("product_id"))
    return names.join(ids, names[name_col] == ids["__pn"], "left").select(*names.columns, "product_id")


def get_or_create(spark: SparkSession, products: DataFrame, names: DataFrame, out_dir: str,
                  job_id: str = "get-or-create", job_time: Column | None = None, name_col: str = "name") -> tuple[DataFrame, StepOutput]:
    """Resolve distinct ``name`` values to product ids, inserting one product per
    unresolved name. Returns ``(name, product_id, created)`` and the insert step."""
    resolved = resolve_names(products, names, name_col)
    missing = resolved.where(F.col("product_id").isNull()).select(F.col(name_col).alias("__name")) \
        .select(F.col("__name").alias("Name"), F.col("__name").alias(ROW_ID))
    step = _insert_names(spark, products, missing, out_dir, job_id, job_time)
    created = step.ledger.where(F.col("status") == "inserted").select(
        F.col("Name").alias("__n"), F.col("record_id").alias("__rid"))
    out = resolved.join(created, resolved[name_col] == created["__n"], "left").select(
        name_col, F.coalesce("product_id", "__rid").alias("product_id"),
        F.col("__rid").isNotNull().alias("created"))
    return out, step


def _insert_names(spark: SparkSession, products: DataFrame, missing: DataFrame, out_dir: str,
                  job_id: str, job_time: Column | None) -> StepOutput:
    result = bulk_insert(products, missing, job_id=job_id, order_col=ROW_ID, required=["Name"],
                         obj=PRODUCT, job_time=job_time or F.current_timestamp())
    return save_step(spark, result, out_dir, job_id)


def product_get_or_create(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve uploaded part numbers to product ids, creating unknown ones once."""
    out_dir = out_dir or new_run_dir(spark, "product_get_or_create")
    uploads = read_table(spark, tables_dir, "part_uploads")
    names = uploads.select(F.regexp_replace("part_number", r"^\s+|\s+$", "").alias("name")) \
        .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    out, _ = get_or_create(spark, _products(spark, tables_dir), names, out_dir)
    return out


def sync_products(spark: SparkSession, products: DataFrame, uploads: DataFrame, out_dir: str,
                  label: str = DEFAULT_LABEL, extra_records: Sequence[tuple] = SYNC_EXTRA_RECORDS,
                  manufacturer_fixes: dict[str, str] | None = None) -> DataFrame:
    """The upload-to-delete product sync.

    1. Keep one upload per part number (smallest external id, nulls last).
    2. Bulk insert.
    3. Fix manufacturer names, append ``extra_records``, upsert on the external id.
    4. Relabel upserted products whose manufacturer is unspecified, by Id.
    5. Export the live products that carry the label (CSV files of at most 200,000 rows).
    6. Write the ids the upsert created or updated as the delete list; hard-delete them.
    Returns the final product table."""
    fixes = SYNC_MANUFACTURER_FIXES if manufacturer_fixes is None else manufacturer_fixes
    first = dedup_keep_first(uploads, ["part_number"], ["external_id", ROW_ID])
    batch = upload_batch(first)
    inserted = insert_products(spark, products, batch, out_dir, "sync-insert")

    extra = spark.createDataFrame(
        [(*r, f"extra:{i:06d}") for i, r in enumerate(extra_records)],
        T.StructType([T.StructField(n, t) for n, t in zip(
            UPLOAD_FIELDS + [ROW_ID], [T.StringType()] * 3 + [T.LongType(), T.StringType()])]))
    upsert_batch = replace_values(batch, "Manufacturer_Name__c", fixes).unionByName(extra)
    upserted = upsert_products(spark, inserted.table, upsert_batch, out_dir, "sync-upsert")

    ok = upserted.ledger.where(F.col("status") != "failed")
    touched_keys = ok.where(F.col("status") == "updated").select(F.col(EXTERNAL_ID).alias("__k")).distinct()
    live_after = live_products(upserted.table)
    touched = live_after.join(touched_keys, live_after[EXTERNAL_ID] == touched_keys["__k"], "left_semi") \
        .select("Id", "Manufacturer_Name__c") \
        .unionByName(upserted.table.join(ok.where(F.col("status") == "inserted").select(
            F.col("record_id").alias("Id")), "Id", "left_semi").select("Id", "Manufacturer_Name__c"))
    write_parquet(touched, f"{out_dir}/sync-touched")
    touched = spark.read.parquet(f"{out_dir}/sync-touched")

    relabel = touched.where(F.col("Manufacturer_Name__c") == UNSPECIFIED_MANUFACTURER) \
        .select("Id", F.lit(label).alias("Manufacturer_Name__c"), F.col("Id").alias(ROW_ID))
    updated = update_products(spark, upserted.table, relabel, out_dir, "sync-update")

    export = live_products(updated.table).where(F.col("Manufacturer_Name__c") == label) \
        .select("Name", "Manufacturer_Name__c", "inscor__Keyword__c", EXTERNAL_ID)
    write_csv(export, f"{out_dir}/sync-export", max_records_per_file=SYNC_EXPORT_MAX_RECORDS)

    write_csv(touched.select("Id"), f"{out_dir}/sync-delete-ids")
    delete_ids = read_id_file(spark, f"{out_dir}/sync-delete-ids")
    deleted = hard_delete_products(spark, updated.table, delete_ids, out_dir, "sync-hard-delete")
    return deleted.table


SYNC_STEPS = ["sync-insert", "sync-upsert", "sync-update", "sync-hard-delete"]


def product_sync_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per step, status and error code of one product sync run, read from the
    summaries each step wrote next to its ledger."""
    out_dir = out_dir or new_run_dir(spark, "product_sync_outcomes")
    product_sync(spark, tables_dir, out_dir)
    summaries = [spark.read.parquet(f"{out_dir}/{step}/summary") for step in SYNC_STEPS]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select("job_id", "status", "error", F.col("n").cast("long"))


def product_sync(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 label: str = DEFAULT_LABEL) -> DataFrame:
    """Run the product sync over the upload file; returns the final product table
    without its modification time."""
    out_dir = out_dir or new_run_dir(spark, "product_sync")
    final = sync_products(spark, _products(spark, tables_dir), _uploads(spark, tables_dir), out_dir, label)
    return final.drop("LastModifiedDate")


PRODUCT_SYNC_SQL = """
WITH keys AS (SELECT min(external_id) AS k FROM part_uploads GROUP BY part_number HAVING min(external_id) IS NOT NULL
              UNION SELECT 99999 UNION SELECT 88888)
SELECT Id, Name, Manufacturer_Name__c, inscor__Keyword__c, BD_ExternalId__c, inscor__NSN1__c, IsDeleted
FROM products p
WHERE coalesce(p.IsDeleted, false) OR p.BD_ExternalId__c IS NULL
   OR p.BD_ExternalId__c NOT IN (SELECT k FROM keys)
"""
