"""Bulk mutations of a keyed object table, with a per-row ledger.

Each operation maps ``(target, batch)`` to ``(new_target, ledger)``:

* ``new_target`` is the table's next state. Plain files are immutable, so callers
  write it to a new path and never over the path being read.
* ``ledger`` holds exactly one row per batch row: the batch columns plus
  ``job_id``, ``status`` (``inserted``, ``updated``, ``deleted`` or ``failed``),
  ``record_id`` and ``error``. The first failing check is reported, in the order
  ``REQUIRED``, ``TOO_LONG``, ``DUPLICATE_IN_BATCH``, ``ALREADY_EXISTS``,
  ``NOT_FOUND``.

Every batch row carries an order column (a stable row identity). Among valid rows
sharing a key the smallest order wins and the rest fail ``DUPLICATE_IN_BATCH``.
Winners are found with a per-key ``min`` aggregate joined back, not a window, so
a key repeated on a large share of the batch never lands in one task. New record
ids are a hash of object name, job id and row order, so a retried job assigns the
same ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_INSERTED = "inserted"
STATUS_UPDATED = "updated"
STATUS_DELETED = "deleted"
STATUS_FAILED = "failed"

REQUIRED = "REQUIRED"
TOO_LONG = "TOO_LONG"
DUPLICATE_IN_BATCH = "DUPLICATE_IN_BATCH"
ALREADY_EXISTS = "ALREADY_EXISTS"
NOT_FOUND = "NOT_FOUND"

LEDGER_FIELDS = ["job_id", "status", "record_id", "error"]


@dataclass(frozen=True)
class ObjectTable:
    """How a keyed object table is laid out."""
    name: str = "Product2"
    id_col: str = "Id"
    deleted_col: str = "IsDeleted"
    modified_col: str | None = "LastModifiedDate"
    id_prefix: str = "01t"


@dataclass
class BulkResult:
    table: DataFrame
    ledger: DataFrame


def new_record_id(obj: ObjectTable, job_id: str, run_id: str, order: Column) -> Column:
    """An 18-character id: the object prefix and 15 characters (90 bits) of the
    SHA-256 of object name, job id, run id and row order. A repeated task of one run
    gives the same id; another run never does."""
    digest = F.base64(F.unhex(F.sha2(F.concat_ws("|", F.lit(obj.name), F.lit(job_id), F.lit(run_id), order.cast("string")), 256)))
    body = F.translate(F.substring(digest, 1, 15), "+/", "-_")
    return F.concat(F.lit(obj.id_prefix), body)


def blank(c: Column) -> Column:
    """Null or only white space."""
    return c.isNull() | (F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "") == "")


def first_error(checks: Sequence[tuple[str, Column]]) -> Column:
    """The code of the first check whose condition is true, else null."""
    expr = None
    for code, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr if expr is not None else F.lit(None).cast("string")


def _mark_duplicates(batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Set ``__err`` to DUPLICATE_IN_BATCH on valid rows that are not the first of their key."""
    valid = batch.where(F.col("__err").isNull())
    firsts = valid.groupBy(key).agg(F.min(order_col).alias("__first")).withColumnRenamed(key, "__fk")
    joined = batch.join(firsts, batch[key].eqNullSafe(firsts["__fk"]), "left")
    err = F.when(F.col("__err").isNull() & (F.col(order_col) != F.col("__first")), F.lit(DUPLICATE_IN_BATCH)) \
        .otherwise(F.col("__err"))
    return joined.withColumn("__err", err).drop("__fk", "__first")


def _ledger(rows: DataFrame, batch_cols: Sequence[str], job_id: str, ok_status: str) -> DataFrame:
    status = F.when(F.col("__err").isNull(), F.lit(ok_status)).otherwise(F.lit(STATUS_FAILED))
    rid = F.when(F.col("__err").isNull(), F.col("__rid"))
    return rows.select(*batch_cols, F.lit(job_id).alias("job_id"), status.alias("status"),
                       rid.cast("string").alias("record_id"), F.col("__err").alias("error"))


def _live(target: DataFrame, obj: ObjectTable) -> Column:
    return ~F.coalesce(target[obj.deleted_col], F.lit(False))


def _as_target_rows(rows: DataFrame, target: DataFrame, obj: ObjectTable, job_time: Column | None) -> DataFrame:
    """Shape new rows like the target table: missing columns are null, the deleted
    flag false and the modification time ``job_time``."""
    cols = []
    for field in target.schema.fields:
        name = field.name
        if name == obj.id_col:
            cols.append(F.col("__rid").cast(field.dataType).alias(name))
        elif name == obj.deleted_col:
            cols.append(F.lit(False).alias(name))
        elif name == obj.modified_col and job_time is not None and name not in rows.columns:
            cols.append(job_time.cast(field.dataType).alias(name))
        elif name in rows.columns:
            cols.append(F.col(name).cast(field.dataType).alias(name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return rows.select(cols)


def bulk_insert(target: DataFrame, batch: DataFrame, *, job_id: str, order_col: str,
                required: Sequence[str] = (), max_lengths: Mapping[str, int] | None = None,
                unique_key: str | None = None, obj: ObjectTable = ObjectTable(),
                job_time: Column | None = None, run_id: str | None = None) -> BulkResult:
    """Insert batch rows as new objects. ``run_id`` is fresh unless given.

    A row fails ``REQUIRED`` when a ``required`` column is blank, ``TOO_LONG``
    when a text exceeds ``max_lengths``; with ``unique_key``, a later valid row
    with the same key fails ``DUPLICATE_IN_BATCH`` and a key already held by a
    live object fails ``ALREADY_EXISTS``. Passing rows get a new record id."""
    batch_cols = [c for c in batch.columns if c != order_col]
    checks = [(REQUIRED, blank(F.col(c))) for c in required]
    checks += [(TOO_LONG, F.length(F.col(c).cast("string")) > n) for c, n in (max_lengths or {}).items()]
    rows = batch.withColumn("__err", first_error(checks))
    if unique_key:
        rows = _mark_duplicates(rows, unique_key, order_col)
        live_keys = target.where(_live(target, obj)).select(F.col(unique_key).alias("__lk")).distinct()
        rows = rows.join(live_keys, rows[unique_key] == live_keys["__lk"], "left") \
            .withColumn("__err", F.when(F.col("__err").isNull() & F.col("__lk").isNotNull(),
                                        F.lit(ALREADY_EXISTS)).otherwise(F.col("__err"))).drop("__lk")
    rows = rows.withColumn("__rid", new_record_id(obj, job_id, run_id or uuid.uuid4().hex, F.col(order_col)))
    ledger = _ledger(rows, batch_cols, job_id, STATUS_INSERTED)
    inserted = _as_target_rows(rows.where(F.col("__err").isNull()), target, obj, job_time)
    return BulkResult(target.unionByName(inserted), ledger)


def bulk_upsert(target: DataFrame, batch: DataFrame, *, key: str, update_cols: Sequence[str],
                job_id: str, order_col: str, obj: ObjectTable = ObjectTable(),
                job_time: Column | None = None, run_id: str | None = None) -> BulkResult:
    """Update live objects whose ``key`` matches a batch row, else insert it.
    ``run_id`` is fresh unless given.

    Null keys fail ``REQUIRED``; a later row with a key already seen fails
    ``DUPLICATE_IN_BATCH``. A matching batch row updates every live object with
    that key: its non-null ``update_cols`` replace the stored values. The
    ledger's record id of an update is the smallest matched object id.
    Soft-deleted objects never match."""
    batch_cols = [c for c in batch.columns if c != order_col]
    rows = batch.withColumn("__err", first_error([(REQUIRED, F.col(key).isNull())]))
    rows = _mark_duplicates(rows, key, order_col)
    live = target.where(_live(target, obj))
    matches = live.groupBy(F.col(key).alias("__mk")).agg(F.min(obj.id_col).alias("__mid"))
    rows = rows.join(matches, rows[key] == matches["__mk"], "left").drop("__mk")
    rows = rows.withColumn("__rid", F.coalesce(F.col("__mid"), new_record_id(obj, job_id, run_id or uuid.uuid4().hex, F.col(order_col))))
    rows = rows.withColumn("__op", F.when(F.col("__err").isNotNull(), F.lit(None))
                           .when(F.col("__mid").isNotNull(), F.lit(STATUS_UPDATED))
                           .otherwise(F.lit(STATUS_INSERTED)))
    status = F.when(F.col("__err").isNull(), F.col("__op")).otherwise(F.lit(STATUS_FAILED))
    ledger = rows.select(*batch_cols, F.lit(job_id).alias("job_id"), status.alias("status"),
                         F.when(F.col("__err").isNull(), F.col("__rid")).alias("record_id"),
                         F.col("__err").alias("error"))
    winners = rows.where(F.col("__op") == STATUS_UPDATED) \
        .select(F.col(key).alias("__wk"), *[F.col(c).alias(f"__u_{c}") for c in update_cols])
    updated = _apply_updates(target, winners, target[key], "__wk", update_cols, obj, job_time)
    inserted = _as_target_rows(rows.where(F.col("__op") == STATUS_INSERTED), target, obj, job_time)
    return BulkResult(updated.unionByName(inserted), ledger)


def _apply_updates(target: DataFrame, winners: DataFrame, target_key: Column, winner_key: str,
                   update_cols: Sequence[str], obj: ObjectTable, job_time: Column | None) -> DataFrame:
    """Left-join live target rows to update rows and take non-null new values."""
    cond = (target_key == winners[winner_key]) & _live(target, obj)
    joined = target.join(winners, cond, "left")
    hit = F.col(winner_key).isNotNull()
    cols = []
    for field in target.schema.fields:
        name = field.name
        if name in update_cols:
            cols.append(F.coalesce(F.col(f"__u_{name}").cast(field.dataType), target[name]).alias(name))
        elif name == obj.modified_col and job_time is not None:
            cols.append(F.when(hit, job_time.cast(field.dataType)).otherwise(target[name]).alias(name))
        else:
            cols.append(target[name])
    return joined.select(cols)


def bulk_update(target: DataFrame, batch: DataFrame, *, job_id: str, order_col: str,
                obj: ObjectTable = ObjectTable(), job_time: Column | None = None) -> BulkResult:
    """Change the supplied columns of live objects matched by id.

    The batch holds the id column and the columns to change; a null value leaves
    the stored value alone. Null ids fail ``REQUIRED``, repeated ids
    ``DUPLICATE_IN_BATCH``, ids that are unknown or soft-deleted ``NOT_FOUND``."""
    idc = obj.id_col
    batch_cols = [c for c in batch.columns if c != order_col]
    update_cols = [c for c in batch_cols if c != idc]
    rows = batch.withColumn("__err", first_error([(REQUIRED, F.col(idc).isNull())]))
    rows = _mark_duplicates(rows, idc, order_col)
    live_ids = target.where(_live(target, obj)).select(F.col(idc).alias("__li"))
    rows = rows.join(live_ids, rows[idc] == live_ids["__li"], "left")
    rows = rows.withColumn("__err", F.when(F.col("__err").isNull() & F.col("__li").isNull(), F.lit(NOT_FOUND))
                           .otherwise(F.col("__err"))).withColumn("__rid", F.col(idc))
    ledger = _ledger(rows, batch_cols, job_id, STATUS_UPDATED)
    winners = rows.where(F.col("__err").isNull()).select(
        F.col(idc).alias("__wk"), *[F.col(c).alias(f"__u_{c}") for c in update_cols])
    return BulkResult(_apply_updates(target, winners, target[idc], "__wk", update_cols, obj, job_time), ledger)


def _delete_checks(target: DataFrame, batch: DataFrame, order_col: str, obj: ObjectTable,
                   live_only: bool) -> DataFrame:
    idc = obj.id_col
    rows = batch.withColumn("__err", first_error([(REQUIRED, F.col(idc).isNull())]))
    rows = _mark_duplicates(rows, idc, order_col)
    known = target.where(_live(target, obj)) if live_only else target
    known = known.select(F.col(idc).alias("__ki"))
    rows = rows.join(known, rows[idc] == known["__ki"], "left")
    return rows.withColumn("__err", F.when(F.col("__err").isNull() & F.col("__ki").isNull(), F.lit(NOT_FOUND))
                           .otherwise(F.col("__err"))).withColumn("__rid", F.col(idc)).drop("__ki")


def bulk_hard_delete(target: DataFrame, batch: DataFrame, *, job_id: str, order_col: str,
                     obj: ObjectTable = ObjectTable()) -> BulkResult:
    """Remove the listed objects (soft-deleted ones included). A repeated id is
    deleted once; its later rows fail ``DUPLICATE_IN_BATCH``. Unknown ids fail
    ``NOT_FOUND``."""
    rows = _delete_checks(target, batch, order_col, obj, live_only=False)
    batch_cols = [c for c in batch.columns if c != order_col]
    ledger = _ledger(rows, batch_cols, job_id, STATUS_DELETED)
    gone = rows.where(F.col("__err").isNull()).select(F.col(obj.id_col).alias("__gi"))
    remaining = target.join(gone, target[obj.id_col] == gone["__gi"], "left_anti")
    return BulkResult(remaining, ledger)


def bulk_soft_delete(target: DataFrame, batch: DataFrame, *, job_id: str, order_col: str,
                     obj: ObjectTable = ObjectTable(), job_time: Column | None = None) -> BulkResult:
    """Mark the listed live objects deleted; nothing is removed. Ids that are
    unknown or already deleted fail ``NOT_FOUND``; repeats ``DUPLICATE_IN_BATCH``."""
    rows = _delete_checks(target, batch, order_col, obj, live_only=True)
    batch_cols = [c for c in batch.columns if c != order_col]
    ledger = _ledger(rows, batch_cols, job_id, STATUS_DELETED)
    gone = rows.where(F.col("__err").isNull()).select(F.col(obj.id_col).alias("__gi"))
    joined = target.join(gone, target[obj.id_col] == gone["__gi"], "left")
    hit = F.col("__gi").isNotNull()
    cols = []
    for field in target.schema.fields:
        if field.name == obj.deleted_col:
            cols.append(F.when(hit, F.lit(True)).otherwise(target[field.name]).alias(field.name))
        elif field.name == obj.modified_col and job_time is not None:
            cols.append(F.when(hit, job_time.cast(field.dataType)).otherwise(target[field.name]).alias(field.name))
        else:
            cols.append(target[field.name])
    return BulkResult(joined.select(cols), ledger)


def outcome_summary(ledger: DataFrame) -> DataFrame:
    """Rows per job, status and error code."""
    return ledger.groupBy("job_id", "status", "error").agg(F.count(F.lit(1)).alias("n"))
