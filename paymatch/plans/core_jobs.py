"""Jobs over a folder of input tables: the reconciliation core.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that load or
rewrite the ledger write real batches under a fresh folder below
``spark.checkpoint.dir`` and return what they read back.

The input tables are:

* ``gateway_txn``: gateway log rows already bound to the 20 columns, with
  ``file_id`` and ``line_no``;
* ``gateway_lines``: raw text lines of further gateway files;
* ``acquirer_settlement``: settlement rows bound to the 53 columns, with
  ``file_id`` and ``row_no``;
* ``workbook_cells``: stored cells of further settlement workbooks;
* ``landing_files``: the landing folder listing;
* ``ledger_history`` / ``ledger_batches``: the stored ledger, one row per
  stored version and one per batch.

Ledger-shaped results pack the 20 gateway and 53 acquirer values into the
arrays ``gateway_values`` and ``acquirer_values`` (NULL elements kept).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER, ACQUIRER_COLUMNS, GATEWAY, GATEWAY_COLUMNS, LEDGER_COLUMNS
from paymatch.functions.keys import new_record_key, run_time
from paymatch.operators import matching
from paymatch.operators.ledger import Ledger, current_view, latest_per_key
from paymatch.operators.transforms import (
    as_value_arrays,
    clean_acquirer,
    clean_gateway,
    conform_to_schema,
    drop_control_records,
    rename_prefixes,
)
from paymatch.functions.codes import acquirer_type, gateway_type
from paymatch.plans.ingest import ingest, ingest_in_order, ingest_routed
from paymatch.plans.tables import read_table, work_dir
from paymatch.sources.gateway import line_shapes, parse_gateway_lines
from paymatch.sources.landing import route_files as route
from paymatch.sources.workbook import cells_to_rows, sheet_check

# Processing time used by the table jobs, so that repeated runs agree.
RUN_AT = dt.datetime(2026, 4, 2, 0, 0, 0)
# The acquirer batch of a routed load runs one hour after the gateway batch.
SECOND_RUN_AT = RUN_AT + dt.timedelta(hours=1)

GATEWAY_KEYS = ("file_id", "line_no")
ACQUIRER_KEYS = ("file_id", "row_no")


def _gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gateway_txn").select(*GATEWAY_KEYS, *GATEWAY_COLUMNS)


def _acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "acquirer_settlement").select(*ACQUIRER_KEYS, *ACQUIRER_COLUMNS)


def stored_ledger(spark: SparkSession, tables_dir: str, purpose: str = "ledger") -> Ledger:
    """The ledger described by ``ledger_history`` and ``ledger_batches``; new
    batches go to a fresh folder under the checkpoint root."""
    return Ledger.from_frames(read_table(spark, tables_dir, "ledger_history"),
                              read_table(spark, tables_dir, "ledger_batches"),
                              root=work_dir(spark, purpose))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_view(read_table(spark, tables_dir, "ledger_history"),
                        read_table(spark, tables_dir, "ledger_batches"))


# ------------------------------------------------------------------ sources
def scan_gateway_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw gateway log lines parsed into the 20 positional text columns."""
    return parse_gateway_lines(read_table(spark, tables_dir, "gateway_lines"))


def scan_acquirer_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook cells bound to the 53 acquirer columns from Sheet1, row 2 on."""
    rows = cells_to_rows(read_table(spark, tables_dir, "workbook_cells"))
    return rows.select("file_id", "row_no", *ACQUIRER_COLUMNS)


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file classified as gateway, acquirer or unsupported."""
    return route(read_table(spark, tables_dir, "landing_files").select("file_id", "path"))


def gateway_line_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count and shape of every raw gateway line."""
    return line_shapes(read_table(spark, tables_dir, "gateway_lines"))


def workbook_sheet_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: data sheet present, data rows, stray and error cells."""
    return sheet_check(read_table(spark, tables_dir, "workbook_cells")).select(
        "file_id", "has_sheet1", "sheet1_index", "data_rows", "cells_past_ba", "error_cells", "status")


# ------------------------------------------------------------ row operators
def drop_control_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway detail rows with header, trailer and untyped records removed."""
    return drop_control_records(_gateway(spark, tables_dir))


def map_gateway_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway message type codes in the shared vocabulary."""
    g = read_table(spark, tables_dir, "gateway_txn")
    return g.select(*GATEWAY_KEYS, gateway_type().alias("gateway_transaction_message_type"))


def map_acquirer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer transaction type labels in the shared vocabulary."""
    a = read_table(spark, tables_dir, "acquirer_settlement")
    return a.select(*ACQUIRER_KEYS, acquirer_type().alias("acquirer_transaction_type"))


def conform_to_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway rows widened to the 75-column ledger layout."""
    return as_value_arrays(conform_to_schema(_gateway(spark, tables_dir)))


def rename_prefixes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer rows with their columns renamed to the short acq_ prefix."""
    return rename_prefixes(_acquirer(spark, tables_dir))


def assign_record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random UUID surrogate key for every acquirer row."""
    return read_table(spark, tables_dir, "acquirer_settlement").select(
        *ACQUIRER_KEYS, new_record_key().alias("record_key"))


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean gateway row stamped with the run's single processing time."""
    return clean_gateway(_gateway(spark, tables_dir)).select(*GATEWAY_KEYS, run_time(RUN_AT).alias("ts"))


def count_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared acquirer rows per settlement file, plus the batch total
    (file_id NULL), as one grouping-sets aggregation."""
    a = read_table(spark, tables_dir, "acquirer_settlement").select("file_id")
    return a.rollup("file_id").agg(F.count(F.lit(1)).alias("rows"))


# ----------------------------------------------------------------- matching
def _matched(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    if feed is GATEWAY:
        batch, keep = clean_gateway(_gateway(spark, tables_dir)), GATEWAY_KEYS
    else:
        batch, keep = clean_acquirer(_acquirer(spark, tables_dir)), ACQUIRER_KEYS
    return matching.match_to_ledger(batch, _current(spark, tables_dir), feed, keep)


def match_gateway_to_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean gateway rows left-joined to the ledger's acquirer half."""
    return _matched(spark, tables_dir, GATEWAY).select(*GATEWAY_KEYS, "record_key")


def match_acquirer_to_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer rows left-joined to the ledger's gateway half."""
    return _matched(spark, tables_dir, ACQUIRER).select(*ACQUIRER_KEYS, "record_key")


def coalesce_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean gateway row merged into each ledger row it matches."""
    joined = _matched(spark, tables_dir, GATEWAY).where(F.col("record_key").isNotNull())
    merged = matching.coalesce_merge(joined, GATEWAY, GATEWAY_KEYS)
    return as_value_arrays(merged, keep_before=list(GATEWAY_KEYS), keep_between=["record_key"])


def inherit_record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored key for matched gateway rows, a fresh key for the others."""
    return matching.inherit_record_key(_matched(spark, tables_dir, GATEWAY), GATEWAY_KEYS)


# ------------------------------------------------------------------- ledger
def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ledger: latest committed version of every record key."""
    return as_value_arrays(_current(spark, tables_dir))


def latest_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of every key over all stored batches, committed or not."""
    latest = latest_per_key(read_table(spark, tables_dir, "ledger_history"))
    return as_value_arrays(latest, keep_before=["batch_seq"])


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` current rows with the smallest record keys (a top-k, so the
    sample is repeatable)."""
    return as_value_arrays(_current(spark, tables_dir).orderBy("record_key").limit(n))


def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the rows of unfinished batches as a new batch and read back the
    current ledger: known keys replaced, new keys inserted, the rest kept."""
    ledger = stored_ledger(spark, tables_dir, "upsert")
    pending = ledger.history.join(ledger.batches.where(~F.col("committed")).select("batch_seq"),
                                  "batch_seq", "left_semi")
    incoming = latest_per_key(pending).select(*LEDGER_COLUMNS)
    after = ledger.append(incoming, feed="upsert", written_at=RUN_AT)
    return as_value_arrays(after.current())


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the current view as batch 1 of a new ledger and read it back."""
    ledger = stored_ledger(spark, tables_dir, "ledger")
    compacted = ledger.compact(work_dir(spark, "compacted"))
    reopened = Ledger.open(spark, compacted.root)
    return as_value_arrays(reopened.current(with_version=True), keep_before=["batch_seq"])


def resume_after_failed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished batches, the files to load again and the next batch number."""
    ledger = Ledger.from_frames(read_table(spark, tables_dir, "ledger_history"),
                                read_table(spark, tables_dir, "ledger_batches"))
    return ledger.pending_batches()


def pending_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that route to a feed and no committed batch loaded yet,
    in load order (modified_at, then path)."""
    from paymatch.operators.ordering import global_rank

    files = read_table(spark, tables_dir, "landing_files")
    routes = route(files.select("file_id", "path")).where(F.col("feed") != "unsupported")
    loaded = (read_table(spark, tables_dir, "ledger_batches")
              .where(F.col("committed")).select(F.col("source_path").alias("path")))
    todo = (routes.join(files.select("file_id", "modified_at"), "file_id")
            .join(loaded, "path", "left_anti"))
    ranked = global_rank(todo, ["modified_at", "path"], "load_order")
    return ranked.select("file_id", "path", "feed", "modified_at", F.col("load_order").cast("int"))


# ---------------------------------------------------------------- pipelines
def ingest_gateway_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All gateway log rows loaded as one batch onto the stored ledger."""
    result = ingest(stored_ledger(spark, tables_dir, "ingest"), _gateway(spark, tables_dir),
                    GATEWAY, RUN_AT, source_path="gateway_txn")
    return as_value_arrays(result.ledger.current())


def ingest_acquirer_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All acquirer settlement rows loaded as one batch onto the stored ledger."""
    result = ingest(stored_ledger(spark, tables_dir, "ingest"), _acquirer(spark, tables_dir),
                    ACQUIRER, RUN_AT, source_path="acquirer_settlement", count_rows=True)
    return as_value_arrays(result.ledger.current())


def bootstrap_ledger_from_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new ledger created from the gateway log."""
    fresh = Ledger.empty(spark, work_dir(spark, "bootstrap"))
    result = ingest(fresh, _gateway(spark, tables_dir), GATEWAY, RUN_AT, source_path="gateway_txn")
    return as_value_arrays(result.ledger.current())


def bootstrap_ledger_from_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new ledger created from the acquirer settlement rows."""
    fresh = Ledger.empty(spark, work_dir(spark, "bootstrap"))
    result = ingest(fresh, _acquirer(spark, tables_dir), ACQUIRER, RUN_AT,
                    source_path="acquirer_settlement", count_rows=True)
    return as_value_arrays(result.ledger.current())


def ingest_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the landing files, then load all gateway files as one batch and
    all acquirer files as a second."""
    routes = route(read_table(spark, tables_dir, "landing_files").select("file_id", "path"))
    result = ingest_routed(stored_ledger(spark, tables_dir, "landing"), routes,
                           _gateway(spark, tables_dir), _acquirer(spark, tables_dir),
                           RUN_AT, SECOND_RUN_AT)
    return as_value_arrays(result.ledger.current())


def ingest_files_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing files one at a time, in arrival order."""
    files = read_table(spark, tables_dir, "landing_files")
    routes = route(files.select("file_id", "path"))
    gw, acq = _gateway(spark, tables_dir), _acquirer(spark, tables_dir)
    with_rows = (routes.where(F.col("feed") == "gateway").join(gw.select("file_id").distinct(), "file_id", "left_semi")
                 .unionByName(routes.where(F.col("feed") == "acquirer")
                              .join(acq.select("file_id").distinct(), "file_id", "left_semi")))
    order = (with_rows.join(files.select("file_id", "modified_at"), "file_id")
             .orderBy("modified_at", "path").select("file_id", "path", "feed"))
    listing = [(r.file_id, r.path, r.feed) for r in order.collect()]
    final = ingest_in_order(stored_ledger(spark, tables_dir, "in-order"), listing, gw, acq, RUN_AT)
    return as_value_arrays(final.current())
