"""Queries against their DuckDB reference statements on the sf0.01 tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from paymatch.operators.reference_sql import reference_sql
from paymatch.plans import core_jobs, report_jobs

JOBS = {
    "drop_control_records": core_jobs.drop_control_records_job,
    "map_gateway_type": core_jobs.map_gateway_type,
    "map_acquirer_type": core_jobs.map_acquirer_type,
    "count_batch_rows": core_jobs.count_batch_rows,
    "route_files": core_jobs.route_files,
    "trailer_count_check": report_jobs.trailer_count_check,
    "decline_rate_by_terminal": report_jobs.decline_rate_by_terminal,
    "chargeback_ratio_by_merchant": report_jobs.chargeback_ratio_by_merchant,
    "merchant_daily_settlement": report_jobs.merchant_daily_settlement,
    "normalize_acquirer_rrn": report_jobs.normalize_acquirer_rrn,
    "feed_reconciliation_summary": report_jobs.feed_reconciliation_summary,
    "ledger_version_history": report_jobs.ledger_version_history,
}

TABLES = ["gateway_txn", "acquirer_settlement", "landing_files", "ledger_history", "ledger_batches"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = JOBS[name](spark, tables)
    assert len(got.columns) == len(con.execute(reference_sql()[name]).description)
    assert _rows(got.collect()) == _rows(expected)


def test_every_reference_statement_has_a_query():
    assert set(reference_sql()) == set(JOBS)
