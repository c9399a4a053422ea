"""Jobs over a small folder of made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_COLUMNS, ACQUIRER_SCHEMA, GATEWAY_COLUMNS, GATEWAY_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from paymatch.plans import core_jobs, report_jobs
from tests.helpers import acquirer_row, gateway_row

T0 = dt.datetime(2026, 2, 1)


def ledger_row(key, **values):
    found = {"record_key": key, "ts": T0, **values}
    return tuple(found.get(c) for c in LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Builds a folder of tables; rows: (file, line, *feed row)."""
    def build(gateway=(), acquirer=(), history=(), committed=(1, 2), landing=()):
        folder = str(tmp_path_factory.mktemp("tables"))

        def write(name, rows, schema):
            spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")

        write("gateway_txn", gateway, "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in GATEWAY_SCHEMA.names))
        write("acquirer_settlement", acquirer, "file_id bigint, row_no bigint, " + ", ".join(f"{c} string" for c in ACQUIRER_SCHEMA.names))
        write("ledger_history", history, "batch_seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA))
        write("ledger_batches", [(n, "gateway" if n % 2 else "acquirer", f"/in/{n}", T0 + dt.timedelta(days=n), n in committed) for n in (1, 2, 3)],
              "batch_seq bigint, feed string, source_path string, written_at timestamp, committed boolean")
        write("landing_files", landing, "file_id bigint, path string, size_bytes bigint, modified_at timestamp")
        return folder
    return build


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


SETTLED = dict(acquirer_retrieval_reference_number="1", acquirer_transaction_type="Sale", acquirer_submitted_amount="5", gateway_card_number="old")


def test_matching_jobs(spark, tables):
    folder = tables(
        gateway=[(1, 1, *gateway_row("1", "03", "9")), (1, 2, *gateway_row("1", "04", "9")), (1, 3, *gateway_row(None, "03", "9")),
                 (1, 4, *gateway_row("1", "03", "9", record_type="T"))],
        acquirer=[(2, 2, *acquirer_row("7", "Credit/Return", "1")), (2, 3, *acquirer_row("7", "Sale", "1"))],
        history=[(1, *ledger_row("a", **SETTLED)), (2, *ledger_row("b", **SETTLED)),
                 (2, *ledger_row("c", gateway_retrieval_reference_number="7", gateway_transaction_message_type="Refund")),
                 (3, *ledger_row("never", **SETTLED))])
    assert rows(core_jobs.match_gateway_to_acquirer(spark, folder)) == [(1, 1, "a"), (1, 1, "b"), (1, 2, None), (1, 3, None)]
    assert rows(core_jobs.match_acquirer_to_gateway(spark, folder)) == [(2, 2, "c"), (2, 3, None)]
    merged = core_jobs.coalesce_merge(spark, folder).collect()
    card, amount = (GATEWAY_COLUMNS.index(f"gateway_{c}") for c in ("card_number", "transaction_amount"))
    assert {(r["record_key"], r["gateway_values"][card], r["gateway_values"][amount], r["acquirer_values"][ACQUIRER_COLUMNS.index("acquirer_submitted_amount")])
            for r in merged} == {("a", "old", "9", "5"), ("b", "old", "9", "5")} and len(merged) == 2
    keys = core_jobs.inherit_record_key(spark, folder).collect()
    assert sorted((r["line_no"], r["matched"]) for r in keys) == [(1, True), (1, True), (2, False), (3, False)]
    assert {r["record_key"] for r in keys if r["matched"]} == {"a", "b"} and len({r["record_key"] for r in keys}) == 4


def test_ledger_jobs(spark, tables):
    folder = tables(history=[(1, *ledger_row("a", gateway_card_number="1")), (2, *ledger_row("a", gateway_card_number="2")), (1, *ledger_row("b")),
                             (3, *ledger_row("a", gateway_card_number="3")), (3, *ledger_row("c")), (3, *ledger_row("a", gateway_card_number=None))])

    def cards(df):
        return {r["record_key"]: r["gateway_values"][GATEWAY_COLUMNS.index("gateway_card_number")] for r in df.collect()}

    assert cards(core_jobs.scan_ledger(spark, folder)) == {"a": "2", "b": None}
    assert cards(core_jobs.preview_rows(spark, folder, n=1)) == {"a": "2"}
    assert cards(core_jobs.upsert_ledger(spark, folder)) == {"a": "3", "b": None, "c": None}
    assert rows(report_jobs.ledger_batch_effects(spark, folder)) == [(1, True, 2, 2, 0), (2, True, 1, 0, 1), (3, False, 3, 1, 1)]


def test_short_names_of_columns(spark, tables):
    names = core_jobs.rename_prefixes_job(spark, tables()).columns
    assert names[:3] == ["file_id", "row_no", "acq_submitted_date"] and "acq_acq_reference_number" in names and len(names) == 55


def test_files_in_order_see_what_was_loaded_before(spark, tables):
    landing = [(1, "/in/b.xlsx", 1, T0 + dt.timedelta(hours=2)), (2, "/in/a.csv", 1, T0 + dt.timedelta(hours=1)), (3, "/in/c.json", 1, T0)]
    folder = tables(gateway=[(2, 1, *gateway_row("1", "03", "9")), (3, 1, *gateway_row("2", "03", "9"))],
                    acquirer=[(1, 2, *acquirer_row("1", "Sale", "9"))], landing=landing)
    loaded = core_jobs.ingest_files_in_order(spark, folder).collect()
    assert len(loaded) == 1 and loaded[0]["gateway_values"][0] == "D" and "Sale" in loaded[0]["acquirer_values"]
    assert loaded[0]["ts"] == core_jobs.RUN_AT + dt.timedelta(seconds=2)


def test_gateway_reports(spark, tables):
    at = dict(merchant_id="M", local_date="20260301", local_time="101500", acquirer_id="A")
    dcc = dict(dcc_indicator="Y", dcc_currency="EUR")
    folder = tables(gateway=[
        (1, 1, *gateway_row(None, None, None, record_type="H", local_date="20260302")),
        (1, 2, *gateway_row("000000000001", "01", "5.00", response_code="00", **at)),
        (1, 3, *gateway_row("000000000001", "03", "5.00", response_code="00", **at)),
        (1, 4, *gateway_row("000000000002", "01", "7", response_code="00", **at)),
        (1, 5, *gateway_row("000000000003", "01", "7.00", response_code="05", **at)),
        (1, 6, *gateway_row("000000000003", "01", "7.00", response_code="05", record_sequence="9", **at)),
        (1, 7, *gateway_row("000000000004", "03", "10", dcc_amount="9.02", dcc_rate="0.9", **dcc, merchant_id="N")),
        (1, 8, *gateway_row("000000000005", "03", "10", dcc_amount="9.01", dcc_rate="0.9", **dcc, merchant_id=" "))])
    assert rows(report_jobs.authorization_outcomes(spark, folder)) == [("M", 2, 1, 0, 1)]
    hour = dt.datetime(2026, 3, 1, 10)
    assert rows(report_jobs.hourly_volume_by_acquirer(spark, folder)) == [("A", hour, "Authorization", 4, D("26.00")), ("A", hour, "Sale", 1, D("5.00"))]
    assert rows(report_jobs.top_merchants_by_volume(spark, folder)) == [(1, " ", 1, D("10.00")), (2, "N", 1, D("10.00")), (3, "M", 1, D("5.00"))]
    assert rows(report_jobs.dcc_usage_summary(spark, folder)) == [("EUR", 2, D("18.03"), 0.9, 0.9, 0.9)]
    assert rows(report_jobs.dcc_amount_check(spark, folder), "line_no", "expected") == [(7, D("9.00"))]
    assert rows(report_jobs.late_gateway_rows(spark, folder), "line_no", "days_late") == [(n, 1) for n in range(2, 7)]
    assert rows(report_jobs.duplicate_line_report(spark, folder)) == [(1, 6, 5)]
    assert rows(report_jobs.duplicate_match_key_report(spark, folder)) == [("gateway", "000000000003", "Authorization", 2, 1)]


def test_settlement_reports(spark, tables):
    def sale(n, rrn="1", kind="Sale", amount="5", **extra):
        return 1, n, *acquirer_row(rrn, kind, amount, **{"merchant_id": "M ", "transaction_date": "2026-03-01", "deposit_date": f"2026-03-0{n}", **extra})

    revenue = {f"total_{who}_revenue": v for who, v in (("transaction", "4"), ("acquirer", "1"), ("planet", "1"), ("merchant", "1"), ("other_participant", "0.5"))}
    folder = tables(acquirer=[
        sale(2, merchant_name="Café  Ä", batch_id="B", batch_amount="10", actual_interchange_fee="1.5", planned_interchange_fee="1", card_type="V"),
        sale(3, merchant_name=" café ä", batch_id="B", batch_amount="10.00", actual_interchange_fee="x", planned_interchange_fee="1", card_type="V"),
        sale(5, rrn="2", merchant_name="Other", batch_id="C", batch_amount="9", **revenue),
        sale(6, kind="Sale Chargeback", amount="4", merchant_id=None), sale(7, kind="Sale Representment", merchant_id=None), sale(8, rrn="3", kind="Sale Chargeback", merchant_id=None)])
    assert (None, "V", 2, D("1.50"), D("2.00"), D("-0.50"), -0.25) in rows(report_jobs.interchange_fee_variance(spark, folder))
    assert rows(report_jobs.settlement_lag_by_merchant(spark, folder)) == [("M", 3, 1, 4, 2, 7 / 3)]
    assert rows(report_jobs.batch_total_check(spark, folder)) == [("B", 2, D("10.00"), D("10.00"), D("0.00"), "ok"), ("C", 1, D("9.00"), D("5.00"), D("4.00"), "mismatch")]
    assert rows(report_jobs.revenue_split_check(spark, folder)) == [(1, 5, D("4.00"), D("3.50"), D("0.50"))]
    assert rows(report_jobs.chargeback_sale_link(spark, folder)) == [
        (1, 6, "1", 1, 2, D("5.00"), D("4.00"), True), (1, 8, "3", None, None, None, D("5.00"), False)]
    assert rows(report_jobs.merchant_name_variants(spark, folder)) == [("M", 3, 3, 2, "café ä")]


def test_ledger_reports(spark, tables):
    gateway = dict(gateway_record_type="D", gateway_transaction_message_type="Sale", gateway_merchant_id="M")
    folder = tables(history=[
        (1, *ledger_row("a", **gateway, gateway_transaction_amount="5", acquirer_submitted_amount="5.00")),
        (1, *ledger_row("b", **gateway, gateway_transaction_amount="5", acquirer_submitted_amount="4.5")),
        (1, *ledger_row("c", **gateway, gateway_transaction_amount="7", gateway_local_date="20260227")),
        (1, *ledger_row("d", acquirer_transaction_type="Refund", acquirer_submitted_amount="3", acquirer_deposit_date="2026-02-01")), (1, *ledger_row("e"))])
    assert rows(report_jobs.match_status_summary(spark, folder)) == [
        ("acquirer_only", "Refund", 1, None, D("3.00")), ("empty", None, 1, None, None), ("gateway_only", "Sale", 1, D("7.00"), None), ("matched", "Sale", 2, D("10.00"), D("9.50"))]
    assert rows(report_jobs.amount_mismatch_report(spark, folder), "record_key", "difference") == [("b", D("-0.50"))]
    assert rows(report_jobs.unmatched_acquirer_report(spark, folder)) == [("Refund", "2026-02-01", 1, D("3.00"), 1)]
    assert rows(report_jobs.unmatched_gateway_aging(spark, folder).select("merchant_id", "n_rows", F.col("amount"))) == [("M", 1, D("7.00"))]


def test_values_end_where_the_text_ends(spark):
    from paymatch.functions.parsing import amount, compact_date, plain_decimal, valid_rrn

    texts = spark.createDataFrame([("5\n", "20260301\n", "000000000001\n"), ("5", "20260301", "000000000001")], "a string, d string, r string")
    got = texts.select(amount("a"), plain_decimal("a"), compact_date("d"), valid_rrn("r")).collect()
    assert sorted(map(tuple, got), key=str) == [(D("5.00"), D("5.00"), dt.date(2026, 3, 1), True), (None, None, None, False)]
