"""Plan shapes of the core jobs: built-in expressions only, no cartesian
products, filters and column pruning reaching the scan."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paymatch.feeds import  GATEWAY_COLUMNS
from paymatch.operators.drift import column_drift
from paymatch.operators.model import match_likelihood
from paymatch.plans import core_jobs, report_jobs
from tests.helpers import acquirer_df, acquirer_row, gateway_df, gateway_row

JOBS = [core_jobs.scan_ledger, core_jobs.match_gateway_to_acquirer, core_jobs.match_acquirer_to_gateway,
        core_jobs.coalesce_merge, core_jobs.drop_control_records_job, core_jobs.scan_gateway_csv,
        core_jobs.scan_acquirer_workbook, report_jobs.match_status_summary, report_jobs.card_velocity,
        report_jobs.stale_authorizations, report_jobs.duplicate_charge_detection,
        report_jobs.feed_reconciliation_summary, report_jobs.fuzzy_rematch_unmatched]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_cartesian_product(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = core_jobs.map_gateway_type(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "gateway_card_number" not in read_schema
    dropped = core_jobs.drop_control_records_job(spark, os.path.join(data_dir, "sf0.001"))
    assert "PushedFilters: [" in _plan(dropped)


def test_version_resolution_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(core_jobs.scan_ledger(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scored_pairs_are_not_joined_again(spark):
    # Made-up payments of one card: one pair has equal reference numbers, the others do not.
    same = {"merchant_id": "M", "card_number": "411111******1111"}
    gateway = gateway_df(spark, [gateway_row(r, "03", "10", local_date="20260301", **same) for r in ("1", "2")])
    acquirer = acquirer_df(spark, [acquirer_row(r, "Sale", "10", transaction_date="2026-03-01", **same) for r in ("1", "3")])
    scored = match_likelihood(gateway.select(F.lit(1).alias("file_id"), F.lit(1).alias("line_no"), "*"),
                              acquirer.select(F.lit(2).alias("file_id"), F.lit(2).alias("row_no"), "*"))
    assert [(r["gateway_rrn"], r["acquirer_rrn"]) for r in scored.collect()] == [("2", "3")]
    assert "Inner" not in _plan(scored)


def test_column_shapes_are_not_one_expression_for_all_columns(spark):
    rows = gateway_df(spark, [gateway_row("1", "03", "10", merchant_id="Zoë 12"), gateway_row("2", "03", "20", merchant_id="Ab 77")])
    found = column_drift(rows.withColumn("file_id", F.lit(1)), GATEWAY_COLUMNS)
    assert not any("regexp_replace" in line for line in _plan(found).splitlines() if "explode(" in line)
    assert found.where("column_name = 'gateway_merchant_id'").first()["n_shapes"] == 1
