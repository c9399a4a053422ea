"""Jobs over a folder of input tables: checks, reports and estimates.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; see
``paymatch.plans.core_jobs`` for the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_COLUMNS, GATEWAY_COLUMNS
from paymatch.operators import approx, card_testing, drift, gateway_reports as gw, graph, lookalikes, model, pairing
from paymatch.operators import reconciliation as rec, settlement as st, timeline
from paymatch.operators.ledger import committed_rows, current_view
from paymatch.plans.tables import read_table, work_dir


def _gateway(spark, tables_dir):
    return read_table(spark, tables_dir, "gateway_txn")


def _acquirer(spark, tables_dir):
    return read_table(spark, tables_dir, "acquirer_settlement")


def _current(spark, tables_dir):
    return current_view(read_table(spark, tables_dir, "ledger_history"),
                        read_table(spark, tables_dir, "ledger_batches"))


# ------------------------------------------------------------- settlement
def merchant_daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled totals per merchant, deposit day and currency, with fees."""
    return st.merchant_daily_settlement(_acquirer(spark, tables_dir))


def interchange_fee_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against planned interchange fees per fee program and card type."""
    return st.interchange_fee_variance(_acquirer(spark, tables_dir))


def chargeback_ratio_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargebacks per settled sale, per merchant."""
    return st.chargeback_ratio_by_merchant(_acquirer(spark, tables_dir))


def settlement_lag_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between transaction and deposit per merchant."""
    return st.settlement_lag_by_merchant(_acquirer(spark, tables_dir))


def batch_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated settlement batch totals against their rows."""
    return st.batch_total_check(_acquirer(spark, tables_dir))


def settlement_currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled against cardholder amounts per currency pair, with exchange differences."""
    return st.currency_exposure(_acquirer(spark, tables_dir))


def transaction_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each card transaction was authorised, sold, settled, refunded or disputed."""
    return timeline.transaction_timeline(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def revenue_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement rows whose revenue shares do not add up."""
    return st.revenue_split_check(_acquirer(spark, tables_dir))


def chargeback_sale_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargebacks linked to their original sales."""
    return st.chargeback_sale_link(_acquirer(spark, tables_dir))


def merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name spellings per merchant and a canonical form."""
    return st.merchant_name_variants(_acquirer(spark, tables_dir))


def normalize_acquirer_rrn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreadsheet-damaged RRNs repaired or flagged."""
    return st.normalize_rrn(_acquirer(spark, tables_dir))


def _quarantine(spark: SparkSession, checked: DataFrame, keys: list[str], columns: list[str],
                purpose: str) -> DataFrame:
    """Write loadable rows and quarantined rows (with reasons) to separate
    outputs, then report every row from what was written."""
    out = work_dir(spark, purpose)
    checked.where(F.col("valid")).select(*keys, *columns).write.parquet(f"{out}/valid")
    checked.where(~F.col("valid")).select(*keys, *columns, "reasons").write.parquet(f"{out}/quarantined")
    valid = spark.read.parquet(f"{out}/valid").select(
        *keys, F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(f"{out}/quarantined").select(*keys, F.lit(False).alias("valid"), "reasons")
    return valid.unionByName(bad)


def acquirer_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement rows split into loadable and quarantined, with reasons."""
    checked = st.acquirer_reasons(_acquirer(spark, tables_dir))
    return _quarantine(spark, checked, ["file_id", "row_no"], ACQUIRER_COLUMNS, "acquirer-quarantine")


def gateway_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway body rows split into loadable and quarantined, with reasons."""
    checked = gw.gateway_reasons(_gateway(spark, tables_dir))
    return _quarantine(spark, checked, ["file_id", "line_no"], GATEWAY_COLUMNS, "gateway-quarantine")


# ----------------------------------------------------------------- gateway
def authorization_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved authorizations completed, reversed or open, per merchant."""
    return gw.authorization_outcomes(_gateway(spark, tables_dir))


def stale_authorizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved authorizations with no sale or reversal within seven days."""
    return gw.stale_authorizations(_gateway(spark, tables_dir))


def decline_rate_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily authorization decline rate per terminal."""
    return gw.decline_rate_by_terminal(_gateway(spark, tables_dir))


def hourly_volume_by_acquirer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts and amounts per acquirer and transaction type."""
    return gw.hourly_volume_by_acquirer(_gateway(spark, tables_dir))


def top_merchants_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty merchants with the largest sale volume."""
    return gw.top_merchants_by_volume(_gateway(spark, tables_dir))


def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used five or more times within one hour."""
    return gw.card_velocity(_gateway(spark, tables_dir))


def duplicate_charge_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable double charges within ten minutes."""
    return gw.duplicate_charges(_gateway(spark, tables_dir))


def dcc_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dynamic currency conversion use per cardholder currency."""
    return gw.dcc_usage_summary(_gateway(spark, tables_dir))


def dcc_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DCC amounts that disagree with amount x rate."""
    return gw.dcc_amount_check(_gateway(spark, tables_dir))


def mask_card_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway card numbers with full numbers masked."""
    return gw.mask_card_numbers(_gateway(spark, tables_dir))


def trailer_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gateway file's trailer count against its body rows."""
    return gw.trailer_count_check(_gateway(spark, tables_dir))


def late_gateway_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows dated before their file's header date."""
    return gw.late_gateway_rows(_gateway(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated transaction lines inside one gateway file."""
    return gw.duplicate_line_report(_gateway(spark, tables_dir))


def amount_outliers_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales far from their merchant's median amount."""
    return gw.amount_outliers_by_merchant(_gateway(spark, tables_dir))


def card_testing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards on which declined small amounts lead up to an approved larger one."""
    return card_testing.card_testing_runs(_gateway(spark, tables_dir))


def feed_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each file's columns look different from those of the other files."""
    return drift.feed_column_drift(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


# ----------------------------------------------------------- estimates
def approx_distinct_cards_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant."""
    return approx.approx_distinct_cards_per_merchant(_gateway(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile sale amounts per merchant."""
    return approx.approx_amount_quantiles(_gateway(spark, tables_dir))


def approx_heavy_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals with at least 1% of the gateway traffic."""
    return approx.approx_heavy_terminals(_gateway(spark, tables_dir))


# ---------------------------------------------------------- reconciliation
def duplicate_match_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys repeated within a feed."""
    return rec.duplicate_match_key_report(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def resent_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files delivered twice under different names."""
    return rec.resent_file_detection(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def feed_reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys found in both feeds, one or neither, per type."""
    return rec.feed_reconciliation_summary(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def fuzzy_rematch_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched sales paired on merchant, card ending, amount and date."""
    return rec.fuzzy_rematch(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def assign_unmatched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best free partner in the other feed for each sale without a counterpart."""
    return pairing.assign_partners(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def combined_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlements that are the sum of several purchases on one card."""
    return pairing.combined_settlements(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def match_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger by match state and transaction type."""
    return rec.match_status_summary(_current(spark, tables_dir))


def amount_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched ledger rows whose amounts differ."""
    return rec.amount_mismatch_report(_current(spark, tables_dir))


def unmatched_gateway_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsettled gateway sales by merchant and age bucket."""
    return rec.unmatched_gateway_aging(_current(spark, tables_dir))


def unmatched_acquirer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement rows without gateway counterpart, per type and deposit date."""
    return rec.unmatched_acquirer_report(_current(spark, tables_dir))


def ledger_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger key's versions and when it matched."""
    committed = committed_rows(read_table(spark, tables_dir, "ledger_history"),
                               read_table(spark, tables_dir, "ledger_batches"))
    return rec.ledger_version_history(committed)


def ledger_batch_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, inserted keys and updated keys per ledger batch."""
    return rec.ledger_batch_effects(read_table(spark, tables_dir, "ledger_history"),
                                    read_table(spark, tables_dir, "ledger_batches"))


def terminal_merchant_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants and terminals grouped into linked components."""
    nodes, edges = graph.merchant_terminal_edges(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))
    return graph.connected_components(nodes, edges)


def match_likelihood_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs of unmatched rows scored by a learned match model."""
    return model.match_likelihood(_gateway(spark, tables_dir), _acquirer(spark, tables_dir))


def merchant_name_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that may be registered twice, by equal or nearly equal names."""
    return lookalikes.merchant_name_lookalikes(_acquirer(spark, tables_dir))
