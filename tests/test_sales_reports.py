"""Reports on unmatched sales, card testing, column drift and the life of transactions,
compared with plain calculations on small made-up feeds."""

import datetime as dt
import itertools
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from paymatch.operators.drift import column_drift
from paymatch.operators.pairing import assign_partners, combined_settlements, fewest_parts
from paymatch.operators.settlement import currency_exposure
from paymatch.operators.timeline import transaction_timeline
from tests.helpers import acquirer_df, acquirer_row, gateway_df, gateway_row


def numbered(df, name):
    """One file whose rows are numbered in the order given."""
    return df.coalesce(1).withColumn("file_id", F.lit(1).cast("bigint")).withColumn(name, F.monotonically_increasing_id() + 1)


def sales_feeds(spark, g, a):
    """g, a: (merchant, card ending, day of March, amount) without usable reference numbers."""
    gateway = gateway_df(spark, [gateway_row(None, "03", v, merchant_id=m, card_number="400000" + c, local_date=f"202603{d:02d}")
                                 for m, c, d, v in g])
    acquirer = acquirer_df(spark, [acquirer_row(None, "Sale", v, merchant_id=m + " ", card_number="4***" + c,
                                                transaction_date=f"2026-03-{d:02d}") for m, c, d, v in a])
    return numbered(gateway, "line_no"), numbered(acquirer, "row_no")


def test_partners_equal_those_of_a_plain_calculation(spark):
    rng = random.Random(5)

    def sales(n):
        return [(rng.choice("MN"), rng.choice(["1111", "2222"]), rng.randint(1, 4), f"{rng.choice([5, 6, 7, 9])}.{rng.choice(['5', '50', '10'])}")
                for _ in range(n)]

    g, a = sales(40), sales(35)
    pairs = sorted((abs(Decimal(y[3]) - Decimal(x[3])), abs(x[2] - y[2]), i, j) for (i, x), (j, y) in
                   itertools.product(enumerate(g, 1), enumerate(a, 1)) if x[:2] == y[:2] and abs(x[2] - y[2]) <= 1)
    taken, used = set(), set()
    for _, days, i, j in pairs:
        if not {("g", i), ("a", j)} & used:
            used |= {("g", i), ("a", j)}
            taken.add((i, j, Decimal(a[j - 1][3]) - Decimal(g[i - 1][3]), days))
    got = assign_partners(*sales_feeds(spark, g, a)).collect()
    assert {(r["gateway_line_no"], r["acquirer_row_no"], r["amount_difference"], r["days_apart"]) for r in got} == taken
    assert len(got) == len(taken)


def test_sales_with_a_counterpart_get_no_partner(spark):
    own = dict(merchant_id="M", card_number="4111", local_date="20260301")
    gateway = numbered(gateway_df(spark, [gateway_row("000000000012", "03", "5", **own), gateway_row("7", "03", "5", **own)]), "line_no")
    acquirer = numbered(acquirer_df(spark, [acquirer_row("12.0", "Sale", "5", merchant_id="M", card_number="4111", transaction_date="2026-03-01"),
                                            acquirer_row("0", "Sale", "5", merchant_id="M", card_number="111", transaction_date="2026-03-01")]), "row_no")
    assert assign_partners(gateway, acquirer).count() == 0


def test_fewest_parts():
    assert fewest_parts([5, 3, 2, 2, 1], 10) == [0, 1, 2]
    assert fewest_parts([4, 4], 8) == [0, 1]
    assert fewest_parts([4, 4], 12) == [] and fewest_parts([], 3) == []


def test_settlements_of_several_purchases(spark):
    g = [("M", "1111", 1, "2.50"), ("M", "1111", 1, "3"), ("M", "1111", 1, "4"), ("M", "1111", 2, "1"), ("M", "1111", 1, "-9")]
    a = [("M", "1111", 1, "9.50"), ("M", "1111", 1, "7"), ("M", "1111", 1, "4.00"), ("M", "1111", 1, "5"), ("M", "2222", 1, "7")]
    rows = {r["row_no"]: (r["amount"], r["n_sales"], [s["line_no"] for s in r["sales"]]) for r in combined_settlements(*sales_feeds(spark, g, a)).collect()}
    assert rows == {1: (Decimal("9.50"), 3, [1, 2, 3]), 2: (Decimal("7.00"), 2, [2, 3])}


def plain_runs(attempts):
    """attempts: (card, seconds, approved, cents)."""
    found = set()
    for card, group in itertools.groupby(sorted(attempts), key=lambda r: r[0]):
        group = list(group)
        runs = [[group[0]]]
        for row in group[1:]:
            runs.append([row]) if row[1] - runs[-1][-1][1] > 86400 else runs[-1].append(row)
        for run in runs:
            best = None
            for _, at, approved, cents in run:
                times = {t for _, t, ok, c in run if not ok and t < at and c < cents} if approved else ()
                if times and (best is None or (-len(times), at, -cents) < best[0]):
                    best = ((-len(times), at, -cents), (card, run[0][1], at, cents, len(times), min(times)))
            if best:
                found.add(best[1])
    return found


def test_column_drift_equals_a_plain_calculation(spark):
    rows = [(1, "A1", None), (1, "b22", "x"), (2, "C3", "y"), (2, "é9", "zz"), (2, "7", ""), (3, "A1", None)]
    shapes = [(f, c, None if v is None else re.sub("[0-9]", "9", re.sub("[^\\W\\d_]+", "A", v))) for f, *vs in rows for c, v in zip("ab", vs)]
    expected = {}
    for file, column in itertools.product((1, 2, 3), "ab"):
        own, other = (Counter(s for f, c, s in shapes if c == column and (f == file) == mine) for mine in (True, False))
        drift = sum(abs(own[s] / own.total() - other[s] / other.total()) for s in own | other) / 2
        expected[file, column] = (own.total(), own[None], len(own), pytest.approx(drift))
    got = column_drift(spark.createDataFrame(rows, "file_id long, a string, b string"), ["a", "b"]).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == expected
    alone = column_drift(spark.createDataFrame(rows[:2], "file_id long, a string, b string"), ["a"]).first()
    assert alone["drift"] is None and alone["n_rows"] == 2


def test_timeline_of_transactions(spark):
    at = dict(merchant_id=" M ", local_date="20260301")
    gateway = gateway_df(spark, [
        gateway_row("12", "01", "9", response_code="05", local_time="080000", **at), gateway_row("12", "01", "9", response_code="00", local_time="090000", **at),
        gateway_row("12", "03", "9", response_code="00", local_time="100000", **at), gateway_row("12", "03", "9", response_code="00", local_time="093000", **at),
        gateway_row("12", "05", "9", response_code=None, local_time="110000", **at), gateway_row("13", "99", "9", **at),
        gateway_row("000000000000", "03", "9", response_code="00", **at), gateway_row("12", "03", "9", merchant_id=" ")])
    own = dict(merchant_id="M", transaction_status="Settled")
    acquirer = acquirer_df(spark, [
        *2 * [acquirer_row("000000000012", "Sale", "9", settled_amount="9.5", deposit_date="2026-03-03", **own)],
        acquirer_row("12.0", "Sale Chargeback", "9", settled_amount="4", deposit_date="03/03/2026", **own),
        acquirer_row("12", "Credit/Return", "9", settled_amount="1e2", deposit_date="2026-03-05", **own),
        acquirer_row("12", "Sale Representment", "9", settled_amount="4", deposit_date="2026-03-06", merchant_id="M", transaction_status="Pending")])
    rows = {r["rrn"]: tuple(r)[2:] for r in transaction_timeline(gateway, acquirer).collect()}

    def time(hour, minute=0):
        return dt.datetime(2026, 3, 1, hour, minute)

    assert rows == {
        "000000000012": (time(9), time(8), time(9, 30), None, None, dt.date(2026, 3, 3), dt.date(2026, 3, 5), None, None, Decimal("5.50")),
        "000000000013": (None,) * 10}


def test_currency_exposure_rounds_each_row(spark):
    def row(settled, cardholder, rate, status="Settled", **extra):
        return acquirer_row("1", "Sale", "1", transaction_status=status, settled_currency="USD", cardholder_currency="EUR",
                            settled_amount=settled, cardholder_amount=cardholder, conversion_rate=rate, **extra)

    acquirer = acquirer_df(spark, [
        row("1.00", "0.50", "1.01"), row("1.00", "0.50", "1.01"), row("2", "0.50", "1.01"),  # 0.505 becomes 0.51 in each
        row("5", "x", "9"), row("7\n", None, "0.5"), row("8", "1", "1", status="Pending")])
    result = currency_exposure(acquirer).collect()
    assert [tuple(r) for r in result] == [("USD", "EUR", "Sale", 4, Decimal("8.00"), Decimal("1.00"), 0.5, 9.0, Decimal("1.98"))]
