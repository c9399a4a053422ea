"""Following and correcting the ledger: changes, match rates, joined halves, withdrawn batches."""

import datetime as dt
import random

from paymatch.feeds import  LEDGER_SCHEMA
from paymatch.operators.ledger import Ledger
from paymatch.operators.ledger_changes import ledger_changes

T0 = dt.datetime(2026, 3, 1, 10)
NAMES = ["gateway_card_number", "gateway_transaction_amount", "acquirer_card_number"]


def days(n):
    return T0 + dt.timedelta(days=n)


def made_up_versions(rng, keys=12, batches=6):
    """(batch, key, values): batches hold some keys, now and then twice."""
    return [(b, f"k{k}", tuple(rng.choice([None, "1", "2"]) for _ in NAMES))
            for b in range(1, batches + 1) for k in range(keys) for _ in range(rng.choice([0, 0, 1, 2]))]


def stored(spark, root, versions):
    """The versions as a real ledger, one batch a day; acquirer batches have even numbers."""
    ledger = Ledger.empty(spark, root)
    for batch in sorted({b for b, _, _ in versions}):
        rows = [[dict(zip(NAMES, values)).get(f.name, days(batch) if f.name == "ts" else key if f.name == "record_key" else None)
                 for f in LEDGER_SCHEMA.fields] for b, key, values in versions if b == batch]
        ledger = ledger.append(spark.createDataFrame(rows, LEDGER_SCHEMA), "test", f"file {batch}", days(batch))
    return ledger


def by_batch(versions):
    """key -> [(batch, values)], the greatest values of each batch, NULL lowest."""
    found = {}
    for batch, key, values in versions:
        held = found.setdefault(key, {})
        held[batch] = max(held.get(batch, values), values, key=lambda v: [x or "" for x in v])
    return {key: sorted(held.items()) for key, held in found.items()}


def current(ledger):
    return {r["record_key"]: tuple(r[c] for c in NAMES) for r in ledger.current().collect()}


def test_changes_turn_the_old_ledger_into_the_current_one(spark, scratch):
    versions = made_up_versions(random.Random(1))
    ledger, states = stored(spark, scratch, versions), by_batch(versions)
    old = {k: [v for b, v in s if b < 4][-1] for k, s in states.items() if s[0][0] < 4}
    now = {k: s[-1][1] for k, s in states.items()}
    rows = ledger_changes(ledger.history, ledger.batches, days(4)).collect()
    assert {r["record_key"]: (r["change"], r["changed_columns"], tuple(r[c] for c in NAMES)) for r in rows} == {
        k: ("updated" if k in old else "inserted", [n for n, a, b in zip(NAMES, old.get(k, (None,) * 3), v) if a != b], v)
        for k, v in now.items() if k not in old or old[k] != v}
    assert old | {r["record_key"]: tuple(r[c] for c in NAMES) for r in rows} == now and 0 < len(rows) < len(now)


def refund_key(rows):
    return next(r["record_key"] for r in rows if r["gateway_transaction_message_type"] == "Refund")
