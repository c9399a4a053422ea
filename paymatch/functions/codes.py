"""Transaction type translation as plain CASE expressions (no Python worker)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymatch.feeds import ACQUIRER_TYPE_LABELS, GATEWAY_TYPE_CODES


def translate(column: Column | str, table: dict) -> Column:
    """Map values found in ``table`` exactly; anything else passes through.

    NULL stays NULL, and there is no trimming or case folding.
    """
    c = F.col(column) if isinstance(column, str) else column
    out = None
    for code, label in table.items():
        out = (F.when(c == code, F.lit(label)) if out is None
               else out.when(c == code, F.lit(label)))
    return out.otherwise(c)


def gateway_type(column: Column | str = "gateway_transaction_message_type") -> Column:
    """Gateway message type code -> shared transaction type."""
    return translate(column, GATEWAY_TYPE_CODES)


def acquirer_type(column: Column | str = "acquirer_transaction_type") -> Column:
    """Acquirer transaction type label -> shared transaction type."""
    return translate(column, ACQUIRER_TYPE_LABELS)
