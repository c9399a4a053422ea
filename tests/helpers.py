"""Builders for small feed rows used by the tests."""

from paymatch.feeds import ACQUIRER_COLUMNS, ACQUIRER_SCHEMA, GATEWAY_COLUMNS, GATEWAY_SCHEMA


def gateway_row(rrn, code, amount, **extra):
    row = {c: None for c in GATEWAY_COLUMNS}
    row.update(gateway_record_type="D", gateway_retrieval_reference_number=rrn,
               gateway_transaction_message_type=code, gateway_transaction_amount=amount)
    row.update({f"gateway_{k}": v for k, v in extra.items()})
    return tuple(row[c] for c in GATEWAY_COLUMNS)


def acquirer_row(rrn, label, amount, **extra):
    row = {c: None for c in ACQUIRER_COLUMNS}
    row.update(acquirer_retrieval_reference_number=rrn, acquirer_transaction_type=label,
               acquirer_submitted_amount=amount)
    row.update({f"acquirer_{k}": v for k, v in extra.items()})
    return tuple(row[c] for c in ACQUIRER_COLUMNS)


def gateway_df(spark, rows):
    return spark.createDataFrame(rows, GATEWAY_SCHEMA)


def acquirer_df(spark, rows):
    return spark.createDataFrame(rows, ACQUIRER_SCHEMA)
