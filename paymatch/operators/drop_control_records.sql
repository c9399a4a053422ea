-- Gateway rows without header, trailer or untyped records.
SELECT * FROM gateway_txn WHERE gateway_record_type NOT IN ('H', 'T')
