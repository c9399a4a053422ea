-- Gateway message type codes in the shared vocabulary.
SELECT file_id, line_no,
       CASE gateway_transaction_message_type WHEN '01' THEN 'Authorization' WHEN '03' THEN 'Sale'
            WHEN '04' THEN 'Refund' WHEN '05' THEN 'Reversal'
            ELSE gateway_transaction_message_type END AS gateway_transaction_message_type
FROM gateway_txn
