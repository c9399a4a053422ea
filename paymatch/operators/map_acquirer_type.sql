-- Acquirer transaction type labels in the shared vocabulary.
SELECT file_id, row_no,
       CASE acquirer_transaction_type WHEN 'Sale' THEN 'Sale' WHEN 'Credit/Return' THEN 'Refund'
            WHEN 'Sale Chargeback' THEN 'Chargeback' WHEN 'Sale Representment' THEN 'Representment'
            ELSE acquirer_transaction_type END AS acquirer_transaction_type
FROM acquirer_settlement
