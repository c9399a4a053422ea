-- Match keys in both feeds, one only, and NULL-RRN rows, per mapped type.
WITH g AS (
  SELECT gateway_retrieval_reference_number AS rrn,
         CASE gateway_transaction_message_type WHEN '01' THEN 'Authorization' WHEN '03' THEN 'Sale'
              WHEN '04' THEN 'Refund' WHEN '05' THEN 'Reversal' ELSE gateway_transaction_message_type END AS t,
         1 AS bit
  FROM gateway_txn WHERE gateway_record_type NOT IN ('H', 'T')),
a AS (
  SELECT acquirer_retrieval_reference_number AS rrn,
         CASE acquirer_transaction_type WHEN 'Sale' THEN 'Sale' WHEN 'Credit/Return' THEN 'Refund'
              WHEN 'Sale Chargeback' THEN 'Chargeback' WHEN 'Sale Representment' THEN 'Representment'
              ELSE acquirer_transaction_type END AS t,
         2 AS bit
  FROM acquirer_settlement),
u AS (SELECT * FROM g UNION ALL SELECT * FROM a),
k AS (SELECT rrn, t, bit_or(bit) AS seen FROM u WHERE rrn IS NOT NULL GROUP BY rrn, t),
types AS (SELECT DISTINCT t FROM u)
SELECT types.t AS transaction_type,
       (SELECT count(*) FROM k WHERE k.t IS NOT DISTINCT FROM types.t AND seen = 3) AS keys_both,
       (SELECT count(*) FROM k WHERE k.t IS NOT DISTINCT FROM types.t AND seen = 1) AS keys_gateway_only,
       (SELECT count(*) FROM k WHERE k.t IS NOT DISTINCT FROM types.t AND seen = 2) AS keys_acquirer_only,
       (SELECT count(*) FROM u WHERE u.t IS NOT DISTINCT FROM types.t AND rrn IS NULL AND bit = 1) AS gateway_null_rrn_rows,
       (SELECT count(*) FROM u WHERE u.t IS NOT DISTINCT FROM types.t AND rrn IS NULL AND bit = 2) AS acquirer_null_rrn_rows
FROM types
