-- Daily authorization attempts and declines per terminal.
WITH auths AS (
  SELECT gateway_terminal_id AS terminal_id,
         CASE WHEN regexp_full_match(gateway_local_date, '[0-9]{8}')
              THEN TRY_CAST(try_strptime(gateway_local_date, '%Y%m%d') AS DATE) END AS local_date,
         gateway_response_code
  FROM gateway_txn
  WHERE gateway_record_type NOT IN ('H', 'T') AND gateway_transaction_message_type = '01')
SELECT terminal_id, local_date, count(*) AS attempts,
       count(*) FILTER (WHERE gateway_response_code IS DISTINCT FROM '00') AS declines,
       count(*) FILTER (WHERE gateway_response_code IS DISTINCT FROM '00') / count(*) AS decline_rate
FROM auths WHERE local_date IS NOT NULL GROUP BY ALL
