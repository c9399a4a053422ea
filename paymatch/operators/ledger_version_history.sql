-- Each record key's committed versions and the batch it first matched in.
WITH c AS (
  SELECT h.* FROM ledger_history h JOIN ledger_batches b USING (batch_seq) WHERE b.committed),
f AS (
  SELECT record_key, batch_seq, ts,
         coalesce(gateway_record_type, gateway_record_sequence, gateway_transaction_message_type, gateway_card_number,
                  gateway_transaction_amount, gateway_system_trace_no, gateway_local_time, gateway_local_date,
                  gateway_card_expiry_date, gateway_pos_entry_mode, gateway_retrieval_reference_number,
                  gateway_authorization_code, gateway_response_code, gateway_terminal_id, gateway_merchant_id,
                  gateway_acquirer_id, gateway_dcc_indicator, gateway_dcc_amount, gateway_dcc_currency,
                  gateway_dcc_rate) IS NOT NULL AS has_gateway,
         coalesce(COLUMNS('^acquirer_.*')) IS NOT NULL AS has_acquirer
  FROM c)
SELECT record_key, count(*) AS n_versions, min(batch_seq) AS first_batch, max(batch_seq) AS last_batch,
       min(ts) AS first_ts, max(ts) AS last_ts,
       min(batch_seq) FILTER (WHERE has_gateway AND has_acquirer) AS matched_batch
FROM f GROUP BY record_key
