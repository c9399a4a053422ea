-- Settled totals per merchant, deposit day and currency over distinct rows.
WITH d AS (SELECT DISTINCT * EXCLUDE (file_id, row_no) FROM acquirer_settlement),
s AS (
  SELECT regexp_replace(acquirer_merchant_id, '^\s+|\s+$', '', 'g') AS merchant_id,
         CASE WHEN regexp_full_match(acquirer_deposit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(acquirer_deposit_date AS DATE) END AS deposit_date,
         acquirer_settled_currency AS settled_currency,
         CASE WHEN regexp_full_match(acquirer_settled_amount, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(acquirer_settled_amount AS DECIMAL(18,2)) END AS settled,
         CASE WHEN regexp_full_match(acquirer_discount_charged, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(acquirer_discount_charged AS DECIMAL(18,2)) END AS discount,
         CASE WHEN regexp_full_match(acquirer_actual_interchange_fee, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(acquirer_actual_interchange_fee AS DECIMAL(18,2)) END AS fee
  FROM d WHERE acquirer_transaction_status = 'Settled')
SELECT merchant_id, deposit_date, settled_currency, count(*) AS n_rows,
       CAST(sum(settled) AS DECIMAL(18,2)) AS settled_amount,
       CAST(sum(discount) AS DECIMAL(18,2)) AS discount_charged,
       CAST(sum(fee) AS DECIMAL(18,2)) AS interchange_fee
FROM s WHERE deposit_date IS NOT NULL GROUP BY ALL
