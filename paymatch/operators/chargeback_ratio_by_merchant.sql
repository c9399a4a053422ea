-- Chargebacks per sale, per merchant, over distinct settlement rows.
WITH d AS (SELECT DISTINCT * EXCLUDE (file_id, row_no) FROM acquirer_settlement),
per AS (
  SELECT regexp_replace(acquirer_merchant_id, '^\s+|\s+$', '', 'g') AS merchant_id,
         count(*) FILTER (WHERE acquirer_transaction_type = 'Sale') AS sales,
         count(*) FILTER (WHERE acquirer_transaction_type = 'Sale Chargeback') AS chargebacks,
         count(*) FILTER (WHERE acquirer_transaction_type = 'Sale Representment') AS representments
  FROM d WHERE acquirer_merchant_id IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN sales > 0 THEN chargebacks / sales END AS ratio FROM per
