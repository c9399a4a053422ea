-- Spreadsheet-damaged RRNs repaired or flagged, first rule that applies.
WITH s AS (
  SELECT file_id, row_no, acquirer_retrieval_reference_number AS r,
         CASE WHEN acquirer_retrieval_reference_number IS NULL THEN 'missing'
              WHEN acquirer_retrieval_reference_number = '000000000000' THEN 'placeholder'
              WHEN regexp_full_match(acquirer_retrieval_reference_number, '[0-9]{12}') THEN 'ok'
              WHEN regexp_full_match(acquirer_retrieval_reference_number, '[0-9]{1,11}') THEN 'padded'
              WHEN regexp_full_match(acquirer_retrieval_reference_number, '[0-9]{1,12}\.0') THEN 'decimal_suffix'
              WHEN regexp_matches(acquirer_retrieval_reference_number, '[Ee]') THEN 'exponent_lost'
              ELSE 'invalid' END AS rrn_status
  FROM acquirer_settlement)
SELECT file_id, row_no, r AS rrn_raw,
       CASE rrn_status WHEN 'ok' THEN r WHEN 'padded' THEN lpad(r, 12, '0')
            WHEN 'decimal_suffix' THEN lpad(split_part(r, '.', 1), 12, '0') END AS rrn,
       rrn_status
FROM s
