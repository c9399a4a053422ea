-- Trailer record count against body rows, per gateway file.
WITH per AS (
  SELECT file_id,
         count(*) FILTER (WHERE gateway_record_type = 'H') AS header_rows,
         count(*) FILTER (WHERE gateway_record_type IS NULL OR gateway_record_type NOT IN ('H', 'T')) AS body_rows,
         arg_max(gateway_record_sequence, line_no) FILTER (WHERE gateway_record_type = 'T') AS seq,
         count(*) FILTER (WHERE gateway_record_type = 'T') AS trailers
  FROM gateway_txn GROUP BY file_id),
c AS (
  SELECT *, CASE WHEN regexp_full_match(seq, '[0-9]+') THEN TRY_CAST(seq AS BIGINT) END AS trailer_count FROM per)
SELECT file_id, header_rows, body_rows, trailer_count,
       CASE WHEN trailers = 0 THEN 'missing_trailer'
            WHEN trailer_count IS NULL OR trailer_count <> body_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM c
