-- Rows per settlement file plus the batch total (file_id NULL).
SELECT file_id, count(*) AS rows FROM acquirer_settlement GROUP BY ROLLUP (file_id)
