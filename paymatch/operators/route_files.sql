-- Landing files classified by their lower-cased final extension.
WITH x AS (
  SELECT file_id, path,
         lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension
  FROM landing_files)
SELECT file_id, path, extension,
       CASE WHEN extension IN ('.xls', '.xlsx') THEN 'acquirer'
            WHEN extension IN ('.txt', '.csv') THEN 'gateway' ELSE 'unsupported' END AS feed
FROM x
