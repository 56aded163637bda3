WITH p AS (
  SELECT run_id,
         regexp_replace(regexp_replace(CASE WHEN table_prefix = '' THEN 'table' ELSE table_prefix END, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'),
                        '[^A-Za-z0-9_]', '_', 'g') AS cleaned
  FROM training_runs),
s AS (SELECT run_id, CASE WHEN cleaned = '' OR regexp_matches(cleaned, '^[0-9]') THEN 'table_' || cleaned ELSE cleaned END AS safe_prefix FROM p)
SELECT run_id, safe_prefix, 'spark_catalog.default.' || safe_prefix || '_training_history' AS history_table FROM s
