WITH copies AS (
  SELECT copy_id, path, tier, size_bytes, npy_header,
         regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract(CASE WHEN starts_with(path, '/local_disk/doodles/') THEN substr(path, 21)
                             WHEN starts_with(path, '/mnt/doodle_store/') THEN substr(path, 19) ELSE path END,
                        '^(.*)/[^/]*$', 1) AS shard,
         regexp_extract(npy_header, '''descr''\s*:\s*''([^'']*)''', 1) AS descr,
         regexp_extract(npy_header, '''shape''\s*:\s*\(\s*([0-9]+)\s*,\s*784\s*\)', 1) AS n_text
  FROM bitmap_listing),
verdict AS (
  SELECT *,
         coalesce(npy_header IS NOT NULL AND regexp_full_match(trim(npy_header), '\{.*\}')
                  AND regexp_full_match(descr, '[<>|=]?[biuf][0-9]+') AND n_text <> '' AND size_bytes > 0
                  AND size_bytes >= 128 + TRY_CAST(n_text AS BIGINT) * 784 * TRY_CAST(regexp_extract(descr, '([0-9]+)$', 1) AS BIGINT), false) AS valid
  FROM copies),
plan AS (
  SELECT file_name, shard,
         min(copy_id) FILTER (WHERE valid AND tier = 'cache') AS cache_id,
         min(copy_id) FILTER (WHERE valid AND tier = 'store') AS store_id
  FROM verdict WHERE NOT ends_with(path, '.tmp') GROUP BY file_name, shard),
chosen AS (
  SELECT p.file_name, p.shard,
         CASE WHEN cache_id IS NOT NULL THEN 'driver_cache' WHEN store_id IS NOT NULL THEN 'persistent_cache_copied_to_driver'
              ELSE 'downloaded' END AS source,
         coalesce(cache_id, store_id) AS copy_id
  FROM plan p),
chosen_rows AS (
  SELECT c.*, TRY_CAST(v.n_text AS BIGINT) AS n, v.size_bytes FROM chosen c LEFT JOIN verdict v USING (copy_id)), lists AS (
  SELECT run_id, list_filter(list_transform(string_split(classes_csv, ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                             lambda x: x <> '') AS classes
  FROM training_runs),
run AS (SELECT * FROM lists WHERE len(classes) > 0 AND len(list_distinct(classes)) = len(classes) ORDER BY run_id LIMIT 1),
labels AS (
  SELECT (i - 1)::INT AS label_id, classes[i] AS class_name,
         replace(replace(classes[i], '/', '_'), ' ', '_') || '.npy' AS file_name
  FROM run, LATERAL (SELECT unnest(range(1, len(classes) + 1)) AS i))
SELECT l.label_id, l.class_name, c.shard, l.file_name, coalesce(c.source, 'downloaded') AS source,
       CASE WHEN c.source IN ('driver_cache', 'persistent_cache_copied_to_driver') THEN c.n END AS rows_available,
       CASE WHEN c.source IN ('driver_cache', 'persistent_cache_copied_to_driver') THEN '(' || c.n::VARCHAR || ', 784)' END AS npy_shape,
       CASE WHEN c.source IN ('driver_cache', 'persistent_cache_copied_to_driver') THEN round_even(c.size_bytes / 1048576.0, 2) END AS file_size_mb
FROM labels l LEFT JOIN chosen_rows c USING (file_name)
