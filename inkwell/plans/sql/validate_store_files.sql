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
  SELECT c.*, TRY_CAST(v.n_text AS BIGINT) AS n, v.size_bytes FROM chosen c LEFT JOIN verdict v USING (copy_id))
SELECT copy_id, file_name, tier, valid, CASE WHEN valid THEN TRY_CAST(n_text AS BIGINT) END AS rows,
       CASE WHEN size_bytes IS NULL OR size_bytes <= 0 THEN 'empty file'
            WHEN npy_header IS NULL THEN 'no readable header'
            WHEN NOT (regexp_full_match(npy_header, '\s*\{.*\}\s*')
                      AND regexp_matches(npy_header, '''descr''\s*:\s*''([^'']*)''')
                      AND regexp_matches(npy_header, '''shape''\s*:\s*\(([^)]*)\)')) THEN 'unparsable header'
            WHEN NOT regexp_full_match(descr, '[<>|=]?[biuf][0-9]+') THEN 'unsupported dtype'
            WHEN n_text = '' THEN 'shape is not (N, 784)'
            WHEN NOT valid THEN 'truncated file' END AS reason
FROM verdict
