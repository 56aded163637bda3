WITH copies AS (
  SELECT copy_id, tier, size_bytes, npy_header, modified_at,
         regexp_extract(path, '[^/]*$') AS file_name,
         regexp_extract(CASE WHEN starts_with(path, '/local_disk/doodles/') THEN substr(path, 21)
                             WHEN starts_with(path, '/mnt/doodle_store/') THEN substr(path, 19) ELSE path END,
                        '^(.*)/[^/]*$', 1) AS shard
  FROM bitmap_listing WHERE NOT ends_with(path, '.tmp')),
store AS (
  SELECT file_name, shard, arg_max(copy_id, (modified_at, copy_id)) AS store_copy_id,
         max(modified_at) AS store_modified_at,
         arg_max(size_bytes, (modified_at, copy_id)) AS store_size,
         arg_max(npy_header, (modified_at, copy_id)) AS store_header
  FROM copies WHERE tier = 'store' GROUP BY file_name, shard)
SELECT c.file_name, c.shard, c.copy_id AS cache_copy_id, s.store_copy_id, c.modified_at AS cache_modified_at,
       s.store_modified_at, c.size_bytes AS cache_size, s.store_size
FROM copies c JOIN store s USING (file_name, shard)
WHERE c.tier = 'cache' AND c.modified_at < s.store_modified_at
  AND (c.size_bytes <> s.store_size OR c.npy_header IS DISTINCT FROM s.store_header)
