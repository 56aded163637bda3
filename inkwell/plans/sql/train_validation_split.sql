WITH cands AS (SELECT DISTINCT drawing_id, class_name, row_idx FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY md5('42:' || class_name || ':' || row_idx::VARCHAR), row_idx, drawing_id) AS draw_rank,
         count(*) OVER (PARTITION BY class_name) AS available
  FROM cands),
s AS (SELECT *, least(available, 4000) AS used, greatest(1, round_even(least(available, 4000) * 0.20, 0)) AS n_val FROM ranked)
SELECT class_name, drawing_id, CASE WHEN draw_rank <= n_val THEN 'validation' ELSE 'train' END AS split
FROM s WHERE draw_rank <= used
