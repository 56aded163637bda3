WITH cands AS (SELECT DISTINCT drawing_id, class_name, row_idx FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY md5('42:' || class_name || ':' || row_idx::VARCHAR), row_idx, drawing_id) AS draw_rank,
         count(*) OVER (PARTITION BY class_name) AS available
  FROM cands)
SELECT class_name, drawing_id, row_idx, draw_rank::INT AS draw_rank FROM ranked WHERE draw_rank <= 4000
