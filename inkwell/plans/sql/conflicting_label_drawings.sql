WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT min(drawing_id) AS first_drawing_id, count(*)::BIGINT AS n_drawings, list_sort(list_distinct(list(class_name))) AS class_names
FROM valid GROUP BY pixels HAVING count(DISTINCT class_name) >= 2
