WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT class_name, v::INT AS value, count(*)::BIGINT AS n_pixels
FROM (SELECT class_name, unnest(pixels) AS v FROM valid) GROUP BY class_name, v
