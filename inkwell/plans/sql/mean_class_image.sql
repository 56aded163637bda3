WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
cells AS (SELECT class_name, generate_subscripts(pixels, 1) AS pos, unnest(pixels) AS v FROM valid),
means AS (SELECT class_name, pos, avg(v) AS m FROM cells GROUP BY class_name, pos),
counts AS (SELECT class_name, count(*)::BIGINT AS n_drawings FROM valid GROUP BY class_name)
SELECT class_name, any_value(n_drawings) AS n_drawings, list(m ORDER BY pos) AS mean_pixels
FROM means JOIN counts USING (class_name) GROUP BY class_name
