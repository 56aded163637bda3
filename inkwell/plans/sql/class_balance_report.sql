WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
c AS (SELECT class_name, count(*)::BIGINT AS n_drawings FROM valid GROUP BY class_name)
SELECT class_name, n_drawings, n_drawings / sum(n_drawings) OVER () AS share,
       row_number() OVER (ORDER BY n_drawings DESC, class_name)::INT AS rank
FROM c
