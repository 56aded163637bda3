WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
s AS (SELECT class_name, len(list_filter(pixels, lambda x: x > 0)) AS ink, list_sum(pixels) AS total FROM valid)
SELECT class_name, count(*)::BIGINT AS n_drawings, min(ink)::INT AS min_ink, max(ink)::INT AS max_ink, avg(ink) AS mean_ink,
       sum(total)::BIGINT AS total_intensity
FROM s GROUP BY class_name
