WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT drawing_id, class_name, list_transform(pixels, lambda x: (x::DOUBLE / 255)::FLOAT) AS features FROM valid
