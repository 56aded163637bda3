WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT drawing_id, list_transform(pixels, lambda x: least(greatest(((x::DOUBLE / 255)::FLOAT)::DOUBLE * 255, 0), 255)) AS values FROM valid
