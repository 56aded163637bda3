WITH valid AS (SELECT DISTINCT ON (drawing_id) * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT drawing_id, list_transform(range(28), lambda r: pixels[r * 28 + 1 : r * 28 + 28]) AS grid FROM valid
