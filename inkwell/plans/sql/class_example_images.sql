WITH v AS (SELECT * FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784),
f AS (SELECT class_name, arg_min(drawing_id, (row_idx, drawing_id)) AS drawing_id, min(row_idx) AS row_idx FROM v GROUP BY class_name),
p AS (SELECT DISTINCT ON (f.class_name) f.class_name, f.drawing_id, f.row_idx, v.pixels FROM f JOIN v USING (drawing_id))
SELECT class_name, drawing_id, row_idx, list_transform(range(28), lambda r: pixels[r * 28 + 1 : r * 28 + 28]) AS grid FROM p
