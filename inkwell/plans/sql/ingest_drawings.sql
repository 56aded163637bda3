SELECT DISTINCT ON (drawing_id) drawing_id, class_name, row_idx, pixels
FROM drawings
WHERE pixels IS NOT NULL AND len(pixels) = 784
  AND NOT list_bool_or(list_transform(pixels, lambda x: x IS NULL OR x < 0 OR x > 255))
