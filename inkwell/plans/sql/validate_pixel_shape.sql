SELECT DISTINCT ON (drawing_id) drawing_id, reason IS NULL AS valid, reason FROM (
  SELECT drawing_id,
         CASE WHEN pixels IS NULL THEN 'null' WHEN len(pixels) <> 784 THEN 'length'
              WHEN list_bool_or(list_transform(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) THEN 'range' END AS reason
  FROM drawings)
