WITH lists AS (
  SELECT run_id,
         list_filter(list_transform(string_split(classes_csv, ','),
                                    lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS classes
  FROM training_runs),
accepted AS (
  SELECT run_id, classes, len(classes) AS c FROM lists WHERE len(list_distinct(classes)) = len(classes))
SELECT DISTINCT ON (v.run_id, v.drawing_id) v.run_id, v.drawing_id, v.label_id, a.classes[v.label_id + 1] AS class_name
FROM val_logits v JOIN accepted a USING (run_id)
