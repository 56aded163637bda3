WITH lists AS (
  SELECT run_id, list_filter(list_transform(string_split(classes_csv, ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                             lambda x: x <> '') AS classes
  FROM training_runs),
e AS (
  SELECT run_id, (i - 1)::INT AS label_id, classes[i] AS class_name,
         replace(replace(classes[i], '/', '_'), ' ', '_') || '.npy' AS file_name
  FROM lists, LATERAL (SELECT unnest(range(1, len(classes) + 1)) AS i))
SELECT run_id, label_id, class_name, file_name,
       'https://storage.googleapis.com/quickdraw_dataset/full/numpy_bitmap/' || url_encode(class_name) || '.npy' AS url,
       count(DISTINCT class_name) OVER (PARTITION BY run_id, file_name) > 1 AS collides
FROM e
