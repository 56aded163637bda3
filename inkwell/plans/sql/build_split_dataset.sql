WITH typed AS (
  SELECT run_id,
         list_filter(list_transform(string_split(classes_csv, ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS classes,
         regexp_replace(samples_per_class, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_spc, regexp_replace(val_ratio, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_vr,
         regexp_replace(epochs, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_ep, regexp_replace(batch_size, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_bs,
         regexp_replace(learning_rate, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_lr, regexp_replace(seed, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_seed
  FROM training_runs),
parsed AS (
  SELECT run_id, classes,
         CASE WHEN regexp_full_match(t_spc, '[+-]?[0-9]+') THEN TRY_CAST(t_spc AS INTEGER) END AS n,
         CASE WHEN regexp_full_match(t_vr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t_vr AS DOUBLE) END AS ratio,
         CASE WHEN regexp_full_match(t_ep, '[+-]?[0-9]+') THEN TRY_CAST(t_ep AS INTEGER) END AS epochs,
         CASE WHEN regexp_full_match(t_bs, '[+-]?[0-9]+') THEN TRY_CAST(t_bs AS INTEGER) END AS batch_size,
         CASE WHEN regexp_full_match(t_lr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t_lr AS DOUBLE) END AS lr,
         CASE WHEN regexp_full_match(t_seed, '[+-]?[0-9]+') THEN TRY_CAST(t_seed AS INTEGER) END AS seed
  FROM typed),
run AS (
  SELECT * FROM parsed
  WHERE coalesce(len(classes) >= 1 AND len(list_distinct(classes)) = len(classes) AND n >= 1000
        AND ratio >= 0.05 AND ratio <= 0.50 AND epochs >= 1 AND batch_size >= 16 AND lr > 0 AND seed IS NOT NULL, false)
  ORDER BY run_id LIMIT 1),
labels AS (SELECT (i - 1)::INT AS label_id, classes[i] AS class_name FROM run, LATERAL (SELECT unnest(range(1, len(classes) + 1)) AS i)),
cands AS (
  SELECT DISTINCT d.drawing_id, d.class_name, d.row_idx
  FROM drawings d JOIN labels l USING (class_name) WHERE d.pixels IS NOT NULL AND len(d.pixels) = 784),
avail AS (SELECT class_name, count(*) AS rows_available FROM cands GROUP BY class_name),
sizes AS (
  SELECT l.label_id, l.class_name, coalesce(a.rows_available, 0)::BIGINT AS rows_available,
         least(coalesce(a.rows_available, 0), (SELECT n FROM run))::BIGINT AS used_total
  FROM labels l LEFT JOIN avail a USING (class_name)),
sized AS (
  SELECT *, CASE WHEN used_total > 0 THEN greatest(1, round_even(used_total * (SELECT ratio FROM run), 0))::BIGINT ELSE 0 END AS validation_rows
  FROM sizes),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.class_name
           ORDER BY md5((SELECT seed FROM run)::VARCHAR || ':' || c.class_name || ':' || c.row_idx::VARCHAR), c.row_idx, c.drawing_id) AS draw_rank
  FROM cands c),
split_keys AS (
  SELECT r.drawing_id, s.label_id, r.class_name, r.row_idx,
         CASE WHEN r.draw_rank <= s.validation_rows THEN 'validation' ELSE 'train' END AS split, r.draw_rank::INT AS draw_rank
  FROM ranked r JOIN sized s USING (class_name) WHERE r.draw_rank <= s.used_total)
SELECT drawing_id, label_id, class_name, row_idx, split, draw_rank FROM split_keys
