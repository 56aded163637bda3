WITH typed AS (
  SELECT run_id, run_name, user_name, use_gpu,
         list_filter(list_transform(string_split(classes_csv, ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS classes,
         regexp_replace(samples_per_class, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_spc,
         regexp_replace(val_ratio, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_vr,
         regexp_replace(epochs, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_ep,
         regexp_replace(batch_size, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_bs,
         regexp_replace(learning_rate, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_lr,
         regexp_replace(seed, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS t_seed
  FROM training_runs),
parsed AS (
  SELECT run_id, run_name, user_name, use_gpu, classes, len(classes)::INT AS n_classes,
         CASE WHEN regexp_full_match(t_spc, '[+-]?[0-9]+') THEN TRY_CAST(t_spc AS INTEGER) END AS samples_per_class,
         CASE WHEN regexp_full_match(t_vr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t_vr AS DOUBLE) END AS val_ratio,
         CASE WHEN regexp_full_match(t_ep, '[+-]?[0-9]+') THEN TRY_CAST(t_ep AS INTEGER) END AS epochs,
         CASE WHEN regexp_full_match(t_bs, '[+-]?[0-9]+') THEN TRY_CAST(t_bs AS INTEGER) END AS batch_size,
         CASE WHEN regexp_full_match(t_lr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(t_lr AS DOUBLE) END AS learning_rate,
         CASE WHEN regexp_full_match(t_seed, '[+-]?[0-9]+') THEN TRY_CAST(t_seed AS INTEGER) END AS seed
  FROM typed),
opts AS (
  SELECT *, coalesce(n_classes >= 1 AND len(list_distinct(classes)) = len(classes)
                     AND samples_per_class >= 1000 AND val_ratio >= 0.05 AND val_ratio <= 0.50
                     AND epochs >= 1 AND batch_size >= 16 AND learning_rate > 0 AND seed IS NOT NULL, false) AS valid
  FROM parsed),
labels AS (SELECT run_id, samples_per_class, (i - 1)::INT AS label_id, classes[i] AS class_name
           FROM opts, LATERAL (SELECT unnest(range(1, len(classes) + 1)) AS i) WHERE valid),
cands AS (SELECT class_name, count(DISTINCT drawing_id) AS n FROM drawings
          WHERE pixels IS NOT NULL AND len(pixels) = 784 GROUP BY class_name)
SELECT l.run_id, l.label_id, l.class_name, coalesce(c.n, 0)::BIGINT AS candidates,
       l.samples_per_class::BIGINT AS samples_per_class, coalesce(c.n, 0) >= l.samples_per_class AS can_fill
FROM labels l LEFT JOIN cands c USING (class_name)
