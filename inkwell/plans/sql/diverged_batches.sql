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
log AS (SELECT DISTINCT ON (run_id, epoch, phase, batch_idx, attempt) * FROM batch_log),
top AS (SELECT run_id, epoch, max(attempt) AS a FROM log GROUP BY run_id, epoch),
kept AS (SELECT l.* FROM log l JOIN top t ON l.run_id = t.run_id AND l.epoch = t.epoch AND l.attempt = t.a),
vk AS (SELECT k.* FROM kept k JOIN opts o ON k.run_id = o.run_id AND o.valid),
m AS (SELECT run_id, epoch, phase,
             sum(loss * batch_rows) FILTER (WHERE NOT isnan(loss)) AS s,
             sum(batch_rows) FILTER (WHERE NOT isnan(loss)) AS n
      FROM vk GROUP BY run_id, epoch, phase),
j AS (SELECT vk.*, CASE WHEN m.n - CASE WHEN isnan(vk.loss) THEN 0 ELSE vk.batch_rows END > 0
                        THEN (m.s - CASE WHEN isnan(vk.loss) THEN 0 ELSE vk.loss * vk.batch_rows END)
                             / (m.n - CASE WHEN isnan(vk.loss) THEN 0 ELSE vk.batch_rows END) END AS mean_loss
      FROM vk JOIN m USING (run_id, epoch, phase))
SELECT run_id, epoch, phase, attempt, batch_idx, batch_rows, loss, mean_loss
FROM j WHERE isnan(loss) OR coalesce(loss > 3.0 * mean_loss, false)
