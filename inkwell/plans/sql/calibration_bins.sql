WITH lists AS (
  SELECT run_id,
         list_filter(list_transform(string_split(classes_csv, ','),
                                    lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')),
                     lambda x: x <> '') AS classes
  FROM training_runs),
accepted AS (
  SELECT run_id, classes, len(classes) AS c FROM lists WHERE len(list_distinct(classes)) = len(classes)),
pairs AS (SELECT DISTINCT ON (run_id, drawing_id) run_id, drawing_id, label_id, logits FROM val_logits),
checked AS (
  SELECT p.run_id, p.drawing_id, p.label_id, a.classes, a.c, p.logits,
         coalesce(len(p.logits) = a.c AND NOT coalesce(list_bool_or(list_transform(p.logits, lambda x: isnan(x))), false), false) AS ok
  FROM pairs p JOIN accepted a USING (run_id)),
base AS (
  SELECT run_id, drawing_id, label_id, classes, c, list_transform(logits, lambda x: x::DOUBLE) AS z
  FROM checked WHERE ok),
scored AS (
  SELECT *, list_position(z, list_max(z)) - 1 AS pred_id, list_max(z) AS m,
         list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS s
  FROM base),
rowloss AS (SELECT *, ln(s) + m - z[label_id + 1] AS loss FROM scored),
b AS (SELECT *, 1.0 / s AS confidence, least(floor(10 * (1.0 / s)), 9)::INT AS bin FROM scored)
SELECT run_id, bin, count(*)::BIGINT AS n_rows, avg(confidence) AS mean_confidence,
       avg(CASE WHEN pred_id = label_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM b GROUP BY run_id, bin
