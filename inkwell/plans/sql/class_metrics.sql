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
grid AS (
  SELECT r.run_id, t.t AS true_id, p.p AS pred_id
  FROM (SELECT DISTINCT run_id, c FROM scored) r,
       LATERAL (SELECT unnest(range(r.c)) AS t) t,
       LATERAL (SELECT unnest(range(r.c)) AS p) p),
counts AS (SELECT run_id, label_id AS true_id, pred_id, count(*) AS n FROM scored GROUP BY ALL),
cells AS (
  SELECT g.run_id, g.true_id::INT AS true_id, g.pred_id::INT AS pred_id, coalesce(n, 0)::BIGINT AS n
  FROM grid g LEFT JOIN counts c USING (run_id, true_id, pred_id)),
per AS (
  SELECT t.run_id, t.label_id, t.tp, t.support, p.predicted
  FROM (SELECT run_id, true_id AS label_id, sum(n) FILTER (WHERE true_id = pred_id) AS tp, sum(n) AS support
        FROM cells GROUP BY run_id, true_id) t
  JOIN (SELECT run_id, pred_id AS label_id, sum(n) AS predicted FROM cells GROUP BY run_id, pred_id) p
  USING (run_id, label_id)),
pr AS (
  SELECT run_id, label_id, support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per)
SELECT pr.run_id, label_id::INT AS label_id, a.classes[label_id + 1] AS class_name, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       support::BIGINT AS support
FROM pr JOIN accepted a USING (run_id)
