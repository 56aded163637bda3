WITH mid AS (SELECT min(model_id) AS id FROM linear_models),
m AS (
  SELECT any_value(class_names) AS names, any_value(values) FILTER (WHERE tensor = 'weight') AS w,
         any_value(values) FILTER (WHERE tensor = 'bias') AS b, len(any_value(values) FILTER (WHERE tensor = 'bias')) AS c
  FROM linear_models WHERE model_id = (SELECT id FROM mid)),
v AS (SELECT DISTINCT ON (drawing_id) d.drawing_id, list_position(m.names, d.class_name) - 1 AS true_label_id,
             list_transform(d.pixels, lambda x: ((x::DOUBLE / 255)::FLOAT)::DOUBLE) AS x
      FROM drawings d, m WHERE d.pixels IS NOT NULL AND len(d.pixels) = 784 AND list_contains(m.names, d.class_name)),
z AS (SELECT drawing_id, true_label_id,
             list_transform(range(c), lambda k: list_sum(list_transform(range(784), lambda i: w[k * 784 + i + 1]::DOUBLE * x[i + 1])) + b[k + 1]::DOUBLE) AS z
      FROM v, m),
p AS (SELECT *, list_position(z, list_max(z)) - 1 AS pred FROM z)
SELECT drawing_id, true_label_id::INT AS true_label_id, pred::INT AS predicted_label_id, (SELECT names FROM m)[pred + 1] AS predicted_class,
       1.0 / list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS confidence
FROM p
