WITH m AS (
  SELECT any_value(values) FILTER (WHERE tensor = 'weight') AS w, any_value(values) FILTER (WHERE tensor = 'bias') AS b,
         len(any_value(values) FILTER (WHERE tensor = 'bias')) AS c
  FROM linear_models WHERE model_id = (SELECT min(model_id) FROM linear_models)),
v AS (SELECT DISTINCT ON (drawing_id) drawing_id, list_transform(pixels, lambda x: ((x::DOUBLE / 255)::FLOAT)::DOUBLE) AS x
      FROM drawings WHERE pixels IS NOT NULL AND len(pixels) = 784)
SELECT drawing_id,
       list_transform(range(c), lambda k: list_sum(list_transform(range(784), lambda i: w[k * 784 + i + 1]::DOUBLE * x[i + 1])) + b[k + 1]::DOUBLE) AS logits
FROM v, m
