SELECT model_id, any_value(class_names) AS class_names,
       map_from_entries(list_transform(range(len(any_value(class_names))), lambda i: {'k': any_value(class_names)[i + 1], 'v': i::INT})) AS label_to_id,
       map_from_entries(list_transform(range(len(any_value(class_names))), lambda i: {'k': i::VARCHAR, 'v': any_value(class_names)[i + 1]})) AS id_to_label
FROM linear_models GROUP BY model_id
