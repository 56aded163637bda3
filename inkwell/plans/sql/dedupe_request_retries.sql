SELECT request_id, arg_min(model_id, (received_at, model_id, sent_at)) AS model_id,
       arg_min(sent_at, (received_at, model_id, sent_at)) AS sent_at,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*)::BIGINT AS deliveries,
       (epoch_us(min(received_at)) - epoch_us(arg_min(sent_at, (received_at, model_id, sent_at)))) / 1e6 AS delay_sec
FROM score_requests GROUP BY request_id
