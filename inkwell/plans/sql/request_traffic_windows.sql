SELECT model_id, time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start, count(DISTINCT request_id)::BIGINT AS n_requests,
       count(*)::BIGINT AS n_deliveries, count(*) FILTER (WHERE received_at > sent_at + INTERVAL 10 MINUTE)::BIGINT AS n_late
FROM score_requests GROUP BY ALL
