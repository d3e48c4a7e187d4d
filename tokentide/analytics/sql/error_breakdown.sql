SELECT model_name, status, error_code, count(*) AS failures, count(DISTINCT user_id) AS affected_users,
    100 * count(*) / any_value(model_failures) AS share_of_failures_pct,
    100 * count(*) / any_value(model_requests) AS share_of_requests_pct,
    coalesce(sum(cost), 0)::DOUBLE AS wasted_cost_usd
FROM (SELECT *, count(*) OVER model AS model_requests, count(*) FILTER (status != 'success') OVER model
    AS model_failures
      FROM ${stored_events} WHERE event_type = 'model_response' WINDOW model AS (PARTITION BY model_name))
WHERE status != 'success' GROUP BY ALL
