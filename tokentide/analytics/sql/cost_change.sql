WITH daily AS (
    SELECT model_name, event_date, count(*) AS requests, (coalesce(sum(cost), 0) * 1000000)::BIGINT AS spent
    FROM ${stored_events} WHERE event_type = 'model_response' GROUP BY ALL
), grid AS (
    SELECT DISTINCT model_name, unnest(generate_series(
        (SELECT min(event_date) FROM daily), (SELECT max(event_date) FROM daily), INTERVAL 1 DAY))::DATE AS event_date
    FROM daily
), filled AS (
    SELECT model_name, event_date, coalesce(sum(requests), 0)::BIGINT AS requests, coalesce(sum(spent), 0) AS spent
    FROM (FROM daily UNION ALL BY NAME FROM grid) GROUP BY ALL
), paired AS (
    SELECT *, lag(requests) OVER days AS earlier_requests, lag(spent) OVER days AS earlier_spent,
        spent - earlier_spent AS change,
        if(earlier_requests = 0, change, round((requests - earlier_requests) * earlier_spent / earlier_requests))
            AS volume
    FROM filled WINDOW days AS (PARTITION BY model_name ORDER BY event_date)
)
SELECT event_date, model_name, requests, spent / 1e6 AS cost_usd, change / 1e6 AS change_usd,
    volume / 1e6 AS volume_effect_usd, (change - volume) / 1e6 AS unit_effect_usd,
    100 * sum(change) OVER same_day / nullif(sum(earlier_spent) OVER same_day, 0) AS day_change_pct,
    100 * change / nullif(sum(change) OVER same_day, 0) AS share_of_change_pct
FROM paired WHERE earlier_requests IS NOT NULL WINDOW same_day AS (PARTITION BY event_date)
