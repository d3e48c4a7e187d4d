WITH events AS ${stored_events}, logins AS (
    SELECT user_id, event_timestamp AS logged_in_at,
        last(subscription_tier ORDER BY event_id NULLS FIRST, event_date) AS tier
    FROM events
    WHERE event_type = 'user_login' AND login_status = 'success'
      AND event_timestamp IS NOT NULL AND subscription_tier IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, tier AS subscription_tier, count(DISTINCT events.user_id) AS users, count(*) AS requests,
    coalesce(sum(cost), 0)::DOUBLE AS cost_usd, cost_usd / users AS cost_per_user_usd
FROM events ASOF LEFT JOIN logins ON logins.user_id = events.user_id AND event_timestamp >= logged_in_at
WHERE event_type = 'model_response' GROUP BY event_date, tier
