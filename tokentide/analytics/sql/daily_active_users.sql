SELECT event_date, grouped_by,
    CASE WHEN contains(grouped_by, 'tier') THEN subscription_tier END AS subscription_tier,
    CASE WHEN contains(grouped_by, 'device') THEN device_type END AS device_type,
    CASE WHEN contains(grouped_by, 'country') THEN country_code END AS country_code,
    count(DISTINCT user_id) FILTER (login_status = 'success') AS active_users,
    count(*) AS login_count, count(*) FILTER (login_status != 'success') AS failed_logins
FROM silver_events, unnest(['total', 'subscription_tier', 'device_type', 'country_code',
    'subscription_tier,device_type',
    'subscription_tier,country_code', 'device_type,country_code', 'subscription_tier,device_type,country_code'])
    AS subsets (grouped_by)
WHERE event_type = 'user_login' GROUP BY ALL
