SELECT device_type, device_os, login_status, failure_reason, count(*) AS failures,
    count(DISTINCT user_id) AS affected_users, 100 * count(*) / any_value(client_logins) AS share_of_logins_pct
FROM (SELECT *, count(*) OVER (PARTITION BY device_type, device_os) AS client_logins
      FROM silver_events WHERE event_type = 'user_login')
WHERE login_status != 'success' GROUP BY ALL
