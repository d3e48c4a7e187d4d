WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM silver_events
          WHERE event_type = 'user_login' AND login_status = 'success')
), grid AS (
    SELECT DISTINCT cohort_week,
        unnest(generate_series(0, ((SELECT max(event_date) FROM silver_events) - cohort_week) // 7))::INT AS weeks_since
    FROM weeks
)
SELECT cohort_week, weeks_since, count(DISTINCT user_id) AS cohort_size,
    count(*) FILTER (week = cohort_week + 7 * weeks_since) AS active_users,
    100 * active_users / cohort_size AS retention_pct
FROM grid JOIN weeks USING (cohort_week) GROUP BY cohort_week, weeks_since
