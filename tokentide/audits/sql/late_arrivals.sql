SELECT event_date, days_late, count(*) AS event_count, 100 * count(*) / any_value(day_rows) AS share_pct,
    coalesce(sum(cost), 0)::DOUBLE AS cost_usd
FROM (SELECT *, (event_date - event_timestamp::DATE)::INT AS days_late,
          count(*) OVER (PARTITION BY event_date) AS day_rows
      FROM ${stored_events})
WHERE days_late > 0 GROUP BY ALL
