SELECT * FROM ${user_activity} WHERE event_date BETWEEN '2026-03-01' AND '2026-04-16'
ORDER BY total_cost_usd DESC NULLS LAST, event_date, user_id LIMIT 20
