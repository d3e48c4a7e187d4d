SELECT user_id, requests, spent::DOUBLE AS cost_usd, row_number() OVER ranking AS cost_rank,
    100 * spent / nullif(sum(spent) OVER (), 0) AS share_pct,
    100 * sum(spent) OVER ranking / nullif(sum(spent) OVER (), 0) AS cumulative_share_pct
FROM (SELECT user_id, count(*) AS requests, coalesce(sum(cost), 0) AS spent
      FROM ${stored_events} WHERE event_type = 'model_response' GROUP BY ALL)
WINDOW ranking AS (ORDER BY spent DESC, user_id)
