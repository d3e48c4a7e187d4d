WITH responses AS (
    SELECT event_date, model_name, user_id, server_region, coalesce(cost, 0) AS cost
    FROM ${stored_events} WHERE event_type = 'model_response'
), totals AS (
    SELECT event_date, sum(cost) AS spent FROM responses GROUP BY ALL
), spikes AS (
    SELECT today.event_date AS spike_day, today.spent - earlier.spent AS day_increase
    FROM totals AS today JOIN totals AS earlier ON earlier.event_date = today.event_date - 1
    WHERE earlier.spent > 0 AND today.spent >= 1.2 * earlier.spent
), segments AS (
    SELECT spike_day, day_increase, dimension, segment,
        sum(if(event_date = spike_day, cost, 0)) AS spent, sum(if(event_date < spike_day, cost, 0)) AS earlier_spent
    FROM responses UNPIVOT INCLUDE NULLS (segment FOR dimension IN (model_name, user_id, server_region))
    JOIN spikes ON event_date IN (spike_day, spike_day - 1) GROUP BY ALL
)
SELECT spike_day AS event_date, dimension,
    row_number() OVER (PARTITION BY spike_day, dimension ORDER BY spent - earlier_spent DESC, segment)::INT
        AS driver_rank,
    segment, spent::DOUBLE AS cost_usd, earlier_spent::DOUBLE AS previous_cost_usd,
    (spent - earlier_spent)::DOUBLE AS increase_usd, 100 * increase_usd / day_increase AS share_pct
FROM segments WHERE spent > earlier_spent QUALIFY driver_rank <= 5
