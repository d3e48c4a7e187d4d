SELECT event_date, count(*) AS starts, count(*) FILTER (is_continuation) AS resumed_starts,
    100 * resumed_starts / starts AS resumed_pct, count(DISTINCT user_id) FILTER (is_continuation) AS resuming_users,
    count(idle) FILTER (is_continuation) AS idle_count, avg(idle) FILTER (is_continuation) / 1e6 AS avg_idle_seconds
FROM (
    SELECT DISTINCT *, epoch_us(ts) - (
        SELECT epoch_us(max(earlier.ts)) FROM legacy_events AS earlier
        WHERE earlier.conversation_id = opening.conversation_id AND earlier.ts < opening.ts) AS idle
    FROM legacy_events AS opening WHERE event_type = 'conversation_started'
) GROUP BY event_date
