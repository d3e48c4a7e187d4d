-- Each event id once, on its earliest day.
SELECT * FROM ${stored_events} WHERE event_id IS NOT NULL
QUALIFY event_date = min(event_date) OVER (PARTITION BY event_id)
