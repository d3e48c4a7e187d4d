-- The events filed at most three days after they happened.
SELECT * FROM ${stored_events} WHERE event_date - event_timestamp::DATE BETWEEN 0 AND 3
