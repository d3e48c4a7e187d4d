SELECT stored.event_date AS folder_date, event_id, event_type, event_timestamp,
    coalesce(event_timestamp::DATE, stored.event_date) AS event_date,
    coalesce(stored.event_date - event_timestamp::DATE, 0)::INT AS days_moved
FROM ${stored_events} AS stored
