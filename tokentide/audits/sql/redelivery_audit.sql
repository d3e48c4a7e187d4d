SELECT event_id, count(*) AS copies, count(DISTINCT event_date) AS day_count,
    min(event_date) AS first_day, max(event_date) AS last_day,
    first(source_file ORDER BY event_date, source_file) AS first_file, count(DISTINCT content) AS variant_count
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (event_date, source_file))) AS content FROM bronze_events)
WHERE event_id IS NOT NULL GROUP BY event_id HAVING copies > 1
