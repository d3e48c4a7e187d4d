-- Every field of every Bronze row as `sent`, and whether it is still there once converted.
SELECT event_date, source_file, row_type AS event_type, field_name, sent, kept IS NOT NULL AS is_readable
FROM (SELECT *, event_type AS row_type FROM bronze_events)
    UNPIVOT INCLUDE NULLS (sent FOR field_name IN (COLUMNS(* EXCLUDE (event_date, source_file, row_type)))) AS texts
JOIN (SELECT event_date, COLUMNS(* EXCLUDE (event_date))::VARCHAR FROM ${typed_bronze})
    UNPIVOT INCLUDE NULLS (kept FOR field_name IN (COLUMNS(* EXCLUDE (event_date, source_file)))) AS converted
    USING (event_date, source_file, field_name)
