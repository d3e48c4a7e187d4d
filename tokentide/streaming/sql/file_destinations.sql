SELECT event_date, source_file, if(quarantine_reason IS NULL, 'bronze', 'quarantine') AS destination,
    CASE WHEN quarantine_reason IS NULL THEN body ->> 'event_id' END AS event_id,
    CASE WHEN quarantine_reason IS NULL THEN body ->> 'event_type' END AS event_type,
    quarantine_reason
FROM ${screened_files}
