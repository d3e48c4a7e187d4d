WITH mended AS ${mended_files}, bronze_events AS (SELECT * EXCLUDE (repair) FROM mended)
SELECT event_date, source_file AS original_filename, repair, checked.event_id,
    CASE WHEN repair IS NULL THEN 'unrepairable'
         WHEN fate = 'duplicate' THEN 'duplicate'
         WHEN fate != 'kept' THEN 'invalid'
         WHEN EXISTS (FROM silver_events AS stored WHERE stored.event_date = checked.event_date
                      AND stored.event_id IS NOT DISTINCT FROM checked.event_id) THEN 'already_present'
         ELSE 'restored' END AS outcome
FROM (SELECT event_date, original_filename AS source_file FROM quarantine_files)
LEFT JOIN mended USING (event_date, source_file)
LEFT JOIN ${checked_bronze} AS checked USING (event_date, source_file)
