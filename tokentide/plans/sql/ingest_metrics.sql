WITH files AS (SELECT *, body ->> 'event_type' AS event_type FROM ${screened_files}),
    accepted AS (FROM files WHERE quarantine_reason IS NULL),
    refused AS (FROM files WHERE quarantine_reason IS NOT NULL)
SELECT 'files_scanned' AS metric, 'all' AS label, count(*) AS metric_value FROM files
UNION ALL SELECT 'bronze_rows', 'all', count(*) FROM accepted
UNION ALL SELECT 'bronze_files', 'all', count(*) FROM (SELECT DISTINCT event_date, event_type FROM accepted)
UNION ALL SELECT 'quarantined_files', 'all', count(*) FROM refused
UNION ALL SELECT 'events_by_type', event_type, count(*) FROM accepted GROUP BY event_type
UNION ALL SELECT 'errors_by_type', quarantine_reason, count(*) FROM refused GROUP BY quarantine_reason
