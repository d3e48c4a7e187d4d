WITH fields AS ${event_fields}, files AS (
    SELECT event_date, source_file, body, body ->> 'event_type' AS event_type, body ->> 'schema_version'
        AS schema_version
    FROM ${screened_files} WHERE quarantine_reason IS NULL
), issues AS (
    SELECT event_date, event_type, schema_version, field_name,
        CASE WHEN NOT list_contains(json_keys(body), field_name) THEN 'absent'
             WHEN (body ->> field_name) IS NULL THEN NULL
             WHEN kind = 'number' AND json_type(body -> field_name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR kind != 'number' AND json_type(body -> field_name) != 'VARCHAR' THEN 'wrong_type' END AS issue
    FROM files JOIN fields USING (event_type)
    UNION ALL
    SELECT event_date, event_type, schema_version, field_name, 'unexpected'
    FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM files SEMI JOIN fields USING (event_type))
    ANTI JOIN fields USING (event_type, field_name)
)
SELECT event_type, schema_version, field_name, issue,
    count(*) AS file_count, min(event_date) AS first_day, max(event_date) AS last_day
FROM issues WHERE issue IS NOT NULL GROUP BY ALL
