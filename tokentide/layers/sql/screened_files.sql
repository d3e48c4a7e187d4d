-- Each JSON file with its object as `body` and the reason for refusing it, if any.
-- DuckDB tolerates trailing commas, so those are looked for outside of strings.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(file_content)
                    AND NOT regexp_matches(regexp_replace(file_content, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]')
                   THEN file_content::JSON END AS value
    FROM landing_files WHERE ends_with(source_file, '.json')
), objects AS (
    SELECT *, CASE WHEN json_type(value) = 'OBJECT' THEN value END AS body FROM parsed
), keyed AS (
    SELECT *, nullif(array_to_string(list_filter(['event_id', 'event_timestamp', 'event_type', 'schema_version'],
        lambda key: NOT list_contains(json_keys(body), key)), ','), '') AS missing_keys
    FROM objects
)
SELECT event_date, source_file, file_content, body, missing_keys,
    CASE WHEN value IS NULL THEN 'malformed_json'
         WHEN body IS NULL THEN 'not_an_object'
         WHEN missing_keys IS NOT NULL THEN 'missing_keys' END AS quarantine_reason
FROM keyed
