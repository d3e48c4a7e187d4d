WITH fields AS ${event_fields}, faults AS (
    SELECT event_date, event_type, field_name,
        CASE WHEN sent IS NULL THEN
                  CASE WHEN is_required OR field_name IN ('event_id', 'event_timestamp', 'schema_version')
                       THEN 'missing' END
             WHEN field_name = 'event_id'
                  AND lower(sent) NOT SIMILAR TO '[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}' THEN 'bad_uuid'
             WHEN NOT is_readable THEN 'bad_format'
             WHEN NOT list_contains(allowed, sent) THEN 'bad_enum'
             WHEN field_name = 'rating_value' AND TRY_CAST(sent AS BIGINT) NOT BETWEEN 1 AND 5 THEN 'out_of_range'
             END AS rule_name
    FROM ${bronze_cells} JOIN fields USING (event_type, field_name)
    UNION ALL
    SELECT event_date, event_type, 'event_type', 'unknown_type' FROM bronze_events ANTI JOIN fields USING (event_type)
)
SELECT *, count(*) AS violations FROM faults WHERE rule_name IS NOT NULL GROUP BY ALL
