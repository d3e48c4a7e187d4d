-- Every Bronze row, typed, with the fields at fault and its fate in cleaning.
WITH fields AS ${event_fields}, faults AS (
    SELECT event_date, source_file,
        string_agg(cell.field_name, ',' ORDER BY cell.field_name)
            FILTER (NOT list_contains(enums.allowed, sent)) AS invalid_enums,
        string_agg(cell.field_name, ',' ORDER BY cell.field_name)
            FILTER (NOT is_readable AND (fields.is_required OR cell.field_name = 'event_type')) AS missing_fields
    FROM ${bronze_cells} AS cell
    LEFT JOIN (SELECT DISTINCT field_name, allowed FROM fields) AS enums ON enums.field_name = cell.field_name
    LEFT JOIN fields ON fields.event_type = cell.event_type AND fields.field_name = cell.field_name
    GROUP BY event_date, source_file
)
SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY event_date, event_id ORDER BY event_type NULLS FIRST, source_file) > 1
              THEN 'duplicate'
         WHEN invalid_enums IS NOT NULL THEN 'invalid_enum'
         WHEN missing_fields IS NOT NULL THEN 'missing_required'
         ELSE 'kept' END AS fate
FROM ${typed_bronze} JOIN faults USING (event_date, source_file)
