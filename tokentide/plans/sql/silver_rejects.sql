SELECT event_date, source_file, event_id, event_type, fate AS reject_reason, invalid_enums, missing_fields
FROM ${checked_bronze} WHERE fate NOT IN ('kept', 'duplicate')
