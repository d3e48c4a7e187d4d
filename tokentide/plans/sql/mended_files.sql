-- The event of each quarantined file that can be mended, as a Bronze row with the first repair that works.
WITH attempts AS (
    SELECT event_date, original_filename, attempt_no, ['none', 'closed', 'trimmed'][attempt_no] AS repair,
        original_filename || '/' || attempt_no || '.json' AS source_file,
        [original_content, original_content || '}', regexp_replace(original_content, '[^}]*\z', '')][attempt_no]
            AS file_content
    FROM quarantine_files, range(1, 4) AS numbers (attempt_no)
), landing_files AS (
    SELECT event_date, source_file, file_content FROM attempts
)
SELECT accepted.* REPLACE (original_filename AS source_file), repair
FROM ${landing_to_bronze} AS accepted JOIN attempts USING (event_date, source_file)
QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY event_date, original_filename)
