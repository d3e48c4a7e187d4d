SELECT event_date, source_file AS original_filename, file_content AS original_content, quarantine_reason, missing_keys
FROM ${screened_files} WHERE quarantine_reason IS NOT NULL
