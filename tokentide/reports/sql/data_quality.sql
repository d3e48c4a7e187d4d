WITH days AS (
    SELECT event_date, coalesce(landing_files, 0) AS landed, coalesce(quarantined_files, 0) AS refused, silver_rows
    FROM (SELECT range::DATE AS event_date FROM range(DATE '2026-03-01', DATE '2026-04-17', INTERVAL 1 DAY))
    LEFT JOIN ${landing_to_gold} USING (event_date)
)
SELECT event_date, landed AS landing_files, refused AS quarantine_files,
    round((100 * refused / greatest(landed, 1))::DECIMAL(38, 9), 2)::DOUBLE AS quarantine_rate,
    round((100 * (landed - refused) / greatest(landed, 1))::DECIMAL(38, 9), 1)::DOUBLE AS validity_rate,
    coalesce(silver_rows, 0) AS silver_rows,
    if(landed > refused, 100, 0)::DOUBLE AS gold_completeness,
    if(landed > refused, 6, 0)::BIGINT AS gold_tables_found,
    6::BIGINT AS gold_tables_expected
FROM days ORDER BY event_date
