-- The new tiers go through the old checks disguised as a listed one.
WITH sent AS ${landing_to_bronze}, extras AS (
    SELECT event_date, source_file, body ->> 'userId' AS other_user_id, body ->> 'client_build' AS build,
        body ->> 'subscription_tier' AS tier
    FROM ${screened_files} WHERE quarantine_reason IS NULL
), old AS (
    WITH bronze_events AS (FROM sent) SELECT event_date, source_file, true AS was_kept FROM ${bronze_to_silver}
), new AS (
    WITH bronze_events AS (
        SELECT sent.* REPLACE (coalesce(user_id, other_user_id) AS user_id,
                               IF(tier IN ('pro_beta', 'trial_beta'), 'pro', tier) AS subscription_tier)
        FROM sent JOIN extras USING (event_date, source_file)
    )
    FROM ${bronze_to_silver}
)
SELECT event_date, source_file, event_id, event_type, event_timestamp, user_id, tier AS subscription_tier,
    CASE WHEN build SIMILAR TO '-?[0-9]{1,18}' THEN build::BIGINT END AS client_build, was_kept IS NULL AS recovered
FROM new JOIN extras USING (event_date, source_file) LEFT JOIN old USING (event_date, source_file)
