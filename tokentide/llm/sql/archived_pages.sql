WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS largest_id,
        strlen(payload) >= 1000 AND page_id < largest_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    IF(is_revisit, 'revisit', 'response') AS record_type, IF(is_revisit, largest_id, NULL) AS refers_to
FROM payloads
